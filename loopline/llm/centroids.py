"""Centroid clustering of integer vectors with bounds that avoid most distances.

Lloyd's rounds, exact in integers. Each vector keeps, from the round in which it
was last compared with all centroids, the distance to its own centroid and to
the nearest other one. The history of centroids is kept too, so a later round
loosens both distances by how far centroids have moved in total since then, the
norm of the whole displacement, which is at most the sum of the single moves.
If its own centroid is still surely the nearest, the vector stays; otherwise it
is compared with all centroids again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loopline.llm.work import discard, written

# Up to this size of component, squared distances are exact in doubles for up to 64 components.
LARGEST = 1 << 22
_STATE = "vector binary, cluster int, since int, near double, other double"


def scaled_vectors(lists: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have ``size`` finite components, and floor(scale * x) of those components."""
    lists = lists.cast(pa.large_list(pa.float64()))
    fits = pc.fill_null(pc.equal(pc.list_value_length(lists), size), False)
    values = np.asarray(pc.fill_null(lists.filter(fits).flatten(), np.nan), float).reshape(-1, size)
    finite = np.isfinite(values).all(1)
    kept = np.asarray(fits).copy()
    kept[kept] = finite
    whole = np.floor(values[finite] * scale)
    if len(whole) and np.abs(whole).max() > LARGEST:
        raise ValueError(f"a scaled component is beyond {LARGEST}")
    return kept, whole


@dataclass
class History:
    """The centroids of every round so far, each a (clusters, size) array of whole numbers."""

    rounds: list[np.ndarray] = field(default_factory=list)

    @property
    def now(self) -> np.ndarray:
        return self.rounds[-1]

    def moved(self) -> tuple[np.ndarray, np.ndarray]:
        """Since each round: how far each centroid has moved, and the farthest move of all others."""
        moves = np.linalg.norm(np.stack(self.rounds) - self.now, axis=2)
        others = np.stack([np.delete(moves, j, axis=1).max(1, initial=0) for j in range(moves.shape[1])], axis=1)
        return moves, others

    def assign(self, vectors: np.ndarray, cluster: np.ndarray, since: np.ndarray, near: np.ndarray, other: np.ndarray) -> int:
        """Update the four state arrays in place; returns how many vectors had to be compared anew."""
        moves, others = self.moved()
        # A vector that was never compared has since = -1 and no bounds.
        high = near + moves[since, cluster]
        low = other - others[since, cluster]
        # The margin covers rounding and keeps ties for the exact comparison.
        open_ = np.flatnonzero((since < 0) | ~(high * (1 + 1e-9) + 1e-6 < low))
        squares = squared_distances(vectors[open_], self.now)
        rows = np.arange(len(open_))
        best = squares.argmin(1)
        near[open_] = np.sqrt(squares[rows, best])
        squares[rows, best] = np.inf
        other[open_] = np.sqrt(squares.min(1))
        cluster[open_] = best
        since[open_] = len(self.rounds) - 1
        return len(open_)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(1)


def cluster_vectors(
    df: DataFrame,
    column: str,
    key: str,
    order: Column,
    clusters: int = 16,
    rounds: int = 3,
    size: int = 64,
    scale: int = 64,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of each vector after ``rounds`` updates, and the final centroids.

    Rows whose vector is null, has another length or a component that is null
    or not finite are left out. Components count as floor(scale * x); one beyond
    LARGEST is an error. Centroids start as the first vectors in ``order``, an
    expression over the column ``key`` (equal ones in order of their components);
    fewer vectors than ``clusters`` give as many centroids. A vector at equal
    distance from two centroids joins the one with the smaller number, and a
    centroid without vectors stays where it is. Rows with equal keys each count.

    The result has the columns ``key``, ``cluster`` and ``distance``.
    """
    spark = df.sparkSession
    source = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{column}`").alias("vector"))
    schema = StructType([source.schema["key"], *StructType.fromDDL(_STATE).fields])

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, whole = scaled_vectors(batch.column(1), size, scale)
            packed = pa.array([row.tobytes() for row in whole.astype(np.int32)], pa.binary())
            zero = np.zeros(len(whole))
            state = [pa.array(c) for c in (zero.astype(np.int32), zero.astype(np.int32) - 1, zero, zero)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(kept)), packed, *state], names=schema.names)

    vectors = written(source.mapInArrow(prepare, schema), "vectors")
    first = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    history = History([np.array([np.frombuffer(r["vector"], np.int32) for r in first], float).reshape(-1, size)])
    for turn in range(rounds + 1):
        if turn:
            history = History([*history.rounds, updated(vectors, history.now)])
        shared = spark.sparkContext.broadcast(history)

        def assign(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    state = [np.array(c) for c in batch.columns[2:]]
                    shared.value.assign(unpacked(batch.column(1), size), *state)
                    yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, state)], names=schema.names)

        before, vectors = vectors, written(vectors.mapInArrow(assign, schema), "vectors")
        discard(before)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = unpacked(batch.column(1), size) - shared.value.now[np.asarray(batch.column(2))]
            distance = pa.array((away**2).sum(1).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), distance], names=[key, "cluster", "distance"])

    found = StructType([StructField(key, schema["key"].dataType), *StructType.fromDDL("cluster int, distance long").fields])
    return vectors.select("key", "vector", "cluster").mapInArrow(measure, found), history.now


def unpacked(vectors: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int32).reshape(-1, size).astype(float)


def updated(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """floor(sum / count) of each cluster's vectors by component; empty clusters keep their centroid.

    Tasks add up their own vectors, so one row for each cluster and component
    reaches the driver.
    """
    clusters, size = centroids.shape
    cells = np.arange(clusters * (size + 1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, size + 1), np.int64)
        for batch in batches:
            members = np.asarray(batch.column(1))[None, :] == np.arange(clusters)[:, None]
            whole = unpacked(batch.column(0), size)
            sums += (members.astype(float) @ np.column_stack([whole, np.ones(len(whole))])).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel())], names=["cell", "total"])

    totals = vectors.select("vector", "cluster").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
    sums = np.zeros(len(cells), np.int64)
    for row in totals.collect():
        sums[row["cell"]] = row["total"]
    sums = sums.reshape(clusters, size + 1)
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(count, 1), centroids)
