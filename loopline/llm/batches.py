"""Text columns processed as Arrow batches inside Spark tasks.

``append_columns`` runs a function over the text column batch by batch and
appends its results. ``code_words`` splits a batch into white-space separated
words and codes them against a dictionary, so that per-word work runs once for
each different word of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Text bytes handled at a time inside a task; a longer single text is a slice of its own.
SLICE_BYTES = 4_000_000
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of about SLICE_BYTES, unless the session sets a size itself.

    By row count alone, a batch of long texts could outgrow an executor.
    """
    if _BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(_BATCH_BYTES, str(SLICE_BYTES))


def sliced(batches: Iterable[pa.RecordBatch], sized_by: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(sized_by)), 0))
        piece = np.cumsum(sizes, dtype=np.int64) // limit
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for lo, hi in zip(edges, edges[1:], strict=False):
            yield batch.slice(lo, hi - lo)


def append_columns(
    df: DataFrame,
    column: str,
    keep: list[str],
    fields: str,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """``keep`` columns of ``df`` plus ``fields`` computed from ``column``.

    ``make`` runs once per task and returns the function from an Arrow array to
    the arrays of the new fields. A kept column named like a new field gives
    way to it, as with ``withColumn``.
    """
    limit_batches(df.sparkSession)
    new = StructType.fromDDL(fields)
    kept = [c for c in keep if c not in new.names]
    read = [*kept, *([] if column in kept else [column])]
    at = read.index(column)
    source = df.select(*[F.col(f"`{c}`") for c in read])
    schema = StructType([*(source.schema[c] for c in kept), *new.fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for piece in sliced(batches, at):
            results = compute(piece.column(at))
            yield pa.RecordBatch.from_arrays([*piece.columns[: len(kept)], *results], names=names)

    return source.mapInArrow(run, schema)


@dataclass
class CodedWords:
    """Words of several texts: ``words[codes[starts[i]:starts[i + 1]]]`` are those of text i."""

    words: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def code_words(texts: pa.Array) -> CodedWords:
    """Split texts at ASCII white space (space and tab to carriage return).

    A null text has no words. An empty text, or one of white space alone, has
    one empty word, which callers give no weight.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    starts = np.asarray(lists.offsets, dtype=np.int64)
    return CodedWords(coded.dictionary, np.asarray(coded.indices), starts - starts[0])


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs laid end to end: starts[0], starts[0]+1, ..."""
    ends = np.cumsum(lengths, dtype=np.int64)
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])
