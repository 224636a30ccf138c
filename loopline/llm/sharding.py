"""Shards by rendezvous hashing.

A record draws a number for every shard from its key and the shard's number,
scaled by the shard's weight, and goes where its draw is highest. A further
shard therefore takes records only into itself, about its share of them, and
no table of assignments needs to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, weights: list[float]) -> Column:
    """Shard (0 for the first weight) of a key; all null keys share a shard.

    The draw is weight / -ln(u) with u uniform between 0 and 1, so that shards
    win records in proportion to their weights. A weight of 0 or less is refused.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    text = key.cast("string")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("draw"), F.lit(-shard).alias("shard")))
    return -(F.greatest(*draws)["shard"] if len(draws) > 1 else draws[0]["shard"])


def number_slots(records: DataFrame, key: str, shard: str = "shard", buckets: int = 1024) -> DataFrame:
    """Append ``slot``: each record's place in its shard, from 0 without gaps.

    A shard is numbered in ``buckets`` parts, so that no task sorts a whole
    shard; the table of part sizes has one row for each shard and part. Records
    with equal keys follow each other in any order.
    """
    own = [c for c in records.columns if c != "slot"]
    part = F.pmod(F.xxhash64(F.col(f"`{key}`").cast("string"), F.lit("slot")), F.lit(buckets)).alias("__part")
    rows = records.select(*[F.col(f"`{c}`") for c in own], part)
    sizes = rows.groupBy(F.col(shard).alias("__shard"), F.col("__part").alias("__of")).agg(F.count("*").alias("__size"))
    earlier = Window.partitionBy("__shard").orderBy("__of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__shard", "__of", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(shard, "__part").orderBy(F.col(f"`{key}`")))
    placed = rows.withColumn("__place", place)
    joined = placed.join(F.broadcast(sizes), (F.col(shard) == F.col("__shard")) & (F.col("__part") == F.col("__of")))
    return joined.select(*[F.col(f"`{c}`") for c in own], (F.col("__before") + F.col("__place") - 1).alias("slot"))
