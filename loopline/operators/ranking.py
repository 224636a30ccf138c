"""Ranked extracts of the feature table: the earliest rows and each station's peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_preview(features: DataFrame, rows: int = 200) -> DataFrame:
    """The ``rows`` earliest rows by time, then station id, with ``rank`` 1..rows.

    Rows tied on time and station (several positions or weather pairs) are
    ordered by position and weather, nulls first, so the pick is stable. The limit runs as a top-k (each task keeps its own first ``rows``), so only
    ``rows`` rows per task cross the network and the numbering sees at most
    ``rows`` rows.
    """
    order = ["ts", "sensor_id", "latitude", "longitude", "temperature", "rainfall"]
    top = features.orderBy(*order).limit(rows)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *features.columns)


def peak_buckets(features: DataFrame, top: int = 5) -> DataFrame:
    """Per station, the ``top`` buckets with the highest volume (earlier first on ties).

    Spark plans the rank filter as a per-task group limit before the shuffle,
    so a busy station sends at most ``top`` rows from each task.
    """
    w = Window.partitionBy("sensor_id").orderBy(F.col("registration").desc(), F.col("ts").asc())
    ranked = features.where(F.col("registration").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "sensor_id", F.col("rank").cast("int").alias("rank"), "ts", "registration", "velocity"
    )
