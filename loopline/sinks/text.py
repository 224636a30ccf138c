"""Text exports of the feature table.

The CSV export has no header and no quoting: the column order is the interface.
Nulls print as ``null`` and bucket times as ``yyyy-MM-dd HH:mm:ss.S``. The
LIBSVM export writes ``label 1:v ... 9:v`` lines for numeric learners.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopline.functions.time import epoch_millis
from loopline.session import ensure_utc
from loopline.sinks.files import list_dirs, move_all, path_exists, remove_own, rename

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def _csv_writer(df: DataFrame):
    return (
        df.write.mode("errorifexists")
        .option("header", "false")
        .option("nullValue", "null")
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
    )


def write_feature_csv(features: DataFrame, path: str) -> None:
    """Write rows as headerless CSV to the folder ``path``; an existing folder fails."""
    ensure_utc(features.sparkSession)
    _csv_writer(features).csv(path)


def write_feature_csv_per_sensor(
    spark: SparkSession,
    features: DataFrame,
    target: str,
    layout: str,
    move_into_place: bool = True,
    also: Sequence[tuple[str, str]] = (),
) -> list[str]:
    """Write each station's rows, ordered by time, to ``<target>/sensor_<LAYOUT>_<id>``.

    Rows are range-partitioned on (station, time), so a busy station is split
    over several tasks while every part file stays in time order; part files
    read in name order give the station's rows in time order. The partitioned
    write lands in a staging folder whose station folders are then moved into
    place, one metadata rename each. On object stores, where a rename copies
    the data, ``move_into_place=False`` writes straight to
    ``<target>/sensor=<id>`` instead. ``also`` names further finished outputs
    (from, to) that move with the station folders; if any move fails, all are
    undone. Returns the written folders.
    """
    ensure_utc(spark)
    layout = layout.upper()
    if not move_into_place:
        ordered = features.withColumn("sensor", F.col("sensor_id"))
        ordered = ordered.repartitionByRange("sensor", "ts").sortWithinPartitions("sensor", "ts")
        _csv_writer(ordered).partitionBy("sensor").csv(target)
        return [f"{target.rstrip('/')}/{name}" for name in sorted(list_dirs(spark, target)) if name.startswith("sensor=")]
    staging = f"{target.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    tagged = features.withColumn("sensor", F.col("sensor_id"))
    ordered = tagged.repartitionByRange("sensor", "ts").sortWithinPartitions("sensor", "ts")
    _csv_writer(ordered).partitionBy("sensor").csv(staging)
    folder = f"{target.rstrip('/')}/sensor_{layout}_"
    moves = [
        (f"{staging}/{name}", folder + name.split("=", 1)[1])
        for name in sorted(list_dirs(spark, staging))
        if name.startswith("sensor=")
    ]
    try:
        move_all(spark, [*moves, *also])
    finally:
        remove_own(spark, staging)
    return [dst for _, dst in moves]


def _number_text(c: Column) -> Column:
    return c.cast("string")


def libsvm_lines(features: DataFrame, label: int | float | Column) -> DataFrame:
    """One ``label 1:v ... 9:v`` line per feature row, as column ``line``.

    Features follow the feature-table order with the bucket time as epoch
    milliseconds and the volume as a double. A null feature, such as missing
    weather, prints as ``NaN``, so that every line has nine features.
    """
    label_col = label if isinstance(label, Column) else F.lit(label)
    features_in_order = [
        F.col("sensor_id"),
        epoch_millis(F.col("ts")),
        F.col("registration").cast("double"),
        F.col("velocity").cast("double"),
        F.col("rainfall").cast("double"),
        F.col("temperature").cast("double"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("completeness"),
    ]
    parts = [_number_text(label_col)] + [
        F.concat(F.lit(f"{i}:"), F.coalesce(_number_text(c), F.lit("NaN"))) for i, c in enumerate(features_in_order, start=1)
    ]
    return features.select(F.concat_ws(" ", *parts).alias("line"))


def write_libsvm(spark: SparkSession, features: DataFrame, target: str, layout: str, sensor_id: int, label) -> str:
    """Write LIBSVM lines to ``<target>/sensor_<LAYOUT>_<id>.libsvm``.

    The lines go to a staging folder that is moved into place only on success,
    so a failed export writes nothing.
    """
    out = f"{target.rstrip('/')}/sensor_{layout.upper()}_{sensor_id}.libsvm"
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    staging = f"{target.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    try:
        libsvm_lines(features, label).write.mode("errorifexists").text(f"{staging}/lines")
        rename(spark, f"{staging}/lines", out)
    finally:
        remove_own(spark, staging)
    return out
