"""Readers for the two roadside station layouts.

Counting stations (layout ``PZS``) deliver a vehicle count; section-control
stations (layout ``ABA``) do not. Both write one row per lane and minute, with
the station id in column 0, the reading time in column 1 and the mean speed in
column 6. Inputs are read with a declared schema, never an inferred one, from
Parquet (columns bound by name) or headerless CSV (columns bound by position).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopline.functions.time import parse_reading_time

PZS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("registration", T.IntegerType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("heavy_count", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("occupancy", T.DoubleType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

ABA_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("reading_time", T.StringType()),
        T.StructField("lane", T.IntegerType()),
        T.StructField("shown_limit", T.IntegerType()),
        T.StructField("occupancy", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    """What distinguishes one station layout from the other."""

    name: str
    schema: T.StructType
    has_volume: bool

    def volume(self) -> Column:
        # ABA stations count no vehicles; each reading contributes 0.0.
        if self.has_volume:
            return F.col("registration").cast("long")
        return F.lit(0.0)

    @property
    def volume_type(self) -> T.DataType:
        return T.LongType() if self.has_volume else T.DoubleType()


LAYOUTS = {
    "PZS": Layout("PZS", PZS_SCHEMA, True),
    "ABA": Layout("ABA", ABA_SCHEMA, False),
}


def layout_of(name: str) -> Layout:
    """The layout named ``name``, in any letter case; other names are rejected."""
    if not isinstance(name, str) or name.upper() not in LAYOUTS:
        raise ValueError(f"unknown sensor layout {name!r}; expected PZS or ABA")
    return LAYOUTS[name.upper()]


def read_raw_readings(spark: SparkSession, path: str, layout: str, fmt: str = "parquet") -> DataFrame:
    """All delivered rows of one layout, with the layout's declared schema."""
    spec = layout_of(layout)
    reader = spark.read.schema(spec.schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # Headerless device files bind by position; a malformed field becomes
        # null instead of failing the whole file.
        return reader.option("header", "false").option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported readings format {fmt!r}")


def with_reading_ts(raw: DataFrame) -> DataFrame:
    """Add ``ts``, the parsed reading time, null where the text is invalid."""
    return raw.withColumn("ts", parse_reading_time(F.col("reading_time")))


def valid_readings(raw: DataFrame) -> DataFrame:
    """Rows whose reading time names a real instant, with ``ts`` added."""
    return with_reading_ts(raw).where(F.col("ts").isNotNull())


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Whole rows whose reading time is null or unreadable."""
    return raw.where(parse_reading_time(F.col("reading_time")).isNull())


def used_fields(readings_with_ts: DataFrame, layout: str, *more: str) -> DataFrame:
    """The four fields the feature jobs use (sensor, time, volume and speed) and any named in ``more``."""
    spec = layout_of(layout)
    return readings_with_ts.select(
        F.col("sensor_id").cast("int").alias("sensor_id"),
        F.col("ts"),
        spec.volume().alias("registration"),
        F.col("velocity").cast("double").alias("velocity"),
        *more,
    )


def scan_readings(raw: DataFrame, layout: str) -> DataFrame:
    """Validated readings reduced to ``sensor_id, ts, registration, velocity``."""
    return used_fields(valid_readings(raw), layout)


def require_valid_times(raw: DataFrame) -> DataFrame:
    """Readings with ``ts``, failing the query on a null or invalid time.

    Used where one sensor is processed and a bad time must stop the job rather
    than silently lose a reading.
    """
    parsed = parse_reading_time(F.col("reading_time"))
    checked = F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid reading time: "), F.coalesce(F.col("reading_time"), F.lit("null"))))
    )
    return raw.withColumn("ts", checked.cast("timestamp"))


def reject_invalid_times(raw: DataFrame, sensor_id: int) -> None:
    """Fail if a reading of the station has a null or invalid time, whatever becomes of its rows later.

    Reads two columns of the station's rows.
    """
    bad = quarantined_readings(filter_sensors(raw, sensor_id)).select("reading_time").head()
    if bad:
        raise ValueError(f"sensor {sensor_id} has readings with a null or invalid time; invalid reading time: {bad['reading_time']}")


def filter_sensors(df: DataFrame, sensors: int | list[int] | None) -> DataFrame:
    """Keep the rows of the given sensor ids; ``None`` keeps every sensor."""
    if sensors is None:
        return df
    ids = [sensors] if isinstance(sensors, int) else list(sensors)
    if len(ids) == 1:
        return df.where(F.col("sensor_id") == F.lit(ids[0]))
    return df.where(F.col("sensor_id").isin(ids))
