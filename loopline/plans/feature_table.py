"""The feature-table job: four inputs in, one feature table out.

``feature_table`` builds the table as a DataFrame for one station, several
stations or the whole network. ``run_feature_job`` is the command-line style
job: it validates its eight parameters, shows the earliest rows, and writes the
table as headerless CSV.
"""

from __future__ import annotations

import logging
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loopline.functions.time import validate_minutes
from loopline.operators.enrich import bucket_readings, merge_weather
from loopline.operators.summarize import bucket_partials, order_by_time, summarize_buckets
from loopline.session import ensure_utc
from loopline.sinks.files import list_dirs, path_exists, remove_own, rename
from loopline.sinks.text import write_feature_csv, write_feature_csv_per_sensor
from loopline.sources.readings import (
    filter_sensors,
    layout_of,
    quarantined_readings,
    read_raw_readings,
    reject_invalid_times,
    require_valid_times,
    scan_readings,
    used_fields,
)
from loopline.sources.lookups import read_gps, read_rainfall, read_temperature

log = logging.getLogger(__name__)

PREVIEW_ROWS = 200


@dataclass(frozen=True)
class FeatureInputs:
    """The four inputs of a feature-table run, already read."""

    readings: DataFrame
    gps: DataFrame
    temperature: DataFrame
    rainfall: DataFrame


def read_inputs(
    spark: SparkSession,
    readings_path: str,
    layout: str,
    gps_path: str,
    temperature_path: str,
    rainfall_path: str,
    fmt: str = "parquet",
) -> FeatureInputs:
    """Open the raw readings of a layout and the three lookup inputs."""
    return FeatureInputs(
        readings=read_raw_readings(spark, readings_path, layout, fmt),
        gps=read_gps(spark, gps_path, fmt),
        temperature=read_temperature(spark, temperature_path, fmt),
        rainfall=read_rainfall(spark, rainfall_path, fmt),
    )


def feature_rows(
    readings: DataFrame,
    gps: DataFrame,
    temperature: DataFrame,
    rainfall: DataFrame,
    minutes: int = 15,
) -> DataFrame:
    """Feature rows from validated readings ``sensor_id, ts, registration, velocity``."""
    validate_minutes(minutes)
    partials = bucket_partials(bucket_readings(readings, minutes))
    return summarize_buckets(partials, gps, merge_weather(temperature, rainfall), minutes)


def feature_table(
    inputs: FeatureInputs,
    layout: str,
    minutes: int = 15,
    sensors: int | list[int] | None = None,
    strict_times: bool | None = None,
) -> DataFrame:
    """The feature table of the chosen stations (all when ``sensors`` is None).

    With ``strict_times`` (the default when stations are named) a null or
    unreadable reading time of a kept reading fails the query; otherwise such
    rows are left out, as the quarantine holds them.
    """
    layout_of(layout)
    validate_minutes(minutes)
    if strict_times is None:
        strict_times = sensors is not None
    raw = filter_sensors(inputs.readings, sensors)
    if strict_times:
        readings = used_fields(require_valid_times(raw), layout)
    else:
        readings = scan_readings(raw, layout)
    return feature_rows(readings, inputs.gps, inputs.temperature, inputs.rainfall, minutes)


def preview(features: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The earliest ``rows`` rows by time, then station id."""
    return order_by_time(features).limit(rows)


@dataclass(frozen=True)
class FeatureJobParams:
    """The eight parameters of a single-station feature-table run."""

    readings_path: str
    layout: str
    target_path: str
    minutes: int
    gps_path: str
    temperature_path: str
    rainfall_path: str
    sensor_id: int

    def validated(self) -> FeatureJobParams:
        spec = layout_of(self.layout)
        validate_minutes(self.minutes)
        if isinstance(self.sensor_id, bool) or not isinstance(self.sensor_id, int):
            raise ValueError(f"sensor id must be an integer, got {self.sensor_id!r}")
        return FeatureJobParams(
            self.readings_path,
            spec.name,
            self.target_path,
            self.minutes,
            self.gps_path,
            self.temperature_path,
            self.rainfall_path,
            self.sensor_id,
        )

    @property
    def output_path(self) -> str:
        return os.path.join(self.target_path, f"sensor_{self.layout.upper()}_{self.sensor_id}")


def run_feature_job(spark: SparkSession, params: FeatureJobParams, fmt: str = "parquet", show: bool = True) -> str:
    """Build one station's feature table, show its first rows and write it as CSV.

    Fails, with nothing written, if a reading of the station has a null or
    unreadable time, or if the output folder already exists. Times are checked
    first, over two columns of the station's rows. The CSV is written to a
    staging folder that is moved into place only on success. Returns the output
    folder.
    """
    params = params.validated()
    ensure_utc(spark)
    out = params.output_path
    if path_exists(spark, out):
        raise FileExistsError(f"output folder already exists: {out}")
    inputs = read_inputs(
        spark, params.readings_path, params.layout, params.gps_path, params.temperature_path, params.rainfall_path, fmt
    )
    reject_invalid_times(inputs.readings, params.sensor_id)
    features = order_by_time(feature_table(inputs, params.layout, params.minutes, params.sensor_id, strict_times=True))
    staging = f"{params.target_path.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    # One station's table is bounded by its number of buckets; keeping it for
    # the preview and the write avoids reading the raw input twice.
    features = features.persist()
    try:
        if show:
            features.show(PREVIEW_ROWS, truncate=False)
        write_feature_csv(features, f"{staging}/table")
        rename(spark, f"{staging}/table", out)
    finally:
        features.unpersist()
        remove_own(spark, staging)
    log.info("feature table written to %s", out)
    return out


def run_network_job(
    spark: SparkSession,
    readings_path: str,
    layout: str,
    target_path: str,
    minutes: int,
    gps_path: str,
    temperature_path: str,
    rainfall_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
) -> list[str]:
    """Build every station's feature table in one run and write one CSV folder per station.

    Rows whose reading time is null or unreadable are kept whole in
    ``quarantine_path`` (Parquet) and left out of the table; the job does not
    fail on them. All outputs are staged and move into place together at the
    end, so a failed run leaves nothing behind and can be repeated. Returns the
    written station folders.
    """
    spec = layout_of(layout)
    validate_minutes(minutes)
    ensure_utc(spark)
    inputs = read_inputs(spark, readings_path, spec.name, gps_path, temperature_path, rainfall_path, fmt)
    if path_exists(spark, quarantine_path):
        raise FileExistsError(f"output folder already exists: {quarantine_path}")
    written = {f"sensor_{spec.name}_{r['sensor_id']}" for r in _stations_of(inputs.readings, spark, target_path, spec.name)}
    for name in sorted(written.intersection(list_dirs(spark, target_path))):
        raise FileExistsError(f"output folder already exists: {target_path.rstrip('/')}/{name}")
    staged = f"{quarantine_path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    try:
        quarantined_readings(inputs.readings).write.parquet(staged)
        features = feature_table(inputs, spec.name, minutes, None)
        return write_feature_csv_per_sensor(spark, features, target_path, spec.name, also=[(staged, quarantine_path)])
    finally:
        remove_own(spark, staged)


def _stations_of(readings: DataFrame, spark: SparkSession, target: str, layout: str) -> list:
    """Stations that deliver readings, if the target holds station folders they could clash with."""
    if not any(name.startswith(f"sensor_{layout}_") for name in list_dirs(spark, target)):
        return []
    return readings.select("sensor_id").distinct().collect()
