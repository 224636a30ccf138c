"""The ingest job: validate raw readings into a clean table and a quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loopline.functions.time import utc_date
from loopline.session import ensure_utc
from loopline.sinks.files import move_all, path_exists, remove_own
from loopline.sources.readings import layout_of, quarantined_readings, read_raw_readings, scan_readings


def run_ingest_job(
    spark: SparkSession,
    readings_path: str,
    layout: str,
    clean_path: str,
    quarantine_path: str,
    fmt: str = "parquet",
    partition_by_day: bool = False,
) -> None:
    """Write valid readings (``sensor_id, ts, registration, velocity``) and quarantined rows.

    The raw input is read with the layout's declared schema. Every input row
    lands in exactly one of the two tables; quarantined rows are kept whole,
    source file included. Both outputs must not exist yet; they are staged and
    move into place together, so a failed run can be repeated. With
    ``partition_by_day`` the clean table is written in one folder per UTC day
    of the reading (an extra ``day`` column when read back), so later jobs
    over a date range read only those days.
    """
    spec = layout_of(layout)
    ensure_utc(spark)
    raw = read_raw_readings(spark, readings_path, spec.name, fmt)
    clean = scan_readings(raw, spec.name)
    for path in (clean_path, quarantine_path):
        if path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")
    staged = {path: f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}" for path in (clean_path, quarantine_path)}
    try:
        if partition_by_day:
            clean.withColumn("day", utc_date(F.col("ts"))).write.partitionBy("day").parquet(staged[clean_path])
        else:
            clean.write.parquet(staged[clean_path])
        quarantined_readings(raw).write.parquet(staged[quarantine_path])
        move_all(spark, [(src, path) for path, src in staged.items()])
    finally:
        for src in staged.values():
            remove_own(spark, src)
