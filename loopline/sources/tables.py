"""The standard table set of one data folder.

A data folder holds ``pzs_readings``, ``aba_readings``, ``sensor_gps``,
``temperature_obs`` and ``rainfall_obs``, one Parquet table each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopline.sources.readings import read_raw_readings
from loopline.sources.lookups import observation_times, read_gps, read_rainfall, read_temperature

READINGS_TABLES = {"PZS": "pzs_readings", "ABA": "aba_readings"}
GPS_TABLE = "sensor_gps"
TEMPERATURE_TABLE = "temperature_obs"
RAINFALL_TABLE = "rainfall_obs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class Tables:
    """Readers for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def readings_path(self, layout: str) -> str:
        return self.path(READINGS_TABLES[layout.upper()])

    def raw_readings(self, layout: str) -> DataFrame:
        return read_raw_readings(self.spark, self.readings_path(layout), layout)

    def raw_by_layout(self) -> dict[str, DataFrame]:
        return {layout: self.raw_readings(layout) for layout in READINGS_TABLES}

    def gps(self) -> DataFrame:
        return read_gps(self.spark, self.path(GPS_TABLE))

    def temperature(self) -> DataFrame:
        return read_temperature(self.spark, self.path(TEMPERATURE_TABLE))

    def rainfall(self) -> DataFrame:
        return read_rainfall(self.spark, self.path(RAINFALL_TABLE))

    def observations(self) -> dict[str, DataFrame]:
        return {
            "temperature": observation_times(self.spark, self.path(TEMPERATURE_TABLE)),
            "rainfall": observation_times(self.spark, self.path(RAINFALL_TABLE)),
        }
