"""Traffic jams kept current while readings arrive, however late they come.

A jam can be lengthened, split, joined to another or removed by readings that
arrive weeks after it. The store therefore keeps the sums of every bucket on
disk, by day and version like the feature table, instead of in a stream's state,
which would have to be dropped at some point. A batch reads and rewrites only the
days it touches. Periods are formed when they are read, from buckets whose state
is then always complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopline.functions.measures import jam_label
from loopline.operators.enrich import bucket_readings
from loopline.operators.jams import jam_periods
from loopline.operators.summarize import bucket_partials, summarize_buckets
from loopline.sources.readings import used_fields
from loopline.streaming.feature_store import PARTIALS, FeatureStore, Lookup, current


class JamStore(FeatureStore):
    """Buckets of one layout with the moment each could first be known as jammed.

    Batches are applied in the order in which readings were received. Within a
    batch readings are followed in that order too, so the moment does not depend
    on how deliveries are cut into batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gps: Lookup,
        weather: Lookup,
        layout: str = "PZS",
        minutes: int = 15,
        jam_speed: float = 40.0,
        min_completeness: int = 50,
    ):
        super().__init__(spark, root, gps, weather, layout, minutes)
        self.jam_speed, self.min_completeness = jam_speed, min_completeness

    def apply_batches(self, raw: DataFrame, batch_ids: Sequence) -> list[str]:
        """Apply waiting batches one by one, since only the last state of a bucket is stored."""
        return [b for i in batch_ids for b in super(JamStore, self).apply_batches(raw.where(F.col("batch") == str(i)), [i])]

    def _partials(self, valid: DataFrame) -> DataFrame:
        readings = used_fields(valid, self.layout, "received_at", "applied")
        arrived = bucket_partials(bucket_readings(readings, self.minutes), keys=("sensor_id", "ts", "received_at", "applied"))
        return arrived.withColumn("detected_at", F.lit(None).cast("timestamp"))

    def _merged(self, partials: DataFrame) -> DataFrame:
        # Stored rows have no time of receipt and come first; then each row gets the sums up to its own.
        so_far = Window.partitionBy("sensor_id", "ts").orderBy(F.asc_nulls_first("received_at"))
        states = partials.select("sensor_id", "ts", "received_at", *[F.sum(c).over(so_far).alias(c) for c in PARTIALS])
        rows = summarize_buckets(states, current(self.gps), current(self.weather), self.minutes, extra_keys=("received_at",))
        jammed = rows.where(jam_label(self.jam_speed, self.min_completeness) == 1)
        first = jammed.groupBy("sensor_id", "ts").agg(F.min("received_at").alias("first_jammed"))
        totals = partials.groupBy("sensor_id", "ts").agg(*[F.sum(c).alias(c) for c in PARTIALS], F.min("detected_at").alias("before"), F.max("applied").alias("applied"))
        return totals.join(first, ["sensor_id", "ts"], "left").select(
            "sensor_id",
            "ts",
            F.lit(None).cast("timestamp").alias("received_at"),
            *PARTIALS,
            F.coalesce("before", "first_jammed").alias("detected_at"),
            "applied",
            F.lit(None).cast("long").alias("replaced"),
        )

    def _derive(self, partials: DataFrame, version: str) -> None:
        """Periods may cross days, so none are stored."""

    def periods(self) -> DataFrame:
        """The jams known now. ``detected_at`` is when the readings received by then first made one of
        the period's buckets jammed."""
        folders = self._folders("partials", self._state()["days"])
        if not folders:
            return self.spark.createDataFrame([], PERIOD_SCHEMA)
        buckets = self.spark.read.schema(STORED_SCHEMA).parquet(*folders)
        features = summarize_buckets(buckets, current(self.gps), current(self.weather), self.minutes, extra_keys=("detected_at",))
        return jam_periods(features, self.minutes, self.jam_speed, self.min_completeness, earliest=("detected_at",))


PERIOD_SCHEMA = "sensor_id INT, start_ts TIMESTAMP, end_ts TIMESTAMP, buckets BIGINT, lowest_speed DOUBLE, detected_at TIMESTAMP"
STORED_SCHEMA = "sensor_id INT, ts TIMESTAMP, readings BIGINT, speed_sum DOUBLE, speed_n BIGINT, volume_sum BIGINT, detected_at TIMESTAMP"
