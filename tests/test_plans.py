"""Physical plans: one pruned scan of the readings, broadcast dimensions, no Python."""

import os
import re

import pytest
from pyspark.sql import functions as F

from loopline.plans import feature_reports as fr
from loopline.plans import input_reports as ir


def physical_plan(df) -> str:
    """The plan that ran, with the joins Spark chose from the sizes it met."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def small(test_data_dir):
    return f"{test_data_dir}/sf0.001"


def test_network_table_scans_readings_once_and_broadcasts_dimensions(spark, small):
    plan = physical_plan(fr.feature_table_network_pzs(spark, small))
    assert plan.count("pzs_readings.parquet") == 1
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_readings_scan_reads_only_used_columns(spark, small):
    df = fr.feature_table_network_pzs(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "pzs_readings.parquet" in line][0]
    assert "source_file" not in scan and "message_id" not in scan
    assert "reading_time" in scan and "velocity" in scan


def test_station_filter_reaches_the_scan(spark, small):
    plan = physical_plan(fr.feature_table_pzs(spark, small))
    scan = [line for line in plan.splitlines() if "pzs_readings.parquet" in line][0]
    assert "EqualTo(sensor_id,182)" in scan


def test_aggregation_is_partial_before_the_shuffle(spark, small):
    plan = physical_plan(fr.feature_table_network_pzs(spark, small))
    assert "partial_sum" in plan and "partial_count" in plan


def test_top_k_per_station_limits_before_the_shuffle(spark, small):
    plan = physical_plan(fr.peak_buckets_top5(spark, small))
    assert "WindowGroupLimit" in plan


def test_preview_is_a_top_k(spark, small):
    plan = physical_plan(fr.feature_table_preview(spark, small))
    assert "TakeOrderedAndProject" in plan or "Limit" in plan


def test_reports_stay_on_the_jvm(spark, small):
    for fn in (ir.sensor_coverage, ir.repeated_readings, ir.approx_speed_quantiles, fr.speed_by_rain_pzs):
        plan = physical_plan(fn(spark, small))
        assert "Python" not in plan


def test_both_layouts_share_one_aggregation_shuffle(spark, small):
    plan = physical_plan(fr.feature_table_both_layouts(spark, small))
    assert len(re.findall(r"Exchange hashpartitioning\(layout", plan)) == 1
    assert plan.count("pzs_readings.parquet") == 1 and plan.count("aba_readings.parquet") == 1


def test_empty_bucket_fill_scans_readings_once(spark, small):
    plan = physical_plan(fr.feature_table_with_empty_buckets(spark, small))
    assert plan.count("pzs_readings.parquet") == 1


def test_building_a_query_starts_no_job_and_keeps_no_table(spark, small):
    spark.sparkContext.setJobGroup("build", "building only")
    fr.feature_table_network_pzs(spark, small)
    fr.feature_table_with_empty_buckets(spark, small)
    fr.speed_by_rain_pzs(spark, small)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("build")
    fr.feature_table_network_pzs(spark, small).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_replaced_positions_change_the_next_run(spark, small, tmp_path):
    for name in os.listdir(small):
        os.symlink(f"{small}/{name}", tmp_path / name)
    os.remove(tmp_path / "sensor_gps.parquet")
    gps = spark.read.parquet(f"{small}/sensor_gps.parquet")
    for latitude in (1.0, 2.0):
        gps.withColumn("latitude", F.lit(latitude)).write.mode("overwrite").parquet(str(tmp_path / "sensor_gps.parquet"))
        found = fr.feature_table_network_pzs(spark, str(tmp_path)).select("latitude").distinct().collect()
        assert [r.latitude for r in found] == [latitude]


def test_a_bad_time_fails_a_station_query_without_positions(spark, test_data_dir, tmp_path):
    source = f"{test_data_dir}/sf0.001"
    readings = spark.read.parquet(f"{source}/pzs_readings.parquet").where("sensor_id = 182").limit(3)
    # Made up for the test: one reading has no valid time.
    bad = readings.limit(1).withColumn("reading_time", F.lit("2009-02-30 00:00:00"))
    readings.unionByName(bad).write.parquet(f"{tmp_path}/pzs_readings.parquet")
    spark.read.parquet(f"{source}/sensor_gps.parquet").limit(0).write.parquet(f"{tmp_path}/sensor_gps.parquet")
    for name in ("temperature_obs", "rainfall_obs"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(5).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (fr.feature_table_pzs, fr.libsvm_export):
        with pytest.raises(ValueError, match="2009-02-30"):
            query(spark, str(tmp_path))
