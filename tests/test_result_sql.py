"""Every named query with exact result SQL matches DuckDB on the small data folders."""

import os

import pytest

from loopline.plans import feature_reports as fr
from loopline.plans import input_reports as ir
from loopline.plans import operator_reports as op
from loopline.plans import result_sql as sql
from loopline.plans import speed_reports as sr
from tests.compare import assert_same_rows

QUERY_SQL = {
    fr.feature_table_pzs: sql.STATION_182_FEATURES_SQL,
    fr.feature_table_aba: sql.STATION_1001_FEATURES_SQL,
    fr.feature_table_7min_pzs: sql.STATION_182_FEATURES_7MIN_SQL,
    fr.feature_table_network_pzs: sql.NETWORK_PZS_FEATURES_SQL,
    fr.feature_table_network_aba: sql.NETWORK_ABA_FEATURES_SQL,
    fr.feature_table_both_layouts: sql.BOTH_LAYOUTS_FEATURES_SQL,
    fr.feature_table_preview: sql.EARLIEST_200_FEATURES_SQL,
    fr.feature_table_epoch_millis: sql.NETWORK_PZS_FEATURES_EPOCH_MILLIS_SQL,
    fr.feature_table_with_empty_buckets: sql.FEATURES_WITH_EMPTY_BUCKETS_SQL,
    fr.overfull_buckets: sql.OVERFULL_BUCKETS_SQL,
    fr.peak_buckets_top5: sql.PEAK_BUCKETS_SQL,
    fr.enriched_pzs_readings: sql.ENRICHED_PZS_READINGS_SQL,
    fr.speed_by_rain_pzs: sql.SPEED_BY_RAIN_SQL,
    ir.ingest_pzs_readings: sql.VALID_PZS_READINGS_SQL,
    ir.ingest_aba_readings: sql.VALID_ABA_READINGS_SQL,
    ir.reading_time_rejects: sql.READING_TIME_REJECTS_SQL,
    ir.ingest_sensor_gps: sql.GPS_LOOKUP_SQL,
    ir.ingest_temperature: sql.VALID_TEMPERATURE_SQL,
    ir.ingest_rainfall: sql.VALID_RAINFALL_SQL,
    ir.weather_table: sql.MERGED_WEATHER_SQL,
    ir.sensor_list: sql.SENSOR_LIST_SQL,
    ir.sensors_without_gps: sql.SENSORS_WITHOUT_GPS_SQL,
    ir.gps_conflicts: sql.GPS_CONFLICTS_SQL,
    ir.weather_hours_missing: sql.WEATHER_HOURS_MISSING_SQL,
    ir.weather_conflicts: sql.WEATHER_CONFLICTS_SQL,
    ir.sensor_coverage: sql.SENSOR_COVERAGE_SQL,
    ir.value_anomalies_by_sensor: sql.VALUE_ANOMALIES_SQL,
    ir.late_readings: sql.LATE_READINGS_SQL,
    ir.repeated_readings: sql.REPEATED_READINGS_SQL,
    ir.bucket_bounds: sql.BUCKET_BOUNDS_SQL,
    ir.daily_bucket_coverage: sql.DAILY_BUCKET_COVERAGE_SQL,
    ir.hourly_network_volume: sql.HOURLY_NETWORK_VOLUME_SQL,
    ir.approx_distinct_sensors_per_day: sql.SENSORS_PER_DAY_SQL,
    op.scanned_readings_both_layouts: sql.BOTH_LAYOUT_READINGS_SQL,
    op.station_182_readings: sql.STATION_182_READINGS_SQL,
    op.positive_speed_readings: sql.POSITIVE_SPEED_READINGS_SQL,
    op.readings_with_positions: sql.READINGS_WITH_POSITIONS_SQL,
    op.readings_with_hour_weather: sql.READINGS_WITH_HOUR_WEATHER_SQL,
    op.bucket_measures: sql.BUCKET_MEASURES_SQL,
    op.distinct_pzs_sensors: sql.DISTINCT_PZS_SENSORS_SQL,
    op.network_table_in_time_order: sql.NETWORK_PZS_FEATURES_SQL,
    op.parsed_reading_times: sql.PARSED_READING_TIMES_SQL,
    op.bucketed_reading_times: sql.BUCKETED_READING_TIMES_SQL,
    op.reading_hours: sql.READING_HOURS_SQL,
    op.reading_span_calendar: sql.READING_SPAN_CALENDAR_SQL,
    fr.station_outages_pzs: sql.STATION_OUTAGES_SQL,
    fr.hourly_profile_pzs: sql.HOURLY_PROFILE_SQL,
    fr.lane_daily_volume_pzs: sql.LANE_DAILY_VOLUME_SQL,
    fr.weather_gap_share_pzs: sql.WEATHER_GAP_SHARE_SQL,
    fr.jam_periods_pzs: sql.JAM_PERIODS_SQL,
    fr.neighbour_speeds_pzs: sql.NEIGHBOUR_SPEEDS_SQL,
    sr.jams_in_rain: sr.JAMS_IN_RAIN_SQL,
    sr.jam_spread_delay: sr.JAM_SPREAD_SQL,
    sr.speed_outliers: sr.SPEED_OUTLIERS_SQL,
}

# Single-station jobs fail on a null or unreadable time of the station; the
# odd tables carry such rows for both stations.
STRICT_STATION_QUERIES = {fr.feature_table_pzs, fr.feature_table_aba, fr.feature_table_7min_pzs}


@pytest.mark.slow
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query", QUERY_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, test_data_dir, query, scale):
    data_dir = f"{test_data_dir}/{scale}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables next to the scale folders")
    if scale == "odd" and query in STRICT_STATION_QUERIES:
        with pytest.raises(Exception, match="invalid reading time"):
            query(spark, data_dir).collect()
        return
    assert_same_rows(query(spark, data_dir), data_dir, QUERY_SQL[query])


def _null_safe_key(row):
    return tuple((x is None, x) for x in row)


def _parse_csv_field(text):
    if text == "null":
        return None
    return text


@pytest.mark.slow
def test_csv_export_round_trips_the_network_table(spark, test_data_dir, tmp_path):
    import datetime as dt

    spark.sparkContext.setCheckpointDir(str(tmp_path))
    data_dir = f"{test_data_dir}/sf0.001"
    lines = op.feature_csv_lines(spark, data_dir).collect()
    table = fr.feature_table_network_pzs(spark, data_dir).collect()
    assert len(lines) == len(table)
    parsed = []
    for r in lines:
        f = [_parse_csv_field(x) for x in r.line.split(",")]
        assert len(f) == 9 and r.folder == f"sensor_PZS_{f[0]}"
        ts = dt.datetime.strptime(f[1], "%Y-%m-%d %H:%M:%S.%f")
        num = [None if x is None else float(x) for x in f[2:]]
        parsed.append((int(f[0]), ts, *num))
    expected = [(r.sensor_id, r.ts, *[None if v is None else float(v) for v in list(r)[2:]]) for r in table]
    assert sorted(parsed, key=_null_safe_key) == sorted(expected, key=_null_safe_key)


@pytest.mark.slow
def test_network_table_is_the_union_of_station_tables(spark, test_data_dir):
    from loopline.plans.feature_table import feature_table

    data_dir = f"{test_data_dir}/sf0.001"
    inputs = fr.inputs_for(spark, data_dir, "PZS")
    network = fr.feature_table_network_pzs(spark, data_dir)
    sensors = sorted(r.sensor_id for r in network.select("sensor_id").distinct().collect())
    union = None
    for sensor in sensors:
        one = feature_table(inputs, "PZS", 15, sensor, strict_times=False)
        union = one if union is None else union.unionByName(one)
    assert sorted(map(tuple, network.collect()), key=_null_safe_key) == sorted(
        map(tuple, union.collect()), key=_null_safe_key
    )
