"""The CSV-to-CSV feature job on a hand-derived case and its variants."""

import datetime as dt
import glob
import os

import pytest

from loopline.functions.measures import jam_label
from loopline.plans.feature_table import FeatureJobParams, feature_table, read_inputs, run_feature_job, run_network_job
from loopline.sinks.text import libsvm_lines, write_feature_csv_per_sensor, write_libsvm

# A small hand-built case, made up for the test: three stations, one without a
# position, zero, negative, empty and missing speeds and volumes.
READINGS = """182,2009-01-01 00:00:00,3,0,0,0,50
182,2009-01-01 00:00:01,2,0,0,0,61
182,2009-01-01 00:14:59,0,0,0,0,0
182,2009-01-01 00:15:00,4,0,0,0,0
182,2009-01-01 00:16:00,1,0,0,0,-1
182,2009-01-01 01:00:00,,0,0,0,40
182,2009-01-01 02:05:00,7,0,0,0,
183,2009-01-01 00:05:00,9,0,0,0,100
184,2009-01-01 00:05:00,5,0,0,0,30
"""

GPS = """182,52.5,13.375
183,52.25,13.5
"""

TEMPERATURE = """Datum,Wert
2009-01-01 00:00:00,-1.5
2009-01-01 01:00:00,-2.0
2009-01-01 02:00:00,-2.5
"""

# Columns in another order on purpose: they must bind by name.
RAINFALL = """Station,Wert,Datum
1,0.0,2009-01-01 00:00:00
1,0.3,2009-01-01 02:00:00
"""

EXPECTED_182 = [
    "182,2009-01-01 00:00:00.0,5,55.5,0.0,-1.5,52.5,13.375,20",
    "182,2009-01-01 00:15:00.0,5,0.0,0.0,-1.5,52.5,13.375,13",
    "182,2009-01-01 01:00:00.0,null,40.0,null,null,52.5,13.375,7",
    "182,2009-01-01 02:00:00.0,7,0.0,0.3,-2.5,52.5,13.375,7",
]


def write_inputs(folder, readings=READINGS, gps=GPS, temperature=TEMPERATURE, rainfall=RAINFALL):
    paths = {}
    for name, text in [("readings", readings), ("gps", gps), ("temperature", temperature), ("rainfall", rainfall)]:
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write(text)
        paths[name] = path
    return paths


def read_output(folder):
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part) as f:
            lines.extend(line.rstrip("\n") for line in f if line.strip())
    return lines


def params(paths, target, layout="PZS", sensor=182, minutes=15):
    return FeatureJobParams(
        paths["readings"], layout, str(target), minutes, paths["gps"], paths["temperature"], paths["rainfall"], sensor
    )


def run(spark, tmp_path, layout="PZS", sensor=182, **inputs):
    paths = write_inputs(str(tmp_path), **inputs)
    target = tmp_path / "out"
    target.mkdir()
    out = run_feature_job(spark, params(paths, target, layout, sensor), fmt="csv", show=False)
    return out, read_output(out)


def test_golden_pzs_output(spark, tmp_path):
    out, lines = run(spark, tmp_path)
    assert out.endswith("sensor_PZS_182")
    assert lines == EXPECTED_182
    assert os.listdir(tmp_path / "out") == ["sensor_PZS_182"]


def test_aba_layout_has_zero_volume(spark, tmp_path):
    out, lines = run(spark, tmp_path, layout="aba")
    assert out.endswith("sensor_ABA_182")
    expected = [",".join(line.split(",")[:2] + ["0.0"] + line.split(",")[3:]) for line in EXPECTED_182]
    assert lines == expected


def test_other_sensor_does_not_leak(spark, tmp_path):
    _, lines = run(spark, tmp_path, sensor=183)
    assert lines == ["183,2009-01-01 00:00:00.0,9,100.0,0.0,-1.5,52.25,13.5,7"]


def test_sensor_without_position_gives_no_rows(spark, tmp_path):
    _, lines = run(spark, tmp_path, sensor=184)
    assert lines == []


def test_repeated_weather_row_multiplies_volume_and_completeness(spark, tmp_path):
    repeated = TEMPERATURE + "2009-01-01 00:00:00,-1.5\n"
    _, lines = run(spark, tmp_path, temperature=repeated)
    assert lines[0] == "182,2009-01-01 00:00:00.0,10,55.5,0.0,-1.5,52.5,13.375,40"
    assert lines[1] == "182,2009-01-01 00:15:00.0,10,0.0,0.0,-1.5,52.5,13.375,27"
    assert lines[2:] == EXPECTED_182[2:]


def test_second_temperature_value_splits_buckets(spark, tmp_path):
    split = TEMPERATURE + "2009-01-01 00:00:00,-1.0\n"
    _, lines = run(spark, tmp_path, temperature=split)
    assert len(lines) == 6
    assert sorted(lines[:4]) == sorted(
        [
            "182,2009-01-01 00:00:00.0,5,55.5,0.0,-1.5,52.5,13.375,20",
            "182,2009-01-01 00:00:00.0,5,55.5,0.0,-1.0,52.5,13.375,20",
            "182,2009-01-01 00:15:00.0,5,0.0,0.0,-1.5,52.5,13.375,13",
            "182,2009-01-01 00:15:00.0,5,0.0,0.0,-1.0,52.5,13.375,13",
        ]
    )


def test_all_sensors_are_the_union_of_single_runs(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    inputs = read_inputs(spark, paths["readings"], "PZS", paths["gps"], paths["temperature"], paths["rainfall"], "csv")
    every = feature_table(inputs, "PZS", 15, None)
    singles = feature_table(inputs, "PZS", 15, 182).unionByName(feature_table(inputs, "PZS", 15, 183))
    assert every.count() == 5
    assert sorted(every.collect()) == sorted(singles.collect())


def test_existing_output_folder_fails(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    target = tmp_path / "out"
    (target / "sensor_PZS_182").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        run_feature_job(spark, params(paths, target), fmt="csv", show=False)


def test_invalid_time_fails_before_writing(spark, tmp_path):
    # A made-up reading with an impossible date for the chosen station.
    bad = READINGS + "182,2009-02-30 00:00:00,1,0,0,0,10\n"
    paths = write_inputs(str(tmp_path), readings=bad)
    target = tmp_path / "out"
    target.mkdir()
    with pytest.raises(ValueError, match="invalid time"):
        run_feature_job(spark, params(paths, target), fmt="csv", show=False)
    assert os.listdir(target) == []


@pytest.mark.parametrize("layout,minutes", [("XYZ", 15), ("PZS", 0), ("PZS", 60)])
def test_bad_parameters_are_rejected(spark, tmp_path, layout, minutes):
    paths = write_inputs(str(tmp_path))
    with pytest.raises(ValueError):
        run_feature_job(spark, params(paths, tmp_path, layout=layout, minutes=minutes), fmt="csv", show=False)


def test_libsvm_line_of_the_first_bucket(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    inputs = read_inputs(spark, paths["readings"], "PZS", paths["gps"], paths["temperature"], paths["rainfall"], "csv")
    first = feature_table(inputs, "PZS", 15, 182).orderBy("ts").limit(1)
    (row,) = libsvm_lines(first, 1).collect()
    assert row.line == "1 1:182 2:1230768000000 3:5.0 4:55.5 5:0.0 6:-1.5 7:52.5 8:13.375 9:20"


def test_libsvm_lines_print_missing_features_as_nan(spark, tmp_path):
    # A made-up feature row without volume and weather.
    row = (182, dt.datetime(2009, 1, 1), None, 55.5, None, None, 52.5, 13.375, 20)
    schema = (
        "sensor_id INT, ts TIMESTAMP, registration BIGINT, velocity DOUBLE, rainfall DOUBLE, temperature DOUBLE, "
        "latitude DOUBLE, longitude DOUBLE, completeness BIGINT"
    )
    features = spark.createDataFrame([row], schema)
    out = write_libsvm(spark, features, str(tmp_path), "PZS", 182, 1)
    (line,) = spark.read.text(out).collect()
    assert line.value == "1 1:182 2:1230768000000 3:NaN 4:55.5 5:NaN 6:NaN 7:52.5 8:13.375 9:20"


def test_jam_label_needs_a_measured_speed_and_enough_readings(spark):
    rows = spark.createDataFrame([(30.0, 60), (40.0, 50), (0.0, 60), (30.0, 49), (41.0, 90)], "velocity DOUBLE, completeness INT")
    assert [r[0] for r in rows.select(jam_label(40.0, 50)).collect()] == [1, 0, 0, 0, 0]


def test_bad_time_of_a_station_without_position_stops_the_job(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    # A made-up reading dated February 30, of a station that has no position.
    with open(f"{paths['readings']}/bad.csv" if os.path.isdir(paths["readings"]) else paths["readings"], "a") as f:
        f.write("184,2009-02-30 00:01:00,5,1,0,0,50.0,1.0,m,2009-03-01 00:00:00,f\n")
    params = FeatureJobParams(
        paths["readings"], "PZS", str(tmp_path / "out"), 15, paths["gps"], paths["temperature"], paths["rainfall"], 184
    )
    with pytest.raises(ValueError, match="invalid time"):
        run_feature_job(spark, params, "csv", show=False)
    assert not (tmp_path / "out").exists()


def test_per_sensor_folders_in_time_order(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    inputs = read_inputs(spark, paths["readings"], "PZS", paths["gps"], paths["temperature"], paths["rainfall"], "csv")
    written = write_feature_csv_per_sensor(spark, feature_table(inputs, "PZS", 15, None), str(tmp_path / "net"), "PZS")
    assert sorted(os.path.basename(w) for w in written) == ["sensor_PZS_182", "sensor_PZS_183"]
    assert read_output(str(tmp_path / "net" / "sensor_PZS_182")) == EXPECTED_182
    assert read_output(str(tmp_path / "net" / "sensor_PZS_183")) == [
        "183,2009-01-01 00:00:00.0,9,100.0,0.0,-1.5,52.25,13.5,7"
    ]
    assert not [d for d in os.listdir(tmp_path / "net") if d.startswith("_staging")]


def test_network_job_quarantines_bad_times_and_writes_each_station(spark, tmp_path):
    from loopline.plans.feature_table import run_network_job

    # Made-up rows: one null time and one trailing-word time for station 183.
    bad = READINGS + "183,,1,0,0,0,10\n183,2009-01-01 00:06:00 late,1,0,0,0,10\n"
    paths = write_inputs(str(tmp_path), readings=bad)
    written = run_network_job(
        spark,
        paths["readings"],
        "pzs",
        str(tmp_path / "net"),
        15,
        paths["gps"],
        paths["temperature"],
        paths["rainfall"],
        str(tmp_path / "quarantine"),
        fmt="csv",
    )
    assert sorted(os.path.basename(w) for w in written) == ["sensor_PZS_182", "sensor_PZS_183"]
    assert read_output(str(tmp_path / "net" / "sensor_PZS_182")) == EXPECTED_182
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    assert q.count() == 2 and set(q.columns) >= {"sensor_id", "reading_time", "source_file"}


def test_ingest_job_splits_every_row_once(spark, tmp_path):
    from loopline.plans.ingest import run_ingest_job

    bad = READINGS + "183,n/a,1,0,0,0,10\n"
    paths = write_inputs(str(tmp_path), readings=bad)
    run_ingest_job(spark, paths["readings"], "PZS", str(tmp_path / "clean"), str(tmp_path / "q"), fmt="csv")
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert clean.columns == ["sensor_id", "ts", "registration", "velocity"]
    assert clean.count() == 9
    assert spark.read.parquet(str(tmp_path / "q")).count() == 1


def test_command_line_runs_the_station_job(spark, tmp_path):
    from loopline.__main__ import main

    paths = write_inputs(str(tmp_path))
    target = tmp_path / "cli"
    target.mkdir()
    args = ["--format", "csv", "feature", paths["readings"], "pzs", str(target), "15",
            paths["gps"], paths["temperature"], paths["rainfall"], "182", "--no-preview"]
    assert main(args) == 0
    assert read_output(str(target / "sensor_PZS_182")) == EXPECTED_182
    assert main(args) == 2
    bad_layout = list(args)
    bad_layout[4] = "XYZ"
    assert main(bad_layout) == 2
    missing = list(args)
    missing[3] = str(tmp_path / "no-such-readings")
    missing[5] = str(tmp_path / "cli2")
    assert main(missing) == 2


def test_busy_station_is_split_over_part_files_in_time_order(spark, tmp_path):
    from pyspark.sql import functions as F

    # Made-up feature rows: station 1 has far more buckets than station 2.
    rows = spark.range(4000).select(
        F.when(F.col("id") < 3800, F.lit(1)).otherwise(F.lit(2)).cast("int").alias("sensor_id"),
        F.timestamp_millis(F.lit(1230768000000) + (F.col("id") % 3800) * F.lit(900000)).alias("ts"),
        F.col("id").alias("registration"),
        F.lit(50.0).alias("velocity"),
        F.lit(0.0).alias("rainfall"),
        F.lit(1.0).alias("temperature"),
        F.lit(52.5).alias("latitude"),
        F.lit(13.4).alias("longitude"),
        F.lit(100).cast("long").alias("completeness"),
    ).repartition(8)
    # Small test data would be coalesced into one partition; real volumes are
    # not, so coalescing is switched off to see the split.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_feature_csv_per_sensor(spark, rows, str(tmp_path / "net"), "PZS")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    folder = tmp_path / "net" / "sensor_PZS_1"
    parts = sorted(glob.glob(str(folder / "part-*")))
    assert len(parts) > 1
    times = [line.split(",")[1] for line in read_output(str(folder))]
    assert len(times) == 3800 and times == sorted(times)


def test_per_sensor_write_without_moves_keeps_spark_layout(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    inputs = read_inputs(spark, paths["readings"], "PZS", paths["gps"], paths["temperature"], paths["rainfall"], "csv")
    written = write_feature_csv_per_sensor(
        spark, feature_table(inputs, "PZS", 15, None), str(tmp_path / "net"), "PZS", move_into_place=False
    )
    assert [os.path.basename(w) for w in written] == ["sensor=182", "sensor=183"]
    assert read_output(str(tmp_path / "net" / "sensor=182")) == EXPECTED_182


def test_command_line_network_and_ingest(spark, tmp_path):
    from loopline.__main__ import main

    paths = write_inputs(str(tmp_path))
    net = tmp_path / "net"
    assert main(["--format", "csv", "network", paths["readings"], "PZS", str(net), "15",
                 paths["gps"], paths["temperature"], paths["rainfall"], str(tmp_path / "q")]) == 0
    assert sorted(os.listdir(net)) == ["sensor_PZS_182", "sensor_PZS_183"]
    assert main(["--format", "csv", "ingest", paths["readings"], "pzs", str(tmp_path / "clean"),
                 str(tmp_path / "q2")]) == 0
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 9


def test_per_sensor_write_refuses_existing_station_folders(spark, tmp_path):
    paths = write_inputs(str(tmp_path))
    inputs = read_inputs(spark, paths["readings"], "PZS", paths["gps"], paths["temperature"], paths["rainfall"], "csv")
    table = feature_table(inputs, "PZS", 15, None)
    write_feature_csv_per_sensor(spark, table, str(tmp_path / "net"), "PZS")
    with pytest.raises(FileExistsError):
        write_feature_csv_per_sensor(spark, table, str(tmp_path / "net"), "PZS")
    assert sorted(os.listdir(tmp_path / "net")) == ["sensor_PZS_182", "sensor_PZS_183"]
    assert read_output(str(tmp_path / "net" / "sensor_PZS_182")) == EXPECTED_182


def test_ingest_job_can_partition_the_clean_table_by_day(spark, tmp_path):
    from loopline.plans.ingest import run_ingest_job

    paths = write_inputs(str(tmp_path))
    run_ingest_job(
        spark, paths["readings"], "PZS", str(tmp_path / "clean"), str(tmp_path / "q"), fmt="csv", partition_by_day=True
    )
    assert os.listdir(tmp_path / "clean") and (tmp_path / "clean" / "day=2009-01-01").is_dir()
    assert spark.read.parquet(str(tmp_path / "clean")).where("day = '2009-01-01'").count() == 9
