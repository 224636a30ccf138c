"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["pzs_readings", "pzs_feed", "aba_readings", "sensor_gps", "temperature_obs", "rainfall_obs"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _exact_part(row):
    return tuple(None if isinstance(v, float) else _norm(v) for v in row)


def _floats(row):
    return [v for v in row if isinstance(v, float)]


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if math.isnan(x) and math.isnan(y):
            continue
        if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
            return False
    return True


def assert_same_rows(spark_df, data_dir: str, sql: str):
    """Rows equal as multisets; doubles equal to a relative 1e-9."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    pool: dict = {}
    for r in got:
        pool.setdefault(_exact_part(r), []).append(_floats(r))
    for r in expected:
        key = _exact_part(r)
        candidates = pool.get(key)
        assert candidates, f"no row like {r}"
        want = _floats(r)
        for i, c in enumerate(candidates):
            if _close(c, want):
                candidates.pop(i)
                break
        else:
            raise AssertionError(f"no row close to {r}; candidates {candidates[:3]}")
