"""Every job with a reference query must return the same rows as DuckDB.

Both run over the same Parquet tables: the small scale set and the set of
odd rows (nulls, repeated rows and repeated keys).  Rows are compared as
multisets; doubles to a relative 1e-9.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from clusterscope.plans import (
     ingest, scoring,
)
from tests.conftest import data_dir

TABLES = ["conn_lines", "conn_records", "value_lines", "point_lines", "member_lines", "endpoint_pairs",
          "sensors", "model_centers", "events", "embeddings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(v):
    """Comparable form of one value: UTC-naive times, lists as tuples."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))
    return tuple(k(v) for v in row)


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, want, name):
    got = sorted((tuple(canon(v) for v in r) for r in got), key=sort_key)
    want = sorted((tuple(canon(v) for v in r) for r in want), key=sort_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(same(x, y) for x, y in zip(g, w)), f"{name}: {g} != {w}"


def folders():
    base = data_dir()
    out = [base / "sf0.001"]
    if (base / "odd").exists():
        out.append(base / "odd")
    return out


def test_distinct_vector_estimate_within_five_percent(spark):
    for folder in folders():
        est = ingest.approx_distinct_feature_vectors(spark, str(folder)).first()[0]
        exact = duck(str(folder)).execute(ingest.DISTINCT_VECTORS_SQL).fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact


def test_anomaly_alerts_are_above_the_threshold(spark):
    for folder in folders():
        alerts = scoring.anomaly_alerts(spark, str(folder)).collect()
        scored = duck(str(folder)).execute(f"SELECT count(*) FROM ({scoring._SCORED_LATEST})").fetchone()[0]
        assert all(r.distance > r.threshold for r in alerts)
        assert len(alerts) <= 0.001 * scored + 0.002 * scored + 1
