"""Latest-version merges are idempotent and keep the newest delivery."""

from __future__ import annotations

import datetime as dt

from clusterscope.operators.version_log import add_delivery, current_runs, merge_latest, read_latest
from clusterscope.operators.versions import duplicate_report, latest_versions, tidy_text

T = dt.datetime(2026, 3, 1, 12, 0)
H = dt.timedelta(hours=1)
ROWS = [(1, T, "a"), (1, T, "a"), (1, T + H, "b"), (2, T, "c"), (3, T + 2 * H, "d"), (3, T + H, "e")]
SCHEMA = "conn_id long, ingest_ts timestamp, status string"


def test_latest_versions(spark):
    got = sorted(tuple(r) for r in latest_versions(spark.createDataFrame(ROWS, SCHEMA)).collect())
    assert got == [(1, T + H, "b"), (2, T, "c"), (3, T + 2 * H, "d")]


def test_merge_is_idempotent_and_ignores_older(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    first = sorted(tuple(r) for r in merge_latest(spark, df, f"{scratch}/t").collect())
    again = sorted(tuple(r) for r in merge_latest(spark, df, f"{scratch}/t").collect())
    assert first == again
    older = spark.createDataFrame([(1, T - H, "old"), (4, T, "new")], SCHEMA)
    merged = sorted(tuple(r) for r in merge_latest(spark, older, f"{scratch}/t").collect())
    assert merged == first + [(4, T, "new")]


def test_many_deliveries_leave_few_runs(spark, scratch):
    folder, newest = f"{scratch}/t", {}
    for day in range(11):
        rows = [(key, T + day * H, f"{day}") for key in range(day % 4, 40, 4)]
        newest |= {key: status for key, _, status in rows}
        add_delivery(spark, folder, spark.createDataFrame(rows, SCHEMA), day)
        add_delivery(spark, folder, spark.createDataFrame([(0, T + 99 * H, "again")], SCHEMA), day)  # a replay of the same number
        assert len(current_runs(spark, folder)) == (day + 1).bit_count()
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{folder}/11-11/stopped/part")  # no commit marker where one is looked for
    assert {r.conn_id: r.status for r in read_latest(spark, folder).collect()} == newest


def test_duplicate_report(spark):
    got = {r.conn_id: (r.copies, r.versions) for r in duplicate_report(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert got == {1: (3, 2), 3: (2, 2)}


def test_tidy_text(spark):
    df = spark.createDataFrame([("TCP",), (" http",), ("smtp ",), ("\tÉcole ",)], "s string")
    assert [r[0] for r in df.select(tidy_text("s")).collect()] == ["tcp", "http", "smtp", "École"]
