"""Streams resume after a stop without loss or repeats, and late corrections replace earlier versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clusterscope.operators.assign import Centres
from clusterscope.schemas import FEATURES
from clusterscope.streaming.jobs import cluster_sizes_stream, hourly_cluster_counts_stream, ingest_lines_stream

# A made-up connection line with every feature equal to its field number.
LINE = "0,tcp,http,SF," + ",".join(str(i) for i in range(4, 41)) + ",normal."


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch):
    source = f"{scratch}/source"
    first = spark.createDataFrame([(i, LINE) for i in range(0, 50)] + [(50, "bad,line")], "line_id long, line string")
    first.coalesce(1).write.parquet(f"{source}/part=1")
    out = ingest_lines_stream(spark, source, f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    assert out.count() == 50
    second = spark.createDataFrame([(i, LINE) for i in range(100, 130)], "line_id long, line string")
    second.coalesce(1).write.parquet(f"{source}/part=2")
    out = ingest_lines_stream(spark, source, f"{scratch}/table", f"{scratch}/ck", files_per_batch=1)
    ids = [r.line_id for r in out.select("line_id").collect()]
    assert len(ids) == len(set(ids)) == 80
    # Running again with nothing new changes nothing.
    assert ingest_lines_stream(spark, source, f"{scratch}/table", f"{scratch}/ck").count() == 80
    quarantined = spark.read.parquet(f"{scratch}/table").where(F.col("outcome") == "quarantine")
    assert [r.line_id for r in quarantined.collect()] == [50]


def records_frame(spark, rows):
    schema = "conn_id long, ts timestamp, ingest_ts timestamp, " + ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, schema)


def record(conn_id, ts, ingest, first):
    return (conn_id, ts, ingest, first) + (0.0,) * 36


def test_running_sizes_and_late_corrections(spark, scratch):
    centres = Centres((0, 1), (tuple([0.0] * 37), tuple([100.0] + [0.0] * 36)))
    t0 = dt.datetime(2026, 3, 1, 10, 15)
    hour = dt.timedelta(hours=1)
    source = f"{scratch}/records"
    batch1 = [record(1, t0, t0, 1.0), record(2, t0, t0, 99.0), record(3, t0 + hour, t0 + hour, 2.0)]
    records_frame(spark, batch1).coalesce(1).write.parquet(f"{source}/part=1")
    sizes = cluster_sizes_stream(spark, source, centres, f"{scratch}/sizes", f"{scratch}/ck1")
    hourly = hourly_cluster_counts_stream(spark, source, centres, f"{scratch}/changes", f"{scratch}/ck2")
    assert {r.cluster_id: r.n for r in sizes.collect()} == {0: 2, 1: 1}
    assert sorted((r.hour_start.hour, r.cluster_id, r.n) for r in hourly.collect()) == [(10, 0, 1), (10, 1, 1), (11, 0, 1)]

    # Connection 1 is corrected 80 hours later; an older copy of connection 2 arrives; 2 is redelivered.
    late = t0 + 80 * hour
    batch2 = [record(1, t0, late, 95.0), record(2, t0, t0 - hour, 1.0), record(2, t0, t0, 99.0)]
    records_frame(spark, batch2).coalesce(1).write.parquet(f"{source}/part=2")
    sizes = cluster_sizes_stream(spark, source, centres, f"{scratch}/sizes", f"{scratch}/ck1")
    hourly = hourly_cluster_counts_stream(spark, source, centres, f"{scratch}/changes", f"{scratch}/ck2")
    assert {r.cluster_id: r.n for r in sizes.collect()} == {0: 3, 1: 3}
    assert sorted((r.hour_start.hour, r.cluster_id, r.n) for r in hourly.collect()) == [(10, 1, 2), (11, 0, 1)]
