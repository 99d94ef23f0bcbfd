"""Keeping a saved model current from a stream of typed records.

The stream lands usable records in one folder per arrival day; the file sink takes each record exactly once.
Days that are over then train the model one after the other.  A day's result, the rows and feature sums each
centre has received so far, is written as one folder and counts once that write is committed, so a stopped
run goes on with the first day that has none.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import committed_days, new_run_dir
from clusterscope.operators.assign import Centres
from clusterscope.operators.kmeans import cluster_sums
from clusterscope.operators.stats import SIGMAS
from clusterscope.schemas import FEATURES
from clusterscope.sources.models import load_saved_model
from clusterscope.streaming.jobs import _run_available, _source, _table_path

STATE = "cluster_id int, n bigint, sums array<double>, center array<double>"


def update_centres_stream(spark: SparkSession, source: str, centres: Centres, folder: str,
                          closed_before: dt.date | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Take in the records that arrived in ``source`` and update ``centres`` day by day: ``cluster_id, n, center``.

    A day (UTC, of ``ingest_ts``) trains on its records whose src_bytes lies strictly within two population
    standard deviations of that day's mean.  They go to the nearest centre as it stood before the day; then each centre
    that has received records becomes the mean of all it ever received.  The others stay as saved.

    Only days before ``closed_before`` train; by default every day that has arrived.  ``folder`` keeps landed
    records, checkpoint and one model per day (``models/day=...``); calling again with it resumes.  Records of
    a day that has trained already no longer count.  Records without arrival time or with a null or non-finite feature are ignored.
    """
    finite = " AND ".join(f"abs({c}) < double('infinity')" for c in FEATURES)
    day = F.date_format(F.timestamp_seconds(F.floor(F.unix_micros("ingest_ts") / 86_400_000_000) * 86_400 + 43_200), "yyyy-MM-dd")
    landed = _source(spark, source, files_per_batch).where(f"ingest_ts is not null AND {finite}").select(
        day.alias("day"), *[F.col(c).cast("double").alias(c) for c in FEATURES])
    _run_available(landed.writeStream.format("parquet").partitionBy("day").option("path", f"{folder}/records"), f"{folder}/checkpoint")

    schema = "day string, " + ", ".join(f"{c} double" for c in FEATURES)
    records = spark.read.schema(schema).parquet(f"{folder}/records")
    models = f"{folder}/models"
    done = committed_days(spark, models)
    state = {i: (0, (0.0,) * centres.dims, v) for i, v in zip(centres.ids, centres.vectors)}
    if done:
        state = {r[0]: (r[1], tuple(r[2]), tuple(r[3])) for r in spark.read.schema(STATE).parquet(list(done.values())[-1]).collect()}
    waiting = records.where(F.col("day") > max(done)) if done else records
    if closed_before:
        waiting = waiting.where(F.col("day") < closed_before.isoformat())
    bounds = waiting.groupBy("day").agg(F.avg("src_bytes").alias("mean"), F.stddev_pop("src_bytes").alias("spread")).orderBy("day").collect()
    for today in bounds:
        low, high = today.mean - SIGMAS * today.spread, today.mean + SIGMAS * today.spread
        rows = records.where(F.col("day") == today.day).where((F.col("src_bytes") > low) & (F.col("src_bytes") < high))
        before = Centres(tuple(state), tuple(v for _, _, v in state.values()))
        for i, (n, sums) in cluster_sums(rows, FEATURES, before).items():
            n += state[i][0]
            sums = tuple(a + b for a, b in zip(state[i][1], sums))
            state[i] = (n, sums, tuple(x / n for x in sums))
        saved = spark.createDataFrame([(i, n, list(sums), list(v)) for i, (n, sums, v) in state.items()], STATE)
        # Each attempt has its own folder; one without commit marker, left by a stopped run, is never read.
        saved.coalesce(1).write.parquet(f"{models}/day={today.day}/{uuid.uuid4().hex}")
    return spark.createDataFrame([(i, n, list(v)) for i, (n, _, v) in state.items()], "cluster_id int, n bigint, center array<double>")


def stream_update_centres(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """The saved 37-feature model after all days of ``conn_records``, read as a stream."""
    centres = load_saved_model(spark.read.parquet(_table_path(tables_dir, "model_centers")), model_id)
    return update_centres_stream(spark, _table_path(tables_dir, "conn_records"), centres, new_run_dir(spark, "stream_update_centres"))
