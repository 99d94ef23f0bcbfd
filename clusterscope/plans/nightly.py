"""Daily scoring of deliveries, with the totals of every event day that they change.

A connection may arrive days late or again with corrected values, so a day's totals are never final.  Each
run takes the current versions that its delivery replaces out of their event days and puts the new ones in.
Its work follows the delivery, whatever has been delivered before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import committed_days, new_run_dir
from clusterscope.operators.assign import Centres, nearest
from clusterscope.operators.version_log import add_delivery, current_runs, read_latest
from clusterscope.operators.versions import latest_versions
from clusterscope.plans.investigation import ANOMALOUS_DISTANCE
from clusterscope.plans.scoring import _SCORED, CONNECTION_MODEL, model, records, utc_day
from clusterscope.schemas import FEATURES

EPOCH = dt.date(1970, 1, 1)
DELIVERED = "conn_id bigint, ingest_ts timestamp, event_date date, n bigint, anomalies bigint, run_date date"
TOTALS = "run_date date, event_date date, n bigint, anomalies bigint"


def score_deliveries(recs: DataFrame, centres: Centres, folder: str, closed_before: dt.date | None = None,
                     threshold: float = ANOMALOUS_DISTANCE) -> DataFrame:
    """Run every finished day of deliveries that has not run yet: ``run_date, event_date, n, anomalies``.

    ``recs`` are typed records; a run takes those of one UTC day of ``ingest_ts``.  ``n`` counts an event day's current
    versions whose features are all present and finite, ``anomalies`` those farther than ``threshold`` from
    their nearest centre.  Only days before ``closed_before`` run, by default all.  Returns the rows of all
    runs so far; an event day's last row holds its present totals.

    ``folder`` keeps the scored current versions (``versions``) and one set of totals per run (``totals``).  A
    run first commits its totals, then its versions, and is over with the second; calling again resumes with the
    first run that is not over.  Records that arrive for a day that has run no longer count.
    """
    spark = recs.sparkSession
    versions, totals = f"{folder}/versions", f"{folder}/totals"
    over = current_runs(spark, versions)
    waiting = recs.withColumn("run_date", utc_day("ingest_ts"))
    if over:
        waiting = waiting.where(F.col("run_date") > F.lit(EPOCH + dt.timedelta(over[-1].last)))
    if closed_before:
        waiting = waiting.where(F.col("run_date") < F.lit(closed_before))

    # Score in one pass, laid out by day, so that each run reads its own delivery only.
    usable = F.expr(" AND ".join(f"coalesce(abs(`{c}`) < double('infinity'), false)" for c in FEATURES))
    scored = waiting.select("conn_id", "ingest_ts", "ts", "run_date", usable.alias("usable"), nearest(FEATURES, centres).alias("best"))
    landed = f"{folder}/deliveries/{uuid.uuid4().hex}"
    scored.select(
        "conn_id", "ingest_ts", utc_day("ts").alias("event_date"), F.col("usable").cast("long").alias("n"),
        (F.col("usable") & (F.sqrt("best.d") > threshold)).cast("long").alias("anomalies"), "run_date",
    ).hint("rebalance", "run_date").write.partitionBy("run_date").parquet(landed)
    delivered = spark.read.schema(DELIVERED).parquet(landed)

    for (day,) in delivered.select("run_date").distinct().orderBy("run_date").collect():
        today = delivered.where(F.col("run_date") == F.lit(day)).drop("run_date")
        new = latest_versions(today)
        done = committed_days(spark, totals)
        if day.isoformat() not in done:
            changes = new.select("event_date", "n", "anomalies")
            old = read_latest(spark, versions, only=new.select("conn_id"))
            if old is not None:
                changes = changes.unionAll(old.select("event_date", -F.col("n"), -F.col("anomalies")))
            changes = changes.groupBy("event_date").agg(F.sum("n").alias("n"), F.sum("anomalies").alias("anomalies"))
            if done:
                known = latest_versions(spark.read.schema(TOTALS).parquet(*done.values()), "event_date", "run_date")
                before = known.select("event_date", F.col("n").alias("n0"), F.col("anomalies").alias("anomalies0"))
                changes = changes.join(before, "event_date", "left").select(
                    "event_date", *[(F.col(c) + F.coalesce(f"{c}0", F.lit(0))).alias(c) for c in ("n", "anomalies")])
            result = changes.select(F.lit(day).alias("run_date"), "event_date", "n", "anomalies")
            result.coalesce(1).write.parquet(f"{totals}/day={day}/{uuid.uuid4().hex}")
        add_delivery(spark, versions, today, (day - EPOCH).days)
    done = committed_days(spark, totals)
    return spark.read.schema(TOTALS).parquet(*done.values()) if done else spark.createDataFrame([], TOTALS)


def nightly_scoring_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily runs over the typed records, under the saved 37-feature model."""
    return score_deliveries(records(spark, tables_dir), model(spark, tables_dir, CONNECTION_MODEL), new_run_dir(spark, "nightly_scoring_run"))


# Reference query (DuckDB): recounts every changed event day from all versions current after the run.
RECOUNTED_EVENT_DAYS_SQL = f"""
WITH s AS (SELECT DISTINCT conn_id, ingest_ts, d2 FROM ({_SCORED}) WHERE isfinite(d2)),
     v AS (SELECT DISTINCT r.conn_id, r.ingest_ts, CAST(timezone('UTC', r.ts) AS DATE) AS event_date,
                  CAST(timezone('UTC', r.ingest_ts) AS DATE) AS run_date, s.d2
           FROM conn_records r LEFT JOIN s USING (conn_id, ingest_ts)),
     w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY conn_id, run_date ORDER BY ingest_ts DESC) = 1),
     l AS (SELECT *, lead(run_date) OVER c AS replaced, lag(event_date) OVER c AS earlier FROM w WINDOW c AS (PARTITION BY conn_id ORDER BY run_date)),
     changed AS (SELECT run_date, event_date FROM l UNION SELECT run_date, earlier FROM l WHERE earlier IS NOT NULL)
SELECT c.run_date, c.event_date, count(l.d2) AS n, count(*) FILTER (sqrt(l.d2) > {ANOMALOUS_DISTANCE}) AS anomalies
FROM changed c LEFT JOIN l ON l.event_date = c.event_date AND l.run_date <= c.run_date AND (l.replaced IS NULL OR l.replaced > c.run_date)
GROUP BY ALL"""
