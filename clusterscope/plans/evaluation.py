"""How well the anomaly score tells attacks from normal traffic, judged by the records' own labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize
from clusterscope.operators.reports import total_below
from clusterscope.plans.investigation import latest_scores
from clusterscope.plans.scoring import _SCORED_LATEST

NORMAL = "normal."
SCORE_DECIMALS = 6


def separation_by_status(scores: DataFrame, normal: str = NORMAL) -> DataFrame:
    """Per status other than ``normal``: the share of (row, normal row) pairs in which the row has the greater score.

    ``scores`` has ``status`` and ``score``; equal scores count one half.  No pair is formed: rows are counted
    per score and status, and a running total over the sorted scores tells how many normal rows lie below
    each.  Returns ``status, n, normal_n, auc``; ``auc`` is null when there is no normal row.
    """
    counts = scores.groupBy("score", "status").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(scores.sparkSession, counts, "rows-per-score", cache=False)
    normals = F.sum(F.when(F.col("status") == normal, F.col("n")).otherwise(F.lit(0)))
    per_score = total_below(counts.groupBy("score").agg(normals.alias("equal")), "score", "equal")
    total = counts.agg(normals).first()[0] or 0
    ranked = counts.where(F.col("status") != normal).join(per_score, "score")
    won = F.sum(F.col("n") * (F.col("below") + F.col("equal") / 2.0))
    rows = F.sum("n")
    auc = won / rows / F.lit(float(total)) if total else F.lit(None).cast("double")
    return ranked.groupBy("status").agg(rows.alias("n"), F.lit(total).cast("long").alias("normal_n"), auc.alias("auc"))


def detection_quality_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the distance to the saved model separates each kind of attack from normal traffic."""
    scored = latest_scores(spark, tables_dir, ["status"]).where("status is not null")
    return separation_by_status(scored.select("status", F.round("distance", SCORE_DECIMALS).alias("score")))


# Reference query (DuckDB): compares every pair of rows.
PAIRWISE_SEPARATION_SQL = f"""
WITH s AS (SELECT status, round(sqrt(d2), {SCORE_DECIMALS}) AS score FROM ({_SCORED_LATEST}) WHERE status IS NOT NULL AND isfinite(d2)),
     m AS (SELECT score FROM s WHERE status = '{NORMAL}')
SELECT a.status, count(DISTINCT a.rid) AS n, (SELECT count(*) FROM m) AS normal_n,
       avg(CASE WHEN m.score IS NULL THEN NULL WHEN a.score > m.score THEN 1.0 WHEN a.score = m.score THEN 0.5 ELSE 0.0 END) AS auc
FROM (SELECT row_number() OVER () AS rid, * FROM s WHERE status <> '{NORMAL}') a LEFT JOIN m ON true
GROUP BY a.status"""
