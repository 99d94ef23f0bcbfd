"""Whether two feeds describe the same traffic: their distributions, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, table
from clusterscope.operators.reports import total_below
from clusterscope.operators.versions import latest_versions
from clusterscope.plans import reference_sql as _sql
from clusterscope.plans.scoring import records
from clusterscope.schemas import FEATURES
from clusterscope.sources.connections import parse_lines


def feature_values(rows: DataFrame) -> DataFrame:
    """``feature, x``: every finite feature value of typed rows."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in FEATURES])
    return rows.select(F.inline(pairs)).where("abs(x) < double('infinity')")


def distribution_gaps(one: DataFrame, other: DataFrame) -> DataFrame:
    """Per feature, the greatest difference between the shares of values up to any x: ``feature, n_one, n_other, gap``.

    Both tables hold ``feature, x``.  Values are counted first; the running totals are then taken over ranges of
    (feature, x), so a feature with most of the distinct values is spread like the others.  A feature that
    only one table has gets a null gap.
    """
    both = one.select("*", F.lit(1).alias("a"), F.lit(0).alias("b")).unionAll(other.select("*", F.lit(0), F.lit(1)))
    counts = both.groupBy("feature", "x").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    counts = materialize(one.sparkSession, counts.select(F.struct("feature", "x").alias("at"), "a", "b"), "value-counts", cache=False)
    ranked = total_below(total_below(counts, "at", "a", "a_below"), "at", "b", "b_below").withColumn("feature", F.col("at.feature"))
    totals = ranked.groupBy("feature").agg(
        F.sum("a").alias("n_one"), F.sum("b").alias("n_other"), F.min("a_below").alias("a_start"), F.min("b_below").alias("b_start"))
    share = (F.col("a_below") - F.col("a_start") + F.col("a")) / F.nullif("n_one", F.lit(0))
    other_share = (F.col("b_below") - F.col("b_start") + F.col("b")) / F.nullif("n_other", F.lit(0))
    # One row per feature: a join by feature would send most values to one task.
    return ranked.join(F.broadcast(totals), "feature").groupBy("feature", "n_one", "n_other").agg(F.max(F.abs(share - other_share)).alias("gap"))


def compare_feed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw lines' features against those of the typed records' latest versions, one row per feature."""
    lines = parse_lines(table(spark, tables_dir, "conn_lines").select("line_id", "line")).where("is_valid")
    latest = latest_versions(records(spark, tables_dir).select("conn_id", "ingest_ts", *FEATURES))
    gaps = distribution_gaps(feature_values(lines), feature_values(latest))
    names = spark.createDataFrame([(c,) for c in FEATURES], "feature string")
    n = [F.coalesce(before, F.lit(0)).cast("long").alias(after) for before, after in (("n_one", "n_lines"), ("n_other", "n_records"))]
    return names.join(gaps, "feature", "left").select("feature", *n, "gap")


# Reference query (DuckDB).
FEATURE_GAPS_SQL = f"""
WITH names AS (SELECT unnest({FEATURES}) AS feature, unnest(range(1, {len(FEATURES) + 1})) AS i),
     a AS (SELECT i, x[i] AS v FROM ({_sql.parsed_lines()}), names WHERE valid),
     b AS (SELECT i, vec[i] AS v FROM (SELECT {_sql.feature_list()} AS vec FROM ({_sql.latest_records()})), names WHERE isfinite(vec[i])),
     c AS (SELECT i, v, count(*) FILTER (f = 1) AS a, count(*) FILTER (f = 2) AS b
           FROM (SELECT *, 1 AS f FROM a UNION ALL SELECT *, 2 FROM b) GROUP BY ALL),
     r AS (SELECT i, sum(a) OVER w AS a, sum(b) OVER w AS b, sum(a) OVER (PARTITION BY i) AS na, sum(b) OVER (PARTITION BY i) AS nb
           FROM c WINDOW w AS (PARTITION BY i ORDER BY v))
SELECT feature, CAST(coalesce(max(na), 0) AS BIGINT) AS n_lines, CAST(coalesce(max(nb), 0) AS BIGINT) AS n_records,
       max(abs(a / nullif(na, 0) - b / nullif(nb, 0))) AS gap
FROM names LEFT JOIN r USING (i) GROUP BY feature"""
