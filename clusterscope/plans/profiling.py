"""Profiling and trimming typed connection records and shared tables.

Statistics are single aggregate passes with partial aggregation; trims use
those statistics as lazy scalar subqueries, never as a joined column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import table
from clusterscope.operators.reports import vector_counts
from clusterscope.operators.stats import column_stats, grouped_sigma_filter, inside_sigma, numeric_profile, sigma_filter
from clusterscope.schemas import NUMERIC_COLUMNS

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "conn_records")


def src_bytes_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, population deviation, minimum and maximum of src_bytes over all deliveries."""
    return column_stats(records(spark, tables_dir), "src_bytes")


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null count, nulls, mean, population deviation, min and max of all 38 numeric columns."""
    return numeric_profile(records(spark, tables_dir), NUMERIC_COLUMNS)


def sigma_filter_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole records whose src_bytes lies strictly within two population sigma of its mean."""
    return sigma_filter(records(spark, tables_dir), "src_bytes")


def per_sensor_sigma_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-sigma src_bytes trim within each sensor's own records."""
    recs = records(spark, tables_dir).select("conn_id", "ingest_ts", "sensor_id", "src_bytes")
    return grouped_sigma_filter(recs, "sensor_id", "src_bytes").select("conn_id", "ingest_ts", "sensor_id", "src_bytes")


def approx_src_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of src_bytes (values present in the data)."""
    ps = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    q = records(spark, tables_dir).agg(F.percentile_approx("src_bytes", ps, QUANTILE_ACCURACY).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("value"))))


def trim_counts_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, non-null values, and values kept by the two-sigma trim, over an events table."""
    ev = table(spark, tables_dir, "events").select(F.col("value").cast("double").alias("value"))
    keep = inside_sigma(ev, "value")
    return ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("value").alias("valued"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("kept"),
    )


def point_counts_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of repeated two-value points ``[user_id % 5, floor(value / 50)]`` built from events."""
    ev = table(spark, tables_dir, "events").where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
    pts = ev.select(
        (F.col("user_id") % F.lit(5)).cast("double").alias("a"),
        F.floor(F.col("value") / F.lit(50.0)).cast("double").alias("b"),
    )
    return vector_counts(pts, ["a", "b"])


# Reference queries (DuckDB), used by the test suite to check the jobs above.

SRC_BYTES_PROFILE_SQL = """
SELECT count(src_bytes) AS n, avg(src_bytes) AS mean, stddev_pop(src_bytes) AS stddev,
       min(src_bytes) AS min_value, max(src_bytes) AS max_value FROM conn_records"""

NUMERIC_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS nulls, avg({c}) AS mean, "
    f"stddev_pop({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value "
    f"FROM conn_records"
    for c in NUMERIC_COLUMNS
)

TRIMMED_RECORDS_SQL = """
SELECT r.* FROM conn_records r,
  (SELECT avg(src_bytes) AS m, stddev_pop(src_bytes) AS s FROM conn_records) st
WHERE r.src_bytes > m - 2 * s AND r.src_bytes < m + 2 * s"""

SENSOR_TRIMMED_SQL = """
SELECT r.conn_id, r.ingest_ts, r.sensor_id, r.src_bytes FROM conn_records r
JOIN (SELECT sensor_id, avg(src_bytes) AS m, stddev_pop(src_bytes) AS s FROM conn_records GROUP BY sensor_id) st
  ON st.sensor_id = r.sensor_id
WHERE r.src_bytes > m - 2 * s AND r.src_bytes < m + 2 * s"""

EVENT_TRIM_COUNTS_SQL = """
SELECT count(*) AS rows, count(value) AS valued,
       count(*) FILTER (WHERE value > m - 2 * s AND value < m + 2 * s) AS kept
FROM events, (SELECT avg(value) AS m, stddev_pop(value) AS s FROM events) st"""

EVENT_POINT_COUNTS_SQL = """
SELECT [CAST(user_id % 5 AS DOUBLE) + 0.0, CAST(floor(value / 50.0) AS DOUBLE) + 0.0] AS features, count(*) AS n
FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL GROUP BY 1"""
