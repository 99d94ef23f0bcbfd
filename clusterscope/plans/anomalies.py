"""The whole anomaly job: parse, trim, fit, score, report.

1. Parse connection lines once; valid lines become a typed table and
   invalid lines a quarantine, in one write.
2. Trim on src_bytes: training rows are valid lines strictly within two
   population sigma of the mean src_bytes of all valid lines.
3. Fit ten Euclidean k-means centres on the 37 unscaled features.
4. Score every valid line, trimmed or not, by the distance to its nearest
   centre.
5. Write the reports next to the scores: line, valid and kept counts;
   src_bytes statistics; the centres; rows per cluster; the ten rows with
   the largest distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import new_run_dir, table
from clusterscope.operators.kmeans import DEFAULT_K, DEFAULT_MAX_ITER, fit_seeded, score_by_key
from clusterscope.operators.reports import top_rows
from clusterscope.operators.stats import inside_sigma
from clusterscope.plans.ingest import VALID, ingest_connections
from clusterscope.schemas import FEATURES
from clusterscope.sources.models import centres_frame, save_model


def detect_anomalies(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = DEFAULT_K,
                     max_iter: int = DEFAULT_MAX_ITER, seed: int = 42) -> DataFrame:
    """Score every valid connection line by its distance to a freshly fitted centre."""
    run = out_dir or new_run_dir(spark, "detect_anomalies")
    lines = table(spark, tables_dir, "conn_lines").select("line_id", "line")
    ingest_connections(lines, f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    rows = parsed.where(F.col("outcome") == F.lit(VALID)).select("line_id", *FEATURES)
    kept = F.coalesce(inside_sigma(rows, "src_bytes"), F.lit(False))

    # One pass over the parsed table: line, valid and kept counts and the src_bytes profile.
    x = F.when(F.col("outcome") == F.lit(VALID), F.col("src_bytes"))
    parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == F.lit(VALID)).alias("valid_lines"),
        F.count_if((F.col("outcome") == F.lit(VALID)) & kept).alias("kept_lines"),
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("stddev"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
    ).write.parquet(f"{run}/summary")

    centres = fit_seeded(rows.where(kept), FEATURES, k=k, max_iter=max_iter, seed=seed, key="line_id")
    save_model(centres_frame(spark, centres), f"{run}/centres")

    score_by_key(rows, "line_id", FEATURES, centres).write.mode("errorifexists").parquet(f"{run}/scores")
    scores = spark.read.parquet(f"{run}/scores")
    scores.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{run}/cluster_sizes")
    top_rows(scores, 10, [F.col("distance").desc(), F.col("line_id").asc()]).write.parquet(f"{run}/top_anomalies")
    return scores
