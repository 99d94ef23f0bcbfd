"""Fitting, refining, saving and exporting k-means models.

Fresh fits start from a seeded sample (see
:func:`clusterscope.operators.kmeans.fit_seeded`); refinements of saved
models use deterministic assign-and-average steps
(:func:`clusterscope.operators.kmeans.lloyd`).  Training data is written to
the shared folder before iterating, so every step re-reads a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, new_run_dir, table, write_text
from clusterscope.operators.assign import Centres
from clusterscope.operators.kmeans import DEFAULT_K, DEFAULT_MAX_ITER, fit_seeded, lloyd
from clusterscope.operators.reports import top_rows
from clusterscope.operators.stats import sigma_filter
from clusterscope.operators.versions import latest_versions
from clusterscope.plans.scoring import CONNECTION_MODEL, POINT_MODEL, model, scorable
from clusterscope.schemas import FEATURES
from clusterscope.sources.models import (
    centres_frame, load_mllib_models, load_model, save_mllib_models, save_model, vector_json, vector_text,
)
from clusterscope.sources.points import parse_point_lines

CENTRE_DECIMALS = 6  # refined 37-feature centres are rounded to this many decimals


def centres_table(spark: SparkSession, centres: Centres) -> DataFrame:
    return centres_frame(spark, centres)


def fit_kmeans_connections(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, seed: int = 42) -> DataFrame:
    """Fit a fresh ten-centre model on trimmed latest-version typed records and save it.

    Training rows: each connection's latest version with all 37 features,
    kept when src_bytes is strictly within two population sigma of its mean
    over those rows.
    """
    folder = out_dir or new_run_dir(spark, "fit_kmeans_connections")
    recs = table(spark, tables_dir, "conn_records").select("conn_id", "ingest_ts", *FEATURES)
    rows = scorable(latest_versions(recs)).select("conn_id", *FEATURES)
    train = materialize(spark, sigma_filter(rows, "src_bytes"), "connection-training")
    try:
        centres = fit_seeded(train, FEATURES, k=k, max_iter=max_iter, seed=seed, key="conn_id")
    finally:
        train.unpersist()
    save_model(centres_table(spark, centres), folder)
    return load_model(spark, folder)


def point_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point line as ``line_id, usable, x, y``; usable lines give exactly two numbers."""
    pts = parse_point_lines(table(spark, tables_dir, "point_lines").select("line_id", "line"), keep=["line_id"])
    ok = F.col("features").isNotNull() & (F.size("features") == F.lit(2))
    return pts.select("line_id", ok.alias("usable"), F.when(ok, F.col("features")[0]).alias("x"),
                      F.when(ok, F.col("features")[1]).alias("y"))


def cluster_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, seed: int = 42) -> DataFrame:
    """Fit ten centres on two-dimensional points read from space-separated lines.

    Also writes the first ten usable points in ``line_id`` order and the
    number of lines set aside.
    """
    run = out_dir or new_run_dir(spark, "cluster_points")
    stored = materialize(spark, point_rows(spark, tables_dir), "point-training", f"{run}/points")
    try:
        usable = stored.where("usable").select("line_id", "x", "y")
        top_rows(usable, 10, [F.col("line_id").asc()], rank="position").write.parquet(f"{run}/first_points")
        set_aside = stored.where(~F.col("usable")).count()
        write_text(spark, f"{run}/set_aside_lines.txt", f"{set_aside}\n")
        centres = fit_seeded(usable, ["x", "y"], k=k, max_iter=max_iter, seed=seed, key="line_id")
    finally:
        stored.unpersist()
    save_model(centres_table(spark, centres), f"{run}/model")
    return load_model(spark, f"{run}/model")


def lloyd_from_saved_centres(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Refine the saved 37-feature model on trimmed typed records, as delivered.

    Centres move to their rows' per-feature means rounded to six decimals; a
    centre without rows keeps its value.
    """
    init = model(spark, tables_dir, CONNECTION_MODEL)
    rows = scorable(table(spark, tables_dir, "conn_records")).select(*FEATURES)
    train = materialize(spark, sigma_filter(rows, "src_bytes"), "lloyd-training")
    try:
        centres = lloyd(train, FEATURES, init, max_iter=max_iter, round_digits=CENTRE_DECIMALS)
    finally:
        train.unpersist()
    return centres_table(spark, centres)


def lloyd_points_from_saved(spark: SparkSession, tables_dir: str, max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Refine the saved two-dimensional point model on usable point lines."""
    init = model(spark, tables_dir, POINT_MODEL)
    train = materialize(spark, point_rows(spark, tables_dir).where("usable").select("x", "y"), "lloyd-points")
    try:
        centres = lloyd(train, ["x", "y"], init, max_iter=max_iter)
    finally:
        train.unpersist()
    return centres_table(spark, centres)


def saved_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved centre, one row per ``(model_id, cluster_id)``."""
    mc = table(spark, tables_dir, "model_centers")
    return mc.select(
        "model_id", F.col("cluster_id").cast("int").alias("cluster_id"), F.col("center").cast("array<double>").alias("center")
    ).dropDuplicates(["model_id", "cluster_id"])


def export_model_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved centre as vector JSON and as bracketed text, in centre id order."""
    return saved_centres(spark, tables_dir).select(
        "model_id", "cluster_id", vector_json().alias("json"), vector_text().alias("text")
    ).orderBy("model_id", "cluster_id")


def save_load_model_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each saved model to its own folder and read the centres back.

    All models are written in one job, one folder per ``model_id``; the
    folder set is never overwritten.  Centre ids may have gaps and stay as
    they are.  The models are also exported to the ``pyspark.mllib`` layout,
    read from it again and must come back identical.
    """
    run = out_dir or new_run_dir(spark, "save_load_model_roundtrip")
    centres = saved_centres(spark, tables_dir)
    centres.repartition("model_id").write.mode("errorifexists").partitionBy("model_id").parquet(f"{run}/models")
    back = spark.read.parquet(f"{run}/models")
    back = back.select(F.col("model_id").cast("long").alias("model_id"), "cluster_id", "center")
    save_mllib_models(back, f"{run}/mllib")
    imported = load_mllib_models(spark, f"{run}/mllib").withColumnRenamed("center", "imported")
    changed = back.join(imported, ["model_id", "cluster_id"], "full").where("not (center <=> imported)").first()
    if changed:
        raise AssertionError(f"model {changed.model_id} changed in the MLlib layout")
    return back


# Reference queries (DuckDB), used by the test suite to check the jobs above.

def _vector_text_sql(values: str) -> str:
    from clusterscope.plans.banding import _jvm_double_sql

    return f"array_to_string(list_transform({values}, lambda v: {_jvm_double_sql('v')}), ',')"


CENTRE_EXPORT_SQL = f"""
SELECT model_id, cluster_id, '{{"type":1,"values":[' || {_vector_text_sql('center')} || ']}}' AS json,
       '[' || {_vector_text_sql('center')} || ']' AS text
FROM (SELECT DISTINCT model_id, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(center AS DOUBLE[]) AS center
      FROM model_centers) ORDER BY model_id, cluster_id"""

SAVED_CENTRES_SQL = """
SELECT DISTINCT model_id, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(center AS DOUBLE[]) AS center FROM model_centers"""
