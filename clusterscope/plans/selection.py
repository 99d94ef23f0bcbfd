"""Choosing an anomaly model: how many clusters, and whether a retrained model beats the saved one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, new_run_dir, write_text
from clusterscope.operators.assign import Centres, nearest
from clusterscope.operators.kmeans import fit_growing, fit_seeded
from clusterscope.operators.stats import inside_sigma, sigma_filter
from clusterscope.operators.versions import latest_versions
from clusterscope.plans.scoring import CONNECTION_MODEL, model, records, scorable
from clusterscope.schemas import FEATURES
from clusterscope.sources.models import centres_frame, save_model

FIRST_WEEK_ENDS = "2026-03-08T00:00:00Z"


def latest_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``conn_id``, ``ts`` and the features of each connection's latest version, if all are finite."""
    rows = scorable(latest_versions(records(spark, tables_dir).select("conn_id", "ingest_ts", "ts", *FEATURES)))
    return rows.where(" and ".join(f"abs({name}) < double('infinity')" for name in FEATURES)).drop("ingest_ts")


def squared_distance_sum(centres: Centres):
    """The sum of squared distances to the nearest centre, as an aggregate."""
    return F.sum(nearest(FEATURES, centres).getField("d"))


def choose_cluster_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         counts: tuple[int, ...] = (1, 5, 10, 15, 20, 25, 30)) -> DataFrame:
    """Fit a model for each cluster count and report its cost.

    Each fit starts from the centres of the one before, so the cost never
    rises with the count.  Every model is saved under its count.
    """
    run = out_dir or new_run_dir(spark, "choose_cluster_count")
    rows = materialize(spark, latest_complete(spark, tables_dir).drop("ts"), "cluster-count-rows", cache=False)
    found = []
    for k, centres, n, cost in fit_growing(sigma_filter(rows, "src_bytes"), FEATURES, counts, key="conn_id"):
        save_model(centres_frame(spark, centres), f"{run}/k={k}")
        found.append((k, centres.k, n, cost))
    return spark.createDataFrame(found, "k int, centres int, n long, cost double")


def retrain_and_compare_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              until: str = FIRST_WEEK_ENDS) -> DataFrame:
    """Train on records before ``until`` and compare with the saved model on the later ones.

    Both parts are trimmed by the training part's src_bytes.  The new model
    is saved next to a file that names the model to score with from now on;
    the saved one stays as it is.
    """
    run = out_dir or new_run_dir(spark, "retrain_and_compare_model")
    rows = materialize(spark, latest_complete(spark, tables_dir), "retraining")
    try:
        early = F.col("ts") < F.lit(until).cast("timestamp")
        kept = rows.where(inside_sigma(rows, "src_bytes", basis=rows.where(early)))
        new = fit_seeded(kept.where(early), FEATURES, key="conn_id")
        save_model(centres_frame(spark, new), f"{run}/model")
        saved = model(spark, tables_dir, CONNECTION_MODEL)
        n, saved_sum, new_sum = kept.where(~early).agg(
            F.count(F.lit(1)), squared_distance_sum(saved), squared_distance_sum(new)
        ).first()
    finally:
        rows.unpersist()
    means = {"saved": saved_sum / n, "new": new_sum / n} if n else {"saved": None, "new": None}
    better = "new" if n and means["new"] < means["saved"] else "saved"
    write_text(spark, f"{run}/chosen.txt", f"{better}\n")
    return spark.createDataFrame([(name, n, mean, name == better) for name, mean in means.items()],
                                 "model string, n long, mean_sq_distance double, chosen boolean")
