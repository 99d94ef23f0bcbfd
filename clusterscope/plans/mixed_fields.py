"""The anomaly job on all fields of a record: scaled numbers, and protocol, service and flag.

On raw numbers the byte counts decide every distance.  Here each feature counts in its own standard deviations,
and each text field adds one element per text that the training rows know, 1 for the row's own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, new_run_dir
from clusterscope.operators.kmeans import DEFAULT_K, DEFAULT_MAX_ITER, fit_seeded, score_by_key
from clusterscope.operators.stats import sigma_filter
from clusterscope.operators.versions import latest_versions, tidy_text
from clusterscope.plans.scoring import records
from clusterscope.schemas import FEATURES, TEXT_FIELDS
from clusterscope.sources.models import centres_frame, collect_centres, load_model, save_model

LAYOUT = "position int, field string, text string, mean double, sigma double"


def vector_layout(train: DataFrame) -> DataFrame:
    """One row per element of a row's vector: a feature with its mean and sigma, or a text of a text field."""
    stats = train.agg(*[F.avg(c) for c in FEATURES], *[F.stddev_pop(c) for c in FEATURES]).first()
    texts = train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in TEXT_FIELDS])))
    known = texts.where("text is not null").distinct().orderBy("field", "text").collect()
    elements = [(c, None, mean, sigma) for c, mean, sigma in zip(FEATURES, stats[: len(FEATURES)], stats[len(FEATURES):], strict=True)]
    elements += [(r.field, r.text, None, None) for r in known]
    return train.sparkSession.createDataFrame([(i, *element) for i, element in enumerate(elements)], LAYOUT)


def with_vector(rows: DataFrame, layout: DataFrame) -> tuple[DataFrame, list[str]]:
    """The rows' ``conn_id`` and vector elements, and the names of the latter.

    A feature that was constant among the training rows gives 0, and so do texts that they did not have.
    """
    columns = {}
    for e in layout.orderBy("position").collect():
        if e.text is not None:
            value = F.coalesce((F.col(e.field) == e.text).cast("double"), F.lit(0.0))
        else:
            value = (F.col(e.field) - F.lit(e.mean)) / F.lit(e.sigma) if e.sigma else F.lit(0.0)
        columns[f"v{e.position}"] = value
    return rows.select("conn_id", *[value.alias(name) for name, value in columns.items()]), list(columns)


def usable_rows(recs: DataFrame) -> DataFrame:
    """Latest versions whose features are all finite, with text fields in one spelling."""
    latest = latest_versions(recs.select("conn_id", "ingest_ts", *TEXT_FIELDS, *FEATURES))
    finite = latest.where(" AND ".join(f"abs(`{c}`) < double('infinity')" for c in FEATURES))
    return finite.select("conn_id", *[tidy_text(c).alias(c) for c in TEXT_FIELDS], *[F.col(c).cast("double").alias(c) for c in FEATURES])


def fit_model(rows: DataFrame, folder: str, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, seed: int = 42) -> None:
    """Fit centres to the usable rows within two sigma of the mean src_bytes; save them with their vector layout.

    Raises ``ValueError`` when no row lies there.
    """
    spark = rows.sparkSession
    train = sigma_filter(rows, "src_bytes")
    vector_layout(train).coalesce(1).write.parquet(f"{folder}/layout")
    vectors, names = with_vector(train, spark.read.parquet(f"{folder}/layout"))
    centres = fit_seeded(vectors, names, k=k, max_iter=max_iter, seed=seed, key="conn_id")
    save_model(centres_frame(spark, centres), f"{folder}/centres")


def score_rows(rows: DataFrame, folder: str) -> DataFrame:
    """``conn_id, cluster_id, distance`` of usable rows under the model saved in ``folder``."""
    spark = rows.sparkSession
    vectors, names = with_vector(rows, spark.read.parquet(f"{folder}/layout"))
    return score_by_key(vectors, "conn_id", names, collect_centres(load_model(spark, f"{folder}/centres")))


def detect_anomalies_all_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save a model on all fields, score every usable latest version, and report rows per cluster."""
    run = out_dir or new_run_dir(spark, "detect_anomalies_all_fields")
    rows = materialize(spark, usable_rows(records(spark, tables_dir)), "usable-rows", f"{run}/rows", cache=False)
    fit_model(rows, f"{run}/model")
    scores = materialize(spark, score_rows(rows, f"{run}/model"), "scores", f"{run}/scores", cache=False)
    scores.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{run}/cluster_sizes")
    return scores
