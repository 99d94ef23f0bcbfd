"""Loading, saving and exporting k-means models.

A model is a k-row table ``(cluster_id int, center array<double>)``.  Saved
models live in a table of many models keyed by ``model_id``; a model folder
holds one model as Parquet.  Models can also be exported to and imported
from the layout of ``pyspark.mllib.clustering.KMeansModel``.

Only centres ever reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import _fs, path_exists
from clusterscope.functions.numbers import jvm_double_text
from clusterscope.operators.assign import Centres


def centres_from_rows(rows) -> Centres:
    rows = sorted(rows, key=lambda r: r[0])
    return Centres(tuple(int(r[0]) for r in rows), tuple(tuple(float(v) for v in r[1]) for r in rows))


def collect_centres(model: DataFrame, id_col: str = "cluster_id", center_col: str = "center") -> Centres:
    """Bring a model's centres to the driver."""
    rows = model.select(id_col, center_col).collect()
    if not rows:
        raise ValueError("model has no centres")
    if any(r[1] is None for r in rows):
        raise ValueError("model has a null centre")
    return centres_from_rows([(r[0], r[1]) for r in rows])


def saved_model(model_centers: DataFrame, model_id: int) -> DataFrame:
    """One saved model's centres from a table of models, one row per centre id.

    Rows repeated for the same ``(model_id, cluster_id)`` are copies.
    """
    return (
        model_centers.where(F.col("model_id") == F.lit(model_id))
        .select(F.col("cluster_id").cast("int").alias("cluster_id"), F.col("center").cast("array<double>").alias("center"))
        .dropDuplicates(["cluster_id"])
    )


def load_saved_model(model_centers: DataFrame, model_id: int) -> Centres:
    """A saved model's centres, ready for scoring."""
    centres = collect_centres(saved_model(model_centers, model_id))
    return centres


def centres_frame(spark: SparkSession, centres: Centres) -> DataFrame:
    """A k-row DataFrame ``(cluster_id, center)`` for a model."""
    return spark.createDataFrame(centres.as_rows(), "cluster_id int, center array<double>")


def save_model(model: DataFrame, folder: str) -> None:
    """Write a model ``(cluster_id, center)`` to a folder; never overwrites."""
    model.select(F.col("cluster_id").cast("int"), F.col("center").cast("array<double>")) \
        .coalesce(1).write.mode("errorifexists").parquet(folder)


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Read a model folder written by :func:`save_model`."""
    return spark.read.parquet(folder).select("cluster_id", "center")


def save_mllib_model(spark: SparkSession, centres: Centres, folder: str) -> None:
    """Export centres in the ``pyspark.mllib`` ``KMeansModel`` layout.

    That layout numbers centres by position, so the ids must be 0..k-1.
    """
    from pyspark.mllib.clustering import KMeansModel

    if list(centres.ids) != list(range(centres.k)):
        raise ValueError("the MLlib layout needs cluster ids 0..k-1")
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    KMeansModel([list(v) for v in centres.vectors]).save(spark.sparkContext, folder)


def load_mllib_model(spark: SparkSession, folder: str) -> Centres:
    """Import centres saved in the ``pyspark.mllib`` ``KMeansModel`` layout."""
    from pyspark.mllib.clustering import KMeansModel

    model = KMeansModel.load(spark.sparkContext, folder)
    return Centres(tuple(range(len(model.clusterCenters))), tuple(tuple(float(x) for x in c) for c in model.clusterCenters))


def save_mllib_models(models: DataFrame, folder: str) -> None:
    """Export every model of ``(model_id, cluster_id, center)`` in the ``KMeansModel`` layout; never overwrites.

    Each model gets the folder ``model_id=<id>``, which ``KMeansModel.load`` reads.  All are written by two
    jobs, however many there are; only their folders are then put in place one by one.  Centre ids stay as
    they are, gaps included; ``KMeansModel`` itself numbers centres by their order.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.mllib.util import MLUtils

    spark = models.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    points = models.select("model_id", F.col("cluster_id").cast("int").alias("id"), array_to_vector("center").alias("point"))
    points = MLUtils.convertVectorColumnsFromML(points, "point")
    metadata = models.groupBy("model_id").agg(F.to_json(F.struct(
        F.lit("org.apache.spark.mllib.clustering.KMeansModel").alias("class"), F.lit("2.0").alias("version"),
        F.count("*").cast("int").alias("k"), F.lit("euclidean").alias("distanceMeasure"), F.lit(0.0).alias("trainingCost"),
    )).alias("value"))
    points.repartition("model_id").write.partitionBy("model_id").parquet(f"{folder}/_parts/data")
    metadata.write.partitionBy("model_id").text(f"{folder}/_parts/metadata")
    for part in ("data", "metadata"):
        fs, written = _fs(spark, f"{folder}/_parts/{part}")
        for status in fs.listStatus(written):
            if status.isDirectory():
                _, model = _fs(spark, f"{folder}/{status.getPath().getName()}")
                fs.mkdirs(model)
                if not fs.rename(status.getPath(), _fs(spark, f"{model.toString()}/{part}")[1]):
                    raise OSError(f"could not put {part} of {model.toString()} in place")


def load_mllib_models(spark: SparkSession, folder: str) -> DataFrame:
    """``(model_id, cluster_id, center)`` of all models written by :func:`save_mllib_models`."""
    from pyspark.ml.functions import vector_to_array

    rows = spark.read.option("basePath", folder).parquet(f"{folder}/model_id=*/data")
    return rows.select(F.col("model_id").cast("long").alias("model_id"), F.col("id").alias("cluster_id"), vector_to_array("point").alias("center"))


def vector_json(center: str = "center"):
    """``{"type":1,"values":[...]}``: a dense vector's JSON, values printed the JVM way."""
    values = F.array_join(F.transform(F.col(center), lambda v: jvm_double_text(v)), ",")
    return F.concat(F.lit('{"type":1,"values":['), values, F.lit("]}"))


def vector_text(center: str = "center"):
    """``[v1,v2,...]``: a dense vector's text form, values printed the JVM way."""
    values = F.array_join(F.transform(F.col(center), lambda v: jvm_double_text(v)), ",")
    return F.concat(F.lit("["), values, F.lit("]"))
