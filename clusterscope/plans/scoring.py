"""Scoring records against saved k-means models.

A saved model's centres are read once from the models table and compiled
into the scoring expression, so scoring adds no shuffle: each task assigns
its rows to the nearest centre and computes the distance in generated code.
Only rows whose 37 features are all present are scored.

The anomaly score is the Euclidean distance to the nearest centre.  The
as-originally-computed score, the gap on the last feature alone, is kept as
a separate job because it misses anomalies the full distance catches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import new_run_dir, table
from clusterscope.operators.assign import (
    Centres, array_items, assign, last_feature_gap, nearest, write_partitioned_by_cluster,
)
from clusterscope.operators.reports import cluster_sizes as sizes_per_cluster
from clusterscope.operators.reports import ordered_by_min, top_rows, top_rows_per_group, value_ranges
from clusterscope.operators.version_log import merge_latest
from clusterscope.operators.versions import latest_versions, tidy_text
from clusterscope.plans import reference_sql as _sql
from clusterscope.plans.ingest import QUARANTINE, VALID
from clusterscope.schemas import FEATURES
from clusterscope.sources.connections import all_features_present, parse_lines
from clusterscope.sources.models import load_saved_model
from clusterscope.sources.points import usable_points
from clusterscope.sources.values import usable_values

# Ids of the saved models in the models table.
BAND_MODEL = 501          # ten one-dimensional centres on src_bytes
CONNECTION_MODEL = 502    # ten centres over the 37 features
POINT_MODEL = 503         # ten two-dimensional centres for point files
CONNECTION_MODEL_V2 = 504  # nine centres over the 37 features, two of them equal

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "conn_records")


def model(spark: SparkSession, tables_dir: str, model_id: int) -> Centres:
    return load_saved_model(table(spark, tables_dir, "model_centers"), model_id)


def scorable(recs: DataFrame) -> DataFrame:
    """Records whose 37 features are all non-null."""
    return recs.where(all_features_present())


# Columns the latest-version jobs use besides the score.
LATEST_KEEP = ["conn_id", "ingest_ts", "sensor_id", "ts", "service"]


def score_present(recs: DataFrame, centres: Centres) -> DataFrame:
    """Add ``cluster_id`` and ``distance``, both null where a feature is null; no row is dropped."""
    # Distances are taken between values without nulls, which halves what the code of each centre is passed;
    # rows with a filled-in value get no result.
    values = {c: f"__{c}" for c in FEATURES}
    filled = recs.select(
        "*", all_features_present().alias("__present"), *[F.coalesce(F.col(c), F.lit(0.0)).alias(v) for c, v in values.items()]
    )
    best = filled.select(*recs.columns, "__present", nearest(list(values.values()), centres, split=True).alias("__best"))
    # A row has a cluster where it has a distance.  Reading both keeps the scoring in a projection of its own,
    # which computes it once per row, also for jobs that use the cluster alone.
    distance = F.when(F.col("__present"), F.sqrt(F.col("__best.d")))
    return best.select(
        *recs.columns,
        F.when(distance.isNotNull(), F.col("__best.cluster_id")).alias("cluster_id"),
        distance.alias("distance"),
    )


def scored_records(spark: SparkSession, tables_dir: str, model_id: int = CONNECTION_MODEL,
                   latest: bool = False, keep: list[str] = LATEST_KEEP) -> DataFrame:
    """Typed records with ``cluster_id`` and ``distance`` under a saved model.

    With ``latest``, each connection's latest version only.  Rows are scored
    as they are read, so the reduction shuffles the score and the columns in
    ``keep`` (``conn_id``, ``ingest_ts`` and what the job uses), never the
    features; a latest version that lacks a feature is dropped after it has
    replaced the earlier ones.
    """
    recs = records(spark, tables_dir)
    centres = model(spark, tables_dir, model_id)
    if latest:
        scored = score_present(recs.select(*LATEST_KEEP, *FEATURES), centres)
        return latest_versions(scored.select(*keep, "cluster_id", "distance")).where("cluster_id is not null")
    return assign(scorable(recs), FEATURES, centres)


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed record's nearest centre in the 37-feature model."""
    return scored_records(spark, tables_dir).select("conn_id", "ingest_ts", "cluster_id")


def centroid_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly score per typed record: Euclidean distance to its nearest centre."""
    return scored_records(spark, tables_dir).select("conn_id", "ingest_ts", "cluster_id", "distance")


def last_feature_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score as first computed: the gap on the last feature to the nearest centre."""
    centres = model(spark, tables_dir, CONNECTION_MODEL)
    assigned = assign(scorable(records(spark, tables_dir)), FEATURES, centres, distance=None)
    gap = last_feature_gap(FEATURES[-1], "cluster_id", centres)
    return assigned.select("conn_id", "ingest_ts", "cluster_id", gap.alias("distance"))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per centre of the nine-centre model, empty centres included."""
    centres = model(spark, tables_dir, CONNECTION_MODEL_V2)
    assigned = assign(scorable(records(spark, tables_dir)).select(*FEATURES), FEATURES, centres, distance=None)
    return sizes_per_cluster(assigned, list(centres.ids))


def top_anomalies(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` typed records farthest from their nearest centre."""
    scored = scored_records(spark, tables_dir).select("conn_id", "ingest_ts", "sensor_id", "cluster_id", "distance")
    order = [F.col("distance").desc(), F.col("conn_id").asc(), F.col("ingest_ts").asc()]
    return top_rows(scored, n, order).select("rank", "conn_id", "ingest_ts", "sensor_id", "cluster_id", "distance")


def kmeans_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows scored and their summed squared distance to the nearest centre."""
    centres = model(spark, tables_dir, CONNECTION_MODEL)
    d2 = nearest(FEATURES, centres).getField("d")
    return scorable(records(spark, tables_dir)).agg(F.count(F.lit(1)).alias("n"), F.sum(d2).alias("cost"))


def distance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of the anomaly score."""
    ps = [0.5, 0.9, 0.99, 0.999]
    scored = scored_records(spark, tables_dir).select("distance")
    q = scored.agg(F.percentile_approx("distance", ps, QUANTILE_ACCURACY).alias("q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("q").alias("value"))))


def partition_scored_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every record laid out by its nearest cluster; unscorable rows go to bucket k.

    The folder is partitioned by ``bucket``, so a reader of one cluster opens
    only that cluster's files.  Returns the rows written per bucket.
    """
    centres = model(spark, tables_dir, CONNECTION_MODEL)
    recs = records(spark, tables_dir)
    cid = F.when(all_features_present(), nearest(FEATURES, centres).getField("cluster_id"))
    folder = new_run_dir(spark, "partition_scored_by_cluster")
    write_partitioned_by_cluster(recs.withColumn("cluster_id", cid), folder, spare_bucket=max(centres.ids) + 1)
    written = spark.read.parquet(folder)
    return written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def assign_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each typed record's src_bytes band under the one-dimensional model."""
    centres = model(spark, tables_dir, BAND_MODEL)
    recs = records(spark, tables_dir).where(F.col("src_bytes").isNotNull())
    return assign(recs.select("conn_id", "ingest_ts", "src_bytes"), ["src_bytes"], centres, metric="abs", distance=None)


def ordered_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band ranges of typed src_bytes, numbered and ordered by each band's minimum."""
    banded = assign_bands(spark, tables_dir)
    return ordered_by_min(value_ranges(banded, "src_bytes")).select(
        "cluster_id", "n", "min_value", "max_value", "position"
    )


def cluster_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band of the one-dimensional model: count, minimum and maximum of a value file."""
    centres = model(spark, tables_dir, BAND_MODEL)
    values = usable_values(table(spark, tables_dir, "value_lines").select("line_id", "line"), keep=["line_id"])
    assigned = assign(values, ["value"], centres, metric="abs", distance=None)
    return value_ranges(assigned, "value")


def scored_lines(lines: DataFrame, centres: Centres) -> DataFrame:
    """Parsed lines with ``cluster_id`` and ``distance``, or the reason and text of an invalid one, by ``outcome``."""
    parsed = parse_lines(lines, keep=["line_id"])
    # The nearest centre is computed once per line as its own column; its two
    # fields are read in the next projection, so the distance code is
    # generated once rather than once per field.
    parsed = parsed.withColumn("__best", nearest(FEATURES, centres))
    valid = F.col("is_valid")
    return parsed.select(
        "line_id",
        F.when(valid, F.col("__best.cluster_id")).alias("cluster_id"),
        F.when(valid, F.sqrt(F.col("__best.d"))).alias("distance"),
        "reason", "field_index",
        F.when(~valid, F.col("__line")).alias("line"),
        F.when(valid, F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
    )


def score_connections_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid connection line against the 37-feature model.

    One pass writes the scores and the quarantined lines, as two partitions
    of one folder.
    """
    centres = model(spark, tables_dir, CONNECTION_MODEL)
    out = scored_lines(table(spark, tables_dir, "conn_lines").select("line_id", "line"), centres)
    folder = new_run_dir(spark, "score_connections_saved_model")
    out.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return spark.read.parquet(folder).where(F.col("outcome") == F.lit(VALID)).select("line_id", "cluster_id", "distance")


def score_embeddings_fixed_centres(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Score embedding vectors against the ``k`` lowest-id embeddings as centres."""
    emb = table(spark, tables_dir, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    )
    first = emb.orderBy("vec_id").limit(k).collect()
    if not first or any(r.embedding is None or any(v is None for v in r.embedding) for r in first):
        raise ValueError("the centre rows need complete embeddings")
    centres = Centres(tuple(range(len(first))), tuple(tuple(r.embedding) for r in first))
    ok = (
        F.col("embedding").isNotNull()
        & (F.size("embedding") == F.lit(centres.dims))
        & F.forall("embedding", lambda v: v.isNotNull())
    )
    # Named elements keep the long distance expression a single text for Spark to parse.
    names = [f"v{i}" for i in range(centres.dims)]
    elements = [item.alias(name) for item, name in zip(array_items("embedding", centres.dims), names)]
    return assign(emb.where(ok).select("vec_id", *elements), names, centres).select("vec_id", "cluster_id", "distance")


def assign_points_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable two-dimensional point's nearest centre in the point model, with distance."""
    centres = model(spark, tables_dir, POINT_MODEL)
    pts = usable_points(table(spark, tables_dir, "point_lines").select("line_id", "line"), dims=2, keep=["line_id"])
    return assign(pts, array_items("features", 2), centres).select("line_id", "cluster_id", "distance")


# Jobs on the latest version of each connection.

def latest_scored(spark: SparkSession, tables_dir: str, keep: list[str] = LATEST_KEEP) -> DataFrame:
    return scored_records(spark, tables_dir, latest=True, keep=keep)


def sensor_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: latest-version connections scored, mean and largest distance, site name."""
    per_sensor = latest_scored(spark, tables_dir).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance")
    )
    sensors = table(spark, tables_dir, "sensors").select("sensor_id", "site")
    return per_sensor.join(sensors, on="sensor_id", how="left").select(
        "sensor_id", "site", "n", "mean_distance", "max_distance"
    )


def service_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised service name: latest-version connections scored, mean and largest distance."""
    scored = latest_scored(spark, tables_dir, ["conn_id", "ingest_ts", "service"]).withColumn("service", tidy_text("service"))
    return scored.groupBy("service").agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_distance"), F.max("distance").alias("max_distance")
    )


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def daily_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-version connections per UTC day of event time and nearest centre."""
    scored = latest_scored(spark, tables_dir)
    return scored.groupBy(utc_day("ts").alias("day"), "cluster_id").agg(F.count(F.lit(1)).alias("n"))


def top_anomalies_per_sensor(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per sensor, the ``n`` latest-version connections farthest from their nearest centre."""
    scored = latest_scored(spark, tables_dir, ["conn_id", "ingest_ts", "sensor_id"]).select(
        "sensor_id", "conn_id", "cluster_id", "distance"
    )
    order = [F.col("distance").desc(), F.col("conn_id").asc()]
    return top_rows_per_group(scored, "sensor_id", n, order).select("sensor_id", "rank", "conn_id", "cluster_id", "distance")


def latest_connection_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each connection's latest delivered version, with tidied protocol and service names.

    The delivery is merged into a target table keyed by ``conn_id`` (a new,
    empty one in the shared folder): a newer ``ingest_ts`` replaces, an older
    one is ignored, and merging the same input again changes nothing.
    """
    recs = records(spark, tables_dir)
    tidy = recs.withColumn("protocol_type", tidy_text("protocol_type")).withColumn("service", tidy_text("service"))
    target = new_run_dir(spark, "latest_connection_records")
    return merge_latest(spark, tidy, target).select(*recs.columns)


def sensor_src_bytes_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: src_bytes profile of each connection's latest version, with site name."""
    latest = latest_versions(records(spark, tables_dir).select("conn_id", "ingest_ts", "sensor_id", "src_bytes"))
    x = F.col("src_bytes")
    per_sensor = latest.groupBy("sensor_id").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_pop(x).alias("stddev"),
        F.min(x).alias("min_value"), F.max(x).alias("max_value"),
    )
    sensors = table(spark, tables_dir, "sensors").select("sensor_id", "site")
    return per_sensor.join(sensors, on="sensor_id", how="left").select(
        "sensor_id", "site", "n", "mean", "stddev", "min_value", "max_value"
    )


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections delivered more than once: copies, versions, first and last arrival."""
    from clusterscope.operators.versions import duplicate_report

    return duplicate_report(records(spark, tables_dir))


def cluster_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per centre of the 37-feature model: records assigned and the mean of each feature.

    Describes what each cluster stands for; ``means`` holds the 37 feature
    means in field order.
    """
    scored = scored_records(spark, tables_dir)
    per_cluster = scored.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in FEATURES]
    )
    return per_cluster.select("cluster_id", "n", F.array(*[F.col(c) for c in FEATURES]).alias("means"))


def anomaly_alerts(spark: SparkSession, tables_dir: str, p: float = 0.999) -> DataFrame:
    """Latest-version records scored above the approximate ``p`` quantile of all scores.

    The threshold is one scalar subquery over the scores; every record above
    it is listed with its sensor's site, so the feed grows with the data and
    nothing is capped.
    """
    from clusterscope.catalog import materialize

    # Written once: the threshold and the alerts both read the scores, and
    # neither should repeat the latest-version reduction.
    scored = materialize(
        spark,
        latest_scored(spark, tables_dir).select("conn_id", "sensor_id", "ts", "cluster_id", "distance"),
        "anomaly-alerts",
        cache=False,
    )
    threshold = scored.select(F.percentile_approx("distance", p, QUANTILE_ACCURACY)).scalar()
    sensors = table(spark, tables_dir, "sensors").select("sensor_id", "site")
    alerts = scored.where(F.col("distance") > threshold).withColumn("threshold", threshold)
    return alerts.join(sensors, on="sensor_id", how="left").select(
        "conn_id", "sensor_id", "site", "ts", "cluster_id", "distance", "threshold"
    )


def _with_share(counts: DataFrame, group: str) -> DataFrame:
    """Add ``share``: each row's ``n`` over its group's total.

    ``counts`` is already aggregated to a few rows per group, so the window
    over each group is small.
    """
    from pyspark.sql import Window

    total = F.sum("n").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("n") / total)


def sensor_cluster_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the share of its latest-version connections in each saved-model cluster.

    Sensors whose traffic falls into unusual clusters stand out against the
    rest; counts are reduced per (sensor, cluster) before any share is taken.
    """
    scored = latest_scored(spark, tables_dir)
    counts = scored.groupBy("sensor_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts, "sensor_id").select("sensor_id", "cluster_id", "n", "share")


def band_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time, the share of src_bytes values in each band of the saved model.

    Compares each day's traffic mix with the bands the model was built on;
    records count as delivered, and rows without src_bytes are left out.
    """
    recs = records(spark, tables_dir).where(F.col("src_bytes").isNotNull()).select(
        "conn_id", "ingest_ts", utc_day("ts").alias("day"), "src_bytes"
    )
    centres = model(spark, tables_dir, BAND_MODEL)
    banded = assign(recs, ["src_bytes"], centres, metric="abs", distance=None)
    counts = banded.groupBy("day", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    return _with_share(counts, "day").select("day", "cluster_id", "n", "share")


def service_band_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised service and band of the saved one-dimensional model: count and src_bytes range.

    Shows which services fill the outer bands.  Records count as delivered;
    service names are stripped and lower-cased, so ``HTTP`` and `` http`` join.
    """
    centres = model(spark, tables_dir, BAND_MODEL)
    recs = records(spark, tables_dir).where(F.col("src_bytes").isNotNull()).select(
        tidy_text("service").alias("service"), "src_bytes"
    )
    banded = assign(recs, ["src_bytes"], centres, metric="abs", distance=None)
    x = F.col("src_bytes")
    return banded.groupBy("service", "cluster_id").agg(
        F.count(x).alias("n"), F.min(x).alias("min_value"), F.max(x).alias("max_value")
    )


def sensor_distance_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day of event time: latest-version connections scored and their mean distance.

    A sensor whose daily mean distance to the saved model climbs is seeing
    traffic the model no longer describes.
    """
    scored = latest_scored(spark, tables_dir)
    return scored.groupBy("sensor_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("distance").alias("mean_distance")
    )


def cluster_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For connections delivered in more than one version: earliest versus latest cluster.

    One row per (from_cluster, to_cluster) pair with ``n`` connections, where
    the earliest and latest versions (by ``ingest_ts``) both have all 37
    features.  Shows which corrections change a connection's cluster.  Rows
    are scored as they are read; the reduction carries cluster ids only.
    """
    centres = model(spark, tables_dir, CONNECTION_MODEL)
    recs = score_present(records(spark, tables_dir).select("conn_id", "ingest_ts", *FEATURES), centres)
    ends = recs.groupBy("conn_id").agg(
        F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"),
        # Structs, as min_by and max_by skip null values.
        F.min_by(F.struct("cluster_id"), F.col("ingest_ts")).getField("cluster_id").alias("from_cluster"),
        F.max_by(F.struct("cluster_id"), F.col("ingest_ts")).getField("cluster_id").alias("to_cluster"),
    )
    scored = ends.where("first < last and from_cluster is not null and to_cluster is not null")
    return scored.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n"))


# Reference queries (DuckDB), used by the test suite to check the jobs above.

def _scorable_rows(source: str = "conn_records") -> str:
    return (f"SELECT row_number() OVER () AS rid, *, {_sql.feature_list()} AS vec FROM {source} "
            f"WHERE {_sql.all_features_present()}")


_SCORED = _sql.nearest(_scorable_rows(), "r.vec", CONNECTION_MODEL)
_SCORED_LATEST = _sql.nearest(_scorable_rows(f"({_sql.latest_records()})"), "r.vec", CONNECTION_MODEL)

NEAREST_CENTRE_SQL = f"SELECT conn_id, ingest_ts, cluster_id FROM ({_SCORED})"

CENTRE_DISTANCE_SQL = f"SELECT conn_id, ingest_ts, cluster_id, sqrt(d2) AS distance FROM ({_SCORED})"

LAST_FEATURE_GAP_SQL = f"""
SELECT s.conn_id, s.ingest_ts, s.cluster_id, abs(s.dst_host_srv_rerror_rate - m.center[37]) AS distance
FROM ({_SCORED}) s JOIN ({_sql.model(CONNECTION_MODEL)}) m ON m.cluster_id = s.cluster_id"""

CENTRE_SIZES_SQL = f"""
SELECT m.cluster_id, count(s.rid) AS n
FROM ({_sql.model(CONNECTION_MODEL_V2)}) m
LEFT JOIN ({_sql.nearest(_scorable_rows(), 'r.vec', CONNECTION_MODEL_V2)}) s ON s.cluster_id = m.cluster_id
GROUP BY m.cluster_id"""

FARTHEST_RECORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sqrt(d2) DESC, conn_id, ingest_ts) AS INTEGER) AS rank,
       conn_id, ingest_ts, sensor_id, cluster_id, sqrt(d2) AS distance
FROM ({_SCORED}) ORDER BY rank LIMIT 10"""

KMEANS_COST_SQL = f"SELECT count(*) AS n, sum(d2) AS cost FROM ({_SCORED})"

BUCKET_COUNTS_SQL = f"""
SELECT bucket, count(*) AS n FROM (
  SELECT cluster_id AS bucket FROM ({_SCORED})
  UNION ALL
  SELECT 10 FROM conn_records WHERE NOT ({_sql.all_features_present()})
) GROUP BY bucket"""

_BANDED_RECORDS = _sql.nearest_band(
    "SELECT row_number() OVER () AS rid, conn_id, ingest_ts, src_bytes FROM conn_records WHERE src_bytes IS NOT NULL",
    "r.src_bytes", BAND_MODEL,
)

RECORD_BANDS_SQL = f"SELECT conn_id, ingest_ts, src_bytes, cluster_id FROM ({_BANDED_RECORDS})"

RECORD_BAND_RANGES_SQL = f"""
SELECT cluster_id, count(*) AS n, min(src_bytes) AS min_value, max(src_bytes) AS max_value,
       CAST(row_number() OVER (ORDER BY min(src_bytes), cluster_id) AS INTEGER) AS position
FROM ({_BANDED_RECORDS}) GROUP BY cluster_id ORDER BY position"""

VALUE_BAND_RANGES_SQL = f"""
SELECT cluster_id, count(*) AS n, min(value) AS min_value, max(value) AS max_value FROM ({_sql.nearest_band(
    f"SELECT row_number() OVER () AS rid, {_sql.number('line')} AS value FROM value_lines "
    f"WHERE {_sql.number('line')} IS NOT NULL", 'r.value', BAND_MODEL)}) GROUP BY cluster_id"""

LINE_SCORES_SQL = f"""
SELECT line_id, cluster_id, sqrt(d2) AS distance
FROM ({_sql.nearest(f"SELECT * FROM ({_sql.parsed_lines()}) WHERE valid", 'r.x', CONNECTION_MODEL, key='line_id')})"""

EMBEDDING_SCORES_SQL = """
WITH e AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS emb FROM embeddings),
     c AS (SELECT CAST(row_number() OVER (ORDER BY vec_id) - 1 AS INTEGER) AS cluster_id, emb AS center
           FROM e ORDER BY vec_id LIMIT 10),
     rows AS (SELECT * FROM e WHERE emb IS NOT NULL AND len(emb) = (SELECT len(center) FROM c LIMIT 1)
              AND list_position(list_transform(emb, lambda v: v IS NULL), true) IS NULL)
SELECT vec_id, cluster_id, sqrt(d2) AS distance FROM (
  SELECT rows.vec_id, c.cluster_id,
         list_reduce(list_transform(range(1, len(c.center) + 1),
                     lambda i: (rows.emb[i] - c.center[i]) * (rows.emb[i] - c.center[i])), lambda a, b: a + b) AS d2
  FROM rows, c
) QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d2, cluster_id) = 1"""


def _points_sql() -> str:
    from clusterscope.plans.ingest import POINTS_SQL

    return POINTS_SQL


POINT_ASSIGNMENTS_SQL = f"""
SELECT line_id, cluster_id, sqrt(d2) AS distance
FROM ({_sql.nearest(f"SELECT * FROM ({_points_sql()}) WHERE len(features) = 2", 'r.features', POINT_MODEL, key='line_id')})"""

SENSOR_SCORE_SUMMARY_SQL = f"""
SELECT s.sensor_id, n.site, count(*) AS n, avg(sqrt(d2)) AS mean_distance, max(sqrt(d2)) AS max_distance
FROM ({_SCORED_LATEST}) s LEFT JOIN sensors n ON n.sensor_id = s.sensor_id
GROUP BY s.sensor_id, n.site"""

_TIDY_SERVICE = r"translate(regexp_replace(service, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

SERVICE_SCORE_SUMMARY_SQL = f"""
SELECT {_TIDY_SERVICE} AS service, count(*) AS n, avg(sqrt(d2)) AS mean_distance, max(sqrt(d2)) AS max_distance
FROM ({_SCORED_LATEST}) GROUP BY 1"""

DAILY_MIX_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, cluster_id, count(*) AS n FROM ({_SCORED_LATEST}) GROUP BY 1, 2"""

SENSOR_TOP_THREE_SQL = f"""
SELECT sensor_id, CAST(row_number() OVER (PARTITION BY sensor_id ORDER BY sqrt(d2) DESC, conn_id) AS INTEGER) AS rank,
       conn_id, cluster_id, sqrt(d2) AS distance
FROM ({_SCORED_LATEST}) QUALIFY rank <= 3"""

_TIDY_PROTOCOL = _TIDY_SERVICE.replace("service", "protocol_type")

LATEST_RECORDS_SQL = f"""
SELECT * REPLACE ({_TIDY_PROTOCOL} AS protocol_type, {_TIDY_SERVICE} AS service) FROM ({_sql.latest_records()})"""

SENSOR_SRC_BYTES_SQL = f"""
SELECT l.sensor_id, n.site, count(src_bytes) AS n, avg(src_bytes) AS mean, stddev_pop(src_bytes) AS stddev,
       min(src_bytes) AS min_value, max(src_bytes) AS max_value
FROM ({_sql.latest_records()}) l LEFT JOIN sensors n ON n.sensor_id = l.sensor_id GROUP BY l.sensor_id, n.site"""

REDELIVERIES_SQL = """
SELECT conn_id, count(*) AS copies, count(DISTINCT ingest_ts) AS versions,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM conn_records GROUP BY conn_id HAVING count(*) > 1"""

CLUSTER_FEATURE_MEANS_SQL = f"""
SELECT cluster_id, count(*) AS n, [{", ".join(f"avg({c})" for c in FEATURES)}] AS means
FROM ({_SCORED}) GROUP BY cluster_id"""

SENSOR_CLUSTER_MIX_SQL = f"""
SELECT sensor_id, cluster_id, n, n / sum(n) OVER (PARTITION BY sensor_id) AS share FROM (
  SELECT sensor_id, cluster_id, count(*) AS n FROM ({_SCORED_LATEST}) GROUP BY sensor_id, cluster_id
)"""

BAND_DRIFT_SQL = f"""
SELECT day, cluster_id, n, n / sum(n) OVER (PARTITION BY day) AS share FROM (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, cluster_id, count(*) AS n
  FROM ({_sql.nearest_band(
      "SELECT row_number() OVER () AS rid, ts, src_bytes FROM conn_records WHERE src_bytes IS NOT NULL",
      "r.src_bytes", BAND_MODEL)})
  GROUP BY 1, 2
)"""

SERVICE_BAND_RANGES_SQL = f"""
SELECT service, cluster_id, count(*) AS n, min(src_bytes) AS min_value, max(src_bytes) AS max_value
FROM ({_sql.nearest_band(
    f"SELECT row_number() OVER () AS rid, {_TIDY_SERVICE} AS service, src_bytes FROM conn_records "
    "WHERE src_bytes IS NOT NULL", "r.src_bytes", BAND_MODEL)})
GROUP BY service, cluster_id"""

SENSOR_DAILY_DISTANCE_SQL = f"""
SELECT sensor_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n, avg(sqrt(d2)) AS mean_distance
FROM ({_SCORED_LATEST}) GROUP BY 1, 2"""

CLUSTER_TRANSITIONS_SQL = f"""
WITH ends AS (
  SELECT conn_id,
         arg_min({_sql.feature_list()}, ingest_ts) AS first_vec,
         arg_max({_sql.feature_list()}, ingest_ts) AS last_vec
  FROM conn_records GROUP BY conn_id HAVING count(DISTINCT ingest_ts) > 1
),
complete AS (
  SELECT row_number() OVER () AS rid, first_vec, last_vec FROM ends
  WHERE list_position(list_transform(first_vec, lambda v: v IS NULL), true) IS NULL
    AND list_position(list_transform(last_vec, lambda v: v IS NULL), true) IS NULL
),
f AS ({_sql.nearest("SELECT rid, first_vec FROM complete", "r.first_vec", CONNECTION_MODEL)}),
l AS ({_sql.nearest("SELECT rid, last_vec FROM complete", "r.last_vec", CONNECTION_MODEL)})
SELECT f.cluster_id AS from_cluster, l.cluster_id AS to_cluster, count(*) AS n
FROM f JOIN l USING (rid) GROUP BY 1, 2"""
