"""Structured Streaming jobs: ingest, score and count records as they arrive.

Sources are folders (or files) of Parquet rows read with ``readStream``;
every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating rows.

* Ingest and scoring append to a Parquet file sink partitioned by
  ``outcome`` (valid rows and quarantined lines).  The sink commits each
  batch in its metadata log, so readers of the sink folder see every row
  exactly once, even across restarts.
* Running cluster counts are a streaming aggregation whose state lives in
  the checkpoint; after each batch the full counts are committed as a new
  snapshot of the counts table.
* Hourly counts must replace a connection's earlier version when a later
  one arrives, possibly days late.  Each batch adds its scored versions to a
  table of latest versions, from which the counts are taken.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import new_run_dir
from clusterscope.operators.assign import Centres, nearest
from clusterscope.operators.version_log import add_delivery, read_latest
from clusterscope.plans.ingest import QUARANTINE, VALID
from clusterscope.plans.scoring import score_present, scored_lines
from clusterscope.schemas import FEATURES, RECORD_FIELDS
from clusterscope.sources.connections import all_features_present, parse_lines
from clusterscope.sources.models import load_saved_model


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The source watches folders; a table stored as one file is named by a
    glob pattern that matches just that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _source(spark: SparkSession, path: str, files_per_batch: int | None) -> DataFrame:
    """A streaming read of Parquet files under ``path``."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(stream_path(spark, path))


def _run_available(query_writer, checkpoint: str):
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def ingest_lines_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Parse connection lines arriving in ``source`` into a typed table and a quarantine.

    Returns the typed valid rows from the sink folder.
    """
    lines = _source(spark, source, files_per_batch).select("line_id", "line")
    parsed = parse_lines(lines, keep=["line_id"])
    out = parsed.select(
        "line_id",
        *[F.when(F.col("is_valid"), F.col(c)).alias(c) for c in RECORD_FIELDS],
        "reason", "field_index",
        F.when(~F.col("is_valid"), F.col("__line")).alias("line"),
        F.when(F.col("is_valid"), F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
    )
    _run_available(out.writeStream.format("parquet").partitionBy("outcome").option("path", sink), checkpoint)
    return spark.read.parquet(sink).where(F.col("outcome") == F.lit(VALID)).select("line_id", *RECORD_FIELDS)


def score_lines_stream(spark: SparkSession, source: str, centres: Centres, sink: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Score connection lines arriving in ``source`` against ``centres`` (loaded once)."""
    lines = _source(spark, source, files_per_batch).select("line_id", "line")
    out = scored_lines(lines, centres)
    _run_available(out.writeStream.format("parquet").partitionBy("outcome").option("path", sink), checkpoint)
    return spark.read.parquet(sink).where(F.col("outcome") == F.lit(VALID)).select("line_id", "cluster_id", "distance")


def _committed(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether one batch's snapshot finished writing; looks at that batch's folder alone."""
    jvm = spark.sparkContext._jvm
    batch_dir = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch={batch_id}")
    fs = batch_dir.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(batch_dir) and any(
        fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")) for attempt in fs.listStatus(batch_dir)
    )


def _committed_snapshots(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """``(batch, path)`` of snapshot folders that finished writing, ascending by batch."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for batch_dir in fs.listStatus(root):
        name = batch_dir.getPath().getName()
        if not (name.startswith("batch=") and name[6:].isdigit()):
            continue
        for attempt in fs.listStatus(batch_dir.getPath()):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(attempt.getPath(), "_SUCCESS")):
                found.append((int(name[6:]), attempt.getPath().toString()))
                break
    return sorted(found)


def _commit_snapshot(folder: str):
    """A ``foreachBatch`` function writing each batch's result as a new snapshot.

    A batch that already committed (a replay after a restart) is skipped;
    each attempt writes its own folder, so a half-written attempt is never
    overwritten or read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if _committed(batch.sparkSession, folder, batch_id):
            return
        batch.write.mode("errorifexists").parquet(f"{folder}/batch={batch_id}/attempt-{uuid.uuid4().hex}")

    return write


def latest_snapshot(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    snaps = _committed_snapshots(spark, folder)
    if not snaps:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(snaps[-1][1])


def cluster_sizes_stream(spark: SparkSession, source: str, centres: Centres, counts: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Running rows per nearest centre of typed records arriving in ``source``."""
    recs = _source(spark, source, files_per_batch)
    assigned = recs.where(all_features_present()).select(
        nearest(FEATURES, centres).getField("cluster_id").alias("cluster_id")
    )
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"))
    _run_available(sizes.writeStream.outputMode("complete").foreachBatch(_commit_snapshot(counts)), checkpoint)
    return latest_snapshot(spark, counts, "cluster_id int, n bigint")


def hourly_cluster_counts_stream(spark: SparkSession, source: str, centres: Centres, latest: str,
                                 checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Latest-version connections per event-time hour and nearest centre, from a stream.

    Each batch scores its own rows and adds them, four columns wide, to the
    table of latest versions at ``latest``, so a batch costs what it brings and
    reading stays cheap after many batches.  A correction that arrives days later
    replaces the version it corrects, and an older or repeated delivery changes
    nothing.
    """
    recs = _source(spark, source, files_per_batch)
    hour = F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    versions = score_present(recs.select("conn_id", "ingest_ts", "ts", *FEATURES), centres).select(
        "conn_id", F.unix_micros("ingest_ts").alias("ingest_us"), hour.cast("long").alias("hour_us"), "cluster_id"
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        add_delivery(batch.sparkSession, latest, batch, batch_id, version="ingest_us")

    _run_available(versions.writeStream.outputMode("append").foreachBatch(add), checkpoint)
    current = read_latest(spark, latest, version="ingest_us")
    if current is None:
        return spark.createDataFrame([], "hour_start timestamp, cluster_id int, n bigint")
    counted = current.where(F.col("cluster_id").isNotNull())
    return counted.groupBy(F.timestamp_micros("hour_us").alias("hour_start"), "cluster_id").agg(F.count(F.lit(1)).alias("n"))


# Jobs over a folder of tables.

def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_ingest_connection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream connection lines into a typed table and a quarantine, resumable."""
    run = new_run_dir(spark, "stream_ingest_connection_lines")
    return ingest_lines_stream(spark, _table_path(tables_dir, "conn_lines"), f"{run}/table", f"{run}/checkpoint")


def stream_score_connections(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """Stream connection lines, score them against a saved model, append the scores."""
    run = new_run_dir(spark, "stream_score_connections")
    centres = load_saved_model(spark.read.parquet(_table_path(tables_dir, "model_centers")), model_id)
    return score_lines_stream(spark, _table_path(tables_dir, "conn_lines"), centres, f"{run}/scores", f"{run}/checkpoint")


def stream_cluster_sizes(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """Running per-cluster counts of typed records arriving as a stream."""
    run = new_run_dir(spark, "stream_cluster_sizes")
    centres = load_saved_model(spark.read.parquet(_table_path(tables_dir, "model_centers")), model_id)
    return cluster_sizes_stream(spark, _table_path(tables_dir, "conn_records"), centres, f"{run}/counts",
                                f"{run}/checkpoint")


def stream_hourly_cluster_counts(spark: SparkSession, tables_dir: str, model_id: int = 502) -> DataFrame:
    """Per event-time hour and cluster, latest-version connections from a stream."""
    run = new_run_dir(spark, "stream_hourly_cluster_counts")
    centres = load_saved_model(spark.read.parquet(_table_path(tables_dir, "model_centers")), model_id)
    return hourly_cluster_counts_stream(spark, _table_path(tables_dir, "conn_records"), centres, f"{run}/latest",
                                        f"{run}/checkpoint")


# Reference queries (DuckDB): what each stream's final table holds.

def _reference_sql():
    from clusterscope.plans import reference_sql as _sql

    scorable = (f"SELECT row_number() OVER () AS rid, *, {_sql.feature_list()} AS vec FROM {{src}} "
                f"WHERE {_sql.all_features_present()}")
    delivered = _sql.nearest(scorable.format(src="conn_records"), "r.vec", 502)
    latest = _sql.nearest(scorable.format(src=f"({_sql.latest_records()})"), "r.vec", 502)
    sizes = f"SELECT cluster_id, count(*) AS n FROM ({delivered}) GROUP BY cluster_id"
    hourly = (f"SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_start, cluster_id, count(*) AS n "
              f"FROM ({latest}) GROUP BY 1, 2")
    return sizes, hourly


STREAMED_CLUSTER_SIZES_SQL, STREAMED_HOURLY_COUNTS_SQL = _reference_sql()
