"""Reading the input tables and managing the folders a job writes.

Jobs read tables stored as Parquet data sets named ``<table>.parquet`` inside
one folder, and write their outputs below the shared folder the cluster names
in ``spark.checkpoint.dir``.  Each run gets its own fresh folder, so outputs are
never overwritten, and a lost executor never loses written results.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` data sets."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only when that is unset and Spark runs
    in local mode (a single machine, so a local folder is shared by all tasks)
    is a new local folder created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="clusterscope-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path, not yet existing, for one run of ``job``."""
    return f"{scratch_root(spark)}/clusterscope/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def committed_days(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where each day's committed result lies, days ascending: ``folder/day=<day>/<attempt>``.

    An attempt without commit marker, left by a stopped run, does not count.
    """
    if not path_exists(spark, folder):
        return {}
    fs, root = _fs(spark, folder)
    attempts = [attempt.getPath().toString() for day in fs.listStatus(root) for attempt in fs.listStatus(day.getPath())]
    return {path.split("/")[-2][4:]: path for path in sorted(attempts) if path_exists(spark, f"{path}/_SUCCESS")}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a report or a marker), refusing to overwrite."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file (a report or a marker) written by :func:`write_text`."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def materialize(spark: SparkSession, df: DataFrame, job: str, folder: str | None = None,
                cache: bool = True) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage: if an executor is lost, its work is rebuilt from the
    written table, not from the raw input.  With ``cache`` (for data read many
    times, such as training rows) the table is also kept in memory and disk;
    the caller unpersists it when done.  Results returned lazily to a caller
    are not cached, so nothing stays pinned in the session.
    """
    folder = folder or new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(folder)
    stored = spark.read.parquet(folder)
    return stored.persist(StorageLevel.MEMORY_AND_DISK) if cache else stored
