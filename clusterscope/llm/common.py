"""Shared steps of the corpus operators: reading tables, written intermediate tables, array batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..catalog import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` data sets."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Written intermediate tables of one run, below the shared checkpoint folder.

    A written table cuts the lineage: when an executor is lost, only the tasks
    that read the table run again.  ``drop`` deletes a table written here once
    nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)
        self.written: list[str] = []

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.written):03d}"
        self.written.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *indexes: int) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for i in indexes:
            path = jvm.org.apache.hadoop.fs.Path(self.written[i])
            path.getFileSystem(conf).delete(path, True)


def byte_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary or string array end to end, and the n + 1 offsets of its values (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[ends[0] : ends[-1]], ends.astype(np.int64) - ends[0]


def slices(batch: pa.RecordBatch, most_bytes: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold up to ``most_bytes`` together (a longer text stands alone)."""
    if not len(batch):
        return
    ends = byte_spans(batch.column(column))[1]
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by ``keys``, cut anew so that rows of equal keys come together, and where each such run starts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys):
            held.append(batch)  # one run may fill many batches
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        starts = run_starts(table, keys)
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts[:-1]
        held = table.slice(starts[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, run_starts(table, keys)


def run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """The rows of a sorted table at which a key changes, the first included."""
    new = np.zeros(len(table) - 1, bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.flatnonzero(np.r_[True, new])
