"""A table of latest versions that grows by deliveries, without rewriting what a delivery does not concern.

Each delivery is written as one run that holds the latest version of its own keys.  When a run has caught up
in deliveries with the one before it, both are folded into one.  After n deliveries there are at most about
log2(n) runs to read, and a row has been rewritten no more than log2(n) times, however the keys are spread.

A run is a folder ``<first>-<last>`` named by the deliveries it covers, with one folder per attempt to write
it.  Only attempts with a commit marker count, so a stopped write is never read.  Folded runs stay on disk
until someone deletes them; readers skip them.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clusterscope.catalog import _fs, path_exists
from clusterscope.operators.versions import latest_versions


class Run(NamedTuple):
    first: int
    last: int
    path: str

    @property
    def deliveries(self) -> int:
        return self.last - self.first + 1


def current_runs(spark: SparkSession, folder: str) -> list[Run]:
    """The committed runs that together cover all deliveries, oldest first."""
    if not path_exists(spark, folder):
        return []
    fs, root = _fs(spark, folder)
    spans = [status.getPath().getName().split("-") for status in fs.listStatus(root)]
    runs: list[Run] = []
    for first, last in sorted(((int(a), int(b)) for a, b in spans), key=lambda span: (span[0], -span[1])):
        if runs and last <= runs[-1].last:
            continue  # folded into a longer run
        attempts = [status.getPath().toString() for status in fs.listStatus(_fs(spark, f"{folder}/{first}-{last}")[1])]
        done = [path for path in sorted(attempts) if path_exists(spark, f"{path}/_SUCCESS")]
        if done:
            runs.append(Run(first, last, done[0]))
    return runs


def _together(spark: SparkSession, runs: list[Run], key: str, version: str, only: DataFrame | None = None) -> DataFrame:
    parts = [spark.read.parquet(run.path) for run in runs]
    if only is not None:
        parts = [part.join(only, key, "left_semi") for part in parts]
    return parts[0] if len(parts) == 1 else latest_versions(reduce(DataFrame.unionByName, parts), key, version)


def add_delivery(spark: SparkSession, folder: str, rows: DataFrame, number: int | None = None,
                 key: str = "conn_id", version: str = "ingest_ts") -> None:
    """Add a delivery to the table at ``folder``; one whose ``number`` is already there is skipped.

    Without a number it is the next one.  Numbers ascend.
    """
    runs = current_runs(spark, folder)
    following = runs[-1].last + 1 if runs else 0
    number = following if number is None else number
    if number < following:
        return

    def write(df: DataFrame, first: int, last: int) -> Run:
        run = Run(first, last, f"{folder}/{first}-{last}/{uuid.uuid4().hex}")
        df.write.parquet(run.path)
        return run

    runs.append(write(latest_versions(rows, key, version), number, number))
    start, size = len(runs) - 1, 1
    while start and runs[start - 1].deliveries <= size:
        start -= 1
        size += runs[start].deliveries
    if start < len(runs) - 1:
        write(_together(spark, runs[start:], key, version), runs[start].first, number)


def read_latest(spark: SparkSession, folder: str, key: str = "conn_id", version: str = "ingest_ts",
                only: DataFrame | None = None) -> DataFrame | None:
    """The latest version of every key delivered so far; None before the first delivery.

    ``only`` restricts the result to the keys of a table with the key column alone, before anything is shuffled
    but those keys' rows.
    """
    runs = current_runs(spark, folder)
    return _together(spark, runs, key, version, only) if runs else None


def merge_latest(spark: SparkSession, updates: DataFrame, folder: str, key: str = "conn_id", version: str = "ingest_ts") -> DataFrame:
    """Merge ``updates`` into the table at ``folder`` and return its rows.

    A newer ``version`` replaces the table's row, an older one is ignored, and merging the same updates again
    changes nothing.  The work follows the delivery, not the table.
    """
    add_delivery(spark, folder, updates, key=key, version=version)
    return read_latest(spark, folder, key, version)
