"""Keeping the latest delivered version of each record.

Typed connection records can arrive more than once: exact redeliveries, and
corrections that come later with a newer ``ingest_ts``.  The latest version
of a key is the row with the greatest ``ingest_ts``; rows equal in key and
``ingest_ts`` are copies, so no tie is left to break.

The reduction is an aggregate (``max_by`` over the whole row), not a window:
each task first keeps one row per key from its own input, so a key that
arrives millions of times never has to be sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tidy_text(c: str):
    """Strip characters up to U+0020 from both ends and lower-case ASCII letters."""
    stripped = F.regexp_replace(F.col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")
    return F.translate(stripped, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def latest_versions(records: DataFrame, key: str = "conn_id", version: str = "ingest_ts") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``, all columns kept in order."""
    others = [c for c in records.columns if c != key]
    latest = records.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("__row"))
    return latest.select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c) for c in records.columns])


def duplicate_report(records: DataFrame, key: str = "conn_id", version: str = "ingest_ts") -> DataFrame:
    """Keys on more than one row: copies, distinct versions, first and last version."""
    return (
        records.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.col(version)).alias("versions"),
            F.min(version).alias(f"first_{version}"),
            F.max(version).alias(f"last_{version}"),
        )
        .where(F.col("copies") > F.lit(1))
    )
