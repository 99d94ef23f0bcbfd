"""Cluster member lines: ``ID|~|v1,v2,...``.

A line is valid when it contains the literal separator ``|~|``, the text
before the first separator is a plain decimal integer within int range
(optional minus, no spaces or letters), and the text after it, up to any
next separator, splits on commas into numbers.  An empty list (``3|~|``) has
one empty element and is therefore malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.numbers import jvm_double_text, parse_number
from clusterscope.sources.connections import rows_where

SEPARATOR = "|~|"


def parse_member_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Add ``cluster_id`` (int) and ``members`` (array<double>), both null on malformed lines."""
    keep = [c for c in lines.columns] if keep is None else keep
    line = F.col(line_col)
    sep = F.lit(SEPARATOR)
    has_sep = F.instr(line, SEPARATOR) > 0
    id_text = F.split_part(line, sep, F.lit(1))
    body = F.split_part(line, sep, F.lit(2))
    cluster_id = F.when(id_text.rlike(r"^-?[0-9]+\z"), id_text.try_cast("int"))
    members = F.transform(F.split(body, ",", -1), lambda t: parse_number(t))
    ok = has_sep & cluster_id.isNotNull() & F.forall(members, lambda v: v.isNotNull())
    return lines.select(*keep, F.when(ok, cluster_id).alias("cluster_id"), F.when(ok, members).alias("members"))


def valid_member_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Only well-formed member lines."""
    parsed = parse_member_lines(lines, line_col, keep)
    return rows_where(parsed, F.col("cluster_id").isNotNull(), parsed.columns)


def member_line_text(cluster_id: str = "cluster_id", members: str = "members"):
    """Render ``ID|~|v1,v2,...`` with values printed the JVM way."""
    return F.concat(
        F.col(cluster_id).cast("string"), F.lit(SEPARATOR),
        F.array_join(F.transform(F.col(members), lambda v: jvm_double_text(v)), ","),
    )


def read_cluster_members(spark, path: str) -> DataFrame:
    """Read member-line files: ``line_id, line, cluster_id, members`` (nulls on malformed lines)."""
    from clusterscope.sources.text import read_lines

    return parse_member_lines(read_lines(spark, path, with_id=True), keep=["line_id", "line"])


def write_cluster_members(members: DataFrame, folder: str) -> None:
    """Write one ``ID|~|v1,v2,...`` line per row of ``(cluster_id, members)``; refuses an existing folder."""
    from clusterscope.sources.text import write_lines

    write_lines(members, member_line_text(), folder)
