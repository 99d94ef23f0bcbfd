"""Space-separated coordinates: parsing point files.

Each line is stripped of characters up to U+0020 at both ends and split on
runs of U+0020 spaces only; a tab or a no-break space between numbers is not
a separator, so such a line has a token that is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.numbers import parse_number
from clusterscope.sources.connections import rows_where

_EDGE_PAD = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def point_tokens(line: Column | str) -> Column:
    """The space-separated tokens of a line, after stripping its ends."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(line, _EDGE_PAD, ""), " +", -1)


def parse_point_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Add ``features`` (array<double>): all tokens parsed, null unless every token is a number.

    A blank line yields one empty token and so no point.
    """
    keep = [c for c in lines.columns] if keep is None else keep
    values = F.transform(point_tokens(line_col), lambda t: parse_number(t))
    ok = F.forall(values, lambda v: v.isNotNull())
    return lines.select(*keep, F.when(ok, values).alias("features"))


def usable_points(lines: DataFrame, dims: int | None = None, line_col: str = "line",
                  keep: list[str] | None = None) -> DataFrame:
    """Lines that parse to a point, optionally only those with ``dims`` values."""
    parsed = parse_point_lines(lines, line_col, keep)
    ok = F.col("features").isNotNull()
    if dims is not None:
        ok = ok & (F.size("features") == F.lit(dims))
    return rows_where(parsed, ok, parsed.columns)


def read_points(spark, path: str) -> DataFrame:
    """Read a text file of space-separated points: ``line_id, line, features`` (null when unparsable)."""
    from clusterscope.sources.text import read_lines

    return parse_point_lines(read_lines(spark, path, with_id=True), keep=["line_id", "line"])
