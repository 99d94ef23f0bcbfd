"""One number per line: parsing value files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.numbers import parse_number


def parse_value_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Add ``value``: the line's number as a double, null when it is not one.

    Keeps every line, so callers split usable lines (``value`` not null) from
    the ones to quarantine with a single scan.
    """
    keep = [c for c in lines.columns] if keep is None else keep
    return lines.select(*keep, parse_number(line_col).alias("value"))


def usable_values(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Only the lines whose text is a number, with their ``value``."""
    return parse_value_lines(lines, line_col, keep).where(F.col("value").isNotNull())


def read_numbers(spark, path: str) -> DataFrame:
    """Read a text file of one number per line: ``line_id, line, value`` (value null when unparsable)."""
    from clusterscope.sources.text import read_lines

    return parse_value_lines(read_lines(spark, path, with_id=True), keep=["line_id", "line"])
