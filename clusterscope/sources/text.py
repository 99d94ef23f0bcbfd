"""Plain-text outputs: one value or one line of text per row.

Writes run in parallel (one part file per task) unless a single file is
asked for, and never overwrite an existing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, text: Column | str, folder: str, single_file: bool = False) -> None:
    """Write one text line per row into ``folder``; refuses an existing folder.

    ``single_file=True`` funnels the rows through one task to produce one
    part file; only use it for outputs known to be small.
    """
    col = F.col(text) if isinstance(text, str) else text
    out = df.select(col.cast("string").alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(folder)


def read_lines(spark, path: str, with_id: bool = False) -> DataFrame:
    """Read a text file or a folder of part files, one row per line (column ``line``).

    ``with_id`` adds ``line_id``, unique per line and increasing within each
    file split.
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.withColumn("line_id", F.monotonically_increasing_id()) if with_id else df


def write_values(df: DataFrame, column: Column | str, folder: str, single_file: bool = False) -> None:
    """Write one value per line (numbers in their JVM text form), refusing an existing folder."""
    from clusterscope.functions.numbers import jvm_double_text

    col = F.col(column) if isinstance(column, str) else column
    numeric = dict(df.select(col.alias("__v")).dtypes)["__v"] in ("double", "float")
    write_lines(df, jvm_double_text(col) if numeric else col, folder, single_file)
