"""Column profiles and the two-sigma trim.

The trim keeps values strictly inside mean +- 2 population standard
deviations (divide by n).  Both bounds are exclusive, so a constant column or
a single value keeps nothing.  The bounds come from one aggregate over the
same data, used as a scalar subquery: the plan stays lazy, no row is joined
to the statistics, and the statistics are computed once per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIGMAS = 2.0


def column_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: ``n`` non-null values, ``mean``, population ``stddev``, ``min_value``, ``max_value``.

    With no non-null value, ``n`` is 0 and the rest are null.
    """
    x = F.col(col)
    return df.agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("stddev"),
        F.min(x).alias("min_value"),
        F.max(x).alias("max_value"),
    )


def sigma_bounds(df: DataFrame, col: str, sigmas: float = SIGMAS) -> tuple[Column, Column]:
    """Lazy scalar bounds ``(mean - k*sd, mean + k*sd)`` of a column's non-null values."""
    x = F.col(col)
    m, s = F.avg(x), F.stddev_pop(x)
    bounds = df.select(
        F.struct((m - F.lit(sigmas) * s).alias("lo"), (m + F.lit(sigmas) * s).alias("hi"))
    ).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def inside_sigma(df: DataFrame, col: str, sigmas: float = SIGMAS, basis: DataFrame | None = None) -> Column:
    """True when ``col`` lies strictly inside mean +- k population sigma.

    The statistics are taken over ``basis`` (default ``df`` itself).  Null
    values, and every value when the statistics are null, give false or null.
    """
    lo, hi = sigma_bounds(basis if basis is not None else df, col, sigmas)
    x = F.col(col)
    return (x > lo) & (x < hi)


def sigma_filter(df: DataFrame, col: str, sigmas: float = SIGMAS, basis: DataFrame | None = None) -> DataFrame:
    """Rows whose ``col`` lies strictly inside mean +- k population sigma; all columns kept."""
    return df.where(inside_sigma(df, col, sigmas, basis))


def grouped_sigma_filter(df: DataFrame, group: str, col: str, sigmas: float = SIGMAS) -> DataFrame:
    """The two-sigma trim applied within each group instead of over the table.

    The per-group statistics are one row per group, pre-aggregated map-side
    and written first, so Spark knows their real size when it plans the join
    back: it broadcasts a small table, and otherwise splits hot groups.
    """
    from clusterscope.catalog import materialize

    x = F.col(col)
    stats = df.groupBy(group).agg(F.avg(x).alias("__m"), F.stddev_pop(x).alias("__s"))
    stats = materialize(df.sparkSession, stats, "group-statistics", cache=False)
    lo = F.col("__m") - F.lit(sigmas) * F.col("__s")
    hi = F.col("__m") + F.lit(sigmas) * F.col("__s")
    return (
        df.where(x.isNotNull())
        .join(stats, on=group, how="inner")
        .where((x > lo) & (x < hi))
        .drop("__m", "__s")
    )


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per column: ``column_name, n, nulls, mean, stddev, min_value, max_value``.

    All columns are profiled in a single aggregate pass; the one wide result
    row is then unpivoted.
    """
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_pop(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__nulls").cast("long").alias("nulls"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").cast("double").alias("min_value"),
            F.col(f"{c}__max").cast("double").alias("max_value"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


def sigma_filter_vectors(df: DataFrame, features: str = "features", index: int = 0, sigmas: float = SIGMAS) -> DataFrame:
    """Rows whose vector component ``index`` passes the two-sigma trim; every column kept, nothing rounded."""
    component = F.get(F.col(features), index)
    with_component = df.withColumn("__component", component)
    return sigma_filter(with_component, "__component", sigmas).drop("__component")


def row_counts(df: DataFrame, keep: Column) -> DataFrame:
    """One row: ``rows`` and ``kept``, the rows for which ``keep`` is true (counted in one pass)."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(keep, F.lit(False))).alias("kept"))
