"""Summaries of assigned and scored rows: ranges, sizes, counts and top rows.

All of them aggregate with partial (map-side) combination, so the shuffle
carries at most one row per group per task and a hot group never has to fit
in one task.  Ranking happens only after the data has been reduced to a few
rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranges(assigned: DataFrame, value_col: str, cluster_col: str = "cluster_id") -> DataFrame:
    """Per cluster with at least one value: ``cluster_id, n, min_value, max_value``."""
    x = F.col(value_col)
    return assigned.groupBy(cluster_col).agg(
        F.count(x).alias("n"), F.min(x).cast("double").alias("min_value"), F.max(x).cast("double").alias("max_value")
    )


def with_position(small: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows 1.. by ``order``.

    Meant for results already reduced to a handful of rows (one per cluster
    or a top-k): the numbering runs in a single partition.
    """
    return small.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ordered_by_min(ranges: DataFrame, tie: str = "cluster_id") -> DataFrame:
    """Cluster ranges numbered and sorted by ascending minimum, ties by ``tie``."""
    return with_position(ranges, [F.col("min_value").asc(), F.col(tie).asc()]).orderBy("position")


def cluster_sizes(assigned: DataFrame, ids: list[int] | None = None, cluster_col: str = "cluster_id") -> DataFrame:
    """Rows per cluster.  With ``ids``, every listed cluster appears, empty ones with 0."""
    sizes = assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n"))
    if ids is None:
        return sizes
    spark = assigned.sparkSession
    all_ids = spark.createDataFrame([(int(i),) for i in ids], f"{cluster_col} int")
    return all_ids.join(sizes, on=cluster_col, how="left").select(
        cluster_col, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )


def top_rows(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n in ``rank``.

    Each task keeps only its own best ``n`` rows before anything moves, so
    this never sorts the whole table.
    """
    return with_position(df.orderBy(*order).limit(n), order, rank).orderBy(rank)


def top_rows_per_group(df: DataFrame, group: str, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered in ``rank``.

    A rank filter over a window lets Spark cut each group to its best ``n``
    rows inside every task before the shuffle, so a hot group sends no more
    than ``n`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= F.lit(n))


def zero_normalized(c: Column) -> Column:
    """The same double with -0.0 turned into 0.0."""
    return F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)


def vector_counts(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """How often each distinct vector occurs: ``features array<double>, n``.

    Vectors compare element by element with -0.0 equal to 0.0.  Grouping on
    the separate columns keeps the aggregate in fixed-width hash buffers.
    """
    normal = [zero_normalized(F.col(c).cast("double")).alias(f"__c{i}") for i, c in enumerate(cols)]
    grouped = df.select(*normal).groupBy(*[f"__c{i}" for i in range(len(cols))]).agg(F.count(F.lit(1)).alias("n"))
    return grouped.select(F.array(*[F.col(f"__c{i}") for i in range(len(cols))]).alias(out), "n")


def global_rank(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n by ``order`` without moving them into one task.

    Rows are range-partitioned and sorted on the ordering, each partition
    numbers its own rows, and a small table of per-partition counts (one row
    per partition) gives every partition its starting offset.  The sorted
    rows are written to the shared folder first, so both passes see the
    same partitioning.
    """
    from clusterscope.catalog import materialize

    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    stored = materialize(spark, ranged.withColumn("__part", F.spark_partition_id()), "global-rank", cache=False)
    # Each written part keeps its rows in order; rank inside a part, then offset.
    in_part = Window.partitionBy("__part").orderBy(*order)
    numbered = stored.withColumn("__i", F.row_number().over(in_part))
    counts = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__c"))
    offsets = counts.withColumn(
        "__off", F.coalesce(F.sum("__c").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("__part", "__off")
    ranked = numbered.join(F.broadcast(offsets), on="__part")
    return ranked.withColumn(name, (F.col("__off") + F.col("__i")).cast("int")).drop("__part", "__i", "__off")


def total_below(df: DataFrame, key: str, value: str, name: str = "below") -> DataFrame:
    """Add the sum of ``value`` over all rows whose ``key`` is smaller; keys are distinct.

    Works like :func:`global_rank`: each range partition adds up its own rows, and one total per partition
    gives the others their start.
    """
    from clusterscope.catalog import materialize

    ranged = df.repartitionByRange(F.col(key)).withColumn("__part", F.spark_partition_id())
    stored = materialize(df.sparkSession, ranged, "running-total", cache=False)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("__part").agg(F.sum(value).alias("__total"))
    starts = totals.select("__part", F.coalesce(F.sum("__total").over(before.orderBy("__part")), F.lit(0)).alias("__start"))
    inside = F.coalesce(F.sum(value).over(before.partitionBy("__part").orderBy(key)), F.lit(0))
    # One row per partition of the sort: as many as there are shuffle partitions.
    return stored.withColumn("__inside", inside).join(F.broadcast(starts), "__part").withColumn(
        name, F.col("__start") + F.col("__inside")).drop("__part", "__start", "__inside")
