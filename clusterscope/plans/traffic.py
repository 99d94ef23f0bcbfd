"""Traffic over time: sudden floods of connections, and how late records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, table
from clusterscope.operators.versions import latest_versions
from clusterscope.plans import reference_sql as _sql
from clusterscope.plans.scoring import records

DAY = 24  # hours an hour is compared with
ALLOWED_MINUTES = (0, 1, 10, 60, 360, 1_440, 2_880, 4_320, 5_760)


def spikes(hours: DataFrame) -> DataFrame:
    """Hours whose count exceeds mean plus two population sigma of the same sensor's day before.

    ``hours`` has ``sensor_id``, ``hour`` (a running number) and ``n``, one row per hour with connections; others
    count 0.  Hours less than a day after the earliest one of any sensor are not judged.  The comparison
    is made in whole numbers, so no rounding decides it.  Adds ``mean_before`` and ``stddev_before``.
    """
    before = Window.partitionBy("sensor_id").orderBy("hour").rangeBetween(-DAY, -1)
    total = F.coalesce(F.sum("n").over(before), F.lit(0)).cast("decimal(19,0)")
    squares = F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)).cast("decimal(19,0)")
    # DAY times the excess over the mean, and DAY squared times the variance.
    rows = hours.withColumns({"__total": total, "__squares": squares, "__first": hours.agg(F.min("hour")).scalar()})
    rows = rows.withColumns({"__excess": F.col("n") * DAY - F.col("__total"), "__spread": F.col("__squares") * DAY - F.col("__total") * F.col("__total")})
    found = rows.where("__excess > 0 and __excess * __excess > 4 * __spread").where(F.col("hour") - DAY >= F.col("__first"))
    return found.select(*hours.columns, (F.col("__total").cast("double") / DAY).alias("mean_before"),
                        (F.sqrt(F.col("__spread").cast("double")) / DAY).alias("stddev_before"))


def traffic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a sensor saw far more connections than in the day before, by latest versions."""
    latest = latest_versions(records(spark, tables_dir).select("conn_id", "ingest_ts", "sensor_id", "ts"))
    hour = F.floor(F.unix_micros("ts") / 3_600_000_000).cast("long")
    hours = materialize(spark, latest.groupBy("sensor_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n")), "hourly-traffic", cache=False)
    sensors = table(spark, tables_dir, "sensors").select("sensor_id", "site").dropDuplicates(["sensor_id"])
    return spikes(hours).join(sensors, "sensor_id", "left").select(
        "sensor_id", F.timestamp_seconds(F.col("hour") * 3_600).alias("hour_start"), "site", "n", "mean_before", "stddev_before")


def with_delay(rows: DataFrame) -> DataFrame:
    """Add ``delay``: how far each row's ``ts`` lies behind the greatest one that arrived before it, at least 0.

    ``ts`` and ``arrived`` are whole numbers.  Rows are sorted into ranges of arrival; each range finds its own
    greatest values so far, and one value per range tells the later ones what came before.
    """
    ranged = rows.repartitionByRange("arrived").withColumn("__part", F.spark_partition_id())
    stored = materialize(rows.sparkSession, ranged, "arrivals", cache=False)
    earlier = Window.partitionBy("__part").orderBy("arrived").rangeBetween(Window.unboundedPreceding, -1)
    tops = stored.groupBy("__part").agg(F.max("ts").alias("__top"))
    before = F.max("__top").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the sort: as many as there are shuffle partitions.
    known = stored.withColumn("__inside", F.max("ts").over(earlier)).join(F.broadcast(tops.select("__part", before.alias("__before"))), "__part")
    delay = F.coalesce(F.greatest(F.greatest("__inside", "__before") - F.col("ts"), F.lit(0)), F.lit(0))
    return known.withColumn("delay", delay).select(*rows.columns, "delay")


def choose_watermark(spark: SparkSession, tables_dir: str, allowed: tuple[int, ...] = ALLOWED_MINUTES) -> DataFrame:
    """For each allowed delay in minutes: the records, and the whole connections, that a stream would lose."""
    rows = records(spark, tables_dir).select("conn_id", F.unix_micros("ts").alias("ts"), F.unix_micros("ingest_ts").alias("arrived"))
    late = [F.col("delay") > minutes * 60_000_000 for minutes in allowed]
    connections = with_delay(rows).groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("delay").alias("delay"), *[F.count_if(is_late).alias(f"lost{i}") for i, is_late in enumerate(late)])
    totals = connections.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.array(*[
        F.struct(F.lit(minutes).alias("allowed_minutes"), F.coalesce(F.sum(f"lost{i}"), F.lit(0)).alias("lost"), F.count_if(late[i]).alias("connections_lost"))
        for i, minutes in enumerate(allowed)]).alias("delays"))
    return totals.select("n", F.inline("delays")).select("allowed_minutes", "n", "lost", "connections_lost")


# Reference queries (DuckDB), used by the test suite to check the jobs above.

TRAFFIC_SPIKES_SQL = f"""
WITH h AS (SELECT sensor_id, CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS hour, count(*) AS n FROM ({_sql.latest_records()}) GROUP BY 1, 2),
     b AS (SELECT a.sensor_id, a.hour, a.n, d.back, coalesce(p.n, 0) AS m
           FROM h a CROSS JOIN (SELECT unnest(range(1, {DAY + 1})) AS back) d
           LEFT JOIN h p ON p.sensor_id = a.sensor_id AND p.hour = a.hour - d.back
           WHERE a.hour - {DAY} >= (SELECT min(hour) FROM h)),
     s AS (SELECT sensor_id, hour, n, avg(m) AS mean_before, stddev_pop(m) AS stddev_before FROM b GROUP BY 1, 2, 3)
SELECT s.sensor_id, make_timestamp(hour * 3600000000) AS hour_start, x.site, n, mean_before, stddev_before
FROM s LEFT JOIN (SELECT sensor_id, any_value(site) AS site FROM sensors GROUP BY 1) x ON x.sensor_id = s.sensor_id
WHERE n > mean_before + 2 * stddev_before + 1e-9"""

LOST_BY_DELAY_SQL = f"""
WITH r AS (SELECT conn_id, epoch_us(ts) AS t, epoch_us(ingest_ts) AS a FROM conn_records),
     d AS (SELECT conn_id, greatest(coalesce(max(t) OVER (ORDER BY a RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS delay FROM r),
     k AS (SELECT CAST(unnest([{", ".join(map(str, ALLOWED_MINUTES))}]) AS BIGINT) AS allowed_minutes),
     c AS (SELECT conn_id, min(delay) AS delay FROM d GROUP BY 1)
SELECT CAST(allowed_minutes AS INTEGER) AS allowed_minutes, (SELECT count(*) FROM d) AS n,
       (SELECT count(*) FROM d WHERE delay > allowed_minutes * 60000000) AS lost,
       (SELECT count(*) FROM c WHERE delay > allowed_minutes * 60000000) AS connections_lost
FROM k"""
