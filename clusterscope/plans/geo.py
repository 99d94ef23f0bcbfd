"""Great-circle distances between connection endpoints and between sensors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import table
from clusterscope.functions.geo import EARTH_RADIUS_M, haversine_m
from clusterscope.plans import reference_sql as _sql

CELL_DEGREES = 10
METRES_PER_DEGREE = math.pi * EARTH_RADIUS_M / 180


def geo_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metres between the two ends of each connection, coordinates used as given."""
    pairs = table(spark, tables_dir, "endpoint_pairs")
    return pairs.select("pair_id", haversine_m("src_lon", "src_lat", "dst_lon", "dst_lat").alias("meters"))


def sensor_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metres between every unordered pair of located sensors.

    The output is quadratic in the number of sensors by definition; to find
    the sensors near a place, use :func:`sensors_within_radius`.
    """
    sensors = table(spark, tables_dir, "sensors").where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    located = sensors.select("sensor_id", "lon", "lat")
    a = located.select(F.col("sensor_id").alias("sensor_a"), F.col("lon").alias("lon_a"), F.col("lat").alias("lat_a"))
    b = located.select(F.col("sensor_id").alias("sensor_b"), F.col("lon").alias("lon_b"), F.col("lat").alias("lat_b"))
    joined = a.join(b, F.col("sensor_a") < F.col("sensor_b"), "inner")
    return joined.select("sensor_a", "sensor_b", haversine_m("lon_a", "lat_a", "lon_b", "lat_b").alias("meters"))


def cells_in_reach(lon: str, lat: str, metres: float) -> str:
    """SQL for the grid cells that hold every point within ``metres`` of a place.

    Rows of cells lie ``CELL_DEGREES`` apart in latitude.  Near a pole, or
    where the circle holds one, all cells of a row count; elsewhere the
    longitudes in reach follow from the circle's widest point, and wrap round
    the 180th meridian.
    """
    reach = metres / METRES_PER_DEGREE * (1 + 1e-9)
    across = 360 // CELL_DEGREES
    wide = (f"if(abs({lat}) + {reach}D >= 90, 180D, "
            f"degrees(asin(least(1D, sin(radians({reach}D)) / cos(radians({lat}))))) * (1 + 1e-9D))")
    rows = (f"sequence(cast(floor((greatest({lat} - {reach}D, -90D) + 90) / {CELL_DEGREES}) as int), "
            f"cast(floor((least({lat} + {reach}D, 90D) + 90) / {CELL_DEGREES}) as int))")
    columns = (f"array_distinct(transform(sequence(cast(floor(({lon} - {wide} + 180) / {CELL_DEGREES}) as int), "
               f"cast(floor(({lon} + {wide} + 180) / {CELL_DEGREES}) as int)), x -> pmod(x, {across})))")
    return f"flatten(transform({rows}, y -> transform({columns}, x -> y * {across} + x)))"


def sensors_within_radius(spark: SparkSession, tables_dir: str, metres: float = 1_000_000.0) -> DataFrame:
    """Sensors at most ``metres`` from either end of each connection, with the distance.

    Sensors enter every grid cell they can reach and connection ends the one
    they lie in, so the join is on equal cells and each pair meets once.
    Places with null or out-of-range coordinates are left out.
    """
    located = "lon between -180 and 180 and lat between -90 and 90"
    across = 360 // CELL_DEGREES
    ends = table(spark, tables_dir, "endpoint_pairs").selectExpr(
        "pair_id", "inline(array(struct('src' as side, src_lon as lon, src_lat as lat), struct('dst' as side, dst_lon as lon, dst_lat as lat)))"
    ).where(located)
    ends = ends.selectExpr("*", f"cast(floor((lat + 90) / {CELL_DEGREES}) as int) * {across} + "
                                f"pmod(cast(floor((lon + 180) / {CELL_DEGREES}) as int), {across}) as cell")
    sensors = table(spark, tables_dir, "sensors").where(located).selectExpr(
        "sensor_id", "lon as sensor_lon", "lat as sensor_lat", f"explode({cells_in_reach('lon', 'lat', metres)}) as cell"
    )
    near = ends.join(sensors, "cell").withColumn("meters", haversine_m("lon", "lat", "sensor_lon", "sensor_lat"))
    return near.where(F.col("meters") <= metres).select("pair_id", "side", "sensor_id", "meters")


# Reference queries (DuckDB), used by the test suite to check the jobs above.

ENDPOINT_DISTANCES_SQL = f"""
SELECT pair_id, {_sql.haversine('src_lon', 'src_lat', 'dst_lon', 'dst_lat')} AS meters FROM endpoint_pairs"""

SENSOR_PAIR_METRES_SQL = f"""
SELECT a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, {_sql.haversine('a.lon', 'a.lat', 'b.lon', 'b.lat')} AS meters
FROM sensors a JOIN sensors b ON a.sensor_id < b.sensor_id
WHERE a.lon IS NOT NULL AND a.lat IS NOT NULL AND b.lon IS NOT NULL AND b.lat IS NOT NULL"""

_LOCATED = "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90"

SENSORS_NEAR_ENDS_SQL = f"""
WITH ends AS (
  SELECT pair_id, 'src' AS side, src_lon AS lon, src_lat AS lat FROM endpoint_pairs
  UNION ALL SELECT pair_id, 'dst', dst_lon, dst_lat FROM endpoint_pairs
), near AS (
  SELECT e.pair_id, e.side, s.sensor_id, {_sql.haversine('e.lon', 'e.lat', 's.lon', 's.lat')} AS meters
  FROM (SELECT * FROM ends WHERE {_LOCATED}) e, (SELECT * FROM sensors WHERE {_LOCATED}) s
)
SELECT * FROM near WHERE meters <= 1000000"""
