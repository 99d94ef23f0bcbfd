"""Great-circle distance: radius, coordinate order, antipodes and nulls."""

from __future__ import annotations

import math

from clusterscope.functions.geo import EARTH_RADIUS_M, haversine_m

CASES = [
    ((0, 0, 0, 0), 0.0),
    ((0, 0, 1, 0), 111318.845),
    ((0, 60, 1, 60), 55658.893),
    ((179.5, 0, -179.5, 0), 111318.845),
    ((0, 0, 0, 90), 10018696.052),
    ((0, 0, 180, 0), 20037392.104),
    ((0, 8, 180, -8), 20037392.104),
]


def test_fixed_pairs(spark):
    rows = [tuple(float(v) for v in pts) for pts, _ in CASES] + [(None, 0.0, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "lon1 double, lat1 double, lon2 double, lat2 double")
    got = [r[0] for r in df.select(haversine_m("lon1", "lat1", "lon2", "lat2")).collect()]
    for (pts, want), value in zip(CASES, got):
        tol = 1.0 if want > 2e7 else 1e-3
        assert abs(value - want) <= tol, (pts, value)
    assert got[-1] is None


def test_symmetric_and_bounded(spark):
    import random

    random.seed(3)
    rows = [(random.uniform(-200, 200), random.uniform(-100, 100), random.uniform(-200, 200), random.uniform(-100, 100))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    for r in df.select(haversine_m("a", "b", "c", "d").alias("x"), haversine_m("c", "d", "a", "b").alias("y")).collect():
        assert not math.isnan(r.x) and r.x <= math.pi * EARTH_RADIUS_M + 0.01
        assert math.isclose(r.x, r.y, rel_tol=1e-9, abs_tol=1e-6)
