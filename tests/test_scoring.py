"""Nearest-centre assignment, distances, sizes, counts and trims on fixed examples."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from clusterscope.operators.assign import Centres, assign, last_feature_gap, nearest
from clusterscope.operators.reports import cluster_sizes, top_rows, vector_counts
from clusterscope.operators.stats import grouped_sigma_filter, sigma_filter
from clusterscope.plans.scoring import score_present, service_anomaly_summary, top_anomalies_per_sensor
from clusterscope.schemas import FEATURES

CENTRES = Centres((0, 1), ((0.0, 0.0), (10.0, 0.0)))
POINTS = [(1, 3.0, 4.0), (2, 3.0, 4.0), (3, 5.0, 0.0), (4, 10.0, 1.0), (5, 110.0, 0.0)]


@pytest.fixture()
def points(spark):
    return spark.createDataFrame(POINTS, "id long, x double, y double")


def test_assignment_and_scores(points):
    scored = assign(points, ["x", "y"], CENTRES).withColumn("gap", last_feature_gap("y", "cluster_id", CENTRES))
    got = {r.id: (r.cluster_id, r.distance, r.gap) for r in scored.collect()}
    assert got == {1: (0, 5.0, 4.0), 2: (0, 5.0, 4.0), 3: (0, 5.0, 0.0), 4: (1, 1.0, 1.0), 5: (1, 100.0, 0.0)}


def test_array_form_matches_columns(points):
    arr = points.select("id", F.array("x", "y").alias("v"), "x", "y")
    rows = arr.select("id", nearest(["x", "y"], CENTRES).alias("a"), nearest("v", CENTRES).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_sizes_counts_and_top_rows(spark, points):
    assigned = assign(points, ["x", "y"], CENTRES)
    assert {r.cluster_id: r.n for r in cluster_sizes(assigned, [0, 1, 2]).collect()} == {0: 3, 1: 2, 2: 0}
    counts = {tuple(r.features): r.n for r in vector_counts(points, ["x", "y"]).collect()}
    assert counts[(3.0, 4.0)] == 2 and len(counts) == 4
    top = top_rows(assigned, 2, [F.col("distance").desc(), F.col("id").asc()]).collect()
    assert [(r["rank"], r.id) for r in top] == [(1, 5), (2, 1)]


def test_equal_centres_resolve_to_lower_id(spark):
    centres = Centres((0, 3, 8), ((5.0,), (1.0,), (1.0,)))
    df = spark.createDataFrame([(1.0,), (0.0,), (3.0,)], "v double")
    # 3.0 is as far from 5.0 (id 0) as from 1.0 (ids 3 and 8): the lowest id wins.
    assert [r.cluster_id for r in assign(df, ["v"], centres, distance=None).collect()] == [3, 3, 0]
    assert [r.cluster_id for r in assign(df, ["v"], centres, metric="abs", distance=None).collect()] == [3, 3, 0]


def test_split_form_gives_the_same_result(spark):
    rng = random.Random(7)
    # Ids out of order, two equal centres, and one that is met exactly.
    vectors = [tuple(rng.uniform(-1e3, 1e3) for _ in range(3)) for _ in range(4)]
    centres = Centres((8, 2, 5, 4, 0), (*vectors, vectors[1]))
    rows = [tuple(rng.uniform(-1e3, 1e3) for _ in range(3)) for _ in range(500)] + vectors
    rows += [(None, 1.0, 2.0), (None, None, None), (float("nan"), 1.0, 2.0), (1.0, float("-inf"), 2.0), (-0.0, 0.0, 1e300)]
    df = spark.createDataFrame(rows, "x double, y double, z double")
    both = df.select(*[nearest(["x", "y", "z"], centres, split=split).alias(f"s{split:d}") for split in (False, True)])
    assert both.where("not s0 <=> s1").count() == 0
    assert {r.s1.cluster_id for r in both.collect()} == {0, 4, 5, 8}


@pytest.mark.parametrize("used", [["cluster_id", "distance"], ["cluster_id"]])
def test_scoring_code_is_short_enough_to_be_compiled(spark, used):
    rng = random.Random(7)
    centres = Centres(tuple(range(10)), tuple(tuple(rng.uniform(0, 1e6) for _ in FEATURES) for _ in range(10)))
    records = spark.range(4).select("id", *[F.when(F.col("id") > 0, F.rand(i)).alias(c) for i, c in enumerate(FEATURES)])
    scored = score_present(records, centres).select("id", *used)
    code = spark._jvm.PythonSQLUtils.explainString(scored._jdf.queryExecution(), "codegen")
    # The JVM leaves methods above 8,000 bytes to its interpreter.
    assert max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)) < 8000
    # Nor does it compile methods with very many parameters: one value per feature, and no null flags.
    parameters = [signature.split(",") for signature in re.findall(r"void project_subExpr_\d+\((.*?)\)", code)]
    assert parameters and max(map(len, parameters)) <= len(FEATURES)
    assert [r.cluster_id is None for r in scored.orderBy("id").collect()] == [True, False, False, False]


def test_rows_without_a_feature_get_no_score(spark):
    centres = Centres((3, 1), ((0.0,) * 37, (10.0,) + (0.0,) * 36))
    rows = [(1, 9.0, 0.0), (2, None, 0.0), (3, 0.0, None), (4, None, None), (5, float("nan"), 0.0), (6, 5.0, 0.0)]
    df = spark.createDataFrame(rows, "id long, first double, last double").select(
        "id", F.col("first").alias(FEATURES[0]), *[F.lit(0.0).alias(c) for c in FEATURES[1:-1]], F.col("last").alias(FEATURES[-1])
    )
    scored = score_present(df, centres)
    assert scored.columns == [*df.columns, "cluster_id", "distance"]
    got = {r.id: (r[FEATURES[0]], r.cluster_id, r.distance) for r in scored.collect()}
    assert str(got.pop(5)) == "(nan, 1, nan)"
    assert got == {1: (9.0, 1, 1.0), 2: (None, None, None), 3: (0.0, None, None), 4: (None, None, None), 6: (5.0, 1, 5.0)}


def test_latest_version_jobs_move_only_what_they_use(spark, scratch):
    early, late = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 11)
    rows = [
        (1, 7, early, early, "http", 90.0), (1, 7, early, late, " HTTP", 2.0),  # corrected
        (2, 7, early, early, "http", 5.0), (2, 7, early, early, "http", 5.0),  # delivered twice
        (3, 7, early, early, "smtp", 60.0), (3, 7, early, late, "smtp", None),  # the correction lacks a feature
        (4, None, None, early, None, 3.0), (5, 7, early, None, "http", 70.0),  # no sensor; no arrival
        (6, 7, early, early, "ftp", 5.0), (7, 7, early, early, "ftp", 1.0),
    ]
    records = spark.createDataFrame(
        rows, f"conn_id long, sensor_id long, ts timestamp, ingest_ts timestamp, service string, {FEATURES[0]} double"
    )
    records.select("*", *[F.lit(0.0).alias(c) for c in FEATURES[1:]]).write.parquet(f"{scratch}/conn_records.parquet")
    centres = [(502, 0, [0.0] * 37), (502, 1, [100.0] + [0.0] * 36)]
    spark.createDataFrame(centres, "model_id int, cluster_id int, center array<double>").write.parquet(
        f"{scratch}/model_centers.parquet")

    top, services = top_anomalies_per_sensor(spark, scratch), service_anomaly_summary(spark, scratch)
    assert {tuple(r) for r in top.collect()} == {(7, 1, 2, 0, 5.0), (7, 2, 6, 0, 5.0), (7, 3, 1, 0, 2.0), (None, 1, 4, 0, 3.0)}
    assert {tuple(r) for r in services.collect()} == {("http", 2, 3.5, 5.0), ("ftp", 2, 3.0, 5.0), (None, 1, 3.0, 3.0)}
    for job, used in ((top, "sensor_id"), (services, "service")):
        moved = re.search(r"max_by\(struct\((.*?)\)", job._jdf.queryExecution().optimizedPlan().toString())[1]
        assert re.findall(r"(\w+), \w+#", moved) == ["ingest_ts", used, "cluster_id", "distance"]


def test_negative_zero_counts_with_zero(spark):
    df = spark.createDataFrame([(0.0, 1.0), (-0.0, 1.0)], "a double, b double")
    rows = vector_counts(df, ["a", "b"]).collect()
    assert len(rows) == 1 and rows[0].n == 2 and str(rows[0].features[0]) == "0.0"


@pytest.mark.parametrize(
    "values,kept",
    [
        ([1, 2, 3, 4, 5, 6, 7, 8, 9, 100], [1, 2, 3, 4, 5, 6, 7, 8, 9]),
        ([0, 0, 0, 0, 1, 4], [0, 0, 0, 0, 1]),
        ([0, 0, 0, 0, 5], [0, 0, 0, 0]),
        ([7, 7, 7], []),
    ],
)
def test_two_sigma_trim(spark, values, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "v double").coalesce(1)
    assert sorted(r.v for r in sigma_filter(df, "v").collect()) == [float(v) for v in kept]


def test_trim_within_groups(spark):
    rows = [("a", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]] + [("b", 7.0)] * 3 + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g, r.v) for r in grouped_sigma_filter(df, "g", "v").collect())
    assert got == [("a", float(v)) for v in range(1, 10)]
