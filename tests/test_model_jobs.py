"""Jobs whose centres are not fixed, checked by the properties every right answer has."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clusterscope.catalog import table
from clusterscope.operators.reports import global_rank
from clusterscope.plans import anomalies, banding, modeling
from clusterscope.schemas import FEATURES
from clusterscope.sources.models import collect_centres, load_model


def check_centres(centres, low, high, max_k=10):
    ids = [r.cluster_id for r in centres]
    assert ids == list(range(len(ids))) and 1 <= len(ids) <= max_k
    vectors = [tuple(np.atleast_1d(r.center)) for r in centres]
    assert len(set(vectors)) == len(vectors)
    for v in vectors:
        assert np.all(np.array(v) >= np.array(low) - 1e-9) and np.all(np.array(v) <= np.array(high) + 1e-9)


def test_band_model_is_valid_and_reloads(spark, small_tables, scratch):
    model = banding.build_band_model(spark, small_tables, out_dir=f"{scratch}/bands").orderBy("cluster_id").collect()
    values = banding.trimmed_rounded(
        banding.usable_values(banding.value_file(spark, small_tables), keep=["line_id"]), "value"
    ).agg(F.min("value"), F.max("value")).first()
    check_centres(model, [values[0]], [values[1]])
    reloaded = collect_centres(load_model(spark, f"{scratch}/bands"))
    assert [v[0] for v in reloaded.vectors] == [r.center for r in model]


def test_point_model_is_valid(spark, small_tables, scratch):
    model = modeling.cluster_points(spark, small_tables, out_dir=f"{scratch}/points").orderBy("cluster_id").collect()
    pts = modeling.point_rows(spark, small_tables).where("usable").agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    check_centres(model, [pts[0], pts[1]], [pts[2], pts[3]])
    assert spark.read.parquet(f"{scratch}/points/first_points").count() == 10


def test_connection_model_is_repeatable(spark, small_tables, scratch):
    first = modeling.fit_kmeans_connections(spark, small_tables, out_dir=f"{scratch}/a").orderBy("cluster_id").collect()
    again = modeling.fit_kmeans_connections(spark, small_tables, out_dir=f"{scratch}/b").orderBy("cluster_id").collect()
    assert [tuple(r.center) for r in first] == [tuple(r.center) for r in again]
    rows = table(spark, small_tables, "conn_records").select(*FEATURES).dropna().collect()
    x = np.array([list(r) for r in rows])
    check_centres(first, x.min(axis=0), x.max(axis=0))


def test_anomaly_job_scores_against_its_own_centres(spark, small_tables, scratch):
    run = f"{scratch}/anomalies"
    scores = {r.line_id: (r.cluster_id, r.distance) for r in anomalies.detect_anomalies(spark, small_tables, out_dir=run).collect()}
    centres = collect_centres(load_model(spark, f"{run}/centres"))
    c = np.array(centres.vectors)
    valid = spark.read.parquet(f"{run}/parsed").where("outcome = 'valid'").select("line_id", *FEATURES).collect()
    assert len(valid) == len(scores)
    for r in valid:
        x = np.array([r[f] for f in FEATURES])
        d = ((x[None, :] - c) ** 2).sum(axis=1)
        cid, dist = scores[r.line_id]
        assert d[cid] <= d.min() * (1 + 1e-12) + 1e-9
        assert abs(dist - np.sqrt(d[cid])) <= 1e-6 * max(1.0, dist)
    summary = spark.read.parquet(f"{run}/summary").first()
    assert summary.valid_lines == len(valid) and 0 < summary.kept_lines <= summary.valid_lines
    top = spark.read.parquet(f"{run}/top_anomalies").orderBy("rank").collect()
    assert len(top) == 10 and all(a.distance >= b.distance for a, b in zip(top, top[1:]))
    sizes = spark.read.parquet(f"{run}/cluster_sizes").agg(F.sum("n")).first()[0]
    assert sizes == len(valid)


def test_global_rank_matches_a_sort(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), float(v)) for i, v in enumerate(rng.integers(0, 20, size=2000))]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    ranked = global_rank(df, [F.col("v").asc(), F.col("id").asc()], partitions=5).collect()
    want = {r[0]: pos for pos, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])), start=1)}
    assert {r.id: r.position for r in ranked} == want
