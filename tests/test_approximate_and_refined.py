"""Jobs without exact reference SQL, checked against exact ranks and a brute-force refinement."""

from __future__ import annotations

import duckdb
import numpy as np

from clusterscope.plans import modeling, profiling, scoring
from clusterscope.plans import reference_sql as sql
from clusterscope.schemas import FEATURES
from tests.conftest import data_dir


def duck(folder):
    con = duckdb.connect()
    for t in ["conn_lines", "conn_records", "point_lines", "model_centers"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def assert_rank_error(values, p, value, eps=0.001):
    n = len(values)
    below = int(np.sum(values < value))
    at_or_below = int(np.sum(values <= value))
    assert below <= p * n + eps * n and at_or_below >= p * n - eps * n, (p, value)


def test_quantiles_meet_the_rank_error(spark):
    folder = str(data_dir() / "sf0.01")
    con = duck(folder)
    src = np.array([r[0] for r in con.execute("SELECT src_bytes FROM conn_records WHERE src_bytes IS NOT NULL").fetchall()])
    for row in profiling.approx_src_bytes_quantiles(spark, folder).collect():
        assert row.value in set(src.tolist())
        assert_rank_error(src, row.p, row.value)
    scores = np.array([r[0] for r in con.execute(f"SELECT sqrt(d2) FROM ({scoring._SCORED})").fetchall()])
    for row in scoring.distance_quantiles(spark, folder).collect():
        assert_rank_error(scores, row.p, row.value)


def brute_lloyd(x, centres, steps=20, decimals=None):
    c = np.array(centres, dtype=float)
    for _ in range(steps):
        d = np.zeros((len(x), len(c)))
        for j in range(x.shape[1]):
            d += (x[:, j:j + 1] - c[None, :, j]) ** 2
        best = np.argmin(d, axis=1)
        new = c.copy()
        for i in range(len(c)):
            if (best == i).any():
                mean = x[best == i].mean(axis=0)
                if decimals is not None:
                    mean = np.sign(mean) * np.floor(np.abs(mean) * 10**decimals + 0.5) / 10**decimals
                new[i] = mean
        if np.array_equal(new, c):
            break
        c = new
    return c


def saved(con, model_id):
    rows = con.execute(f"{sql.model(model_id)} ORDER BY cluster_id").fetchall()
    return [r[1] for r in rows]


def test_refined_connection_model_matches_brute_force(spark):
    folder = str(data_dir() / "sf0.001")
    con = duck(folder)
    present = sql.all_features_present()
    rows = con.execute(f"""
        WITH r AS (SELECT * FROM conn_records WHERE {present}),
             s AS (SELECT avg(src_bytes) AS m, stddev_pop(src_bytes) AS sd FROM r)
        SELECT {", ".join(FEATURES)} FROM r, s WHERE src_bytes > m - 2 * sd AND src_bytes < m + 2 * sd""").fetchall()
    want = brute_lloyd(np.array(rows, dtype=float), saved(con, scoring.CONNECTION_MODEL), decimals=6)
    got = np.array([r.center for r in modeling.lloyd_from_saved_centres(spark, folder).orderBy("cluster_id").collect()])
    assert np.allclose(got, want, rtol=0, atol=2e-6)


def test_refined_point_model_matches_brute_force(spark):
    folder = str(data_dir() / "sf0.001")
    con = duck(folder)
    rows = con.execute(f"SELECT features FROM ({_points_sql()}) WHERE len(features) = 2").fetchall()
    x = np.array([r[0] for r in rows], dtype=float)
    want = brute_lloyd(x, saved(con, scoring.POINT_MODEL))
    got = np.array([r.center for r in modeling.lloyd_points_from_saved(spark, folder).orderBy("cluster_id").collect()])
    assert np.allclose(got, want, rtol=1e-12, atol=1e-6)


def _points_sql():
    from clusterscope.plans.ingest import POINTS_SQL

    return POINTS_SQL
