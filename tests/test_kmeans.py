"""Lloyd steps against a NumPy brute force, and seeded fits by their invariants."""

from __future__ import annotations

import numpy as np
import pytest

from clusterscope.operators import lloyd_step
from clusterscope.operators.assign import Centres, assign
from clusterscope.operators.kmeans import fit_growing, fit_seeded, initial_band_centres, lloyd, score_by_key


def brute_lloyd(x, w, ids, centres, steps, metric="euclidean", decimals=None):
    c = np.array(centres, dtype=float)
    for _ in range(steps):
        if metric == "abs":
            d = np.abs(x[:, :1] - c[None, :, 0])
        else:
            d = np.zeros((len(x), len(c)))
            for j in range(x.shape[1]):
                d += (x[:, j:j + 1] - c[None, :, j]) ** 2
        best = np.argmin(d, axis=1)
        new = c.copy()
        for i in range(len(c)):
            mask = best == i
            if mask.any():
                mean = (x[mask] * w[mask, None]).sum(axis=0) / w[mask].sum()
                new[i] = np.round(mean, decimals) if decimals is not None else mean
        if np.array_equal(new, c):
            break
        c = new
    return c


def test_lloyd_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.integers(0, 50, size=(300, 3)), rng.integers(200, 260, size=(200, 3))]).astype(float)
    init = Centres((0, 1, 2, 3), ((0.0, 0.0, 0.0), (1.0, 1.0, 1.0), (250.0, 250.0, 250.0), (9999.0, 9999.0, 9999.0)))
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(4)
    got = lloyd(df, ["a", "b", "c"], init, max_iter=20, round_digits=6)
    want = brute_lloyd(x, np.ones(len(x)), init.ids, init.vectors, 20, decimals=6)
    assert np.allclose(np.array(got.vectors), want, rtol=0, atol=1e-6)
    assert got.vectors[3] == (9999.0, 9999.0, 9999.0)  # no rows: keeps its value


def test_weighted_one_dimensional_lloyd(spark):
    values = [0, 0, 1, 2, 2, 2, 9, 10, 10, 40, 41, 45]
    hist = {}
    for v in values:
        hist[v] = hist.get(v, 0) + 1
    df = spark.createDataFrame(list(hist.items()), "v long, w long")
    init = initial_band_centres(0.0, 45.0, 3)
    got = lloyd(df, ["v"], init, metric="abs", weight="w")
    want = brute_lloyd(np.array(values, dtype=float)[:, None], np.ones(len(values)), init.ids, init.vectors, 20, "abs")
    assert np.allclose(np.array(got.vectors), want)


def test_fixture_points_from_given_centres(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 10.0), (10.0, 12.0)], "x double, y double")
    got = lloyd(df, ["x", "y"], Centres((0, 1), ((0.0, 0.0), (10.0, 10.0))))
    assert got.vectors == ((0.0, 1.0), (10.0, 11.0))


def test_seeded_fit_invariants(spark):
    rng = np.random.default_rng(1)
    blobs = [rng.normal(loc=c, scale=1.0, size=(60, 2)) for c in [(0, 0), (50, 50), (100, 0)]]
    x = np.vstack(blobs)
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "x double, y double")
    first = fit_seeded(df, ["x", "y"], k=3, seed=7)
    again = fit_seeded(df, ["x", "y"], k=3, seed=7)
    assert first == again
    assert first.ids == (0, 1, 2) and len(set(first.vectors)) == 3
    assert list(first.vectors) == sorted(first.vectors)
    for v in first.vectors:
        assert x[:, 0].min() <= v[0] <= x[:, 0].max() and x[:, 1].min() <= v[1] <= x[:, 1].max()
    assigned = assign(df, ["x", "y"], first)
    assert assigned.count() == len(x)
    # Well separated blobs are recovered: each blob lands in one cluster.
    labels = [r.cluster_id for r in assigned.collect()]
    assert len({labels[i] for i in range(0, 60)}) == 1 and len(set(labels)) == 3


def test_few_distinct_points_give_fewer_centres(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,)], "v double")
    got = fit_seeded(df, ["v"], k=10, seed=3)
    assert 1 <= got.k <= 2 and len(set(got.vectors)) == got.k


def test_empty_training_set_fails_clearly(spark):
    df = spark.createDataFrame([], "v double")
    with pytest.raises(ValueError, match="no training rows"):
        fit_seeded(df, ["v"])


def test_fit_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(9)
    rows = [(i, *map(float, r)) for i, r in enumerate(rng.lognormal(6, 3, size=(900, 3)).round(2))]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    two, seven = (fit_seeded(df.repartition(n), ["a", "b", "c"], k=6, seed=3, key="id") for n in (2, 7))
    assert two == seven and two.k == 6


def test_weights_stand_for_repeated_rows(spark):
    # Two tight groups: wherever the fit starts, it ends at their weighted means.
    df = spark.createDataFrame([(0.0, 3), (4.0, 1), (100.0, 1), (104.0, 1)], "v double, w long")
    assert fit_seeded(df, ["v"], k=2, weight="w").vectors == ((1.0,), (102.0,))


def test_large_models_are_scored(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 90)).round(3)
    centres = Centres(tuple(range(600)), tuple(map(tuple, vectors.tolist())))
    df = spark.createDataFrame([(i, vectors[i].tolist()) for i in (0, 77, 599)], "id int, v array<double>")
    assert all(r.id == r.cluster_id and r.distance == 0 for r in assign(df, "v", centres).collect())


def test_fits_do_not_read_their_rows_at_each_step(spark):
    rng = np.random.default_rng(4)
    rows = [tuple(map(float, r)) for r in rng.lognormal(6, 3, size=(600, 2)).round(2)]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    df = spark.createDataFrame(rows, "a double, b double").mapInPandas(counted, "a double, b double")
    found = list(fit_growing(df, ["a", "b"], (1, 4, 8)))
    costs = [cost for _, _, _, cost in found]
    assert [(k, c.k, n) for k, c, n, _ in found] == [(1, 1, 600), (4, 4, 600), (8, 8, 600)] and costs == sorted(costs, reverse=True)
    x = np.array(rows)
    for _, centres, _, cost in found:
        assert cost == pytest.approx(((x[:, None] - np.array(centres.vectors)) ** 2).sum(axis=2).min(axis=1).sum())
    assert 600 <= read.value <= 2 * 600


def test_close_calls_between_centres_follow_the_exact_distances():
    rng = np.random.default_rng(6)
    x = rng.integers(0, 5, size=(3, 4000)).astype(float) + np.array([[1e9], [0.0], [0.1]])
    c = np.vstack([x[:, :40].T, x[:, :3].T, rng.normal(size=(5, 3))])
    found = lloyd_step.members(x, c)
    assert (found.sum(axis=0) == 1).all()
    assert (found.argmax(axis=0) == np.argmin(lloyd_step.squared_distances(x, c), axis=0)).all()


def test_scores_by_key_equal_the_compiled_ones(spark):
    rng = np.random.default_rng(8)
    names = [f"v{i}" for i in range(12)]
    rows = [(i, *map(float, r)) for i, r in enumerate(rng.lognormal(4, 3, size=(500, 12)))]
    df = spark.createDataFrame(rows, "id long, " + ", ".join(f"{n} double" for n in names)).repartition(3)
    # Ids out of order and a centre given twice: the lower id wins.
    centres = Centres((7, 2, 5, 3), tuple(rows[i][1:] for i in (10, 20, 10, 30)))
    got = sorted(score_by_key(df, "id", names, centres).collect())
    assert got == sorted(assign(df, names, centres).select("id", "cluster_id", "distance").collect())
    assert got[10].cluster_id == 5 and got[10].distance == 0
