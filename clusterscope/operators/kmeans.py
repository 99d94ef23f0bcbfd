"""Fitting k-means models.

:func:`lloyd` runs deterministic assign-and-average steps from given centres.
The training rows are first packed into cached blocks.  Each step is one Spark
job: every block is assigned to its nearest centres in a vectorised step, each
partition sends at most k rows of sums, and only k rows come back.  Ties go to
the lower id, a centre without rows keeps its value, and the loop stops early
when no centre moves.

:func:`fit_seeded` chooses its starting centres from a sample drawn by a hash
of each row's key and the seed, then runs :func:`lloyd` with rounded means.
Neither depends on how the rows are partitioned, so equal data and seed give
equal models on any cluster.  :func:`fit_growing` fits several cluster counts
over the same blocks.

A fit reads its training data two or three times, so costly ones should be
materialized first (:func:`clusterscope.catalog.materialize`); caching them,
too, gains little.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterscope.operators import lloyd_step
from clusterscope.operators.assign import Centres

# The Lloyd step runs in Python workers; ship its module by value.
cloudpickle.register_pickle_by_value(lloyd_step)

DEFAULT_K = 10
DEFAULT_MAX_ITER = 20
DEFAULT_SEED = 42
SEED_ROWS = 5_000  # rows among which starting centres are chosen
FIT_DECIMALS = 6  # means are rounded, so the order in which tasks add up does not show


def initial_band_centres(lo: float, hi: float, k: int = DEFAULT_K) -> Centres:
    """``k`` evenly spaced one-dimensional centres: ``lo + (hi - lo)(2i + 1)/(2k)``."""
    return Centres(tuple(range(k)), tuple((lo + (hi - lo) * (2 * i + 1) / (2 * k),) for i in range(k)))


def lloyd(train: DataFrame, features: list[str], init: Centres, max_iter: int = DEFAULT_MAX_ITER,
          metric: str = "euclidean", weight: str | None = None, round_digits: int | None = None) -> Centres:
    """Refine ``init`` with up to ``max_iter`` assign-and-average steps.

    ``weight`` names a column of row multiplicities (for pre-aggregated
    training data); ``round_digits`` rounds each new mean half away from zero.
    Means are the sum divided by the count, in double precision.
    """
    with cached_blocks(train, features, weight) as blocks:
        return _refine(blocks, features, init, max_iter, metric, weight is not None, round_digits)


def _refine(blocks: DataFrame, features: list[str], init: Centres, max_iter: int, metric: str = "euclidean",
            weighted: bool = False, round_digits: int | None = None) -> Centres:
    centres = init
    means = [f"`{c}` / __n" if round_digits is None else f"round(`{c}` / __n, {round_digits})" for c in features]
    means = [f"{m} AS `{c}`" for m, c in zip(means, features)]
    for _ in range(max_iter):
        rows = _step(blocks, features, centres, weighted, metric).selectExpr("__cid", *means).collect()
        moved = {int(r[0]): tuple(float(v) for v in r[1:]) for r in rows}
        vectors = tuple(moved.get(i, v) for i, v in zip(centres.ids, centres.vectors))
        if vectors == centres.vectors:
            break
        centres = Centres(centres.ids, vectors)
    return centres


def packed_blocks(train: DataFrame, features: list[str], weight: str | None = None) -> DataFrame:
    """The features of the training rows, and their weights if any, as blocks for :mod:`lloyd_step`."""
    cols = [F.col(c).cast("double").alias(c) for c in features] + ([F.col(weight).cast("double").alias("__w")] if weight else [])
    return train.select(*cols).mapInArrow(lloyd_step.pack_rows, lloyd_step.BLOCK_SCHEMA)


@contextmanager
def cached_blocks(train: DataFrame, features: list[str], weight: str | None = None) -> Iterator[DataFrame]:
    blocks = packed_blocks(train, features, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _step(blocks: DataFrame, features: list[str], centres: Centres, weighted: bool = False, metric: str = "euclidean",
          with_cost: bool = False) -> DataFrame:
    """One assign-and-sum step: ``__cid, __n, __cost`` and the summed features per non-empty cluster."""
    if metric == "abs" and len(features) != 1:
        raise ValueError("the absolute-difference metric is one-dimensional")
    ids, vectors = list(centres.ids), [list(v) for v in centres.vectors]
    partial = blocks.mapInArrow(
        lambda batches: lloyd_step.assign_and_sum(batches, features, ids, vectors, weighted, metric, with_cost),
        lloyd_step.step_schema(features),
    )
    return partial.groupBy("__cid").agg(*[F.sum(c).alias(c) for c in ("__n", "__cost", *features)])


def cluster_sums(train: DataFrame, features: list[str], centres: Centres) -> dict[int, tuple[int, tuple[float, ...]]]:
    """Per centre that is nearest to some row: how many rows, and the sums of their features."""
    rows = _step(packed_blocks(train, features), features, centres).select("__cid", "__n", *features).collect()
    return {int(r[0]): (int(r[1]), tuple(r)[2:]) for r in rows}


def score_by_key(rows: DataFrame, key: str, features: list[str], centres: Centres) -> DataFrame:
    """``key, cluster_id, distance`` of each row, as :func:`clusterscope.operators.assign.assign` gives them.

    For wide models and many rows: compiled, hundreds of distance terms are
    more than the JVM optimizes.  The features must not be null.
    """
    ids, vectors = list(centres.ids), [list(v) for v in centres.vectors]
    return rows.select(key, *[F.col(c).cast("double").alias(c) for c in features]).mapInArrow(
        lambda batches: lloyd_step.score_batches(batches, ids, vectors),
        f"`{key}` {rows.schema[key].dataType.simpleString()}, cluster_id int, distance double",
    )


def starting_centres(sample: np.ndarray, weights: np.ndarray, k: int, seed: int, given: np.ndarray) -> np.ndarray:
    """The given centres and further rows of the sample, up to ``k`` in all.

    Each row is drawn with odds by its weight and its squared distance to the centres before it.
    """
    draw = np.random.default_rng(seed)
    chosen = list(given)
    odds, nearest = weights.astype(float), np.full(len(sample), np.inf)
    for centre in chosen:
        nearest = np.minimum(nearest, ((sample - centre) ** 2).sum(axis=1))
        odds = weights * nearest
    while len(chosen) < k and odds.sum() > 0:
        at = np.searchsorted(np.cumsum(odds), draw.random() * odds.sum(), side="right").clip(0, len(sample) - 1)
        chosen.append(sample[at])
        nearest = np.minimum(nearest, ((sample - sample[at]) ** 2).sum(axis=1))
        odds = weights * nearest
    return np.array(chosen)


def fit_seeded(train: DataFrame, features: list[str], k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
               seed: int = DEFAULT_SEED, key: str | None = None, weight: str | None = None) -> Centres:
    """Fit Euclidean k-means from a seed, the same on any partitioning.

    ``key`` names a column that tells rows apart (default: the features), by
    whose hash the sample for the starting centres is drawn; ``weight`` a column of row
    multiplicities.  Returns at most ``k`` distinct centres numbered 0.. in
    lexicographic order, within the range of the data.  Fewer come back when
    the data has fewer distinct points.  Raises ``ValueError`` when there is
    no training row.
    """
    with cached_blocks(train, features, weight) as blocks:
        start = _seed_rows(train, features, seed, key, weight)
        ends = _ends(blocks, features, weight is not None)
        return _fit(blocks, features, start, ends, k, max_iter, seed, weight is not None)


def fit_growing(train: DataFrame, features: list[str], counts: tuple[int, ...], max_iter: int = DEFAULT_MAX_ITER,
                seed: int = DEFAULT_SEED, key: str | None = None) -> Iterator[tuple[int, Centres, int, float]]:
    """Fit a model for each cluster count, in order: the count, the centres, the training rows and the cost.

    The cost is the sum of squared distances to the nearest centre.  Each fit
    starts from the centres of the one before and draws only the others, so
    it is no worse.  Otherwise as :func:`fit_seeded`.
    """
    with cached_blocks(train, features) as blocks:
        start, ends, centres = _seed_rows(train, features, seed, key), _ends(blocks, features), None
        for k in counts:
            centres = _fit(blocks, features, start, ends, k, max_iter, seed, given=centres)
            n, cost = _step(blocks, features, centres, with_cost=True).agg(F.sum("__n"), F.sum("__cost")).first()
            yield k, centres, int(n), cost


def _seed_rows(train: DataFrame, features: list[str], seed: int, key: str | None, weight: str | None = None) -> np.ndarray:
    """The sample for the starting centres: the features of each row, then its weight."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    order = F.xxhash64(*([key] if key else features), F.lit(seed))
    rows = train.select(*cols, (F.col(weight) if weight else F.lit(1)).cast("double").alias("__w"), order.alias("__order"))
    sample = np.array([tuple(r)[:-1] for r in rows.orderBy("__order", *features).limit(SEED_ROWS).collect()], dtype=float)
    if not len(sample):
        raise ValueError("no training rows remain: cannot fit k-means")
    return sample


def _ends(blocks: DataFrame, features: list[str], weighted: bool = False) -> np.ndarray:
    """The smallest and the largest value of each feature, as two rows."""
    width = len(features) + weighted
    ends = blocks.mapInArrow(lambda batches: lloyd_step.block_ends(batches, width), lloyd_step.ENDS_SCHEMA)
    rows = sorted(ends.groupBy("position").agg(F.min("low"), F.max("high")).collect())
    return np.array([tuple(r)[1:] for r in rows[: len(features)]]).T


def _fit(blocks: DataFrame, features: list[str], sample: np.ndarray, ends: np.ndarray, k: int, max_iter: int, seed: int,
         weighted: bool = False, given: Centres | None = None) -> Centres:
    start = starting_centres(sample[:, :-1], sample[:, -1], k, seed, np.array(given.vectors if given else []))
    init = Centres(tuple(range(len(start))), tuple(map(tuple, start.tolist())))
    fitted = _refine(blocks, features, init, max_iter, weighted=weighted, round_digits=FIT_DECIMALS)
    found = sorted({tuple(v) for v in np.clip(np.array(fitted.vectors), *ends).tolist()})
    return Centres(tuple(range(len(found))), tuple(found))
