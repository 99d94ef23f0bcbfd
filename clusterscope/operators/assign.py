"""Nearest-centre assignment and distance scoring.

A model is a small list of centres.  Its values are compiled into the
scoring expression as literals, so scoring a row is plain arithmetic inside
whole-stage code generation: no join, no Python, and nothing per row beyond
k squared distances.  The centre with the smallest distance wins, and an exact
tie goes to the lower cluster id (distances are compared as
``struct(distance, cluster_id)``).

Distances compare squared sums, so no precision is lost to the square root.
The Euclidean score is the square root of the winning squared sum, summed
over the dimensions in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Centres:
    """The centres of a k-means model, with their cluster ids."""

    ids: tuple[int, ...]
    vectors: tuple[tuple[float, ...], ...]

    def __post_init__(self):
        if not self.ids:
            raise ValueError("a model needs at least one centre")
        if len(self.ids) != len(self.vectors):
            raise ValueError("one id per centre is required")
        widths = {len(v) for v in self.vectors}
        if len(widths) != 1:
            raise ValueError(f"centres differ in dimension: {sorted(widths)}")

    @property
    def dims(self) -> int:
        return len(self.vectors[0])

    @property
    def k(self) -> int:
        return len(self.ids)

    def as_rows(self) -> list[tuple[int, list[float]]]:
        return [(i, list(v)) for i, v in zip(self.ids, self.vectors)]


def _cols(features) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in features]


def array_items(array_col: str | Column, dims: int) -> list[Column]:
    """The first ``dims`` elements of an array column, as separate columns."""
    a = F.col(array_col) if isinstance(array_col, str) else array_col
    return [F.get(a, j).cast("double") for j in range(dims)]


def feature_at(vector: str | Column, index: int) -> Column:
    """Component ``index`` (zero-based) of a vector column; null when the vector is shorter."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.get(v, index)


def squared_distance(features, center) -> Column:
    """Sum over dimensions, in order, of ``(x - c)^2``."""
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(_cols(features), center)]
    return reduce(lambda a, b: a + b, terms)


def nearest_in_array(vector: str | Column, centres: Centres) -> Column:
    """``struct<d, cluster_id>`` of the nearest centre to an ``array<double>`` column.

    The centres are one literal array, and each squared distance is a left
    fold over the dimensions in order, so the result equals :func:`nearest`
    bit for bit.  The expression stays small whatever the model size, which
    matters when it shares a generated-code stage with other heavy
    expressions (such as line parsing).
    """
    x = F.col(vector) if isinstance(vector, str) else vector
    models = F.array(*[
        F.struct(F.array(*[F.lit(float(v)) for v in vec]).alias("c"), F.lit(int(cid)).alias("cluster_id"))
        for cid, vec in zip(centres.ids, centres.vectors)
    ])
    dists = F.transform(models, lambda m: F.struct(
        F.aggregate(F.zip_with(x, m["c"], lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, t: acc + t).alias("d"),
        m["cluster_id"].alias("cluster_id"),
    ))
    return F.array_min(dists)


def double_sql(v: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``v``."""
    text = repr(float(v))
    if text in ("nan", "inf", "-inf"):
        raise ValueError(f"centre value {text} is not finite")
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def nearest_sql(features: list[str], centres: Centres, metric: str = "euclidean") -> str:
    """SQL text of :func:`nearest` for features given by column name.

    The expression is parsed by Spark in one call, however many centres and
    dimensions it has, and evaluates exactly like the column-built form.
    """
    names = [f"`{c}`" for c in features]
    cands = []
    for cid, vec in zip(centres.ids, centres.vectors):
        if metric == "abs":
            d = f"abs({names[0]} - {double_sql(vec[0])})"
        else:
            terms = [f"(({x} - {double_sql(c)}) * ({x} - {double_sql(c)}))" for x, c in zip(names, vec)]
            d = terms[0]
            for t in terms[1:]:
                d = f"({d} + {t})"
        cands.append(f"named_struct('d', {d}, 'cluster_id', {int(cid)})")
    return cands[0] if len(cands) == 1 else "least(" + ", ".join(cands) + ")"


def split_nearest_sql(features: list[str], centres: Centres) -> str:
    """SQL text of a Euclidean :func:`nearest` that Spark compiles to one method per centre.

    Each distance stands in the text more than once, so a projection computes
    it once per row, in a method of its own.  All distances in one method are
    soon more code than the JVM compiles, and every row is then interpreted.
    """
    ordered = sorted(zip(centres.ids, centres.vectors))
    # To the power of two is exactly the product with itself.
    distances = [
        "(" + " + ".join(f"power(`{x}` - {double_sql(c)}, 2)" for x, c in zip(features, vec)) + ")" for _, vec in ordered
    ]
    cands = ", ".join(f"named_struct('d', {d}, 'cluster_id', {int(cid)})" for d, (cid, _) in zip(distances, ordered))
    every = ", ".join(distances)
    # The first centre at the smallest distance; the first of all where a null feature leaves no distance.
    place = f"coalesce(int(array_position(array({every}), least({every}))), 1)"
    return f"get(array({cands}), {place} - 1)"


def nearest(features, centres: Centres, metric: str = "euclidean", split: bool = False) -> Column:
    """``struct<d: double, cluster_id: int>`` of the nearest centre.

    ``features`` is a list of columns, one per dimension, compiled into
    unrolled arithmetic; or a single ``array<double>`` column, handled by
    :func:`nearest_in_array`.  ``metric='euclidean'`` gives the squared
    Euclidean distance in ``d``; ``metric='abs'`` (one dimension) gives the
    absolute difference.

    With ``split`` (named features, Euclidean metric) the result is the same,
    laid out by :func:`split_nearest_sql`: far cheaper for a model of many
    values, in a projection that always needs the distances.  Inside a
    condition or as a grouping key it would compute them repeatedly.
    """
    if isinstance(features, (str, Column)):
        if metric != "euclidean":
            raise ValueError("array features support the euclidean metric only")
        return nearest_in_array(features, centres)
    if len(features) != centres.dims:
        raise ValueError(f"{len(features)} features for a {centres.dims}-dimensional model")
    if all(isinstance(c, str) for c in features):
        if split and metric == "euclidean" and centres.k > 1:
            return F.expr(split_nearest_sql(features, centres))
        return F.expr(nearest_sql(features, centres, metric))
    cols = _cols(features)
    cands = []
    for cid, vec in zip(centres.ids, centres.vectors):
        if metric == "abs":
            d = F.abs(cols[0] - F.lit(float(vec[0])))
        else:
            d = squared_distance(cols, vec)
        cands.append(F.struct(d.alias("d"), F.lit(int(cid)).alias("cluster_id")))
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign(df: DataFrame, features, centres: Centres, metric: str = "euclidean",
           distance: str | None = "distance") -> DataFrame:
    """Add ``cluster_id`` and, unless ``distance`` is None, the distance to that centre.

    The Euclidean distance is the square root of the squared sum; with
    ``metric='abs'`` it is the absolute difference.
    """
    best = nearest(features, centres, metric).alias("__nearest")
    out = df.select("*", best)
    cols = [c for c in df.columns]
    extra = [F.col("__nearest.cluster_id").alias("cluster_id")]
    if distance:
        d = F.col("__nearest.d")
        extra.append((d if metric == "abs" else F.sqrt(d)).alias(distance))
    return out.select(*cols, *extra)


def last_feature_gap(last_feature: str, cluster: str, centres: Centres) -> Column:
    """Absolute gap between a row's last feature and that of its assigned centre.

    The centre is chosen on all dimensions; only the reported score looks at
    the last one.
    """
    lasts = F.create_map(*[F.lit(x) for cid, vec in zip(centres.ids, centres.vectors) for x in (int(cid), float(vec[-1]))])
    return F.abs(F.col(last_feature) - lasts[F.col(cluster)])


def write_partitioned_by_cluster(scored: DataFrame, folder: str, spare_bucket: int, cluster: str = "cluster_id") -> None:
    """Write rows laid out by cluster: one folder per cluster id, rows without one in ``spare_bucket``.

    A reader of one cluster then opens only that cluster's files.  Rows are
    rebalanced by bucket first: small buckets end in one file, and adaptive
    execution splits a large one over many tasks.
    """
    bucket = F.coalesce(F.col(cluster), F.lit(spare_bucket)).cast("int")
    scored.withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(folder)
