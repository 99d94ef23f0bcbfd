"""One assign-and-sum step of Lloyd's k-means, for ``mapInArrow``.

The training rows are packed once into blocks, one compressed matrix of
numbers each, so the many steps of a fit move few bytes instead of turning
every row into Python data again.  A step assigns each block's rows to their nearest
centres and reduces every partition to at most k rows of per-cluster sums,
so it shuffles k rows per partition whatever the data size.

Nearest centres come from one matrix product per block.  Where its rounding
could decide, the row's squared distances are added up dimension by
dimension, left to right, exactly as the scoring expressions do; ties go to
the lowest cluster id.

Iterative fits change the centres every step; compiled JVM expressions
would be regenerated and recompiled each time, while this step only needs
the new centre values.  The module depends on numpy and pyarrow alone and is
shipped to the Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = "points int, block binary"
CODEC = "lz4_raw"
ENDS_SCHEMA = "position int, low double, high double"
SLICE_ROWS = 2048  # rows assigned at once: their distances to all centres stay in the processor's cache


def step_schema(features: list[str]) -> str:
    return "__cid int, __n double, __cost double, " + ", ".join(f"`{c}` double" for c in features)


def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of double columns as blocks: one matrix per batch, a row for each column."""
    for batch in batches:
        if batch.num_rows:
            block = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            packed = pa.compress(block, codec=CODEC, asbytes=True)
            yield pa.record_batch({"points": pa.array([batch.num_rows], pa.int32()), "block": pa.array([packed], pa.binary())})


def matrices(blocks: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """The blocks as matrices of ``width`` rows, one column per training row."""
    for batch in blocks:
        for points, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
            plain = pa.decompress(packed.as_buffer(), decompressed_size=8 * width * points, codec=CODEC)
            yield np.frombuffer(plain, dtype=np.float64).reshape(width, points)


def block_ends(blocks: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each block's smallest and largest value by position."""
    for block in matrices(blocks, width):
        ends = [np.arange(width, dtype=np.int32), np.fmin.reduce(block, axis=1), np.fmax.reduce(block, axis=1)]
        yield pa.record_batch([pa.array(column) for column in ends], names=["position", "low", "high"])


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared distance of each centre (row of ``c``) to each point (column of ``x``), added up in order."""
    d = np.zeros((len(c), x.shape[1]))
    for j in range(len(x)):
        diff = x[j] - c[:, j:j + 1]
        d += diff * diff
    return d


def members(x: np.ndarray, c: np.ndarray, metric: str = "euclidean") -> np.ndarray:
    """A row per centre and a column per point: 1 at the point's nearest centre (of equals the first), else 0."""
    if metric == "abs":
        return one_per_point(np.argmin(np.abs(x[0] - c), axis=0), len(c))
    rounding = 8 * (len(x) + 4) * np.finfo(float).eps
    lengths = (c * c).sum(axis=1)
    # Squared distances less the point's own squared length, each lowered by what rounding may add.
    low = (-2 * c) @ x
    low += (lengths * (1 - rounding))[:, None]
    least, second = low[0].copy(), np.full(x.shape[1], np.inf)
    for row in low[1:]:
        np.minimum(second, np.maximum(least, row), out=second)
        np.minimum(least, row, out=least)
    found = (low == least).astype(float)
    clear = second - least > 2 * rounding * (lengths @ found + np.einsum("ij,ij->j", x, x))
    close = np.flatnonzero(~clear)  # not-a-number counts as close, too
    if len(close):
        found[:, close] = one_per_point(np.argmin(squared_distances(x[:, close], c), axis=0), len(c))
    return found


def distances_to(x: np.ndarray, c: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Each point's squared distance to its own centre, added up in order."""
    d = np.zeros(x.shape[1])
    for j in range(len(x)):
        diff = x[j] - c[best, j]
        d += diff * diff
    return d


def score_batches(batches: Iterator[pa.RecordBatch], ids: list[int], centres: list[list[float]]) -> Iterator[pa.RecordBatch]:
    """Batches of a key and features as that key, the nearest centre's id and the distance to it."""
    order = np.argsort(np.asarray(ids), kind="stable")
    c, cid = np.asarray(centres, dtype=np.float64)[order], np.asarray(ids, dtype=np.int32)[order]
    for batch in batches:
        x = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]])
        best = members(x, c).argmax(axis=0)
        columns = [batch.column(0), pa.array(cid[best]), pa.array(np.sqrt(distances_to(x, c, best)))]
        yield pa.record_batch(columns, names=[batch.schema.names[0], "cluster_id", "distance"])


def one_per_point(best: np.ndarray, k: int) -> np.ndarray:
    return (np.arange(k)[:, None] == best).astype(float)


def sums_per_centre(found: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The sum of each centre's points; one that is not finite shows in its own centre alone."""
    sums = found @ x.T
    if not np.isfinite(sums).all():
        sums = np.array([x[:, row > 0] @ row[row > 0] for row in found])
    return sums


def assign_and_sum(blocks: Iterator[pa.RecordBatch], features: list[str], ids: list[int], centres: list[list[float]],
                   weighted: bool, metric: str = "euclidean", with_cost: bool = False) -> Iterator[pa.RecordBatch]:
    """Per partition: ``__cid, __n`` (row weight total), ``__cost`` (summed squared distance) and feature sums per cluster.

    ``metric='abs'`` compares absolute differences on the single feature,
    which stays exact where squaring large values would round.  With
    ``weighted``, the last row of each block holds the weights.  The cost is
    0 unless asked for: a step that only moves the centres has no use for it.
    """
    order = np.argsort(np.asarray(ids), kind="stable")
    c = np.asarray(centres, dtype=np.float64)[order]
    k, dims = c.shape
    # Sums accumulate over all blocks of the partition; one small batch goes out at the end.
    n, cost, sums = np.zeros(k), np.zeros(k), np.zeros((k, dims))
    for block in matrices(blocks, dims + weighted):
        for start in range(0, block.shape[1], SLICE_ROWS):
            x = np.ascontiguousarray(block[:dims, start:start + SLICE_ROWS])
            found = members(x, c, metric)
            best = (np.arange(k) @ found).astype(np.intp) if with_cost else None
            if weighted:
                found *= block[dims, start:start + SLICE_ROWS]
            n += found.sum(axis=1)
            sums += sums_per_centre(found, x)
            if with_cost:
                cost += found @ distances_to(x, c, best)
    met = n > 0
    columns = [np.asarray(ids, dtype=np.int32)[order], n, cost, *sums.T]
    yield pa.record_batch([pa.array(column[met]) for column in columns], names=["__cid", "__n", "__cost", *features])
