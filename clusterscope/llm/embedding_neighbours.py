"""Near-duplicate embeddings: binary codes by iterative quantisation, multi-index tables, exact rerank.

Equal vectors are first reduced to one that carries their number.  Rotations learned on a bounded sample turn a
vector's signs into balanced binary codes, and each hash table is keyed by some of their bits.  Two vectors at
an angle differ in a known share of random bits, so the number of tables follows from the least cosine asked
for: the chance that a pair right at the limit meets in no table is ``MISS``, and every vector has the same
number of entries, however the vectors lie.  Entries hold an id and a code.  Only vectors whose codes are close
to another's are fetched again and compared in full, and a pair counts only in the first table it shares.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, byte_spans, read_table, whole_runs
from .components import connected_components

MISS = 1e-3
MARK_BITS = 64  # bits of the code that entries carry for comparison
SMALL_RUN = 64  # cells of up to so many vectors are compared together


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 50) -> np.ndarray:
    """The orthonormal rotation whose signs quantise the sample's unit vectors with the least error."""
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(rounds if len(sample) else 0):
        left, _, right = np.linalg.svd(np.where(sample @ rotation > 0, 1.0, -1.0).T @ sample)
        rotation = (left @ right).T
    return rotation


def _unit(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision of a fixed-length list array, and which of them are finite and not zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    with np.errstate(all="ignore"):
        flat = flat / np.abs(flat).max(axis=1, initial=0, keepdims=True)
        unit = flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))
    return unit, np.isfinite(unit).all(axis=1)


class Tables:
    """The hash tables: how many there are, what a vector's cells are, and in which table a pair counts."""

    def __init__(self, sample: np.ndarray, size: int, vectors: int, min_cosine: float):
        differ = math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi  # share of bits that differ at the limit
        self.bits = min(31, max(4, round(math.log2(vectors + 1)) - 2))
        meet = min((1 - differ) ** self.bits, 1 - MISS)
        self.count = math.ceil(math.log(MISS) / math.log(1 - meet))
        turns = math.ceil(self.bits * self.count / size)
        self.rotation = np.concatenate([learn_rotation(sample, seed) for seed in range(turns)], axis=1)
        marked = min(MARK_BITS, self.rotation.shape[1])
        self.known = marked // self.bits  # tables whose cells the mark tells
        self.radius = math.ceil(marked * differ + 6 * math.sqrt(marked * differ * (1 - differ)))
        self.marked = marked

    def codes(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The marks, and the cell of every vector in every table."""
        signs = unit @ self.rotation > 0
        marks = signs[:, : self.marked] @ (np.uint64(1) << np.arange(self.marked, dtype=np.uint64))
        parts = signs[:, : self.bits * self.count].reshape(len(unit), self.count, self.bits)
        return marks.astype(np.uint64).view(np.int64), (parts @ (1 << np.arange(self.bits, dtype=np.int64))).astype(np.int32)

    def close(self, one: np.ndarray, other: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Whether marks are close enough to compare the vectors, in a table before which they surely did not meet."""
        apart = one ^ other
        close = np.bitwise_count(apart) <= self.radius
        cell = np.uint64((1 << self.bits) - 1)
        for earlier in range(self.known):
            close &= (table <= earlier) | (apart >> np.uint64(earlier * self.bits) & cell != 0)
        return close


def _pairs(starts: np.ndarray, total: int, slices: np.ndarray, apart: np.ndarray, near: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows within runs that are ``near``; in a run that is ``apart``, only pairs of different slices.

    ``near`` takes two arrays of rows, of one shape or as a column and a row.
    """
    sizes = np.diff(np.r_[starts, total])
    after = np.repeat(np.where(sizes <= SMALL_RUN, starts + sizes, 0), sizes) - np.arange(total) - 1
    gap, at = 1, np.flatnonzero(after >= 1)
    while len(at):  # small runs together, at growing distance
        found = at[near(at, at + gap) & (~apart[at] | (slices[at] != slices[at + gap]))]
        yield found, found + gap
        gap += 1
        at = at[after[at] >= gap]
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN], strict=True):
        for row in range(start, start + size, 256):  # a large run in blocks
            first, second = np.arange(row, min(row + 256, start + size)), np.arange(row, start + size)
            i, j = np.nonzero(near(first[:, None], second[None, :]))
            first, second = first[i], second[j]
            kept = (second > first) & (~apart[first] | (slices[first] != slices[second]))
            yield first[kept], second[kept]


def _place(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table number, slice, and whether only different slices meet, for every row."""
    return table["cell"].to_numpy() >> 32, table["slice"].to_numpy(), table["low"].to_numpy() != table["high"].to_numpy()


def _candidates(table: pa.Table, starts: np.ndarray, tables: Tables) -> np.ndarray:
    """The rows of some cells that have a partner there to be compared with."""
    number, slices, apart = _place(table)
    marks = table["mark"].to_numpy().view(np.uint64)
    wanted = np.zeros(len(table), bool)
    for first, second in _pairs(starts, len(table), slices, apart, lambda i, j: tables.close(marks[i], marks[j], number[i])):
        wanted[first] = wanted[second] = True
    return np.flatnonzero(wanted)


def _links(table: pa.Table, starts: np.ndarray, min_cosine: float) -> Iterator[list[np.ndarray]]:
    """(vec_id, links, near) rows for some cells: links counted here, and a smaller vector tied to here.

    Only the number of a vector's links and one tie for it leave; the pairs themselves do not.
    """
    number, slices, apart = _place(table)
    ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
    unit = _unit(table["v"])[0]
    cells = byte_spans(table["cells"])[0].view(np.int32).reshape(len(ids), -1)

    def near(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        if i.ndim == 1:
            return np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
        return unit[i[:, 0]] @ unit[j[0]].T >= min_cosine

    for first, second in _pairs(starts, len(ids), slices, apart, near):
        here = [(cells[first[k : k + 50_000]] == cells[second[k : k + 50_000]]).argmax(axis=1) for k in range(0, len(first), 50_000)]
        counts = np.concatenate(here) == number[first] if here else np.zeros(0, bool)
        first, second = first[counts], second[counts]
        if not len(first):
            continue
        on, at = np.unique(np.r_[first, second], return_inverse=True)
        links = np.bincount(at, weights=copies[np.r_[second, first]]).astype(np.int64)
        first, second = np.split(at, 2)
        label, before = ids[on], None
        while before is None or (label != before).any():
            before = label.copy()
            least = np.minimum(label[first], label[second])
            np.minimum.at(label, first, least)
            np.minimum.at(label, second, least)
        yield [ids[on], links, label]


def embedding_components(vectors: DataFrame, min_cosine: float = 0.98, fit_rows: int = 5_000,
                         cell_rows: int = 4_096, id_col: str = "vec_id", vector_col: str = "embedding",
                         label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine`` and find what hangs together.

    Returns one row per vec_id: vec_id, n_links (vectors linked directly), component_id (smallest vec_id
    reachable), kept (it is its component's smallest).  Vectors that are null, empty, zero or hold null or
    non-finite components, have no label, or have another length than most, link with nothing.  A repeated
    id stands for one vector (the smallest of its rows); rows without an id are left out.  An empty table
    gives no rows.

    The rotations are learned from up to ``fit_rows`` vectors, chosen by a hash of their id.  Cells of more than
    ``cell_rows`` vectors are split into pairs of slices.
    """
    scratch = Scratch(vectors.sparkSession, "embedding-links")
    rows = vectors.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("v"))).alias("row")
    )
    rows = rows.select("vec_id", "row.label", "row.v")
    sound = F.expr("label is not null and size(v) > 0 and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity')) and exists(v, x -> x <> 0)")
    # Equal vectors are told by two hashes of 64 bits; only rows that can link have them.
    rows = scratch.write(rows.withColumns({
        "one": F.when(sound, F.xxhash64("label", "v")), "other": F.when(sound, F.xxhash64(F.reverse("v"), "label")),
    }))
    usable = rows.where("one is not null")
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.selectExpr("vec_id", "0L as n_links", "vec_id as component_id", "true as kept")
    size = sizes["size"]
    distinct = usable.where(F.size("v") == size).groupBy("one", "other").agg(
        F.min(F.struct("vec_id", "label", "v")).alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = scratch.write(distinct.select("one", "other", "first.*", "copies"))
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(fit_rows).select("v").toArrow()
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    tables = Tables(_unit(sample.column(0))[0], size, largest, min_cosine)
    kind = dict(distinct.dtypes)
    keys = ["label", "cell", "low", "high"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks, cells = tables.codes(_unit(batch["v"])[0])
            packed = pa.array([row.tobytes() for row in cells], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks), packed], [*batch.schema.names, "mark", "cells"])

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = byte_spans(batch["cells"])[0].view(np.int32).reshape(len(batch), -1).astype(np.int64)
            row = pa.array(np.repeat(np.arange(len(batch)), tables.count))
            cell = (cells | np.arange(tables.count, dtype=np.int64) << 32).ravel()
            yield pa.RecordBatch.from_arrays([*batch.select(["vec_id", "label", "mark"]).take(row).columns, pa.array(cell)],
                                             ["vec_id", "label", "mark", "cell"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, keys):
            yield from table.select([*keys, "slice", "vec_id"]).take(pa.array(_candidates(table, starts, tables))).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, keys):
            for arrays in _links(table, starts, min_cosine):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["vec_id", "links", "near"])

    def together(df: DataFrame) -> DataFrame:
        return df.repartition(*keys).sortWithinPartitions(*keys)

    coded = scratch.write(distinct.select("vec_id", "label", "copies", "v").mapInArrow(
        encode, f"vec_id long, label {kind['label']}, copies long, v {kind['v']}, mark long, cells binary"))
    entered = coded.select("vec_id", "label", "mark", "cells").mapInArrow(enter, f"vec_id long, label {kind['label']}, mark long, cell long")
    crowded = scratch.write(entered.groupBy("label", "cell").count().where(F.col("count") > cell_rows))
    placed = entered.join(crowded, ["label", "cell"], "left").withColumn("slices", F.ceil(F.coalesce("count", F.lit(1)) / cell_rows))
    placed = placed.withColumn("slice", F.pmod(F.xxhash64("vec_id"), "slices"))
    placed = placed.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    placed = placed.select("label", "cell", F.least("slice", "partner").alias("low"), F.greatest("slice", "partner").alias("high"),
                           "slice", "vec_id", "mark")
    wanted = scratch.write(together(placed).mapInArrow(meet, f"label {kind['label']}, cell long, low long, high long, slice long, vec_id long"))
    fetched = wanted.join(coded.select("vec_id", "copies", "v", "cells"), "vec_id")
    links = scratch.write(together(fetched).mapInArrow(compare, "vec_id long, links long, near long"))
    roots = connected_components(links.selectExpr("vec_id as a", "near as b"), "embedding-components")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = distinct.select("one", "other", F.col("vec_id").alias("first"), "copies").join(
        counts.withColumnRenamed("vec_id", "first"), "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
    found = found.select("one", "other", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    return rows.select("vec_id", "one", "other").join(found, ["one", "other"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.expr("vec_id = component_id"))


def embedding_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of the ``embeddings`` table."""
    return embedding_components(read_table(spark, tables_dir, "embeddings"))
