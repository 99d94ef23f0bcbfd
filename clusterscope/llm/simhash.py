"""SimHash near-duplicates: fingerprints of word shingles, linked by meeting in small Hamming balls.

Two fingerprints that differ in at most three bits meet half way.  The 64 bits form four blocks.  For
each block, a fingerprint emits its value with that block left out, and each value one bit flip away in
a later block.  Take the first block that holds a differing bit: the block left out absorbs that bit
(and others in it), and of the up to two bits left, each side flips one.  So every such pair shares a
value, with 100 values a fingerprint instead of the 43,745 within three flips.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, read_table, whole_runs
from .components import connected_components

SEED = 42
BLOCKS, BLOCK_BITS = 4, 16
MOST_BITS = 3


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words than a shingle is one
    shingle.  A bit is set if more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, total)
    counts = np.zeros(64, np.int64)
    for start in range(0, total, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fp): the fingerprint of every text as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _emitted() -> list[tuple[int, int, int]]:
    """For each value emitted: the bits kept, the bit flipped, and the block's number in the bits left out."""
    out = []
    for block in range(BLOCKS):
        low = block * BLOCK_BITS
        kept = ~(((1 << BLOCK_BITS) - 1) << low) & (1 << 64) - 1
        flips = [0, *(1 << bit for bit in range(low + BLOCK_BITS, 64))]
        out += [(kept, flip, block << low) for flip in flips]
    return out


def _meeting_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept, flips, tags = (np.array(x, np.uint64) for x in zip(*_emitted(), strict=True))
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(prints), 4096):
            part = prints[start : start + 4096, None]
            values = (part & kept ^ flips | tags).view(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(np.repeat(part.view(np.int64), len(kept)))], ["value", "fp"]
            )


def _linked_runs(starts: np.ndarray, prints: np.ndarray, most_bits: int) -> np.ndarray:
    """Links that join what is connected inside each run: at most one a row.

    Compares the rows of a run at growing distance, all runs at once, and passes the smaller label on
    until nothing changes; pairs are compared but never written out.
    """
    sizes = np.diff(np.r_[starts, len(prints)])
    after = np.repeat(starts + sizes, sizes) - np.arange(len(prints)) - 1  # rows that follow in the same run
    label, changed = np.arange(len(prints)), True
    while changed:
        changed, gap, at = False, 1, np.flatnonzero(after >= 1)
        while len(at):
            near = at[np.bitwise_count(prints[at] ^ prints[at + gap]) <= most_bits]
            changed |= bool((label[near] != label[near + gap]).any())
            label[near] = np.minimum(label[near], label[near + gap])
            label[near + gap] = np.minimum(label[near], label[near + gap])  # a row may be on both sides
            gap += 1
            at = at[after[at] >= gap]
    own = np.flatnonzero(label != np.arange(len(prints)))
    return np.unique(np.stack([prints[own], prints[label[own]]], axis=1).view(np.int64), axis=0)


def _links(most_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, ["value"]):
            links = _linked_runs(starts, table["fp"].to_numpy().view(np.uint64), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return run


def simhash_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``most_bits`` (0 to 3) bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits), component_id (the smallest
    doc_id reachable over links, itself included).  Null and empty texts, and texts of white space
    alone, have fingerprint zero and link like any other; exact copies share a fingerprint and meet once.
    Rows without a doc_id get a fingerprint and a null component unless they share another row's
    fingerprint.  Other columns are ignored; an empty table gives no rows.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, shingle_words, id_col, text_col))
    firsts = scratch.write(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    met = firsts.select("fp").mapInArrow(_meeting_values, "value long, fp long")
    met = met.repartition("value").sortWithinPartitions("value")
    links = scratch.write(met.mapInArrow(_links(most_bits), "a long, b long").distinct())
    named = links.join(firsts.selectExpr("fp as a", "first as first_a"), "a")
    named = named.join(firsts.selectExpr("fp as b", "first as first_b"), "b")
    roots = connected_components(named.selectExpr("first_a as a", "first_b as b"), "simhash-components")
    groups = firsts.join(roots, F.col("first") == F.col("node"), "left")
    groups = groups.select("fp", F.coalesce("component", "first").alias("component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_fingerprint_groups(spark, tables_dir: str) -> DataFrame:
    """SimHash groups of the ``documents`` table: three-word shingles, at most three differing bits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
