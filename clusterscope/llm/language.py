"""Language identification by prediction by partial matching over bytes.

Each language has a tree of the byte contexts its sample texts hold, up to three bytes long.  A byte costs
-log2 of its share in the longest context seen; where it is new there, an escape is paid and the next
shorter context decides.  The counts are frozen after learning, so the code length of a text under every
language is exact and does not depend on other texts; the shortest wins.

The trees of all languages are merged and compiled into arrays, so texts are scored without a loop over
bytes: the node of the last k bytes follows from that of the k - 1 bytes before the last one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import Scratch, read_table, slices

CONTEXT = 3  # bytes
LEAD = b"\n" * CONTEXT  # stands before every text
PIECE = 1 << 20  # bytes coded at a time
SPREAD = 64  # parts into which a language is split to choose its sample
UNDETERMINED = "und"


class ContextTrees:
    """Code lengths in bits under the context trees of several languages."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        flat = [self._bytes(samples[language]) for language in self.languages]
        self.children: list[np.ndarray] = []  # by length: node of the bytes before * 256 + last byte -> node, or -1
        self.costs: list[np.ndarray] = []  # by length: a row for each node, code length of its last byte
        self.escapes: list[np.ndarray] = [np.zeros((1, len(flat)), np.float32)]
        nodes = [np.zeros(len(data), np.int64) for data in flat]  # of the bytes before each byte
        for length in range(CONTEXT + 1):
            keys = [node * 256 + data[length:] for node, data in zip(nodes, flat, strict=True)]
            known = np.unique(np.concatenate(keys))
            child = np.full((int(known[-1] >> 8) + 1 if len(known) else 1) * 256, -1, np.int32)
            child[known] = np.arange(len(known))
            counts = np.stack([np.bincount(child[key], minlength=len(known)) for key in keys], axis=1)
            above = known >> 8
            size = int(above[-1]) + 1 if len(above) else 1
            total, kinds = np.zeros((size, len(flat))), np.zeros((size, len(flat)))
            np.add.at(total, above, counts)
            np.add.at(kinds, above, counts > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                seen = -np.log2(counts / (total + kinds)[above])
            below = self._lower(known, length) if length else np.full((len(known), len(flat)), 8.0)
            self.escapes[length:] = [escape.astype(np.float32)]
            self.costs.append(np.where(counts > 0, seen, escape[above] + below).astype(np.float32))
            self.children.append(child)
            self._tails = self._tail_nodes(known, length)
            nodes = [child[key][:-1].astype(np.int64) for key in keys]
        del self._tails

    @staticmethod
    def _bytes(texts: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(LEAD + text.lower().encode() for text in texts), np.uint8).astype(np.int64)

    def _tail_nodes(self, known: np.ndarray, length: int) -> np.ndarray:
        """For each node of this length, the node of the same bytes without the first."""
        if not length:
            return np.zeros(len(known), np.int64)
        return self.children[length - 1][self._tails[known >> 8] * 256 + (known & 255)] if length > 1 else self.children[0][known & 255]

    def _lower(self, known: np.ndarray, length: int) -> np.ndarray:
        return self.costs[length - 1][self._tail_nodes(known, length)]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of each text under each language.

        Long texts are coded in pieces, each after the last bytes of the piece before, so memory stays bounded.
        """
        sums = np.zeros((len(texts), len(self.languages)))
        held: list[tuple[int, bytes, bytes]] = []  # text, bytes before, piece
        waiting = 0
        for i, text in enumerate(texts):
            encoded = LEAD + text.lower().encode()
            for start in range(CONTEXT, len(encoded), PIECE):
                held.append((i, encoded[start - CONTEXT : start], encoded[start : start + PIECE]))
                waiting += len(held[-1][2])
                if waiting >= PIECE:
                    np.add.at(sums, [i for i, _, _ in held], self._piece_bits(held))
                    held, waiting = [], 0
        if held:
            np.add.at(sums, [i for i, _, _ in held], self._piece_bits(held))
        return sums

    def _piece_bits(self, pieces: list[tuple[int, bytes, bytes]]) -> np.ndarray:
        """Bits of each piece (none is empty) under each language."""
        data = np.frombuffer(b"".join(part for _, before, piece in pieces for part in (before, piece)), np.uint8).astype(np.int64)
        node = self.children[0][data]  # of the last byte alone
        cost = np.where((node >= 0)[:, None], self.costs[0][node], self.escapes[0][0] + np.float32(8))
        for length in range(1, CONTEXT + 1):
            before = np.r_[-1, node[:-1]]
            held = (before >= 0) & (before < len(self.children[length]) // 256)
            longer = np.where(held, self.children[length][np.where(held, before, 0) * 256 + data], -1)
            fresh = held & (longer < 0)
            cost[fresh] += self.escapes[length][before[fresh]]
            seen = longer >= 0
            cost[seen] = self.costs[length][longer[seen]]
            node = longer
        sizes = np.array([len(piece) for _, _, piece in pieces])
        starts = np.cumsum(sizes + CONTEXT) - sizes
        padded = np.concatenate([cost, np.zeros((1, cost.shape[1]), np.float32)])
        return np.add.reduceat(padded, np.stack([starts, starts + sizes], axis=1).ravel(), axis=0, dtype=np.float64)[::2]


def learn_languages(docs: DataFrame, texts_each: int = 400, characters: int = 2_000) -> ContextTrees | None:
    """Trees from up to ``texts_each`` texts of every ``lang``, chosen by a hash of their id.

    A text of more than ``characters`` gives that many in four pieces, one from each quarter at a hashed place, so
    openings that many texts share do not stand for their language.
    """
    ids = docs.where("lang is not null and length(text) > 0").select("doc_id", "lang", F.xxhash64("doc_id").alias("rank"))
    ids = ids.withColumn("part", F.pmod("rank", F.lit(SPREAD)))
    for group in (["lang", "part"], ["lang"]):  # the best of each part first, so no task sorts a whole language
        place = F.row_number().over(Window.partitionBy(*group).orderBy("rank", "doc_id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= texts_each).drop("place")
    # Written first, so Spark knows how few they are before it decides how to join the texts to them.
    ids = Scratch(docs.sparkSession, "language-sample").write(ids.select("doc_id").distinct())
    rows = docs.where("lang is not null and length(text) > 0").join(ids, "doc_id")
    size = characters // 4
    pieces = F.expr(f"""if(length(text) <= {characters}, array(text), transform(sequence(0, 3), i -> substring(
        text, cast(i * (length(text) div 4) + pmod(xxhash64(doc_id, i), length(text) div 4 - {size - 1}) + 1 as int), {size})))""")
    samples: dict[str, list[str]] = {}
    for row in rows.select("doc_id", "lang", F.explode(pieces).alias("text")).orderBy("doc_id", "text").toArrow().to_pylist():
        samples.setdefault(row["lang"], []).append(row["text"])
    return ContextTrees(samples) if samples else None


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """(doc_id, lang_pred, score): the language whose tree codes each whole text shortest, and its probability.

    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was learned;
    of equally likely languages the first in sort order counts.
    Every row gives a row, repeats and null ids included; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_letter = regex.compile(r"\p{L}").search
        for batch in batches:
            for part in slices(batch, PIECE):
                texts = [text or "" for text in part.column(1).to_pylist()]
                names = np.full(len(texts), UNDETERMINED, object)
                scores = np.zeros(len(texts))
                spoken = np.array([i for i, text in enumerate(texts) if has_letter(text)], int)
                if model.value and len(spoken):
                    bits = model.value.code_lengths([texts[i] for i in spoken])
                    names[spoken] = np.array(model.value.languages, object)[bits.argmin(axis=1)]
                    scores[spoken] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learned from three quarters of them; ``held_out`` marks the rest."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
