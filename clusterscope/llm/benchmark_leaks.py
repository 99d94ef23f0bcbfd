"""Benchmark decontamination by latent semantic retrieval.

Passages are compared by the TF-IDF weights of their words in the leading directions of the benchmark's own
passages, found by a distributed randomised singular value decomposition.  A document's windows are
projected and compared by cosine, so reworded and reordered passages are found as well.  A long item is
searched for by its passages; each one found tells where the whole item would stand.  A candidate counts as a
leak if enough of the whole item's words follow each other there, its end included, where an answer stands.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_table, slices

SPACES = bytes(32 if chr(i) in string.punctuation else i for i in range(256))
STEP = 16  # words from one window to the next
WIDTHS = (2, 5)  # steps in a window, for short and for long items
LONG = 80  # words from which on an item is searched for by passages
PASSAGE = 64  # most words in such a passage
BLOCK = 2_000  # passages of benchmark items that are searched for at once


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(SPACES).split()


def passages(words: list) -> list[tuple[int, list]]:
    """(first word, words) of the parts by which an item is searched for: the whole item unless it is long."""
    count = 1 if len(words) <= LONG else -(-len(words) // PASSAGE)
    ends = [i * len(words) // count for i in range(count + 1)]
    return [(start, words[start:stop]) for start, stop in zip(ends, ends[1:])]


def common_subsequence(item: list, text: list) -> np.ndarray:
    """For each word of ``item``, whether it belongs to its longest common subsequence with ``text``."""
    codes = np.array(text)
    best = np.zeros(len(text) + 1, np.int32)
    longer, rises = [], []  # for each word, as bits: where it lengthens the subsequence, and where that grows along the text
    for word in item:
        before, best = best, np.zeros_like(best)
        best[1:] = np.maximum.accumulate(np.where(codes == word, before[:-1] + 1, before[1:]))
        longer.append(np.packbits(best > before))
        rises.append(np.packbits(best[1:] > best[:-1]))
    kept = np.zeros(len(item), bool)
    at = len(text)
    for i in range(len(item) - 1, -1, -1):
        if longer[i][at >> 3] >> (7 - (at & 7)) & 1:
            kept[i] = True
            at = int(np.flatnonzero(np.unpackbits(rises[i], count=at))[-1])
    return kept


class Index:
    """One block of benchmark items in the latent space of their passages."""

    def __init__(self, items: list[tuple[int, list[bytes]]], vocabulary: dict[bytes, int], weights: np.ndarray, axes: np.ndarray):
        self.ids = [item for item, _ in items]
        self.words = [[vocabulary[word] for word in words] for _, words in items]
        self.vocabulary, self.weights = vocabulary, weights
        self.projection = (axes * weights[:, None]).astype(np.float32)
        parts = [(item, start, part) for item, words in enumerate(self.words) for start, part in passages(words)]
        self.places = [(item, start) for item, start, _ in parts]
        points = np.stack([self.projection[part].sum(axis=0) for _, _, part in parts])
        self.lengths = np.linalg.norm(points, axis=1)
        self.points = (points / np.maximum(self.lengths, 1e-9)[:, None]).T

    def leaks(self, texts: list[str | None], least_cosine: float, least_share: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(row, item, share of its words found in order, first and last word of the window) for each leaked item.

        The texts are laid end to end, each from a full step on and with room between them, so that all their
        windows are projected and compared at once.
        """
        get = self.vocabulary.get
        numbers = [np.fromiter(map(get, words, repeat(-1)), np.int32, len(words)) for words in map(words_of, texts)]
        steps_each = np.array([-(-len(own) // STEP) + max(WIDTHS) for own in numbers])
        first_step = np.cumsum(steps_each) - steps_each
        known = [np.flatnonzero(own >= 0) for own in numbers]
        place = np.concatenate([at + start * STEP for at, start in zip(known, first_step, strict=True)])
        word = np.concatenate([own[at] for own, at in zip(numbers, known, strict=True)])
        telling = self.weights[word] > 0
        place, word = place[telling], word[telling]
        if not len(place):
            return
        steps, starts = np.unique(place // STEP, return_index=True)
        sums = np.zeros((int(steps_each.sum()) + 1, self.projection.shape[1]), np.float32)
        sums[steps] = np.add.reduceat(self.projection[word], starts, axis=0)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        compared: set[tuple[int, int, int]] = set()
        for width in WIDTHS:
            points = sum(sums[k : len(sums) - width + k] for k in range(width))
            sizes = np.sqrt(np.einsum("ij,ij->i", points, points))
            some = np.flatnonzero(sizes >= least_share / 2 * self.lengths.min())
            along = points[some] @ self.points
            rows, found = np.nonzero((along >= least_cosine * sizes[some, None]) & (along >= least_share / 2 * self.lengths))
            for step, place in zip(some[rows].tolist(), found.tolist(), strict=True):
                row = int(np.searchsorted(first_step, step, "right")) - 1
                item, offset = self.places[place]
                if best.get((row, item), (0,))[0] == 1:
                    continue
                start = max(0, (step - int(first_step[row]) - 1) * STEP)
                stop = start + (width + 2) * STEP
                own = self.words[item]
                if len(own) > LONG:  # its passages point to about the same start, which is compared once
                    grid, room = len(own) // 8, len(own) // 4 + PASSAGE
                    origin = ((step - int(first_step[row])) * STEP - offset) // grid * grid
                    if (row, item, origin) in compared:
                        continue
                    compared.add((row, item, origin))
                    start, stop = max(0, origin - room), origin + grid + len(own) + room
                window = numbers[row][start:stop].tolist()
                if sum(map(set(window).__contains__, own)) < least_share * len(own):
                    continue  # in whatever order, too few of its words
                kept = common_subsequence(own, window)
                share, answer = kept.mean(), kept[-max(1, len(own) // 4) :].mean()
                if share >= least_share and answer >= least_share / 2 and share > best.get((row, item), (0,))[0]:
                    best[row, item] = float(share), start, min(stop, len(numbers[row])) - 1
        for (row, item), match in best.items():
            yield row, self.ids[item], *match


def latent_axes(rows: DataFrame, columns: int, rank: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of a sparse matrix of (places, values) rows, by randomised iteration.

    Each round multiplies the current directions by the matrix and its transpose where the rows are, and
    adds up one small array from every partition.
    """
    directions = np.random.default_rng(11).normal(size=(columns, rank))
    for _ in range(rounds + 1):
        shared = rows.sparkSession.sparkContext.broadcast(np.linalg.qr(directions)[0])

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for places, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    weights = np.array(values)
                    np.add.at(total, places, weights[:, None] * (weights @ shared.value[places]))
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["place", "part"])

        directions = np.zeros((columns, rank))
        parts = rows.mapInArrow(multiply, "place long, part array<double>").toArrow().combine_chunks()
        if len(parts):
            sums = parts["part"].combine_chunks().flatten().to_numpy().reshape(-1, rank)
            np.add.at(directions, parts["place"].to_numpy(), sums)
    return np.linalg.qr(directions)[0]


def document_frequencies(docs: DataFrame, vocabulary: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each word of the vocabulary occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            total[-1] += len(batch)
            for text in batch.column(0):
                total[[known[word] for word in known.keys() & set(words_of(text.as_py()))]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    counts[rows["word"].to_numpy()] = rows["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def word_weights(found: np.ndarray, total: int, parts: list[list[int]]) -> np.ndarray:
    """Inverse document frequencies of the words that tell items apart; zero for the others.

    Those are words in up to a thirtieth of all texts and, so that every passage can be found, the eight rarest
    of each.
    """
    telling = found * 30 <= total
    for words in parts:
        own = np.unique(words)
        telling[own[np.argsort(found[own], kind="stable")[:8]]] = True
    return np.where(telling, np.log((total + 1) / (found + 1)) + 0.1, 0.0)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 256, least_cosine: float = 0.4,
                    least_share: float = 0.6) -> DataFrame:
    """(doc_id, item_id, share, first_word, last_word) for every benchmark item a document holds.

    ``share`` is the part of the item's words found in order within the window of words given.  Items are
    searched for in blocks, each against every whole text.  Null and empty texts and items, and items without
    a word, match nothing; repeated items and rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    kind, item_kind = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kind}, item_id {item_kind}, share double, first_word int, last_word int"
    result = spark.createDataFrame([], schema)
    block: list[tuple[int, list[bytes]]] = []
    size = 0

    def search() -> DataFrame:
        vocabulary = {word: i for i, word in enumerate(sorted({word for _, words in block for word in words}))}
        found, total = document_frequencies(docs, vocabulary)
        parts = [[vocabulary[word] for word in part] for _, words in block for _, part in passages(words)]
        weights = word_weights(found, total, parts)
        rows = [(own.tolist(), (weights[own] * times).tolist()) for own, times in (np.unique(part, return_counts=True) for part in parts)]
        matrix = spark.createDataFrame(rows, "places array<long>, values array<double>")
        index = spark.sparkContext.broadcast(Index(block, vocabulary, weights, latent_axes(matrix, len(vocabulary), min(rank, len(vocabulary)))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "item_id", "share", "first_word", "last_word"]
            for batch in batches:
                for part in slices(batch, 1 << 20):
                    found = list(index.value.leaks(part.column(1).to_pylist(), least_cosine, least_share))
                    if found:
                        rows, items, shares, first, last = zip(*found, strict=True)
                        columns = [part.column(0).take(pa.array(rows)), pa.array(items), pa.array(shares), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
                        yield pa.RecordBatch.from_arrays(columns, names)

        return docs.select("doc_id", "text").mapInArrow(run, schema)

    for row in benchmark.select("item_id", "text").toLocalIterator():
        if words := words_of(row["text"]):
            block.append((row["item_id"], words))
            size += len(passages(words))
        if size >= BLOCK:
            result, block, size = result.unionAll(search()), [], 0
    return result.unionAll(search()) if block else result


def document_benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` that texts of ``documents`` give away."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
