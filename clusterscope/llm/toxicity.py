"""Toxicity scores from two Kneser-Ney models of words, one of toxic and one of ordinary text.

A model weighs a word by the number of different words it follows in texts of its class, so a phrase
repeated over and over counts once.  Each model discounts these counts and gives what that frees to a
distribution both share: in how many documents of the whole corpus a word occurs, whatever their label.  A
word that neither class has often enough therefore says next to nothing, however rare it is.  A text's score
is the log-likelihood ratio a word of its most suspicious passage, so a long text does not hide an insult,
and becomes a probability by calibration.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, read_table
from .labelled import Calibration, labelled_sample

# Runs of letters and digits; in scripts written without spaces, single letters.
WORD = re.compile("[^\\W_぀-ヿ㐀-鿿]+|[぀-ヿ㐀-鿿]")
DISCOUNT = 3.0
PASSAGE = 3  # words
HELD_WORDS = 500_000  # different words a task counts before it hands them on
PIECE = 100_000  # words scored at a time


def words(text: str | None) -> Iterator[str]:
    return (match[0] for match in WORD.finditer((text or "").lower()))


def corpus_words(docs: DataFrame) -> DataFrame:
    """(word, documents): in how many rows of ``docs`` each word occurs, over all whole texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def hand_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "documents"])
            held.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                held.update(set(words(text.as_py())))
                if len(held) >= HELD_WORDS:
                    yield hand_on()
        yield hand_on()

    return docs.select("text").mapInArrow(count, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))


def class_words(texts: DataFrame) -> DataFrame:
    """(label, word, contexts): after how many different words each word occurs in the texts of a label."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held, before = set(), ""
                for word in words(text.as_py()):
                    held.add((before, word))
                    before = word
                befores, afters = zip(*held, strict=True) if held else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(held), pa.int32()), pa.array(befores, pa.string()), pa.array(afters, pa.string())],
                                                 ["label", "before", "word"])

    found = texts.select("label", "text").mapInArrow(pairs, "label int, before string, word string").distinct()
    return found.groupBy("label", "word").agg(F.count(F.lit(1)).alias("contexts"))


def word_ratios(own: DataFrame, shared: DataFrame) -> tuple[dict[str, float], float]:
    """log P(word | toxic) - log P(word | ordinary), for words with more contexts than the discount, and for all others.

    The words with a ratio of their own are bounded by the labelled sample, not by the corpus: each takes more
    than ``DISCOUNT`` places in sampled texts.
    """
    totals = {row.label: row for row in own.groupBy("label").agg(
        F.sum("contexts").alias("all"), F.sum(F.least("contexts", F.lit(DISCOUNT))).alias("freed")).collect()}
    freed = [totals[label].freed / totals[label].all if label in totals else 1.0 for label in (0, 1)]
    documents = shared.agg(F.sum("documents")).first()[0] or 1
    known = own.where(F.col("contexts") > DISCOUNT).groupBy("word").agg(
        *(F.coalesce(F.sum(F.when(F.col("label") == label, F.col("contexts"))), F.lit(0)).alias(f"n{label}") for label in (0, 1)))

    def likelihood(label: int):
        direct = F.greatest(F.col(f"n{label}") - DISCOUNT, F.lit(0.0)) / (totals[label].all if label in totals else 1)
        return direct + freed[label] * F.col("documents") / documents

    ratios = known.join(shared, "word").select("word", (F.log(likelihood(1)) - F.log(likelihood(0))).alias("ratio")).toArrow()
    return dict(zip(ratios["word"].to_pylist(), ratios["ratio"].to_pylist(), strict=True)), math.log(freed[1] / freed[0])


def passage_score(text: str | None, ratios: dict[str, float], other: float) -> float:
    """The greatest mean ratio of ``PASSAGE`` neighbouring words; of all words if there are fewer, 0 if none."""
    source, best, held = words(text), -math.inf, np.zeros(0)
    while len(part := np.fromiter((ratios.get(word, other) for word in islice(source, PIECE)), float)):
        held = np.r_[held, part]
        if len(held) >= PASSAGE:
            best = max(best, float(np.convolve(held, np.full(PASSAGE, 1 / PASSAGE), "valid").max()))
            held = held[len(held) - PASSAGE + 1 :]
    if best > -math.inf:
        return best
    return float(held.mean()) if len(held) else 0.0


def _scores(docs: DataFrame, model, columns: str) -> DataFrame:
    """``docs`` (text last) with the text replaced by its score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, other, calibrate = model.value
        for batch in batches:
            scores = np.array([passage_score(text.as_py(), ratios, other) for text in batch.columns[-1]], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(calibrate(scores) if calibrate else scores)], [*batch.schema.names[:-1], "score"]
            )

    return docs.mapInArrow(run, columns)


def toxicity_scores(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", fit_rows: int = 8_000,
                    calibration_rows: int = 10_000) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1.

    ``labels`` has doc_id and the label (1 toxic, 0 not) of the documents to learn from: up to ``fit_rows`` of
    either label for the models, up to ``calibration_rows`` others for the calibration.  The shared counts
    cover every document.  Null texts and texts without a word score as one that speaks for neither class.
    Without labels every score is 0.5.  Every row gives a row, repeats and null ids included; other columns
    are ignored.
    """
    context = docs.sparkSession.sparkContext
    scratch = Scratch(docs.sparkSession, "toxicity")
    sample = scratch.write(labelled_sample(docs, labels, label_col, fit_rows, calibration_rows))
    own = scratch.write(class_words(sample.where("not calibrates")))
    ratios, other = word_ratios(own, scratch.write(corpus_words(docs)))
    known = _scores(sample.where("calibrates").select("label", "text"), context.broadcast((ratios, other, None)), "label int, score double").toArrow()
    calibration = Calibration(known["score"].to_numpy(), known["label"].to_numpy())
    kind = dict(docs.dtypes)["doc_id"]
    return _scores(docs.select("doc_id", "text"), context.broadcast((ratios, other, calibration)), f"doc_id {kind}, score double")


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from two thirds of ``labels``; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
