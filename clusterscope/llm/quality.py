"""Quality scores by compression: does a text shrink more with a dictionary of good or of bad text?

Two zstandard dictionaries are built from labelled texts.  Every text is compressed with both, in pieces
that the dictionary still matters for; the difference of the compressed sizes over the length becomes a
probability by calibration on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, read_table
from .labelled import Calibration, labelled_sample

PIECE = 4_096  # bytes compressed at a time
SAMPLE = 400  # characters of a labelled text that enter a dictionary
LEVEL = 3


def build_dictionary(texts: list[str], size: int) -> bytes:
    """A dictionary of up to ``size`` bytes of what the texts share; of the texts themselves if they are few."""
    pieces = [text.encode() for text in texts if text]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:size]


class Shrinkage:
    """How many bytes a byte of text a good dictionary saves over a bad one."""

    def __init__(self, bad: bytes, good: bytes):
        self.compress = []
        for content in (bad, good):
            held = zstandard.ZstdCompressionDict(content) if len(content) >= 8 else None
            if held:
                held.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False).compress)

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode()
        pieces = [data[i : i + PIECE] for i in range(0, len(data), PIECE)]
        bad, good = (sum(len(compress(piece)) for piece in pieces) for compress in self.compress)
        return (bad - good) / (len(data) + 1)


def _raw_scores(docs: DataFrame, model, columns: str) -> DataFrame:
    """``docs`` (text last) with the text replaced by its raw score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrinkage = Shrinkage(*model.value[:2])
        calibrate = model.value[2]
        for batch in batches:
            scores = np.array([shrinkage(text.as_py()) for text in batch.columns[-1]], float)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(calibrate(scores) if calibrate else scores)], [*batch.schema.names[:-1], "score"]
            )

    return docs.mapInArrow(run, columns)


def quality_scores(docs: DataFrame, labels: DataFrame, label_col: str = "quality", fit_rows: int = 4_000,
                   calibration_rows: int = 6_000, dictionary_bytes: int = 256 << 10) -> DataFrame:
    """(doc_id, score): how likely each whole text is of good quality, from 0 to 1.

    ``labels`` has doc_id and the label (1 good, 0 bad) of the documents to learn from.  The dictionaries take
    up to ``fit_rows`` texts of either label, the calibration up to ``calibration_rows`` others.  Null and
    empty texts score as a text that neither dictionary helps.  Without labels every score is 0.5.  Every row
    gives a row, repeats and null ids included; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    sample = Scratch(docs.sparkSession, "quality-sample").write(labelled_sample(docs, labels, label_col, fit_rows, calibration_rows))
    start = F.greatest(F.lit(1), F.pmod(F.xxhash64("doc_id"), F.length("text") + 1).cast("int") - SAMPLE)
    cut = sample.where("not calibrates").select("label", "doc_id", F.substr("text", start, F.lit(SAMPLE)).alias("text"))
    texts = cut.orderBy("doc_id", "text").toArrow().to_pylist()
    dictionaries = [build_dictionary([row["text"] for row in texts if row["label"] == label], dictionary_bytes) for label in (0, 1)]
    plain = context.broadcast((*dictionaries, None))
    known = _raw_scores(sample.where("calibrates").select("label", "text"), plain, "label int, score double").toArrow()
    calibration = Calibration(known["score"].to_numpy(), known["label"].to_numpy())
    kind = dict(docs.dtypes)["doc_id"]
    return _raw_scores(docs.select("doc_id", "text"), context.broadcast((*dictionaries, calibration)), f"doc_id {kind}, score double")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from four fifths of ``labels``; ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
