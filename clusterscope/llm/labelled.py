"""Bounded samples of labelled documents, and calibration of raw scores to probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, fit_rows: int, calibration_rows: int) -> DataFrame:
    """(doc_id, text, label, calibrates): up to ``fit_rows`` texts of either label, and further ones to calibrate on.

    Rows are chosen by a hash of their id, so the same tables give the same sample.  A fifth of the labels is
    set aside for calibration and sampled as it comes.  Labels other than 0 and 1, and null texts, do not count.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    rows = rows.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    rows = rows.withColumn("rank", F.xxhash64("doc_id")).withColumn("calibrates", F.pmod("rank", F.lit(5)) == 0)
    parts = [rows.where("calibrates").orderBy("rank").limit(calibration_rows)]
    parts += [rows.where(f"not calibrates and label = {label}").orderBy("rank").limit(fit_rows) for label in (0, 1)]
    chosen = parts[0].unionByName(parts[1]).unionByName(parts[2]).drop("rank")
    texts = docs.where("text is not null").select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id")  # two longs a row, at most 2 * fit_rows + calibration_rows


class Calibration:
    """The share of label 1 as a rising function of a raw score, by isotonic regression."""

    def __init__(self, scores: np.ndarray, labels: np.ndarray):
        order = np.argsort(scores, kind="stable")
        blocks: list[list[float]] = []  # sum of labels, rows, sum of scores
        for score, label in zip(scores[order].tolist(), labels[order].tolist(), strict=True):
            blocks.append([float(label), 1.0, score])
            while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
                last = blocks.pop()
                blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
        self.at = np.array([b[2] / b[1] for b in blocks] or [0.0])
        self.share = np.array([b[0] / b[1] for b in blocks] or [0.5])

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.at, self.share)
