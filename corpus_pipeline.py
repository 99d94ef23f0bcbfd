"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; its result is written and
read back before the next one, so a stopped or failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.llm.benchmark_leaks import benchmark_leaks
from clusterscope.llm.byte_bpe import decode, default_ranks, encode
from clusterscope.llm.common import Scratch, read_table
from clusterscope.llm.line_alignment import remove_shared_lines
from clusterscope.llm.quality import quality_scores
from clusterscope.llm.simhash import simhash_groups

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below ``LEAST_QUALITY``."""
    scores = quality_scores(docs, read_table(spark, tables_dir, "labels"))
    rejected = scores.where(F.col("score") < LEAST_QUALITY).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts line blocks that earlier documents have; drops a document of which nothing is left."""
    return remove_shared_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document of smallest id of every group of SimHash near-duplicates."""
    groups = simhash_groups(docs, shingle_words=3, most_bits=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, ids, n_tokens, restored): the token ids, and whether they decode to the text again."""
    texts = decode(encode(docs, default_ranks(), keep_text=True), default_ranks())
    return texts.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.expr("decoded = cast(coalesce(text, '') as binary)").alias("restored"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one makes of them."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, tables_dir))
    return docs
