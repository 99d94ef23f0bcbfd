"""Every operator gives a defined result for nulls, blanks, repeats, long texts, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clusterscope.llm import (
    benchmark_leaks, byte_bpe, embedding_neighbours, language, licences, line_alignment, quality, simhash, token_counts, toxicity,
)

LONG = "one two three four five six seven eight nine ten eleven twelve " * 8_000
ROWS = [
    (1, None, "en"), (2, "", "en"), (3, " \n\t ", None), (4, "a", "en"), (5, LONG, "en"), (6, "line of words\nline of words", "en"),
    (7, "Same text, twice over.", "en"), (7, "Same text, twice over.", "en"), (8, "Same text, twice over.", "fr"), (None, "no id", None),
    (9, "1234 5678 !!", "fr"), (10, "日本語 \U0001f642 é", "ja"),
]
CLASHING = ["score", "ids", "hash", "blocks", "label", "fp", "component_id", "kind", "value", "first", "calibrates"]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    return table.withColumns({name: F.lit("x") for name in CLASHING})


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in (1, 2, 4, 5, 6, 7, 8)] + [(9, None, 3), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


def operators(labels):
    folder = os.environ["TOKENIZER_DIR"]
    ranks, words = f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/word_bpe_49k.json"
    return {
        "encode": lambda docs: byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks),
        "language": lambda docs: language.identify_languages(docs, language.learn_languages(docs)),
        "tokens": lambda docs: token_counts.count_tokens(docs, words),
        "toxicity": lambda docs: toxicity.toxicity_scores(docs, labels),
        "quality": lambda docs: quality.quality_scores(docs, labels),
        "simhash": lambda docs: simhash.simhash_groups(docs),
    }


@pytest.mark.parametrize("name", ["encode", "language", "tokens", "toxicity", "quality", "simhash"])
def test_one_row_for_each_row(docs, labels, name):
    run = operators(labels)[name]
    got = sorted((r.doc_id or 0) for r in run(docs).select("doc_id").collect())
    assert got == sorted((row[0] or 0) for row in ROWS)
    assert run(docs.limit(0)).count() == 0


def test_scores_without_labels_are_even(docs, labels):
    for scores in (toxicity.toxicity_scores(docs, labels.limit(0)), quality.quality_scores(docs, labels.limit(0))):
        assert {r.score for r in scores.collect()} == {0.5}


def test_line_removal_keeps_columns_and_blank_texts(docs):
    rows = line_alignment.remove_shared_lines(docs, least_words=3)
    assert rows.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in rows.collect()]
    assert {i for i, _ in texts} == {None, 1, 2, 3, 4, 5, 6, 7, 9, 10}  # 8 repeats 7 as a whole
    assert (1, None) in texts and (2, "") in texts and texts.count((7, "Same text, twice over.")) == 2
    assert line_alignment.remove_shared_lines(docs.limit(0)).count() == 0


def test_searches_find_nothing_in_odd_rows(spark, docs):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    assert licences.find_licences(docs, known).count() == 0
    assert licences.find_licences(docs, known.limit(0)).count() == 0
    items = spark.createDataFrame([(1, None), (2, ""), (3, "Quite other words stand here, in a row.")], "item_id long, text string")
    assert benchmark_leaks.benchmark_leaks(docs, items).count() == 0
    assert benchmark_leaks.benchmark_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks.benchmark_leaks(docs.limit(0), items).count() == 0


def test_embeddings(spark):
    nan = float("nan")
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [1.0, 0.0], 2), (4, None, 1), (5, [0.0, 0.0], 1), (6, [nan, 1.0], 1),
        (7, [1.0, None], 1), (8, [1.0, 0.0], None), (9, [1.0, 0.0, 0.0], 1), (10, [], 1), (2, [2.0, 0.01], 1), (None, [1.0, 0.0], 1),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("cell", F.lit("x"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_neighbours.embedding_components(table).collect()}
    assert got == {i: (0, i, True) for i in range(3, 11)} | {1: (1, 1, True), 2: (1, 1, False)}
    assert embedding_neighbours.embedding_components(table.limit(0)).count() == 0
