"""Toxicity scores on texts made up for the tests: rude words are invented and stand alone in long texts."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from clusterscope.llm import toxicity

RUDE = ["grumblefex", "snarkwit", "dolthead"]


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3_000)]
    rows = []
    for i in range(600):
        words = draw.choices(vocabulary, k=draw.choice([30, 300, 900]))
        if i % 4 == 0:
            words[draw.randrange(len(words))] = draw.choice(RUDE)
        rows.append((i, " ".join(words).capitalize() + ".", int(i % 4 == 0)))
    return rows


def test_one_rude_word_in_a_long_text(spark, corpus):
    docs = spark.createDataFrame([row[:2] for row in corpus], "doc_id long, text string")
    labels = spark.createDataFrame([(i, label) for i, _, label in corpus if i % 3], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    unseen = [(scores[i] >= 0.7, label) for i, _, label in corpus if i % 3 == 0]
    assert sum(found for found, label in unseen if label) >= 0.95 * sum(label for _, label in unseen)
    assert sum(found for found, label in unseen if not label) <= 2


def test_word_ratios_match_counting(spark, corpus):
    table = spark.createDataFrame(corpus, "doc_id long, text string, label int")
    ratios, other = toxicity.word_ratios(toxicity.class_words(table), toxicity.corpus_words(table))
    contexts, documents = [defaultdict(set), defaultdict(set)], defaultdict(int)
    for _, text, label in corpus:
        before = ""
        for word in toxicity.words(text):
            contexts[label][word].add(before)
            before = word
        for word in set(toxicity.words(text)):
            documents[word] += 1
    total = [sum(map(len, own.values())) for own in contexts]
    freed = [sum(min(len(c), toxicity.DISCOUNT) for c in own.values()) / n for own, n in zip(contexts, total, strict=True)]
    assert other == pytest.approx(math.log(freed[1] / freed[0]))
    assert set(ratios) == {w for own in contexts for w, c in own.items() if len(c) > toxicity.DISCOUNT}
    for word, ratio in ratios.items():
        chance = [max(len(contexts[c].get(word, ())) - toxicity.DISCOUNT, 0) / total[c] + freed[c] * documents[word] / sum(documents.values()) for c in (0, 1)]
        assert ratio == pytest.approx(math.log(chance[1] / chance[0]))


def test_passages_across_pieces(monkeypatch):
    monkeypatch.setattr(toxicity, "PIECE", 4)
    values = {"a": 1.0, "b": 3.0, "c": -1.0}
    text = "c c c a b b a c c c z"
    numbers = [values.get(word, 0.5) for word in text.split()]
    assert toxicity.passage_score(text, values, 0.5) == pytest.approx(max(sum(numbers[i : i + 3]) / 3 for i in range(len(numbers) - 2)))
    assert toxicity.passage_score("a b", values, 0.5) == 2.0
    assert toxicity.passage_score(None, values, 0.5) == toxicity.passage_score(" .", values, 0.5) == 0.0
