"""Tokenizers against their libraries; lines, languages, licences, leaks and classifiers on small texts."""

from __future__ import annotations

import json
import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from clusterscope.llm import benchmark_leaks, byte_bpe, language, licences, line_alignment, quality, token_counts, toxicity
from clusterscope.llm.labelled import Calibration

ODD = [
    "", " ", "it's 'S ''s !'s 123 a1b2 we'll", "Σίσυφος ΟΔΟΣ", "<|endoftext|> hi<|startoftext|>",
    "éé İstanbul", "\x1c a\x1db\x85c\xa0d", "日本語 한국어", "\U0001f642\U0001f44d\U0001f3fd ok", "a" * 300,
    " \n\n  \t x  ", "½ Ⅷ ² ªº", "lalalalalala nanananana", "<|endoftext", "x y\n\n",
]


def random_texts(count: int = 300) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices("aeiounstrlhdc' é́.!19\n€", k=draw.randint(1, 200))) for _ in range(count)]


def test_token_counts_equal_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    count = token_counts.counter(open(path, encoding="utf-8").read())
    texts = ODD + random_texts()
    expected = tokenizers.Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [count(text) for text in texts] == [len(x.ids) for x in expected]


def test_texts_counted_in_pieces_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, *random_texts(60), " ".join(ODD), "日本" * 40, "no-space" * 30]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, texts[-3], "x"), (7, texts[7], "x"), (1, None, "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, at string")
    expected = [len(x.ids) for x in tokenizers.Tokenizer.from_file(path).encode_batch([text or "" for _, text, _ in rows], add_special_tokens=False)]
    got = token_counts.count_tokens(table, path, piece_bytes=7).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == Counter(
        (i, len((text or "").encode()), n) for (i, text, _), n in zip(rows, expected, strict=True)
    )


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = byte_bpe.default_ranks()
    library = tiktoken.Encoding(
        "ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks={x: i for i, x in enumerate(byte_bpe.read_ranks(path))}, special_tokens={}
    )
    texts = ODD + random_texts()
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(table, path), path).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text) and bytes(rows[i].decoded).decode() == text


def test_unknown_ids_fail(spark):
    rows = spark.createDataFrame([(1, [10, 60_000])], "doc_id long, ids array<int>")
    with pytest.raises(Exception, match="not in the rank file"):
        byte_bpe.decode(rows, byte_bpe.default_ranks()).collect()


def test_longest_rising_part():
    draw = random.Random(6)
    for _ in range(200):
        order = draw.sample(range(8), 8)
        best = max(sum(1 for _ in part) for part in _rising_parts(order))
        chain = line_alignment.longest_rising(list(enumerate(order)))
        values = [order[i] for i in chain]
        assert chain == sorted(chain) and values == sorted(values) and len(chain) == best


def _rising_parts(order):
    for mask in range(1, 1 << len(order)):
        part = [x for i, x in enumerate(order) if mask >> i & 1]
        if part == sorted(part):
            yield part


def test_repeated_blocks_leave_the_later_document(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    other = " ".join(f"q{i}" for i in range(12))
    texts = {
        1: f"Own start of one.\n{passage}\n{other}\nEnd of one.",
        2: f"{other.upper()}\nOwn words of two.\nShort\n{passage}",  # moved: the order is another
        3: f"Short\nOwn words of three.\n\n  {passage}  \n",
        4: f"{other}\n{passage}",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_alignment.remove_shared_lines(table).collect()}
    assert got == {1: texts[1], 2: "Own words of two.\nShort", 3: "Short\nOwn words of three.\n\n"}


def test_runs_of_short_lines_are_found_wherever_their_lines_stood_first(spark):
    short = [f"short line {i}" for i in range(6)]
    common = ["else", "end", "begin", "return it", "for all", "do", "loop", "if so", "or not"]
    texts = {i: f"{line}\nown words of {i}" for i, line in enumerate(short)}
    texts |= {10 + i: f"{line}\nown words of {10 + i}" for i, line in enumerate(common * 20)}
    texts[300] = "\n".join(["Start of it", *short, "End of it"])
    texts[301] = "\n".join(["Another start", *short, "Another end"])
    texts[302] = "\n".join(common)
    texts[303] = "\n".join(["Begins anew", *common[:5], "", *common[5:], "ends anew"])
    texts[304] = "\n".join(["one rare line", "two rare lines", "changed here", "three rare lines", "four rare lines"])
    texts[305] = "\n".join(["one rare line", "two rare lines", "and changed there", "three rare lines", "four rare lines"])
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_alignment.remove_shared_lines(table).collect()}
    cut = {301: "Another start\nAnother end", 303: "Begins anew\nends anew", 305: "and changed there"}
    assert got == texts | cut


def test_long_lines_without_spaces_are_cut(spark):
    lines = ["这是一个很长的段落它没有任何空格但是包含了许多词语所以应该被删除", "これは空白のない長い段落ですが多くの言葉を含んでいます", "短い行"]
    texts = {1: "\n".join(["one", lines[0], "1", "", "", lines[1], "2", "", "", lines[2]])}
    texts |= {2: f"two\n{lines[0]}\nown", 3: f"three\n{lines[1]}\nown", 4: f"four\n{lines[2]}\nown"}
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_alignment.remove_shared_lines(table).collect()}
    assert got == texts | {2: "two\nown", 3: "three\nown"}


def test_code_lengths_follow_the_definition():
    """Escapes from context to context, byte by byte, as a plain loop."""
    samples = {"a": ["abracadabra", "abba"], "b": ["bobobo", "cab"]}
    trees = language.ContextTrees(samples)
    lead = language.LEAD
    for text in ("abra", "zab", "bobcab", "q"):
        data = lead + text.encode()
        for column, name in enumerate(trees.languages):
            sample = b"".join(lead + x.encode() for x in samples[name])
            bits = 0.0
            for i in range(len(lead), len(data)):
                for length in range(language.CONTEXT, -1, -1):
                    context = data[i - length : i]
                    after = Counter(sample[j] for j in range(length, len(sample)) if sample[j - length : j] == context)
                    total = sum(after.values()) + len(after)
                    if after[data[i]]:
                        bits -= math.log2(after[data[i]] / total)
                        break
                    bits -= math.log2(len(after) / total) if after else 0
                else:
                    bits += 8
            assert trees.code_lengths([text])[0][column] == pytest.approx(bits, rel=1e-5)


def test_languages_are_told_apart(spark):
    words = {"en": "the cat and dog with house where that", "de": "der hund und die katze mit haus welches", "xx": "zqx qzx xxq zzq"}
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=12)), lang) for i, lang in enumerate([*words] * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language.learn_languages(table.where("doc_id < 60"))
    got = {r.doc_id: r for r in language.identify_languages(table, trees).collect()}
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, _, lang in rows)


def test_languages_are_learned_from_whole_texts(spark):
    words = {"de": "der hund und die katze mit haus welches", "en": "the cat and dog with house where that"}
    opening = "zqx qzx xxq zzq " * 150  # made up for the test: the same start in every text
    draw = random.Random(13)
    rows = [(i, opening + " ".join(draw.choices(words[lang].split(), k=3_000)), lang) for i, lang in enumerate([*words] * 10)]
    trees = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, "die katze und der hund"), (2, "the dog and that cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(texts, trees).collect()} == {1: "de", 2: "en"}


def test_licences_in_other_spelling_and_layout(spark):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    mit = licences.KNOWN[8][1]
    texts = {
        1: "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace("\n", "\r\n"),
        2: "Some words.\n  licensed under the APACHE licence, version 2.0\nMore words.\nLicensed under the Apache License -- Version 2.0",
        3: "This is not licensed under the Apache License, Version 2.0.",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {(r.doc_id, r.licence, r.whole_text, r.lines) for r in licences.find_licences(table, known).collect()}
    assert got == {(1, "MIT", True, 0), (2, "Apache-2.0", False, 2)}


def test_licence_files_with_their_usual_titles_and_names(spark):
    known = licences.known_licences()
    full = {name: max((text for licence, text in known if licence == name), key=len) for name, _ in known}
    bsd = full["BSD-3-Clause"]
    texts = {name: full[name] for name in ("Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause")}
    rows = [(name, text) for name, text in texts.items()] + [
        ("MIT", "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + full["MIT"]),  # holders here are made up for the test
        ("MIT", "The MIT License (MIT)\n=====================\n\nCopyright © 2020 Some Body\n\n" + full["MIT"]),
        ("ISC", "The ISC License\n\nCopyright (c) Some Body\n\n" + full["ISC"]),
        ("Apache-2.0", full["Apache-2.0"].split("   APPENDIX")[0]),
        ("BSD-3-Clause", bsd[bsd.index("Redistribution") :].replace("the copyright holder nor", "Some University nor").replace("* R", "1. R")),
        ("", "MIT License\n\n" + full["MIT"].replace("without restriction", "with restrictions")),
    ]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = licences.find_licences(docs, spark.createDataFrame(known, "licence string, text string"))
    assert {(r.doc_id, r.licence) for r in found.where("whole_text").collect()} == {(i, name) for i, (name, _) in enumerate(rows) if name}


def test_leaks_are_found_reworded_and_clean_texts_are_not(spark):
    draw = random.Random(8)
    vocabulary = [f"w{draw.getrandbits(20):x}" for _ in range(3_000)]
    items = [draw.choices(vocabulary, k=30) for _ in range(25)]
    texts = [draw.choices(vocabulary, k=300) for _ in range(200)]
    for i in range(20):
        leak = items[i][:]
        for at in draw.sample(range(30), i % 5):
            leak[at] = "other"
        texts[i][50 + i : 50 + i] = leak
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x).upper() + "?") for i, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, table).collect()}
    assert got == {(i, i) for i in range(20)}


def test_long_items_are_compared_as_a_whole(spark):
    draw = random.Random(12)
    vocabulary = [f"w{draw.getrandbits(20):x}" for _ in range(3_000)]
    items = [draw.choices(vocabulary, k=size) for size in (85, 190, 400, 1_500)]
    texts = [draw.choices(vocabulary, k=700) for _ in range(60)]
    for i, item in enumerate(items):
        texts[i][300:300] = item
        texts[10 + i] = ["other" if at % 6 == 0 else word for at, word in enumerate(item)]
        texts[20 + i][100:100] = item[: len(item) // 2]  # too little of it
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in benchmark_leaks.benchmark_leaks(docs, table).collect()}
    assert got.keys() == {(i + k, i) for i in range(4) for k in (0, 10)} and all(got[i, i] == 1 for i in range(4))


def test_common_subsequence():
    assert benchmark_leaks.common_subsequence([1, 2, 3, 4], [9, 1, 3, 9, 4, 2]).tolist() == [True, False, True, True]
    assert benchmark_leaks.common_subsequence([1, 1], [1]).sum() == 1 and not benchmark_leaks.common_subsequence([1], []).any()


def test_calibration_rises_and_keeps_the_mean():
    draw = np.random.default_rng(9)
    scores = draw.normal(size=2_000)
    labels = (draw.random(2_000) < 1 / (1 + np.exp(-2 * scores))).astype(int)
    fitted = Calibration(scores, labels)(np.sort(scores))
    assert (np.diff(fitted) >= 0).all() and abs(fitted.mean() - labels.mean()) < 0.01 and 0 <= fitted.min() <= fitted.max() <= 1


def held_out_accuracy(scores, labels: dict[int, int], first_unseen: int) -> float:
    rows = [r for r in scores.collect() if r.doc_id >= first_unseen]
    return sum((r.score >= 0.5) == labels[r.doc_id] for r in rows) / len(rows)


def test_classifiers_on_unseen_texts(spark):
    draw = random.Random(10)
    syllables = ["ra", "to", "mi", "ne", "lu", "so", "ka", "vi"]

    def text(mark: int) -> str:
        words = ["".join(draw.choices(syllables, k=3)) for _ in range(60)]
        if mark:
            for at in draw.sample(range(60), 4):
                words[at] = "grobnix" + draw.choice(syllables)  # a made-up rude stem
        return " ".join(words)

    marks = {i: int(draw.random() < 0.4) for i in range(900)}
    docs = spark.createDataFrame([(i, text(mark)) for i, mark in marks.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, mark) for i, mark in marks.items() if i < 700], "doc_id long, toxic int")
    assert held_out_accuracy(toxicity.toxicity_scores(docs, labels), marks, 700) > 0.95

    pages = spark.createDataFrame([(i, text(0) if mark else "menu | login | cart " * 3 + text(0)[:60].upper()) for i, mark in marks.items()],
                                  "doc_id long, text string")
    labels = labels.withColumnRenamed("toxic", "quality")
    assert held_out_accuracy(quality.quality_scores(pages, labels), marks, 700) > 0.95


def test_language_of_long_texts_in_pieces(monkeypatch):
    trees = language.ContextTrees({"a": ["the cat sat on the mat"] * 5, "b": ["le chat est assis là"] * 5})
    texts = ["the cat é " * 400, "", "x", "le chat"]
    whole = trees.code_lengths(texts)
    monkeypatch.setattr(language, "PIECE", 97)
    assert np.allclose(trees.code_lengths(texts), whole, rtol=1e-6) and (whole[1] == 0).all()
