"""Line deduplication: repeated runs of lines by hash, and alignment of documents that share lines.

A repeated run of enough words is made of shortest runs of that many words.  These are hashed whole, so each
is found wherever it stood first, also if all its lines are common ones or come from different documents.

Runs with a changed line in them are found by aligning pairs of documents.  A rare line pairs all documents
that have it; a common one leads each document to the first that has it, so a line in a third of all documents
costs each of them one row, not a pair with every other.  Only hashes of shared lines travel.  Each pair is
aligned as patience diff does: lines found once in both documents anchor the longest run in common order, the
rest aligns around them, and passages that moved are found by aligning what is left again.  Repeated lines are
cut from the later document; the first holder keeps its own.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch, read_table, whole_runs


RARE = 16  # a line found up to so many times pairs all its documents
#: Letters of scripts that put no spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, Japanese, Chinese.
UNSPACED = re.compile(r"[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def word_count(line: str) -> int:
    """Words between single spaces; where a script has none, two letters count as a word."""
    return line.count(" ") + 1 + (0 if line.isascii() else len(UNSPACED.findall(line)) // 2)


def shortest_runs(words: list[int], least_words: int) -> set[tuple[int, int]]:
    """(first, last) of the shortest runs of two or more lines that have ``least_words``, from each line on and up to each.

    Every run of lines with that many words is covered by those inside it and its single lines of that length.
    """
    ends = [0, *accumulate(words)]
    runs = {(i, bisect_left(ends, ends[i] + least_words) - 1) for i in range(len(words))}
    runs |= {(bisect_right(ends, ends[i + 1] - least_words) - 1, i) for i in range(len(words))}
    return {(first, last) for first, last in runs if 0 <= first < last < len(words)}


def document_lines(text: str | None, least_words: int) -> Iterator[tuple[int, int, int, int, int, int, bool]]:
    """(hash, place, last place, line number, last line number, words, found once) of every line and shortest run.

    Places count the lines with a word only; case and outer white space do not count.
    """
    lines = [(number, " ".join(line.split())) for number, line in enumerate((text or "").lower().split("\n"))]
    lines = [(number, line) for number, line in lines if line]
    times = Counter(line for _, line in lines)
    words = [word_count(line) for _, line in lines]
    for place, (number, line) in enumerate(lines):
        yield xxhash.xxh64_intdigest(line) - (1 << 63), place, place, number, number, words[place], times[line] == 1
    for first, last in shortest_runs(words, least_words):
        run = "\n".join(line for _, line in lines[first : last + 1])
        yield xxhash.xxh64_intdigest(run) - (1 << 63), first, last, lines[first][0], lines[last][0], sum(words[first : last + 1]), False


def longest_rising(pairs: list[tuple[int, int]]) -> list[int]:
    """Indexes of the longest part of (later, earlier) pairs, sorted by ``later``, in which ``earlier`` rises."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, (_, earlier) in enumerate(pairs):
        at = bisect_left(tops, earlier)
        before.append(ends[at - 1] if at else -1)
        tops[at : at + 1], ends[at : at + 1] = [earlier], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def aligned_lines(shared: list[tuple[int, int, int, bool]], least_words: int) -> list[int]:
    """Numbers in the later document of the lines in common blocks of ``least_words`` or more.

    ``shared`` holds (line in the later, line in the earlier document, words, found once in both).  One other
    line may lie between two lines of a block; it is not part of it.
    """
    found: list[int] = []
    left = sorted(shared)
    anchors = [row for row in left if row[3]]
    while left:
        rows = anchors or left
        chain = [rows[i] for i in longest_rising([row[:2] for row in rows])]
        if anchors:  # the others join where they fit between the anchors
            chain = sorted({*chain, *_between(chain, [row for row in left if not row[3]])})
        start, words = 0, 0
        for i, (later, earlier, size, _) in enumerate(chain):
            if i and (later - chain[i - 1][0] > 2 or earlier - chain[i - 1][1] > 2):
                start, words = i, 0
            words += size
            if i + 1 == len(chain) or chain[i + 1][0] - later > 2 or chain[i + 1][1] - earlier > 2:
                if words >= least_words:
                    found += [row[0] for row in chain[start : i + 1]]
        done = set(chain)
        left = [row for row in left if row not in done]
        anchors = [row for row in anchors if row not in done]
    return found


def _between(chain: list[tuple], others: list[tuple]) -> Iterator[tuple]:
    """Rows that keep both orders when put between the chain's."""
    last = (-1, -1)
    starts = [row[0] for row in chain]
    for row in others:
        at = bisect_left(starts, row[0])
        low = chain[at - 1][1] if at else -1
        high = chain[at][1] if at < len(chain) else float("inf")
        if max(low, last[1] if last[0] >= (chain[at - 1][0] if at else -1) else -1) < row[1] < high:
            last = row[:2]
            yield row


def shared_line_blocks(docs: DataFrame, least_words: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, blocks): the blocks of lines that each document repeats from documents of smaller id.

    A block is (first, last), line numbers from 0, merged where they touch.  Documents without one get no
    row, nor do null or empty texts.  A repeated doc_id counts as one document, rows without one are left
    out, other columns are ignored.  Blocks of fewer than ``least_words`` words, such as headings, stay.
    """
    scratch = Scratch(docs.sparkSession, "line-blocks")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = zip(part.column(0).to_pylist(), part.column(1), strict=True)
                rows = [(i, *line) for i, text in texts for line in document_lines(text.as_py(), least_words)]
                columns = zip(*rows, strict=True) if rows else [[]] * 8
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, [pa.int64()] * 2 + [pa.int32()] * 5 + [pa.bool_()], strict=True)],
                    ["doc_id", "hash", "place", "last_place", "line", "last_line", "words", "once"],
                )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, ["doc_id"]):
            ids = table["doc_id"].to_numpy()[starts].tolist()
            columns = [table[k].to_pylist() for k in ("earlier", "line", "earlier_line", "words", "once", "last_line", "place", "last_place")]
            out = []
            for start, stop in zip(starts, [*starts[1:], len(table)], strict=True):
                rows = sorted(set(zip(*(x[start:stop] for x in columns), strict=True)))
                places = {row[1]: row[6] for row in rows} | {row[5]: row[7] for row in rows}
                numbers = {row[6]: row[1] for row in rows} | {row[7]: row[5] for row in rows}
                blocks = {(row[6], row[7]) for row in rows if row[3] >= least_words}
                for _, own in groupby((row for row in rows if row[6] == row[7]), lambda row: row[0]):
                    blocks |= {(places[line],) * 2 for line in aligned_lines([row[1:5] for row in own], least_words)}
                merged: list[list[int]] = []
                for first, last in sorted(blocks):
                    if merged and first <= merged[-1][1] + 1:
                        merged[-1][1] = max(last, merged[-1][1])
                    else:
                        merged.append([first, last])
                out.append([{"first": numbers[first], "last": numbers[last]} for first, last in merged])
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, kind)], ["doc_id", "blocks"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    places = "place int, last_place int, line int, last_line int, words int, once boolean"
    lines = scratch.write(rows.mapInArrow(split, f"doc_id long, hash long, {places}"))
    first = lines.groupBy("hash").agg(
        F.min(F.struct("doc_id", "line", "once")).alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("times")
    ).where("first.doc_id < last")
    # Written, so that the join deals both sides anew and can split a line that many documents have.
    first = scratch.write(first.selectExpr("hash", "first.doc_id as earlier", "first.line as earlier_line", "first.once as earlier_once", "times"))
    repeated = scratch.write(lines.join(first, "hash"))
    rare = f"times <= {RARE} and place = last_place"
    holders = repeated.where(rare).selectExpr("hash", "doc_id as earlier", "line as earlier_line", "once as earlier_once")
    shared = repeated.where(f"not ({rare})").drop("times").unionByName(
        repeated.where(rare).drop("earlier", "earlier_line", "earlier_once", "times").join(holders, "hash")
    ).where("earlier < doc_id").withColumn("once", F.expr("once and earlier_once")).drop("hash", "earlier_once")
    shared = shared.repartition("doc_id").sortWithinPartitions("doc_id")
    return shared.mapInArrow(align, "doc_id long, blocks array<struct<first:int,last:int>>").where("size(blocks) > 0")


def cut_lines(text: str, blocks: str) -> F.Column:
    """The text column without the lines of its blocks column (null: unchanged)."""
    return F.expr(f"""if({blocks} is null, {text}, transform(array(split({text}, '\\n')), l -> array_join(flatten(
        transform(sequence(0, size({blocks})), i -> slice(
            l,
            if(i = 0, 1, {blocks}[i - 1].last + 2),
            if(i = size({blocks}), size(l), {blocks}[i].first) - if(i = 0, 0, {blocks}[i - 1].last + 1)
        ))), '\\n'))[0])""")


def remove_shared_lines(docs: DataFrame, least_words: int = 10) -> DataFrame:
    """``docs`` without the line blocks that documents of smaller id have.

    All columns stay; only the text changes, and a count of its characters in ``n_chars`` if there is one.
    Documents that earlier ones hold as a whole are dropped; null, empty and blank texts stay as they are.
    """
    blocks = shared_line_blocks(docs, least_words).selectExpr("doc_id", "blocks as __blocks")
    cut = docs.join(blocks, "doc_id", "left").withColumn("text", cut_lines("text", "__blocks"))
    cut = cut.where(r"__blocks is null or text rlike '\\S'")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("__blocks").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return cut.select(docs.columns)


def documents_without_shared_lines(spark, tables_dir: str) -> DataFrame:
    """Cut from every text of ``documents`` the line blocks that an earlier document already has."""
    return remove_shared_lines(read_table(spark, tables_dir, "documents"))
