"""Token counts by a transducer compiled from the merges of a BPE tokenizer with word ends.

The tokens of a word are fixed by its last token: of all tokens that end a prefix, exactly one stays apart
from the last token of what stands before it.  So a state need only hold the places where a longer token
may still begin, with the last token before each.  A transition reads one byte and is annotated with the
change of the token count.  States are few, as words share their parts; they are built when first met.

Every word starts in the same state.  So a piece of a text acts on the state it is entered with only up to
its first white space: it ends the word left open before it, adds the count of its whole words, and leaves
its last word open.  These maps compose in any grouping.  Long texts are cut at fixed distances, their pieces
are counted wherever there is room, and the maps of each text are then composed in order.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import read_table, slices
from .splitting import splitter

WORD_END = "</w>"
PIECE = 1 << 20  # bytes of a text that are counted at once
WHITE = [bytes([byte]) for byte in b"\t\n\v\f\r "]
REMEMBERED = 400_000  # words, and transitions, that a worker keeps before it starts afresh


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Transducer:
    """Counts the tokens of words, given as UTF-8 bytes."""

    def __init__(self, merges: list[tuple[str, str]]):
        letters = byte_letters()
        names = [*letters, *(letter + WORD_END for letter in letters), *(a + b for a, b in merges)]
        token = {name: i for i, name in enumerate(names)}
        if len(token) < len(names):
            raise ValueError("two merges make the same token")
        base = 2 * len(letters)
        self.merged = {(token[a], token[b]): base + i for i, (a, b) in enumerate(merges)}
        self.parts = [(-1, -1)] * base + [(token[a], token[b]) for a, b in merges]
        self.base = base
        self.trie: list[dict[int, int]] = [{}]
        self.ends: list[int] = [-1]
        for name, number in token.items():
            last = name.endswith(WORD_END)
            spelt = [letters[letter] for letter in (name[: -len(WORD_END)] if last else name)]
            node = 0
            for symbol in [*spelt[:-1], spelt[-1] + 256 * last]:
                if symbol not in self.trie[node]:
                    self.trie[node][symbol] = len(self.trie)
                    self.trie.append({})
                    self.ends.append(-1)
                node = self.trie[node][symbol]
            self.ends[node] = number
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, 0),)  # (node reached since, last token before, tokens before less tokens now)
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two adjacent tokens as they are.

        Undoes their merges, latest first; a merge across the border must never have come before the
        next one undone.  Equal merges apply from left to right.
        """
        before = len(self.parts)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left > right and left >= self.base:
                before, left = left, self.parts[left][1]
            elif right >= self.base:
                before, right = right + 1, self.parts[right][0]
            else:
                return True

    def _move(self, state: int, symbol: int) -> tuple[int, int]:
        open_at, last, change = [], -1, 0
        for node, before, less in self.states[state]:
            node = self.trie[node].get(symbol)
            if node is None:
                continue
            open_at.append((node, before, less))
            if last < 0 and self.ends[node] >= 0 and (before < 0 or self.apart(before, self.ends[node])):
                last, change = self.ends[node], less + 1
        after = (*((node, before, less - change) for node, before, less in open_at if self.trie[node]), (0, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state << 9 | symbol] = number, change
        return number, change

    def __call__(self, word: bytes) -> int:
        if len(self.moves) > REMEMBERED:
            self._restart()
        state, total, moves = 0, 0, self.moves
        for symbol in word[:-1]:
            state, change = moves.get(state << 9 | symbol) or self._move(state, symbol)
            total += change
        symbol = word[-1] + 256
        return total + (moves.get(state << 9 | symbol) or self._move(state, symbol))[1]


class Counter:
    """Counts the tokens of texts as the tokenizer's own file prescribes: special strings, clean-up, split, merges."""

    def __init__(self, settings: dict):
        special = [regex.escape(x["content"]) for x in settings["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = splitter(pattern)
        self.count = Transducer([tuple(pair) for pair in settings["model"]["merges"]])
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> int:
        text = text or ""
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        total = len(parts) - 1
        for part in parts:
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # letter by letter, no final form
            words = self.split(part.lower())
            known = self.known
            try:
                total += sum(map(known.__getitem__, words))
            except KeyError:
                if len(known) > REMEMBERED:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = self.count(word.encode())
                total += sum(map(known.__getitem__, words))
        return total


@lru_cache(maxsize=1)
def counter(settings: str) -> Counter:
    """One counter a worker process, so that later tasks know the words of earlier ones."""
    return Counter(json.loads(settings))


def piece_map(piece: bytes, count: Callable[[str], int]) -> tuple[bytes, int, bytes | None]:
    """(end of the word open before the piece, tokens of its whole words, start of the word it leaves open).

    A piece without white space only lengthens the open word; the last value is then None.
    """
    first = min((at for at in map(piece.find, WHITE) if at >= 0), default=-1)
    if first < 0:
        return piece, 0, None
    last = max(map(piece.rfind, WHITE))
    return piece[:first], count(piece[first:last].decode()), piece[last + 1 :]


def composed(maps: Iterable[tuple[bytes, int, bytes | None]], count: Callable[[str], int]) -> int:
    """The tokens of a text whose pieces have these maps, in order."""
    total, word = 0, []
    for end, inner, start in maps:
        word.append(end)
        if start is not None:
            total += count(b"".join(word).decode()) + inner
            word = [start]
    return total + count(b"".join(word).decode())


def count_tokens(docs: DataFrame, tokenizer_file: str, piece_bytes: int = PIECE) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text, without begin and end tokens.

    ``tokenizer_file`` describes a lower-casing byte-level BPE tokenizer with word ends.  It is read where the
    job is planned.  Texts above ``piece_bytes`` are counted in pieces by several tasks.  Null and empty texts
    have no tokens.  Every row gives a row, repeats and null ids included; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    settings["model"].pop("vocab")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(json.dumps(settings))
    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_bytes long, n_tokens long"

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            for part in slices(batch, 4 << 20):
                counts = [count(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    def map_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for batch in batches:
            ends, inner, starts = zip(*(piece_map(piece.as_py(), count) for piece in batch["piece"]), strict=True)
            columns = [pa.array(ends, pa.binary()), pa.array(inner, pa.int64()), pa.array(starts, pa.binary())]
            kept = batch.drop_columns(["piece"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], [*kept.schema.names, "word_end", "inner", "word_start"])

    def compose(pieces: pa.Table) -> pa.Table:
        rows = pieces.sort_by("at").select(["at", "word_end", "inner", "word_start"]).to_pylist()
        copies = sum(row["at"] == 0 for row in rows)  # of a row that the table repeats
        maps = ((row["word_end"], row["inner"], row["word_start"]) for row in rows[::copies])
        total = composed(maps, counter(shared.value))
        return pieces.slice(0, 1).select(["doc_id", "n_bytes"]).append_column("n_tokens", pa.array([total])).take([0] * copies)

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    pieces = (
        rows.where(F.col("n_bytes") > piece_bytes)
        .select("doc_id", "n_bytes", F.sha2("text", 256).alias("digest"), F.col("text").cast("binary").alias("bytes"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("n_bytes").cast("int") - 1, F.lit(piece_bytes))).alias("at"))
        .select("doc_id", "n_bytes", "digest", "at", F.substring("bytes", F.col("at") + 1, F.lit(piece_bytes)).alias("piece"))
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "digest", "at")
    )
    maps = pieces.mapInArrow(map_pieces, f"doc_id {kind}, n_bytes long, digest string, at int, word_end binary, inner long, word_start binary")
    long_texts = maps.groupBy("doc_id", "digest").applyInArrow(compose, schema)
    return rows.where(F.col("n_bytes") <= piece_bytes).mapInArrow(count_texts, schema).unionAll(long_texts)


def document_token_counts(spark, tables_dir: str, most_tokens: int = 2_048) -> DataFrame:
    """Token counts of every text of ``documents`` and whether they exceed a context window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > most_tokens)
