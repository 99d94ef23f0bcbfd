"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists byte strings by merge rank.  Each becomes a piece, its bytes mapped to letters that no
normalisation touches and its score the negative rank, so the highest-scoring merge is the lowest rank.
The piece's id is its rank.  Texts are split by a pattern first; each distinct pre-token is encoded once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from .common import read_table, slices
from .splitting import splitter

#: The split pattern the rank files were made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTERS = {byte: 0x100 + byte for byte in range(256)}
REMEMBERED = 400_000  # pre-tokens a worker keeps before it starts afresh


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file by rank; each line holds one in base64, and its rank."""
    with open(path, "rb") as lines:
        ranks = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [rank for rank, _ in ranks] != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must run from 0 without gaps")
    return [piece for _, piece in ranks]


def serialise_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the unknown piece it needs follows the last rank."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece.decode("latin-1").translate(LETTERS), score=-float(rank))
    model.pieces.add(piece="<unk>", score=0.0, type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Encoder:
    """Encodes texts to the ids of their pre-tokens, as 32-bit integers end to end."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = splitter(PATTERN)
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        tokens = self.split(text or "")
        new = [token for token in set(tokens) if token not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = list(set(tokens))
            mapped = [token.encode().decode("latin-1").translate(LETTERS) for token in new]
            for token, ids in zip(new, self.model.encode(mapped, num_threads=1), strict=True):
                self.known[token] = array("i", ids).tobytes()
        return b"".join(map(self.known.__getitem__, tokens))


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One encoder a worker process, so that later tasks know the pre-tokens of earlier ones."""
    return Encoder(model)


def encode(docs: DataFrame, rank_file: str, keep_text: bool = False) -> DataFrame:
    """(doc_id, ids) and, if asked for, text: the token ids of every whole text, without special tokens.

    A null or empty text has no ids.  Every row gives a row, repeats and null ids included; other columns
    are ignored.  The rank file is read where the job is planned and sent to the tasks as a model.
    """
    model = docs.sparkSession.sparkContext.broadcast(serialise_model(read_ranks(rank_file)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(model.value)
        for batch in batches:
            for part in slices(batch, 4 << 20):
                ids = [encode_text(text.as_py()) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                columns = [part.column(0), lists, part.column(1)][: 2 + keep_text]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"][: len(columns)])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", text string" * keep_text)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's ``ids`` stand for; null or no ids give no bytes.

    Fails on an id that the rank file does not have.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blob = np.frombuffer(b"".join(pieces.value), np.uint8)
        sizes = np.array([len(piece) for piece in pieces.value])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for row in range(0, len(batch), 500):
                part = batch.slice(row, 500)
                ids = part.column("ids").flatten().to_numpy(zero_copy_only=False)
                if len(ids) and not 0 <= ids.min() <= ids.max() < len(sizes):
                    raise ValueError("an id is not in the rank file")
                ends = np.r_[0, np.cumsum(sizes[ids])]
                lengths = part.column("ids").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = blob[np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])]
                bounds = ends[np.r_[0, np.cumsum(lengths)]].astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(bounds), pa.py_buffer(flat)])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_token_digests(spark, tables_dir: str) -> DataFrame:
    """Encode and decode every text of ``documents``; report lengths and digests of ids and decoded bytes."""
    texts = decode(encode(read_table(spark, tables_dir, "documents"), default_ranks()), default_ranks())
    return texts.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
