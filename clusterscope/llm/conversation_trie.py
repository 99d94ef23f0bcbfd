"""A prefix trie of conversations from vertical bitmaps.

Conversations are cut into blocks of neighbouring ids.  A block's index maps each (position, turn) to the
bitset of the conversations that have this turn there.  Walking depth first, a node's bitset meets the
postings of the next position to give its children; set bits give its size, its smallest member and the
conversations that end there.  A node's name is a digest of its turns, so the blocks' nodes merge by name.
Sums over subtrees are then gathered over distances of 1, 2, 4, ... levels, so the number of passes grows with
the logarithm of the longest conversation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch
from .conversations import ordered_input

ROOT = bytes(16)
BLOCK = 4_096  # conversations whose bitsets are held together
BLOCK_TURNS = 200_000  # a block is closed earlier once it holds so many turns
NODE = pa.schema([
    ("node", pa.binary()), ("above", pa.list_(pa.binary())), ("depth", pa.int64()), ("bytes", pa.int64()),
    ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends", pa.string()),
])
NODE_DDL = "node binary, above array<binary>, depth long, bytes long, conv_id long, n_convs long, ends string"


def _members(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def block_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """The trie nodes of some conversations, as rows of ``NODE``.

    ``ids`` ascend; ``turns`` holds for each conversation its turns' digests and text lengths.  ``above`` names
    the ancestors 1, 2, 4, ... levels up.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        ended[len(own)] |= 1 << i
        for position, (turn, _) in enumerate(own):
            postings[position, turn] |= 1 << i
    path: list[bytes] = []  # names of the nodes from the root to the current one
    waiting = [((1 << len(ids)) - 1, ROOT, 0, 0)]
    while waiting:
        members, name, depth, size = waiting.pop()
        del path[depth:]
        path.append(name)
        here = members & ended.get(depth, 0)
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        first = (members & -members).bit_length() - 1
        yield name, above, depth, size, ids[first], members.bit_count(), ",".join(str(ids[i]) for i in _members(here))
        further = members ^ here
        while further:
            turn, length = turns[(further & -further).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            waiting.append((child, blake2b(name + turn, digest_size=16).digest(), depth + 1, length))
            further ^= child


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns in, the nodes of their blocks out."""
    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0

    def close() -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in block_nodes(ids, turns) if ids else ():
            rows.append(row)
            if len(rows) == 10_000:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    for batch in batches:
        for conv_id, present, turn, size in zip(*(batch[name].to_pylist() for name in ("conv_id", "present", "key", "bytes")), strict=True):
            if not ids or ids[-1] != conv_id:
                if len(ids) >= BLOCK or held >= BLOCK_TURNS:
                    yield from close()
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if present:
                turns[-1].append((turn, size))
                held += 1
    yield from close()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), NODE, strict=True)], schema=NODE)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of equal name made one; rows come sorted by name and smallest member, so their end lists follow each other."""
    rows: list[tuple] = []
    last: list | None = None
    digest, ending = sha256(), False

    def finished() -> tuple:
        return *last, digest.hexdigest()

    for batch in batches:
        for name, above, depth, size, conv_id, count, ends in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if last is None or last[0] != name:
                if last is not None:
                    rows.append(finished())
                last = [name, above, depth, size, conv_id, 0]
                digest, ending = sha256(), False
            last[5] += count
            if ends:
                digest.update((("," if ending else "") + ends).encode())
                ending = True
        if len(rows) >= 10_000:
            yield _batch(rows)
            rows = []
    if last is not None:
        rows.append(finished())
    if rows:
        yield _batch(rows)


def _subtree_sums(scratch: Scratch, nodes: DataFrame, deepest: int) -> DataFrame:
    """(node, n_leaves, saved_tokens), summed over each node and all below it, from the nodes' own ``leaf`` and ``saved``.

    After k passes a node's sums cover what lies fewer than 2^k levels below it; they are then handed to the
    ancestor 2^k levels up.  Only nodes deep enough to have such an ancestor take part in a pass.
    """
    sums = nodes.select("node", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    parts = [sums]
    active = nodes.where("depth > 0").select("node", "above", "depth", F.col("leaf").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    for level in range(deepest.bit_length()):
        gained = active.groupBy(F.get("above", F.lit(level)).alias("node")).agg(
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
        gained = scratch.write(gained)
        parts.append(gained)
        more = gained.selectExpr("node", "n_leaves as more_leaves", "saved_tokens as more_saved")
        deep = active.where(F.col("depth") >= 2 << level).join(more, "node", "left")
        if (2 << level) <= deepest:
            active = scratch.write(deep.select(
                "node", "above", "depth", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")))
    return reduce(DataFrame.unionAll, parts).groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one on.

    ``turns`` has conv_id (a whole number), turn, role and text; a null role or text counts as empty.  A
    conversation's turns are taken by number, those without one first, equal numbers in a fixed order of their
    digests.  Two conversations share a node of depth d if their first d turns have equal roles and texts.

    Columns: conv_id (the smallest member) and depth, which together name a node; parent_conv_id, that of the node
    one turn shorter (null for the root); n_convs, the members; n_children; n_leaves, the nodes without
    children in the subtree, itself included; saved_tokens, the bytes that storing each node's last text once
    saves in the subtree; ends_sha256, the digest of the ascending, comma-joined ids of the members that end here.

    ``conversations`` may name ids that belong to the root even without turns.  Rows without a conv_id are left
    out and other columns ignored; an empty table gives no rows.
    """
    scratch = Scratch(turns.sparkSession, "conversation-trie")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    rows = ordered_input(turns, conversations, {"key": key, "bytes": F.octet_length(text).cast("long")})
    rows = scratch.write(rows.withColumn("conv_id", F.col("conv_id").cast("long")))
    placed = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "key")
    parts = placed.mapInArrow(_index, NODE_DDL).repartition("node").sortWithinPartitions("node", "conv_id")
    merged = scratch.write(parts.mapInArrow(_merge, NODE_DDL))
    deepest = merged.agg(F.max("depth")).first()[0] or 0
    parent = F.get("above", F.lit(0))
    children = merged.where("depth > 0").groupBy(parent.alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = scratch.write(merged.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)),
        "leaf": F.expr("if(n_children is null, 1L, 0L)"),
        "saved": (F.col("n_convs") - 1) * F.col("bytes"),
    }))
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.withColumn("parent", parent).join(parents, "parent", "left").join(_subtree_sums(scratch, nodes, deepest), "node")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256"))
