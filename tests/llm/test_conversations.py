"""Conversation repair and the conversation trie against brute force, on turns made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from clusterscope.llm import conversation_trie as trie
from clusterscope.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def shortest_edits(codes: str) -> tuple[int, str]:
    """Cheapest edits by a search over (turns read, last role written), the audit deciding ties."""
    done, waiting = set(), [(0, "", 0, "")]
    while True:
        cost, audit, i, last = heapq.heappop(waiting)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(codes) and last in ("", "a"):
            return cost, audit
        role = "a" if last == "u" else "u"
        steps = [(5, "I", 0, role)]
        if i < len(codes):
            steps.append((2, "D", 1, last))
            if codes[i] != "-":
                price = 0 if codes[i].islower() else 5
                steps.append((price, "K", 1, role) if codes[i].lower() == role else (price + 1, "R", 1, role))
                if not last and codes[i].lower() == "s":
                    steps.append((price, "K", 1, "s"))
        for price, edit, read, then in steps:
            heapq.heappush(waiting, (cost + price, audit + edit, i + read, then))


def test_cheapest_edits_match_a_search():
    draw = random.Random(1)
    short = ("".join(codes) for size in range(5) for codes in itertools.product("suaxSUA-", repeat=size))
    long = ("".join(draw.choices("uauauasxUA-", k=draw.randint(5, 40))) for _ in range(1_500))
    for codes in itertools.chain(short, long):
        assert cheapest_edits(codes) == shortest_edits(codes), codes


def test_repair_of_faulty_turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"),
        (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 4, "assistant", "Two, and"), (2, 5, "assistant", " \t"), (2, 6, "assistant", "Three!"),
        (3, 3, "system", "Be kind."), (3, None, "user", "First."), (3, 4, "assistant", "Well."), (None, 0, "user", "No id."),
        (4, None, None, None),
    ]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("audit", F.lit("x"))
    ids = spark.createDataFrame([(1,), (5,), (5,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in repair_conversations(table, ids).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1][1:7] == (0, 0, 0, 0, 0, 0) and got[1].audit == "KK"
    assert got[2][1:7] == (2, 1, 1, 1, 3, 6) and got[2].audit == "KDDDK"
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", "Three!")]
    assert got[3].audit == "KDK" and got[3].illegal == 2 and got[3].gaps == 0
    assert got[4][1:8] == (0, 1, 0, 0, 0, 2, "D")
    assert got[5][1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(table.limit(0)).count() == 0


def nodes_by_beginning(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    found = {}
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(node))
        found[ids[0], len(node)] = (
            members[node[:-1]][0] if node else None, len(ids), sum(len(other) == len(node) + 1 for other in below),
            sum(not any(longer[:-1] == other for longer in below) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other), sha256(ends.encode()).hexdigest(),
        )
    return found


def test_trie_matches_grouping_by_beginning(spark, monkeypatch):
    draw = random.Random(2)
    conversations = {i: [("user", draw.choice("aé")), *((draw.choice(["user", "assistant"]), draw.choice(["b", "cc"])) for _ in range(draw.randint(0, 6)))]
                     for i in range(-5, 150)}
    conversations |= {i: [("user", "same")] * 19 for i in range(200, 230)} | {500: []}
    rows = [(i, turn, role, text) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 0, "user", "no id")], SCHEMA).withColumn("node", F.lit("x"))
    ids = spark.createDataFrame([(500,), (3,)], "conv_id long")
    got = [tuple(r) for r in trie.conversation_trie(table, ids).collect()]
    assert {row[:2]: row[2:] for row in got} == nodes_by_beginning(conversations)
    assert len(got) == len({row[:2] for row in got})
    assert trie.conversation_trie(table.limit(0)).count() == 0


def test_blocks_of_conversations_merge_to_the_same_nodes():
    turns = [[(b"%d" % (i % 3), 1), (b"%d" % (i % 2), 1)] for i in range(30)]
    whole = {row[0]: row[5] for row in trie.block_nodes(list(range(30)), turns)}
    parts = defaultdict(int)
    for start in range(0, 30, 7):
        for row in trie.block_nodes(list(range(30))[start : start + 7], turns[start : start + 7]):
            parts[row[0]] += row[5]
    assert whole == parts
