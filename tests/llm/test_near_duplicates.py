"""Near-duplicate operators against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from clusterscope.llm import embedding_neighbours, simhash
from clusterscope.llm.components import connected_components


def groups(n: int, linked) -> list[int]:
    """The smallest member reachable from each of 0..n-1."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    hub = [(1000, i) for i in range(100, 400)]
    odd = [(5, 5), (None, 7), (3, 2), (3, 2)]
    links = spark.createDataFrame(chain + hub + odd, "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {i: 100 for i in [*range(101, 400), 1000]}
    assert connected_components(links.limit(0)).count() == 0


def test_close_fingerprints_always_share_a_value():
    draw = random.Random(1)
    emitted = simhash._emitted()

    def values(fp):
        return {fp & kept ^ flip | tag for kept, flip, tag in emitted}

    for _ in range(2_000):
        fp = draw.getrandbits(64)
        flips = draw.sample(range(64), draw.randint(0, 3)) if draw.random() < 0.5 else draw.sample(range(16, 32), 3)
        assert values(fp) & values(fp ^ sum(1 << bit for bit in flips))


def test_fingerprint_counts_bits_of_shingles():
    text = "One  two\tTHREE Été five two three Été"
    words = ["one", "two", "three", "Été", "five", "two", "three", "Été"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    assert simhash.fingerprint(text.encode(), 3) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"two words", 3) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(b" \n", 3) == 0


def test_simhash_groups_match_brute_force(spark):
    draw = random.Random(2)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(30):
        words = draw.choices(vocabulary, k=400)
        for edits in range(12):  # made-up near copies: a few words changed
            copy = words[:]
            for _ in range(edits // 2):
                copy[draw.randrange(400)] = draw.choice(vocabulary)
            texts.append(" ".join(copy))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.simhash_groups(table).collect()}
    prints = [int(rows[i].fingerprint, 16) for i in range(len(texts))]
    close = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert [rows[i].component_id for i in range(len(texts))] == groups(len(texts), close)
    assert any(prints[a] != prints[b] for a, b in close)


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(60, 32))
    vectors = np.concatenate([centres + draw.normal(scale=spread, size=centres.shape) for spread in (0, 0.05, 0.12, 0.2)] +
                             [centres[:1] + draw.normal(scale=0.05, size=(150, 32))]).astype(np.float32)
    labels = draw.integers(0, 2, len(vectors))
    labels[-150:] = 1
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(vectors), dtype=bool)
    component = groups(len(vectors), np.argwhere(near).tolist())
    for cell_rows in (4_096, 40):  # the second splits crowded cells
        got = {r.vec_id: r for r in embedding_neighbours.embedding_components(table, cell_rows=cell_rows).collect()}
        assert [got[i].n_links for i in range(len(vectors))] == near.sum(axis=1).tolist()
        assert [got[i].component_id for i in range(len(vectors))] == component


def test_copies_and_tight_clusters_of_vectors(spark):
    draw = np.random.default_rng(4)
    centre = draw.normal(size=32)
    copies = np.repeat(centre[None], 20_000, axis=0)
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(copies.tolist())], "vec_id long, embedding array<double>, label int")
    got = embedding_neighbours.embedding_components(table)
    assert [tuple(r) for r in got.groupBy("n_links", "component_id").count().collect()] == [(19_999, 0, 20_000)]

    cluster = centre / np.linalg.norm(centre) + draw.normal(scale=0.025, size=(2_000, 32))
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(cluster.tolist())], "vec_id long, embedding array<double>, label int")
    unit = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = np.array([r.n_links for r in embedding_neighbours.embedding_components(table, cell_rows=500).orderBy("vec_id").collect()])
    assert 0 < wanted.mean() < 1_999 and (found <= wanted).all()
    assert found.sum() >= 0.999 * wanted.sum()
