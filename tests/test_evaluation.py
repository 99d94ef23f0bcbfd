"""Separation of attacks from normal traffic, against a count of all pairs."""

from __future__ import annotations

import random

from clusterscope.plans.evaluation import separation_by_status

SCHEMA = "status string, score double"


def test_separation_matches_counting_pairs(spark):
    draw = random.Random(1)
    rows = [(draw.choice(["normal.", "normal.", "smurf.", "neptune.", "rare."]), float(draw.randint(0, 300))) for _ in range(3_000)]
    rows += [("smurf.", 7.0)] * 2_000 + [("normal.", 7.0)] * 1_000  # a common score
    got = {r.status: r for r in separation_by_status(spark.createDataFrame(rows, SCHEMA)).collect()}
    normal = [score for status, score in rows if status == "normal."]
    assert set(got) == {"smurf.", "neptune.", "rare."}
    for status, row in got.items():
        own = [score for name, score in rows if name == status]
        won = sum((a > b) + (a == b) / 2 for a in own for b in normal)
        assert (row.n, row.normal_n) == (len(own), len(normal))
        assert abs(row.auc - won / len(own) / len(normal)) < 1e-12


def test_separation_without_normal_rows(spark):
    table = spark.createDataFrame([("smurf.", 1.0), ("smurf.", 2.0)], SCHEMA)
    assert [tuple(r) for r in separation_by_status(table).collect()] == [("smurf.", 2, 0, None)]
    assert separation_by_status(table.limit(0)).count() == 0
