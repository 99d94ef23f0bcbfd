"""The file-linked banding stages resume after a stop and never rewrite a finished stage."""

from __future__ import annotations

import os

from clusterscope.functions.numbers import parse_number
from clusterscope.plans.pipeline import STAGES, completed_attempt, run_band_stages


def test_resume_after_stop(spark, small_tables, scratch):
    folder = f"{scratch}/bands"
    assert run_band_stages(spark, small_tables, folder, stop_after="model") is None
    done_before = {s: completed_attempt(spark, folder, s) for s in STAGES}
    assert done_before["preprocess"] and done_before["model"] and not done_before["members"]
    report = run_band_stages(spark, small_tables, folder)
    done_after = {s: completed_attempt(spark, folder, s) for s in STAGES}
    assert done_after["preprocess"] == done_before["preprocess"] and done_after["model"] == done_before["model"]
    entries = [e for e in os.listdir(f"{folder.replace('file:', '')}/preprocess") if not e.startswith(".")]
    assert len(entries) == 2  # one attempt plus its marker

    rows = report.collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    ranges = sorted((r.min_value, r.max_value) for r in rows)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    extracted = spark.read.text(f"{done_after['preprocess']}/extracted")
    usable = extracted.where(parse_number("value").isNotNull()).count()
    assert sum(r.n for r in rows) == usable
