"""Preprocessing of src_bytes accounts for every input line."""

from __future__ import annotations

import pytest

from clusterscope.plans.banding import preprocess_src_bytes


def test_every_line_is_a_value_or_quarantined(spark, small_tables, scratch):
    folder = f"{scratch}/run"
    preprocess_src_bytes(spark, small_tables, out_dir=folder)
    parsed = spark.read.parquet(f"{folder}/parsed")
    lines = spark.read.parquet(f"{small_tables}/conn_lines.parquet")
    assert parsed.select("line_id").exceptAll(lines.select("line_id")).isEmpty() and parsed.count() == lines.count()
    rejected = parsed.where("value is null")
    kept = rejected.join(lines.selectExpr("line_id", "line as original"), "line_id").where("line = original and reason is not null")
    assert rejected.count() == kept.count() > 0
    assert rejected.where("reason = 'too_few_fields'").count() > 0
    with pytest.raises(FileExistsError):
        preprocess_src_bytes(spark, small_tables, out_dir=folder)
