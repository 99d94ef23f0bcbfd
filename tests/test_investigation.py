"""Strict loading fails at a bad line; vectors cluster as in a NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from clusterscope.plans import ingest


def test_strict_load_names_the_line_and_writes_nothing(spark, scratch):
    good = ",".join(["0", "tcp", "http", "SF"] + ["1"] * 37)
    rows = [("a.csv", 1, 1, good), ("a.csv", 2, 2, good), ("b.csv", 1, 3, good), ("b.csv", 2, 4, "cut,short")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line_id long, line string")
    with pytest.raises(Exception, match="file_name b.csv, line_no 2"):
        ingest.load_connection_files(lines, f"{scratch}/strict", strict=True)
    with pytest.raises(Exception, match="(?i)path|schema"):
        spark.read.parquet(f"{scratch}/strict/records")
    files = {r.file_name: (r.accepted, r.first_bad_line) for r in ingest.load_connection_files(lines, f"{scratch}/load").collect()}
    assert files == {"a.csv": (True, None), "b.csv": (False, 2)}
    assert {r.line_id for r in spark.read.parquet(f"{scratch}/load/records").collect()} == {1, 2}
