"""Text-file sources and sinks: exact round trips through real files."""

from __future__ import annotations

from pyspark.sql import functions as F

from clusterscope.operators.assign import feature_at
from clusterscope.operators.stats import row_counts, sigma_filter_vectors
from clusterscope.sources.connections import extract_field, read_connections
from clusterscope.sources.members import read_cluster_members, write_cluster_members
from clusterscope.sources.points import read_points
from clusterscope.sources.text import write_lines, write_values
from clusterscope.sources.values import read_numbers

# A made-up connection line with every feature equal to its field number.
LINE = "0,tcp,http,SF," + ",".join(str(i) for i in range(4, 41)) + ",normal."


def test_values_round_trip(spark, scratch):
    values = [181.0, 1.0e7, -2.5, 0.001, 1.2345678e7, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    write_values(df, "v", f"{scratch}/values", single_file=True)
    back = read_numbers(spark, f"{scratch}/values")
    assert sorted(r.value for r in back.collect()) == sorted(values)
    assert sorted(r.line for r in back.collect()) == sorted(["181.0", "1.0E7", "-2.5", "0.001", "1.2345678E7", "3.0"])


def test_member_lines_round_trip(spark, scratch):
    rows = [(0, [5000.0, 1.0e7]), (3, [181.0, 239.0, 181.0]), (7, [20.0])]
    df = spark.createDataFrame(rows, "cluster_id int, members array<double>")
    write_cluster_members(df, f"{scratch}/members")
    back = read_cluster_members(spark, f"{scratch}/members")
    assert sorted((r.cluster_id, tuple(r.members)) for r in back.collect()) == sorted((c, tuple(m)) for c, m in rows)


def test_connection_and_point_files(spark, scratch):
    lines = spark.createDataFrame([(LINE,), ("a,b,c",), (LINE.replace(",9,", ",x,"),)], "line string")
    write_lines(lines, "line", f"{scratch}/conn")
    records, rejected = read_connections(spark, f"{scratch}/conn")
    assert records.count() == 1 and records.first().src_bytes == 4.0
    assert sorted((r.reason, r.field_index) for r in rejected.collect()) == [("bad_number", 9), ("too_few_fields", None)]
    assert sorted(r.field for r in extract_field(spark.read.text(f"{scratch}/conn").withColumnRenamed("value", "line")).collect()) == ["4", "4"]

    pts = spark.createDataFrame([("   0    0",), ("10\t12",)], "line string")
    write_lines(pts, "line", f"{scratch}/points")
    got = {r.line: r.features for r in read_points(spark, f"{scratch}/points").collect()}
    assert got == {"   0    0": [0.0, 0.0], "10\t12": None}


def test_vector_trim_and_counts(spark):
    rows = [([float(v), 1.0],) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]]
    df = spark.createDataFrame(rows, "features array<double>")
    kept = sigma_filter_vectors(df)
    assert kept.count() == 9 and kept.columns == ["features"]
    counts = row_counts(df, feature_at("features", 0) < F.lit(50.0)).first()
    assert (counts.rows, counts.kept) == (10, 9)
