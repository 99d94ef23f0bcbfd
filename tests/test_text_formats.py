"""Member lines, range reports and space-separated points."""

from __future__ import annotations

from pyspark.sql import functions as F

from clusterscope.operators.reports import ordered_by_min
from clusterscope.plans.banding import line_ranges, report_text
from clusterscope.sources.members import member_line_text, parse_member_lines
from clusterscope.sources.points import parse_point_lines


def lines_frame(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")


def test_member_lines_parse_and_report(spark):
    good = ["0|~|5000.0,1.0E7", "3|~|181.0,239.0,181.0", "7|~|20.0"]
    bad = ["3|~|", "no separator", "x3|~|1.0", " 3|~|1.0", "3|~|1.0,,2.0", "3|~|1.0,NaN", "99999999999|~|1.0"]
    parsed = parse_member_lines(lines_frame(spark, good + bad), keep=["line_id"])
    rows = {r.line_id: r for r in parsed.collect()}
    assert [rows[i].cluster_id for i in range(3)] == [0, 3, 7]
    assert rows[1].members == [181.0, 239.0, 181.0]
    assert all(rows[i].cluster_id is None for i in range(3, 3 + len(bad)))
    # A space after a comma is padding around a number, so it still parses.
    spaced = parse_member_lines(lines_frame(spark, ["2|~|1.0, 2.0|~|ignored"]), keep=["line_id"]).first()
    assert spaced.cluster_id == 2 and spaced.members == [1.0, 2.0]

    valid = parsed.where(F.col("cluster_id").isNotNull())
    report = ordered_by_min(line_ranges(valid), tie="line_id").withColumn("report", report_text())
    assert [r.report for r in report.orderBy("position").collect()] == [
        "7 [1] |~|  20.0 , 20.0",
        "3 [3] |~|  181.0 , 239.0",
        "0 [2] |~|  5000.0 , 1.0E7",
    ]


def test_member_line_text_round_trips(spark):
    df = spark.createDataFrame([(3, [181.0, 239.0, 1.0e7])], "cluster_id int, members array<double>")
    text = df.select(member_line_text().alias("line")).first().line
    assert text == "3|~|181.0,239.0,1.0E7"
    back = parse_member_lines(lines_frame(spark, [text]), keep=["line_id"]).first()
    assert (back.cluster_id, back.members) == (3, [181.0, 239.0, 1.0e7])


def test_points_split_on_spaces_only(spark):
    lines = ["   0    0", "0 2", "  10   10", "10     12", "\t5 6", "5\t6", "5 6", "", "1 2 3", "NaN NaN", "1.5 2"]
    rows = {r.line_id: r.features for r in parse_point_lines(lines_frame(spark, lines), keep=["line_id"]).collect()}
    assert rows[0] == [0.0, 0.0] and rows[3] == [10.0, 12.0] and rows[4] == [5.0, 6.0]
    assert rows[5] is None and rows[6] is None and rows[7] is None and rows[9] is None
    assert rows[8] == [1.0, 2.0, 3.0] and rows[10] == [1.5, 2.0]


def test_member_lines_hold_every_value_once(spark):
    from collections import Counter

    from clusterscope.operators.assign import Centres
    from clusterscope.plans.banding import member_lines

    values = [0.0] * 3000 + [-0.0] * 5 + [1.5, 2.0, 1.0e7, 3.0] + [100.0] * 20 + [99.5]
    df = spark.createDataFrame([(v,) for v in values], "value double").repartition(2)
    rows = member_lines(df, Centres((0, 1), ((0.0,), (100.0,)))).collect()
    held: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for r in rows:
        head, body = r.line.split("|~|")
        assert head == str(r.cluster_id) and 1 <= r.n == len(body.split(",")) <= 1000
        held[r.cluster_id].update(body.split(","))
    assert held[0] == {"0.0": 3000, "-0.0": 5, "1.5": 1, "2.0": 1, "3.0": 1}
    assert held[1] == {"99.5": 1, "100.0": 20, "1.0E7": 1}
