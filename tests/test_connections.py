"""Connection lines: field positions, validity, quarantine reasons."""

from __future__ import annotations

from clusterscope.schemas import FEATURES, RECORD_FIELDS
from clusterscope.sources.connections import field_text, parse_lines

# A made-up record in which every feature equals its field number.
NUMBERED = "0,tcp,http,SF," + ",".join(str(i) for i in range(4, 41)) + ",normal."


def parse(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id long, line string")
    return {r.line_id: r for r in parse_lines(df, keep=["line_id"]).collect()}


def test_numbered_line_gives_each_feature_its_field_number(spark):
    row = parse(spark, [NUMBERED])[0]
    assert row.is_valid and row.reason is None
    assert [row[c] for c in FEATURES] == [float(i) for i in range(4, 41)]
    assert row.status == "normal." and row.protocol_type == "tcp" and row.duration == 0.0
    assert list(row["__features"]) == [float(i) for i in range(4, 41)]


def test_line_variants(spark):
    fields = NUMBERED.split(",")
    lines = [
        ",".join(fields[:41]),                                  # no status: still valid
        ",".join(fields[:40]),                                  # cut to 40 fields
        ",".join(fields[:4] + ["x"] + fields[5:]),              # field 4 is not a number
        ",".join(fields[:10] + ["NaN"] + fields[11:]),          # field 10 is NaN
        "",                                                     # blank line: one empty field
        "a;b;c",                                                # semicolons are not separators
        NUMBERED + ",extra,fields",                             # extra fields are ignored
        ",".join(fields[:1] + ["TCP ", " http", "sf"] + fields[4:]) + "\r",  # text kept as written
        ",".join(["x", "tcp", "http", "SF"] + [" 1e3 ", "12d", "+7", "0012", "\t5\t"] + fields[9:]),
    ]
    rows = parse(spark, lines)
    assert rows[0].is_valid and rows[0].status is None
    assert (rows[1].reason, rows[1].field_index) == ("too_few_fields", None)
    assert (rows[2].reason, rows[2].field_index) == ("bad_number", 4)
    assert (rows[3].reason, rows[3].field_index) == ("bad_number", 10)
    assert rows[4].reason == "too_few_fields" and rows[5].reason == "too_few_fields"
    assert rows[6].is_valid and rows[6].status == "normal."
    assert rows[7].is_valid and rows[7].protocol_type == "TCP " and rows[7].service == " http"
    assert rows[7].status == "normal.\r"
    assert rows[8].is_valid and rows[8].duration is None
    assert [rows[8][c] for c in FEATURES[:5]] == [1000.0, 12.0, 7.0, 12.0, 5.0]


def test_field_four_text_is_unparsed(spark):
    df = spark.createDataFrame([(1, "a,b,c,d, 12 "), (2, "a,b,c"), (3, "a,b,c,d,"), (4, "a;b;c;d;e")],
                               "line_id long, line string")
    got = {r.line_id: (r.has_field, r.text) for r in field_text(df, 4).collect()}
    assert got == {1: (True, " 12 "), 2: (False, None), 3: (True, ""), 4: (False, None)}


def test_record_layout():
    assert RECORD_FIELDS[4] == "src_bytes" and RECORD_FIELDS[40] == "dst_host_srv_rerror_rate"
    assert len(FEATURES) == 37
