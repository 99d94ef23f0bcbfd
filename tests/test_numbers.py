"""Number parsing, rounding and printing follow the JVM rules exactly."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from clusterscope.functions.numbers import NUMBER_PATTERN, jvm_double_text, parse_number, round_half_up

PY_PATTERN = NUMBER_PATTERN.replace(r"\z", r"\Z")


def expected_number(text):
    m = re.match(PY_PATTERN, text)
    if not m:
        return None
    v = float(m.group(1))
    return v if abs(v) != float("inf") else None


def test_parse_number_matches_the_decimal_grammar(spark):
    random.seed(11)
    alphabet = list("0123456789.+-eEdDfFxXpPnNaAiIty ,\t\r\x01\xa0") + ["NaN", "Infinity", "inf", "0x1p3", "1e400", "１"]
    texts = sorted({"".join(random.choice(alphabet) for _ in range(random.randint(0, 6))) for _ in range(30000)})
    texts += [" 12 ", "1e3", "12d", "+7", "0012", "\t5\t", "7f", "1.", ".5", "-0", "", "  ", "--3", "1,5", "12kb"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for row in df.select("t", parse_number("t").alias("v")).collect():
        want = expected_number(row.t)
        assert (row.v is None) == (want is None), repr(row.t)
        if want is not None:
            assert row.v == want and str(row.v) == str(want), repr(row.t)


def test_parse_number_examples(spark):
    cases = {"1e3": 1000.0, "7d": 7.0, " 12 ": 12.0, "+7": 7.0, "0012": 12.0, "2.5E4": 25000.0, "1.": 1.0,
             ".5": 0.5, "NaN": None, "Infinity": None, "-Infinity": None, "inf": None, "0x1p3": None,
             "1e400": None, "": None, "１８１": None, "1,5": None, "12kb": None, "--3": None, "abc": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_number("t").alias("v")).collect()}
    assert got == cases
    neg_zero = spark.createDataFrame([("-0",)], "t string").select(parse_number("t").alias("v")).first().v
    assert str(neg_zero) == "-0.0"


def test_round_half_up_matches_math_round(spark):
    cases = [(2.5, 3), (1.5, 2), (-0.5, 0), (-2.5, -2), (-2.6, -3), (0.49999999999999994, 0), (181.0, 181),
             (-181.5, -181), (1e15 + 0.5, 1000000000000001)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v double")
    got = [r[0] for r in df.select(round_half_up("v")).collect()]
    assert got == [want for _, want in cases]


def java_text(v: float) -> str:
    if v == 0:
        return "-0.0" if str(v).startswith("-") else "0.0"
    if 1e-3 <= abs(v) < 1e7:
        r = repr(v)
        return r if "." in r else r + ".0"
    mantissa, exp = f"{v:.17e}".split("e")
    digits = repr(v).replace("-", "").split("e")[0].replace(".", "").lstrip("0").rstrip("0") or "0"
    sign = "-" if v < 0 else ""
    exponent = int(f"{abs(v):e}".split("e")[1])
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


def test_jvm_double_text(spark):
    values = [181.0, 1.0e7, 12345678.0, 1.0e-4, 0.001, 9999999.0, 1032.5, -0.0, 0.0, 2.5e4, 1.2345678e7,
              396474707.0, 123456789012345678.0, 8.422216468500412e17, -3.5e-7]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(jvm_double_text("v")).collect()]
    assert got == [java_text(v) for v in values]
    assert got[:4] == ["181.0", "1.0E7", "1.2345678E7", "1.0E-4"]


def test_number_rule_ignores_lines_it_cannot_parse(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(parse_number(F.col("t"))).first()[0] is None


def test_large_doubles_print_the_fewest_digits(spark):
    import random

    draw = random.Random(4)
    values = [8.624e22, 1e16, 1e23, 5.9e20, 1.7976931348623157e308, 2e9] + [
        float(f"{draw.choice(['', '-'])}{draw.uniform(1, 10):.{draw.randint(0, 16)}f}e{draw.randint(16, 299)}") for _ in range(400)
    ]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", jvm_double_text("v").alias("t")).collect()
    for row in rows:
        digits, exponent = f"{row.v!r}".replace("e+", "e").split("e") if "e" in f"{row.v!r}" else (None, None)
        assert float(row.t) == row.v
        if digits:
            assert row.t == f"{digits if '.' in digits else digits + '.0'}E{int(exponent)}"
