"""Parsing headerless comma-separated connection lines.

A line is split on commas (a blank line is one empty field).  It is *valid*
when it has at least 41 fields and fields 4 to 40 are all numbers (see
:func:`clusterscope.functions.numbers.parse_number`); fields 0 to 3 and 41
onward never make a line invalid, and fields past 41 are ignored.

:func:`parse_lines` does all of this in one projection, so a single scan of
the lines feeds both the typed table and the quarantine of rejected lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterscope.functions.numbers import parse_number
from clusterscope.schemas import FEATURES, FIRST_FEATURE, LAST_FEATURE, MIN_FIELDS, RECORD_FIELDS, TEXT_FIELDS

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def split_fields(line: Column | str) -> Column:
    """Split a line on commas, keeping empty and trailing fields."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, ",", -1)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse every connection line, valid or not, in one pass.

    Returns the ``keep`` columns (default: all but the line) plus:

    * ``is_valid`` boolean;
    * ``reason``: null, ``too_few_fields`` or ``bad_number``;
    * ``field_index``: the lowest zero-based field 4..40 that is not a
      number, for ``bad_number`` lines;
    * ``__line``, the original text;
    * the 42 record columns: ``duration`` (null unless a number), the three
      text fields and ``status`` exactly as written (``status`` null when the
      line has only 41 fields), and the 37 features as doubles.

    The 37 feature fields are parsed by one ``transform`` over the sliced
    field array, which keeps the generated code small; the named feature
    columns are then read out of that array.  Typed columns of invalid lines
    are meaningless; filter on ``is_valid``.
    """
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    fields = split_fields(line_col)
    n_features = LAST_FEATURE - FIRST_FEATURE + 1
    stage = lines.select(*keep, F.col(line_col).alias("__line"), fields.alias("__f")).select(
        *keep, "__line", "__f",
        F.transform(F.slice("__f", FIRST_FEATURE + 1, n_features), lambda t: parse_number(t)).alias("__x"),
    )
    first_bad = F.array_position(F.transform("__x", lambda v: v.isNull()), F.lit(True))
    too_few = F.size("__f") < F.lit(MIN_FIELDS)
    reason = F.when(too_few, F.lit(TOO_FEW_FIELDS)).when(first_bad > F.lit(0), F.lit(BAD_NUMBER))
    typed = []
    for i, name in enumerate(RECORD_FIELDS):
        if FIRST_FEATURE <= i <= LAST_FEATURE:
            typed.append(F.get(F.col("__x"), i - FIRST_FEATURE).alias(name))
        elif name in TEXT_FIELDS or name == "status":
            typed.append(F.get(F.col("__f"), i).alias(name))
        else:
            typed.append(parse_number(F.get(F.col("__f"), i)).alias(name))
    return stage.select(
        *keep,
        reason.isNull().alias("is_valid"),
        reason.alias("reason"),
        F.when(~too_few & (first_bad > F.lit(0)), first_bad + F.lit(FIRST_FEATURE - 1)).cast("int").alias("field_index"),
        "__line",
        F.col("__x").alias("__features"),
        *typed,
    )


def rows_where(parsed: DataFrame, condition: Column, columns: list) -> DataFrame:
    """The rows of a parsed table for which ``condition`` holds, as ``columns``.

    A plain filter on a parsed column lets the optimizer move the filter
    below the parse and evaluate the parse twice, once for the test and once
    for the output.  Emitting the wanted columns through a generator (zero
    or one row per line) keeps the parse to a single evaluation.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return parsed.select(F.inline(F.when(condition, F.array(F.struct(*cols)))))


def valid_or_fail(*place: str) -> Column:
    """True for a valid line of :func:`parse_lines`; an invalid one fails the job, naming its ``place`` columns."""
    where = F.concat_ws(", ", *[F.concat(F.lit(f"{c} "), F.col(c).cast("string")) for c in place])
    return F.when(F.col("is_valid"), F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("bad connection line: "), where, F.lit(": "), F.col("reason"))))


def typed_records(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """The valid lines of :func:`parse_lines` as typed records."""
    return rows_where(parsed, F.col("is_valid"), [*keep, *RECORD_FIELDS])


def quarantine(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """The rejected lines of :func:`parse_lines`, with reason and original text."""
    return rows_where(parsed, ~F.col("is_valid"), [*keep, "reason", "field_index", F.col("__line").alias("line")])


def feature_vector(cols: list[str] | None = None) -> Column:
    """The features as one ``array<double>`` column, in field order."""
    return F.array(*[F.col(c) for c in (cols or FEATURES)])


def parsed_feature_vector() -> Column:
    """The 37 features of a :func:`parse_lines` row as the array it parsed them into."""
    return F.col("__features")


def all_features_present(cols: list[str] | None = None) -> Column:
    """True when every feature column of a typed record is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (cols or FEATURES)])


def field_text(lines: DataFrame, index: int, line_col: str = "line", alias: str = "text") -> DataFrame:
    """Zero-based field ``index`` of each line as unparsed text.

    Adds ``has_field`` (the line has more than ``index`` fields) and the field
    text, exactly as written, null when the line is too short.
    """
    f = split_fields(line_col)
    return lines.withColumn("has_field", F.size(f) > F.lit(index)).withColumn(alias, F.get(f, index))


def extract_field(lines: DataFrame, index: int = 4, line_col: str = "line") -> DataFrame:
    """Lines that have field ``index``, with that field as unparsed text in ``field``."""
    return field_text(lines, index, line_col, alias="field").where("has_field").drop("has_field")


def read_connections(spark, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read headerless comma-separated connection files into typed records and a quarantine.

    With ``strict``, reading the records fails at a bad line instead.

    Returns ``(records, rejected)``: records carry ``line_id`` and the 42
    named columns; rejected lines carry ``line_id``, ``reason``,
    ``field_index`` and the original ``line``.
    """
    from clusterscope.sources.text import read_lines

    lines = read_lines(spark, path, with_id=True).withColumn("file_name", F.input_file_name())
    parsed = parse_lines(lines, keep=["line_id", "file_name"])
    valid = valid_or_fail("file_name", "line_id") if strict else F.col("is_valid")
    return rows_where(parsed, valid, ["line_id", *RECORD_FIELDS]), quarantine(parsed, ["line_id"])
