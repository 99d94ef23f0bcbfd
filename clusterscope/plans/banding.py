"""Value banding: one-dimensional k-means over a numeric column.

The banding job answers "what bands do these values fall into, and how many
values are in each?".  Training values are the usable values trimmed at two
population sigma and rounded (halves toward +infinity).  Centres start
evenly spaced over the training range and take twenty deterministic
assign-and-average steps; then every usable value, raw, goes to its nearest
centre, and each band reports its count, minimum and maximum.

Rounded training values repeat a lot, so training runs on a histogram of
(value, multiplicity): each step reads the distinct values only, and sums of
integers stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import materialize, table
from clusterscope.functions.numbers import jvm_double_text, parse_number, round_half_up
from clusterscope.operators.assign import Centres, assign
from clusterscope.operators.kmeans import DEFAULT_K, DEFAULT_MAX_ITER, initial_band_centres, lloyd
from clusterscope.operators.reports import ordered_by_min, value_ranges
from clusterscope.operators.stats import sigma_filter
from clusterscope.plans import reference_sql as _sql
from clusterscope.sources.connections import BAD_NUMBER, TOO_FEW_FIELDS, field_text
from clusterscope.sources.members import SEPARATOR
from clusterscope.sources.values import usable_values


def trimmed_rounded(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Values strictly inside mean +- 2 population sigma, rounded half up to bigint.

    Keeps the other columns; ``value_col`` becomes the rounded bigint.
    """
    kept = sigma_filter(values, value_col)
    return kept.withColumn(value_col, round_half_up(value_col))


def histogram(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Each distinct value with the number of its rows, ``w``."""
    return values.groupBy(value_col).agg(F.count(F.lit(1)).alias("w"))


def fit_bands(spark: SparkSession, values: DataFrame, value_col: str = "value", k: int = DEFAULT_K,
              max_iter: int = DEFAULT_MAX_ITER) -> Centres:
    """Fit the deterministic one-dimensional band model on trimmed, rounded values."""
    rounded = trimmed_rounded(values.select(value_col).where(F.col(value_col).isNotNull()), value_col)
    train = materialize(spark, histogram(rounded, value_col), "band-training")
    try:
        lo, hi = train.agg(F.min(value_col), F.max(value_col)).first()
        if lo is None:
            raise ValueError("no training value remains after the two-sigma trim")
        init = initial_band_centres(float(lo), float(hi), k)
        return lloyd(train, [value_col], init, max_iter=max_iter, metric="abs", weight="w")
    finally:
        train.unpersist()


def band_ranges(values: DataFrame, centres: Centres, value_col: str = "value") -> DataFrame:
    """Assign raw values to bands: ``cluster_id, n, min_value, max_value, position``."""
    assigned = assign(values.select(value_col), [value_col], centres, metric="abs", distance=None)
    return ordered_by_min(value_ranges(assigned, value_col))


def band_report(spark: SparkSession, values: DataFrame, value_col: str = "value", k: int = DEFAULT_K,
                max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Fit bands on ``values`` and report every non-null value's band ranges."""
    present = values.where(F.col(value_col).isNotNull())
    centres = fit_bands(spark, present, value_col, k, max_iter)
    return band_ranges(present, centres, value_col).select("cluster_id", "n", "min_value", "max_value", "position")


def band_report_fused(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: band the numbers of a value file and report each band's count and range."""
    values = usable_values(table(spark, tables_dir, "value_lines"), keep=["line_id"])
    return band_report(spark, values)


def band_report_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The band report over the non-null ``value`` column of an events table."""
    events = table(spark, tables_dir, "events").select(F.col("value").cast("double").alias("value"))
    return band_report(spark, events)


# The value-banding stages, each of which also runs on its own.

def value_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "value_lines").select("line_id", "line")


def sigma_filter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable values strictly within two population sigma of their mean, unrounded."""
    values = usable_values(value_file(spark, tables_dir), keep=["line_id"])
    return sigma_filter(values, "value").select("line_id", "value")


def round_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable values with their whole-number rounding, halves toward +infinity."""
    values = usable_values(value_file(spark, tables_dir), keep=["line_id"])
    return values.select("line_id", "value", round_half_up("value").alias("rounded"))


def field4_numbers(lines: DataFrame) -> DataFrame:
    """Every connection line's field 4 as ``text`` and ``value``, or the ``reason`` it gives no number."""
    fields = field_text(lines, 4, alias="text").withColumn("value", parse_number("text"))
    reason = F.when(~F.col("has_field"), F.lit(TOO_FEW_FIELDS)).when(F.col("value").isNull(), F.lit(BAD_NUMBER))
    return fields.select("line_id", "text", "value", reason.alias("reason"), F.when(reason.isNotNull(), F.col("line")).alias("line"))


def _split_usable(spark: SparkSession, parsed: DataFrame, usable: str, folder: str, keep: list[str]) -> DataFrame:
    """Write parsed lines once, partitioned into usable rows and a quarantine; return the usable part."""
    from clusterscope.plans.ingest import QUARANTINE, VALID, _read_partition

    outcome = F.when(F.col(usable).isNotNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    parsed.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return _read_partition(spark, f"{folder}/outcome={VALID}", parsed).select(*keep)


def trim_round_value_file(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Parse a value file, quarantine unusable lines, trim at two sigma and round the rest.

    Writes the kept rounded values as text, one per line, and returns them
    with their ``line_id``.
    """
    from clusterscope.catalog import new_run_dir
    from clusterscope.sources.text import write_lines
    from clusterscope.sources.values import parse_value_lines

    run = new_run_dir(spark, "trim_round_value_file")
    parsed = parse_value_lines(value_file(spark, tables_dir), keep=["line_id", "line"])
    values = _split_usable(spark, parsed, "value", f"{run}/parsed", ["line_id", "value"])
    kept = trimmed_rounded(values, "value")
    kept.write.mode("errorifexists").parquet(f"{run}/kept")
    result = spark.read.parquet(f"{run}/kept")
    write_lines(result, "value", f"{run}/values", single_file)
    return result.select("line_id", "value")


def extract_src_bytes_file(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Field 4 of each connection line, unparsed, written one value per line.

    Lines with fewer than five fields give no value; their count is written
    next to the values as ``malformed_lines.txt``.
    """
    from clusterscope.catalog import new_run_dir, write_text
    from clusterscope.sources.text import write_lines

    run = new_run_dir(spark, "extract_src_bytes_file")
    lines = table(spark, tables_dir, "conn_lines").select("line_id", "line")
    fields = field_text(lines, 4, alias="src_bytes_text")
    fields.select("line_id", "has_field", "src_bytes_text").write.mode("errorifexists").parquet(f"{run}/extracted")
    extracted = spark.read.parquet(f"{run}/extracted")
    good = extracted.where("has_field").select("line_id", "src_bytes_text")
    write_lines(good, "src_bytes_text", f"{run}/values", single_file)
    malformed = extracted.where(~F.col("has_field")).count()
    write_text(spark, f"{run}/malformed_lines.txt", f"{malformed}\n")
    return good


def preprocess_src_bytes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both preprocessing stages: extract field 4 as text, then parse, trim and round.

    Writes the extracted text (one per line), a quarantine of lines without a
    parsable field 4 with reason and original text, and the trimmed rounded
    values (one per line), all in a new folder; refuses to overwrite an
    existing one.
    """
    from clusterscope.catalog import new_run_dir, path_exists
    from clusterscope.sources.text import write_lines

    run = out_dir or new_run_dir(spark, "preprocess_src_bytes")
    if path_exists(spark, run):
        raise FileExistsError(run)
    parsed = field4_numbers(table(spark, tables_dir, "conn_lines").select("line_id", "line"))
    values = _split_usable(spark, parsed, "value", f"{run}/parsed", ["line_id", "value"])
    write_lines(spark.read.parquet(f"{run}/parsed").where("text is not null"), "text", f"{run}/extracted")
    kept = trimmed_rounded(values, "value")
    kept.write.mode("errorifexists").parquet(f"{run}/kept")
    result = spark.read.parquet(f"{run}/kept")
    write_lines(result, "value", f"{run}/trimmed")
    return result.select("line_id", "value")


def build_band_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER) -> DataFrame:
    """Fit and save a ten-band one-dimensional k-means model on trimmed, rounded values.

    The fit is seeded and reads each distinct value once, weighted by how often
    it occurs; centres are numbered in ascending order.  The model folder refuses to be overwritten, and an
    empty training set fails with a clear error.
    """
    from clusterscope.catalog import new_run_dir
    from clusterscope.operators.kmeans import fit_seeded
    from clusterscope.sources.models import centres_frame, load_model, save_model

    folder = out_dir or new_run_dir(spark, "build_band_model")
    values = usable_values(value_file(spark, tables_dir), keep=["line_id"])
    train = materialize(spark, histogram(trimmed_rounded(values)), "band-model-training")
    try:
        centres = fit_seeded(train, ["value"], k=k, max_iter=max_iter, weight="w")
    finally:
        train.unpersist()
    save_model(centres_frame(spark, centres), folder)
    return load_model(spark, folder).select("cluster_id", F.col("center")[0].alias("center"))


MEMBER_LINE_VALUES = 1_000
ROWS_TOGETHER = 10_000  # neighbouring rows whose values may share lines


def member_lines(values: DataFrame, centres: Centres, value_col: str = "value", most: int = MEMBER_LINE_VALUES) -> DataFrame:
    """Member lines of up to ``most`` values each, as many per band as it needs: ``cluster_id, n, line``.

    Lines are made of neighbouring rows, so each is complete before any row
    moves and a band of any size is never gathered.
    """
    assigned = assign(values.select(value_col), [value_col], centres, metric="abs", distance=None)
    together = F.floor(F.monotonically_increasing_id() / ROWS_TOGETHER).alias("__rows")
    lists = assigned.select("cluster_id", F.col(value_col).alias("v"), together).groupBy("cluster_id", "__rows").agg(
        F.sort_array(F.collect_list("v")).alias("all")
    )
    parts = lists.select("cluster_id", F.explode(F.expr(
        f"transform(sequence(0, (size(all) - 1) div {most}), i -> slice(all, cast(i * {most} + 1 as int), {most}))"
    )).alias("part"))
    text = F.array_join(F.transform("part", jvm_double_text), ",")
    return parts.select(
        "cluster_id", F.size("part").cast("long").alias("n"),
        F.concat(F.col("cluster_id").cast("string"), F.lit(SEPARATOR), text).alias("line"),
    )


def band_member_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Assign every untrimmed value to the saved band model and write each band as several member lines."""
    from clusterscope.catalog import new_run_dir
    from clusterscope.plans.scoring import BAND_MODEL, model
    from clusterscope.sources.text import write_lines
    from clusterscope.sources.values import parse_value_lines

    run = out_dir or new_run_dir(spark, "band_member_lines")
    centres = model(spark, tables_dir, BAND_MODEL)
    parsed = parse_value_lines(value_file(spark, tables_dir), keep=["line_id", "line"])
    values = _split_usable(spark, parsed, "value", f"{run}/parsed", ["line_id", "value"])
    member_lines(values, centres).write.mode("errorifexists").parquet(f"{run}/members_table")
    result = spark.read.parquet(f"{run}/members_table")
    write_lines(result, "line", f"{run}/members")
    return result


def line_ranges(lines: DataFrame) -> DataFrame:
    """Per valid member line: ``line_id, cluster_id, n, min_value, max_value``."""
    return lines.select(
        "line_id", "cluster_id",
        F.size("members").cast("long").alias("n"),
        F.array_min("members").alias("min_value"),
        F.array_max("members").alias("max_value"),
    )


def report_text():
    """``ID [n] |~|  MIN , MAX`` with values printed the JVM way."""
    return F.concat(
        F.col("cluster_id").cast("string"), F.lit(" ["), F.col("n").cast("string"), F.lit("] |~|  "),
        jvm_double_text("min_value"), F.lit(" , "), jvm_double_text("max_value"),
    )


def range_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per valid member line: id, count, minimum and maximum, ranked by minimum.

    Malformed lines are quarantined; report lines are written in position
    order.
    """
    from clusterscope.catalog import new_run_dir
    from clusterscope.operators.reports import global_rank
    from clusterscope.sources.members import parse_member_lines

    run = out_dir or new_run_dir(spark, "range_report")
    lines = table(spark, tables_dir, "member_lines").select("line_id", "line")
    parsed = parse_member_lines(lines, keep=["line_id", "line"])
    valid = _split_usable(spark, parsed, "cluster_id", f"{run}/parsed", ["line_id", "cluster_id", "members"])
    ranked = global_rank(line_ranges(valid), [F.col("min_value").asc(), F.col("line_id").asc()])
    report = ranked.withColumn("report", report_text())
    report.write.mode("errorifexists").parquet(f"{run}/ranges")
    result = spark.read.parquet(f"{run}/ranges")
    result.orderBy("position").select("report").write.mode("errorifexists").text(f"{run}/report")
    return result.select("line_id", "cluster_id", "n", "min_value", "max_value", "position", "report")


def member_ranges_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge member lines by cluster id: lines, values, minimum and maximum, ranked by minimum."""
    from clusterscope.sources.members import valid_member_lines

    lines = valid_member_lines(table(spark, tables_dir, "member_lines").select("line_id", "line"), keep=["line_id"])
    return merged_ranges(lines).select("cluster_id", "lines", "n", "min_value", "max_value", "position")


def merged_ranges(lines: DataFrame) -> DataFrame:
    """Valid member lines merged by cluster id: lines, values, minimum, maximum and rank by minimum."""
    merged = line_ranges(lines).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    )
    return ordered_by_min(merged)


# Reference queries (DuckDB), used by the test suite to check the jobs above.


def _band_report_sql(values: str, steps: int = DEFAULT_MAX_ITER, k: int = DEFAULT_K) -> str:
    """Band report over ``values`` (a query with one double column ``v``), Lloyd steps unrolled."""
    ctes = [
        f"vals AS ({values})",
        "st AS (SELECT avg(v) AS m, stddev_pop(v) AS s FROM vals)",
        f"t AS (SELECT row_number() OVER () AS rid, {_sql.round_half_up('v')} AS v FROM vals, st "
        "WHERE v > m - 2 * s AND v < m + 2 * s)",
        "b AS (SELECT min(v) AS lo, max(v) AS hi FROM t)",
        f"c0 AS (SELECT CAST(i AS INTEGER) AS cid, lo + (hi - lo) * (2 * i + 1) / {2.0 * k} AS c FROM b, range({k}) r(i))",
    ]
    for step in range(1, steps + 1):
        prev = f"c{step - 1}"
        ctes.append(
            f"a{step} AS (SELECT t.rid, t.v, {prev}.cid FROM t, {prev} "
            f"QUALIFY row_number() OVER (PARTITION BY t.rid ORDER BY abs(t.v - {prev}.c), {prev}.cid) = 1)"
        )
        ctes.append(
            f"c{step} AS (SELECT {prev}.cid, coalesce(m.c, {prev}.c) AS c FROM {prev} "
            f"LEFT JOIN (SELECT cid, avg(v) AS c FROM a{step} GROUP BY cid) m ON m.cid = {prev}.cid)"
        )
    ctes.append(
        f"raw AS (SELECT vals.v, c{steps}.cid FROM (SELECT row_number() OVER () AS rid, v FROM vals) vals, c{steps} "
        f"QUALIFY row_number() OVER (PARTITION BY vals.rid ORDER BY abs(vals.v - c{steps}.c), c{steps}.cid) = 1)"
    )
    return (
        "WITH " + ",\n".join(ctes) + "\n"
        "SELECT cid AS cluster_id, count(*) AS n, min(v) AS min_value, max(v) AS max_value,\n"
        "       CAST(row_number() OVER (ORDER BY min(v), cid) AS INTEGER) AS position\n"
        "FROM raw GROUP BY cid ORDER BY position"
    )


BAND_REPORT_VALUE_FILE_SQL = _band_report_sql(
    f"SELECT {_sql.number('line')} AS v FROM value_lines WHERE {_sql.number('line')} IS NOT NULL"
)
BAND_REPORT_EVENTS_SQL = _band_report_sql("SELECT CAST(value AS DOUBLE) AS v FROM events WHERE value IS NOT NULL")

_USABLE_VALUES = f"SELECT line_id, {_sql.number('line')} AS value FROM value_lines WHERE {_sql.number('line')} IS NOT NULL"

TRIMMED_VALUES_SQL = f"""
WITH u AS ({_USABLE_VALUES}), st AS (SELECT avg(value) AS m, stddev_pop(value) AS s FROM u)
SELECT line_id, value FROM u, st WHERE value > m - 2 * s AND value < m + 2 * s"""

ROUNDED_VALUES_SQL = f"SELECT line_id, value, {_sql.round_half_up('value')} AS rounded FROM ({_USABLE_VALUES})"

TRIMMED_ROUNDED_VALUES_SQL = f"""
WITH u AS ({_USABLE_VALUES}), st AS (SELECT avg(value) AS m, stddev_pop(value) AS s FROM u)
SELECT line_id, {_sql.round_half_up('value')} AS value FROM u, st WHERE value > m - 2 * s AND value < m + 2 * s"""

FIELD4_TEXT_SQL = """
SELECT line_id, f[5] AS src_bytes_text FROM (SELECT line_id, string_split(line, ',') AS f FROM conn_lines)
WHERE len(f) >= 5"""

PREPROCESSED_SRC_BYTES_SQL = f"""
WITH u AS (
  SELECT line_id, {_sql.number('f[5]')} AS value
  FROM (SELECT line_id, string_split(line, ',') AS f FROM conn_lines) WHERE len(f) >= 5 AND {_sql.number('f[5]')} IS NOT NULL
), st AS (SELECT avg(value) AS m, stddev_pop(value) AS s FROM u)
SELECT line_id, {_sql.round_half_up('value')} AS value FROM u, st WHERE value > m - 2 * s AND value < m + 2 * s"""


def _jvm_double_sql(x: str) -> str:
    """JVM-style text of a double, for the values these tables hold.

    Exact for zero, for |x| in [1e-3, 1e7), and for whole numbers below 1e15;
    other magnitudes fall back to DuckDB's own text.
    """
    digits = f"rtrim(CAST(CAST(abs({x}) AS BIGINT) AS VARCHAR), '0')"
    exp = f"(length(CAST(CAST(abs({x}) AS BIGINT) AS VARCHAR)) - 1)"
    sci = (f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END || left({digits}, 1) || '.' || "
           f"CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END || 'E' || CAST({exp} AS VARCHAR))")
    return (
        f"(CASE WHEN {x} = 0 THEN CAST({x} AS VARCHAR) "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN "
        f"(CASE WHEN {x} = floor({x}) THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({x} AS VARCHAR) END) "
        f"WHEN {x} = floor({x}) AND abs({x}) < 1e15 THEN {sci} "
        f"ELSE CAST({x} AS VARCHAR) END)"
    )


BAND_VALUE_COUNTS_SQL = f"""
WITH u AS (SELECT row_number() OVER () AS rid, value FROM ({_USABLE_VALUES})),
     a AS ({_sql.nearest_band('SELECT * FROM u', 'r.value', 501)})
SELECT cluster_id, value, count(*) AS n FROM a GROUP BY cluster_id, value"""


def _member_line_ranges() -> str:
    from clusterscope.plans.ingest import MEMBER_LINES_SQL

    return (f"SELECT line_id, cluster_id, CAST(len(members) AS BIGINT) AS n, list_min(members) AS min_value, "
            f"list_max(members) AS max_value FROM ({MEMBER_LINES_SQL})")


LINE_RANGE_REPORT_SQL = f"""
SELECT line_id, cluster_id, n, min_value, max_value,
       CAST(row_number() OVER (ORDER BY min_value, line_id) AS INTEGER) AS position,
       CAST(cluster_id AS VARCHAR) || ' [' || CAST(n AS VARCHAR) || '] |~|  ' || {_jvm_double_sql('min_value')}
         || ' , ' || {_jvm_double_sql('max_value')} AS report
FROM ({_member_line_ranges()}) ORDER BY position"""

CLUSTER_MEMBER_RANGES_SQL = f"""
SELECT cluster_id, count(*) AS lines, sum(n) AS n, min(min_value) AS min_value, max(max_value) AS max_value,
       CAST(row_number() OVER (ORDER BY min(min_value), cluster_id) AS INTEGER) AS position
FROM ({_member_line_ranges()}) GROUP BY cluster_id ORDER BY position"""
