"""Ingesting raw text tables: connection lines, value, point and member files.

Each job reads one raw table, parses it with the rules of
:mod:`clusterscope.sources`, and sets invalid lines aside in a quarantine
with the reason, instead of failing the whole job.  Where a job writes a
typed table and a quarantine, both come out of one scan and one write, laid
out as two partitions of the same folder (``outcome=valid`` and
``outcome=quarantine``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.catalog import new_run_dir, table
from clusterscope.operators.reports import top_rows, vector_counts
from clusterscope.operators.stats import inside_sigma
from clusterscope.plans import reference_sql as _sql
from clusterscope.schemas import FEATURES, RECORD_FIELDS
from clusterscope.sources.connections import (
    parse_lines, parsed_feature_vector, quarantine, rows_where, typed_records, valid_or_fail,
)
from clusterscope.sources.members import parse_member_lines
from clusterscope.sources.points import parse_point_lines
from clusterscope.sources.values import parse_value_lines

VALID = "valid"
QUARANTINE = "quarantine"


def connection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "conn_lines")


def valid_connections(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Typed records of the valid connection lines (``line_id`` plus the 42 fields)."""
    keep = keep or ["line_id"]
    parsed = parse_lines(connection_lines(spark, tables_dir).select(*keep, "line"), keep=keep)
    return typed_records(parsed, keep)


def valid_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, features``: the 37-value vector of each valid connection line."""
    parsed = parse_lines(connection_lines(spark, tables_dir).select("line_id", "line"), keep=["line_id"])
    return rows_where(parsed, F.col("is_valid"), ["line_id", parsed_feature_vector().alias("features")])


def ingest_connections(lines: DataFrame, folder: str) -> tuple[str, str]:
    """Parse connection lines into ``folder``: typed valid rows and a quarantine.

    One scan, one write, partitioned by ``outcome``.  The quarantine keeps the
    original line, the reason and the first bad field index.  Returns the
    paths of the typed table and of the quarantine.
    """
    keep = [c for c in lines.columns if c != "line"]
    parsed = parse_lines(lines, keep=keep)
    outcome = F.when(F.col("is_valid"), F.lit(VALID)).otherwise(F.lit(QUARANTINE))
    out = parsed.select(
        *keep,
        *[F.when(F.col("is_valid"), F.col(c)).alias(c) for c in RECORD_FIELDS],
        "reason",
        "field_index",
        F.when(~F.col("is_valid"), F.col("__line")).alias("line"),
        outcome.alias("outcome"),
    )
    out.write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return f"{folder}/outcome={VALID}", f"{folder}/outcome={QUARANTINE}"


def _read_partition(spark: SparkSession, path: str, schema_from: DataFrame) -> DataFrame:
    """Read one outcome partition; an outcome with no rows reads as empty."""
    from clusterscope.catalog import path_exists

    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema_from.schema)


def parse_connection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load connection lines into a typed table of 42 named columns, quarantining invalid lines."""
    lines = connection_lines(spark, tables_dir).select("line_id", "line")
    folder = new_run_dir(spark, "parse_connection_lines")
    valid_path, _ = ingest_connections(lines, folder)
    template = parse_lines(lines, keep=["line_id"]).select("line_id", *RECORD_FIELDS)
    return _read_partition(spark, valid_path, template).select("line_id", *RECORD_FIELDS)


def quarantine_connection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line a strict parse rejects, with the reason and the first bad field.

    The rejected lines, with their original text, are written to a
    quarantine folder; the result lists ``line_id, reason, field_index``.
    """
    lines = connection_lines(spark, tables_dir).select("line_id", "line")
    parsed = parse_lines(lines, keep=["line_id"])
    rejected = quarantine(parsed, ["line_id"])
    folder = new_run_dir(spark, "quarantine_connection_lines")
    rejected.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder).select("line_id", "reason", "field_index")


def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid connection line as its 37-value feature vector."""
    return valid_feature_vectors(spark, tables_dir)


def line_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: lines, valid lines and invalid lines."""
    lines = connection_lines(spark, tables_dir).select("file_name", "line")
    parsed = parse_lines(lines, keep=["file_name"])
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(~F.col("is_valid")).alias("invalid_lines"),
    )


def preview_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten valid connection lines with the smallest ``line_id``, as feature vectors."""
    valid = valid_feature_vectors(spark, tables_dir)
    return top_rows(valid, 10, [F.col("line_id").asc()], rank="position").select("line_id", "features", "position")


def trim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, valid lines, and valid lines kept by the two-sigma trim on ``src_bytes``.

    The lines are parsed once into a compact table (validity and src_bytes);
    the statistics and the counts then read that table instead of parsing
    the raw text a second time.
    """
    from clusterscope.catalog import materialize

    lines = connection_lines(spark, tables_dir).select("line_id", "line")
    parsed = parse_lines(lines, keep=["line_id"])
    compact = materialize(spark, parsed.select(
        "is_valid", F.when(F.col("is_valid"), F.col("src_bytes")).alias("src_bytes")
    ), "trim-counts", cache=False)
    keep = inside_sigma(compact, "src_bytes", basis=compact.where("is_valid"))
    return compact.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(F.col("is_valid") & F.coalesce(keep, F.lit(False))).alias("kept_lines"),
    )


def point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each distinct 37-value feature vector occurs among valid lines."""
    return vector_counts(valid_connections(spark, tables_dir), FEATURES)


def approx_distinct_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct feature vectors (HyperLogLog++, 1% relative error).

    Each vector is reduced to a 64-bit hash of its values (with -0.0 read as
    0.0), so the sketch aggregates in fixed memory per task.
    """
    from clusterscope.operators.reports import zero_normalized

    valid = valid_connections(spark, tables_dir)
    key = F.xxhash64(*[zero_normalized(F.col(c)) for c in FEATURES])
    return valid.agg(F.approx_count_distinct(key, rsd=0.01).alias("distinct_vectors"))


def parse_value_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One number per line as a double; unparsable lines go to a quarantine folder."""
    lines = table(spark, tables_dir, "value_lines").select("line_id", "line")
    parsed = parse_value_lines(lines, keep=["line_id", "line"])
    folder = new_run_dir(spark, "parse_value_lines")
    parsed.withColumn("outcome", F.when(F.col("value").isNotNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))) \
        .write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return _read_partition(spark, f"{folder}/outcome={VALID}", parsed).select("line_id", "value")


def parse_point_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated coordinates as arrays; unparsable lines go to a quarantine folder."""
    lines = table(spark, tables_dir, "point_lines").select("line_id", "line")
    parsed = parse_point_lines(lines, keep=["line_id", "line"])
    folder = new_run_dir(spark, "parse_point_lines")
    parsed.withColumn("outcome", F.when(F.col("features").isNotNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))) \
        .write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return _read_partition(spark, f"{folder}/outcome={VALID}", parsed).select("line_id", "features")


def parse_member_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member lines as a cluster id and a list of doubles; malformed lines are quarantined."""
    lines = table(spark, tables_dir, "member_lines").select("line_id", "line")
    parsed = parse_member_lines(lines, keep=["line_id", "line"])
    folder = new_run_dir(spark, "parse_member_lines")
    parsed.withColumn("outcome", F.when(F.col("cluster_id").isNotNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE))) \
        .write.mode("errorifexists").partitionBy("outcome").parquet(folder)
    return _read_partition(spark, f"{folder}/outcome={VALID}", parsed).select("line_id", "cluster_id", "members")


def load_connection_files(lines: DataFrame, folder: str, strict: bool = False) -> DataFrame:
    """Load connection lines (``file_name, line_no, line_id, line``) all or nothing for each file.

    Lines of files without a bad line go to a typed table at
    ``folder/records``; a refused file leaves none there.  Returns one row
    per file with its first bad line.  ``strict`` fails at a bad line, naming
    file and line, and then no table is written at all.
    """
    keep = ["file_name", "line_no", "line_id"]
    parsed = parse_lines(lines.select(*keep, "line"), keep=keep)
    if strict:
        rows_where(parsed, valid_or_fail("file_name", "line_no"), [*keep, *RECORD_FIELDS]) \
            .write.mode("errorifexists").parquet(f"{folder}/records")
        files = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
        return files.selectExpr("file_name", "lines", "true as accepted", "cast(null as int) as first_bad_line", "cast(null as string) as reason")
    parsed.drop("__line", "__features").write.mode("errorifexists").parquet(f"{folder}/parsed")
    stored = lines.sparkSession.read.parquet(f"{folder}/parsed")
    files = stored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.when(~F.col("is_valid"), F.struct("line_no", "line_id", "reason"))).alias("bad")
    )
    files.selectExpr("file_name", "lines", "bad is null as accepted", "bad.line_no as first_bad_line", "bad.reason as reason") \
        .write.mode("errorifexists").parquet(f"{folder}/files")
    files = lines.sparkSession.read.parquet(f"{folder}/files")
    stored.join(files.where("accepted").select("file_name"), "file_name", "left_semi").select(*keep, *RECORD_FIELDS) \
        .write.mode("errorifexists").parquet(f"{folder}/records")
    return files


def strict_file_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load each connection file only if all its lines are valid; name the first bad line of the others."""
    return load_connection_files(connection_lines(spark, tables_dir), out_dir or new_run_dir(spark, "strict_file_load"))


# Reference queries (DuckDB), used by the test suite to check the jobs above.

VALID_LINES_SQL = f"SELECT line_id, {_sql.typed_columns()} FROM ({_sql.parsed_lines()}) WHERE valid"

REJECTED_LINES_SQL = f"""
SELECT line_id,
       CASE WHEN nf < 41 THEN 'too_few_fields' ELSE 'bad_number' END AS reason,
       CAST(CASE WHEN nf < 41 THEN NULL ELSE first_bad + 3 END AS INTEGER) AS field_index
FROM ({_sql.parsed_lines()}) WHERE NOT valid"""

FEATURE_VECTORS_SQL = f"SELECT line_id, x AS features FROM ({_sql.parsed_lines()}) WHERE valid"

LINE_COUNTS_SQL = f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid) AS invalid_lines
FROM ({_sql.parsed_lines(keep='line_id, file_name')}) GROUP BY file_name"""

FIRST_TEN_VECTORS_SQL = f"""
SELECT line_id, x AS features, CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS position
FROM ({_sql.parsed_lines()}) WHERE valid ORDER BY line_id LIMIT 10"""

TRIM_COUNTS_SQL = f"""
WITH p AS ({_sql.parsed_lines()}),
     s AS (SELECT avg(x[1]) AS m, stddev_pop(x[1]) AS sd FROM p WHERE valid)
SELECT count(*) AS lines, count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE valid AND x[1] > m - 2 * sd AND x[1] < m + 2 * sd) AS kept_lines
FROM p, s"""

VECTOR_COUNTS_SQL = f"""
SELECT list_transform(x, lambda v: CASE WHEN v = 0 THEN 0.0 ELSE v END) AS features, count(*) AS n
FROM ({_sql.parsed_lines()}) WHERE valid GROUP BY 1"""

DISTINCT_VECTORS_SQL = f"""
SELECT count(DISTINCT list_transform(x, lambda v: CASE WHEN v = 0 THEN 0.0 ELSE v END)) AS distinct_vectors
FROM ({_sql.parsed_lines()}) WHERE valid"""

VALUES_SQL = f"SELECT line_id, {_sql.number('line')} AS value FROM value_lines WHERE {_sql.number('line')} IS NOT NULL"

_POINT_TOKENS = r"string_split_regex(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ' +')"

POINTS_SQL = f"""
SELECT line_id, features FROM (
  SELECT line_id, list_transform({_POINT_TOKENS}, lambda t: {_sql.number('t')}) AS features FROM point_lines
) WHERE list_position(list_transform(features, lambda v: v IS NULL), true) IS NULL"""

MEMBER_LINES_SQL = f"""
SELECT line_id, CAST(id_text AS INTEGER) AS cluster_id, members FROM (
  SELECT line_id, split_part(line, '|~|', 1) AS id_text, contains(line, '|~|') AS has_sep,
         list_transform(string_split(split_part(line, '|~|', 2), ','), lambda t: {_sql.number('t')}) AS members
  FROM member_lines
) WHERE has_sep AND regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS INTEGER) IS NOT NULL
  AND list_position(list_transform(members, lambda v: v IS NULL), true) IS NULL"""

STRICT_FILES_SQL = f"""
WITH p AS (SELECT c.file_name, c.line_no, c.line_id, l.valid, len(string_split(c.line, ',')) AS fields
           FROM conn_lines c JOIN ({_sql.parsed_lines()}) l ON l.line_id = c.line_id),
     b AS (SELECT file_name, line_no, fields FROM p WHERE NOT valid
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1)
SELECT p.file_name, count(*) AS lines, any_value(b.line_no) IS NULL AS accepted, any_value(b.line_no) AS first_bad_line,
       CASE WHEN any_value(b.fields) < 41 THEN 'too_few_fields' WHEN any_value(b.fields) >= 41 THEN 'bad_number' END AS reason
FROM p LEFT JOIN b ON b.file_name = p.file_name GROUP BY p.file_name"""
