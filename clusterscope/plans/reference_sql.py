"""Building blocks of the DuckDB reference queries.

Most jobs carry a reference query: plain SQL for DuckDB over the same input
tables (registered as views under their table names) that states what the
job returns, written independently of the Spark code.  The test suite runs
both and compares.  The fragments here spell the shared rules once: what
counts as a number, how a connection line splits into fields, and the
nearest centre of a saved model.
"""

from __future__ import annotations

from clusterscope.schemas import FEATURES, RECORD_FIELDS

# A number: stripped of characters up to U+0020, a finite decimal with an
# optional d/f suffix.  Group 1 is the number without padding or suffix.
NUMBER_RE = r"^[\x00-\x20]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[fFdD]?[\x00-\x20]*$"


def number(x: str) -> str:
    """SQL for the finite number in text ``x``, or NULL."""
    core = f"TRY_CAST(regexp_extract({x}, '{NUMBER_RE}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({core}) THEN {core} END)"


def parsed_lines(source: str = "conn_lines", keep: str = "line_id") -> str:
    """A query over connection lines with ``f`` (fields), ``nf``, ``x`` (37 parsed features),
    ``valid`` and ``first_bad`` (1-based position within the features, 0 when none)."""
    return f"""
    SELECT {keep}, line, f, len(f) AS nf, x,
           len(f) >= 41 AND list_position(list_transform(x, lambda v: v IS NULL), true) IS NULL AS valid,
           coalesce(list_position(list_transform(x, lambda v: v IS NULL), true), 0) AS first_bad
    FROM (
      SELECT {keep}, line, f, list_transform(f[5:41], lambda t: {number('t')}) AS x
      FROM (SELECT {keep}, line, string_split(line, ',') AS f FROM {source})
    )"""


def typed_columns() -> str:
    """Select list of the 42 record columns from a :func:`parsed_lines` row."""
    cols = []
    for i, name in enumerate(RECORD_FIELDS):
        if 4 <= i <= 40:
            cols.append(f"x[{i - 3}] AS {name}")
        elif name == "duration":
            cols.append(f"{number('f[1]')} AS duration")
        elif name == "status":
            cols.append("CASE WHEN nf >= 42 THEN f[42] END AS status")
        else:
            cols.append(f"f[{i + 1}] AS {name}")
    return ", ".join(cols)


def feature_list(prefix: str = "") -> str:
    """``[src_bytes, ..., dst_host_srv_rerror_rate]`` as a DuckDB list of doubles."""
    return "[" + ", ".join(f"CAST({prefix}{c} AS DOUBLE)" for c in FEATURES) + "]"


def all_features_present(prefix: str = "") -> str:
    return " AND ".join(f"{prefix}{c} IS NOT NULL" for c in FEATURES)


def model(model_id: int) -> str:
    """One saved model's centres, copies removed."""
    return f"""
    SELECT DISTINCT CAST(cluster_id AS INTEGER) AS cluster_id, CAST(center AS DOUBLE[]) AS center
    FROM model_centers WHERE model_id = {model_id}"""


def nearest(rows: str, vector: str, model_id: int, key: str = "rid") -> str:
    """Rows of ``rows`` with ``cluster_id`` and squared distance ``d2`` to the nearest centre.

    Squared distances sum the dimensions left to right; ties go to the lower
    id.  ``rows`` must have a unique ``key`` column and the list ``vector``.
    """
    return f"""
    SELECT * EXCLUDE (center) FROM (
      SELECT r.*, m.cluster_id, m.center,
             list_reduce(list_transform(range(1, len(m.center) + 1),
                         lambda i: ({vector}[i] - m.center[i]) * ({vector}[i] - m.center[i])),
                         lambda a, b: a + b) AS d2
      FROM ({rows}) r, ({model(model_id)}) m
    ) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY d2, cluster_id) = 1"""


def nearest_band(rows: str, value: str, model_id: int, key: str = "rid") -> str:
    """Rows of ``rows`` with the ``cluster_id`` of the one-dimensional centre nearest ``value``."""
    return f"""
    SELECT * EXCLUDE (center, gap) FROM (
      SELECT r.*, m.cluster_id, m.center, abs({value} - m.center[1]) AS gap
      FROM ({rows}) r, ({model(model_id)}) m
    ) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY gap, cluster_id) = 1"""


def latest_records(source: str = "conn_records") -> str:
    """One row per conn_id: the one with the greatest ingest_ts."""
    return f"SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY ingest_ts DESC) = 1"


def round_half_up(x: str) -> str:
    """``Math.round``: halves toward +infinity, as BIGINT."""
    return f"CAST(floor({x}) + CASE WHEN {x} - floor({x}) >= 0.5 THEN 1 ELSE 0 END AS BIGINT)"


def haversine(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    a = (f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + pow(sin(radians({lon2} - {lon1}) / 2), 2)"
         f" * cos(radians({lat1})) * cos(radians({lat2})))")
    return f"(2 * 6378100.0 * atan2(sqrt({a}), sqrt(CASE WHEN 1 - {a} < 0 THEN 0 ELSE 1 - {a} END)))"
