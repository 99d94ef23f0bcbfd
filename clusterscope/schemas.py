"""Column names and types of the network-connection record layout.

A connection line holds 42 comma-separated fields.  Fields 4 to 40 (zero
based) are the 37 numeric features used for clustering; field 0 is the
duration, fields 1 to 3 are text and field 41 is the status word.
"""

from __future__ import annotations

# The 42 fields of a connection record, in line order.
RECORD_FIELDS = [
    "duration", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "land",
    "wrong_fragment", "urgent", "hot", "num_failed_logins", "logged_in", "num_compromised",
    "root_shell", "su_attempted", "num_root", "num_file_creations", "num_shells",
    "num_access_files", "num_outbound_cmds", "is_host_login", "is_guest_login", "count",
    "srv_count", "serror_rate", "srv_serror_rate", "rerror_rate", "srv_rerror_rate",
    "same_srv_rate", "diff_srv_rate", "srv_diff_host_rate", "dst_host_count",
    "dst_host_srv_count", "dst_host_same_srv_rate", "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate", "dst_host_srv_diff_host_rate", "dst_host_serror_rate",
    "dst_host_srv_serror_rate", "dst_host_rerror_rate", "dst_host_srv_rerror_rate", "status",
]

TEXT_FIELDS = ["protocol_type", "service", "flag"]
FIRST_FEATURE = 4
LAST_FEATURE = 40
# The 37 clustering features: fields 4 (src_bytes) to 40, in order.
FEATURES = RECORD_FIELDS[FIRST_FEATURE:LAST_FEATURE + 1]
# Every numeric column of a typed record: duration plus the features.
NUMERIC_COLUMNS = ["duration"] + FEATURES
# A line needs at least this many fields; the status is optional.
MIN_FIELDS = LAST_FEATURE + 1

TYPED_RECORD_DDL = ", ".join(
    ["line_id bigint"]
    + [f"`{n}` double" if n not in TEXT_FIELDS and n != "status" else f"`{n}` string" for n in RECORD_FIELDS]
)

assert len(RECORD_FIELDS) == 42 and len(FEATURES) == 37
