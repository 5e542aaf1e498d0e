"""The connection record schema and its label, categorical and numeric columns."""

from __future__ import annotations

from collections.abc import Iterable

# Connection record fields and their types, in the order they appear in a capture line.
FIELD_TYPES = {
    "duration": "int",
    "protocol_type": "string",
    "service": "string",
    "flag": "string",
    "src_bytes": "int",
    "dst_bytes": "int",
    "land": "int",
    "wrong_fragment": "int",
    "urgent": "int",
    "hot": "int",
    "num_failed_logins": "int",
    "logged_in": "int",
    "num_compromised": "int",
    "root_shell": "int",
    "su_attempted": "int",
    "num_root": "int",
    "num_file_creations": "int",
    "num_shells": "int",
    "num_access_files": "int",
    "num_outbound_cmds": "int",
    "is_host_login": "int",
    "is_guest_login": "int",
    "count": "int",
    "srv_count": "int",
    "serror_rate": "double",
    "srv_serror_rate": "double",
    "rerror_rate": "double",
    "srv_rerror_rate": "double",
    "same_srv_rate": "double",
    "diff_srv_rate": "double",
    "srv_diff_host_rate": "double",
    "dst_host_count": "int",
    "dst_host_srv_count": "int",
    "dst_host_same_srv_rate": "double",
    "dst_host_diff_srv_rate": "double",
    "dst_host_same_src_port_rate": "double",
    "dst_host_srv_diff_host_rate": "double",
    "dst_host_serror_rate": "double",
    "dst_host_srv_serror_rate": "double",
    "dst_host_rerror_rate": "double",
    "dst_host_srv_rerror_rate": "double",
    "label": "string",
}

LABEL = "label"
NORMAL_LABEL = "normal."

FIELDS = tuple(FIELD_TYPES)
FEATURES = tuple(name for name in FIELDS if name != LABEL)
CATEGORIES = tuple(name for name in FEATURES if FIELD_TYPES[name] == "string")
NUMERICS = tuple(name for name in FEATURES if name not in CATEGORIES)


def ddl(fields: Iterable[str]) -> str:
    """Return the DDL schema string for the given connection record fields."""
    return ", ".join(f"`{name}` {FIELD_TYPES[name]}" for name in fields)
