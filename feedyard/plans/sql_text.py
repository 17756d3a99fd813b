"""Helpers for writing the expected results of jobs as DuckDB SQL."""

from __future__ import annotations


def struct_path(path: str) -> str:
    """A message field path for DuckDB, quoting the reserved word ``group``."""
    return '"group"' + path[len("group"):] if path.startswith("group.") else path


def json_text(path: str) -> str:
    """Text at ``$.path`` of the parsed line ``j`` (escapes decoded, JSON null as NULL)."""
    return f"json_extract_string(j, '$.{path}')"


def json_long(path: str) -> str:
    return f"CAST(json_extract_string(j, '$.{path}') AS BIGINT)"


def json_double(path: str) -> str:
    return f"CAST(json_extract_string(j, '$.{path}') AS DOUBLE)"
