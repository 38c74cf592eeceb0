"""Shared DuckDB SQL expressions."""

import string


def fold_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def member_name(path: str) -> str:
    return rf"regexp_extract({path}, '[^/\\]*$')"


def extension(name: str) -> str:
    return rf"nullif(lower(regexp_extract({name}, '(?s)^.+\.([^.]+)$', 1)), '')"


def is_archive(ext: str) -> str:
    return f"coalesce({ext} IN ('zip', 'rar', '7z', 'tar', 'tgz'), false)::INT"


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::BIGINT"


def join_path(folder: str, child: str, sep: str = r"'\'") -> str:
    return f"({folder} || CASE WHEN ends_with({folder}, {sep}) THEN '' ELSE {sep} END || {child})"


IS_HASHED = "is_dir = 0 AND size_bytes IS NOT NULL AND hash_value <> ''"
HAS_CONTENT = "is_dir = 0 AND size_bytes > 0 AND hash_value <> ''"
