"""Helpers for parsing and joining paths. ``sep`` is the single-character path separator."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratewise.functions.text import null_if_empty

# Relative parent path of files located directly in a library's root.
ROOT_FOLDER = "."


def infer_separator(path: str) -> str:
    """Return a forward slash for a URI or an absolute POSIX path, otherwise a backslash."""
    return "/" if path.startswith("/") or path.find("://") > 1 else "\\"


def resolve_separator(path: Column, sep: str | None = None) -> Column | str:
    """Return ``sep`` if given, otherwise infer it per row using the same rule as ``infer_separator``."""
    return sep or F.when(
        path.startswith("/") | (F.instr(path, "://") > 2), "/"
    ).otherwise("\\")


def file_name(path: Column, sep: Column | str = "/") -> Column:
    """Return the text after the last separator."""
    if isinstance(sep, str):
        return F.substring_index(path, sep, -1)
    return F.split_part(path, sep, F.lit(-1))


def member_name(path: Column) -> Column:
    """Return the basename of an archive member path, which may use forward slashes or backslashes."""
    return file_name(file_name(path, "/"), "\\")


def folder_hash(path: Column) -> Column:
    """Hash the parent folder of ``path``, treating both forward slashes and backslashes as separators."""
    return F.xxhash64(F.left(path, F.length(path) - F.length(member_name(path))))


def extension(name: Column) -> Column:
    """Return the lowercase text after the last dot, or NULL if that dot is missing, leading or trailing."""
    suffix = F.substring_index(name, ".", -1)
    return F.when(
        F.octet_length(suffix).between(1, F.octet_length(name) - 2), F.lower(suffix)
    )


def dotted_extension(name: Column) -> Column:
    return F.concat(F.lit("."), extension(name))


def stem(name: Column) -> Column:
    """Return the text before the last dot, or the whole name if it has no dot."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def parse_extensions(extensions: str | Iterable[str]) -> list[str]:
    """Normalize ``".mp3, WAV"`` or ``[".mp3", "WAV"]`` to ``["mp3", "wav"]``."""
    items = extensions.split(",") if isinstance(extensions, str) else extensions
    return [
        normalized for item in items if (normalized := item.strip().lstrip(".").lower())
    ]


def has_extension(name: Column, extensions: str | Iterable[str]) -> Column:
    """Check ``name`` against ``extensions``, ignoring case. Supports compound extensions such as ``tar.gz``."""
    allowed_exts = parse_extensions(extensions)
    is_match = F.coalesce(extension(name).isin(allowed_exts), F.lit(False))
    for compound_ext in (ext for ext in allowed_exts if "." in ext):
        is_match |= F.lower(F.substr(name, F.lit(2))).endswith(f".{compound_ext}")
    return is_match


def join_path(folder: Column, child: Column, sep: Column | str = "/") -> Column:
    """Join ``folder`` and ``child``, adding a separator unless ``folder`` already ends with one."""
    return F.concat(folder, F.when(folder.endswith(sep), "").otherwise(sep), child)


def folder_path(root: Column, parent: Column, sep: Column | str = "/") -> Column:
    """Resolve a folder relative to ``root`` into an absolute path."""
    return F.when(parent == ROOT_FOLDER, root).otherwise(join_path(root, parent, sep))


def relative_parent(path: Column, root: Column, sep: Column | str = "/") -> Column:
    """Return the parent of ``path`` relative to ``root``, or ``.`` for a path directly in the root or outside it."""
    prefix = join_path(root, F.lit(""), sep)
    parent_length = F.length(path) - F.length(prefix) - F.length(file_name(path, sep))
    parent = F.btrim(F.substr(path, F.length(prefix) + 1, parent_length), F.lit(sep))
    return F.coalesce(
        F.when(path.startswith(prefix), null_if_empty(parent)), F.lit(ROOT_FOLDER)
    )


def separator_count(path: Column, sep: Column | str = "/") -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit(sep)))


def path_prefixes(path: Column, sep: Column | str = "/") -> Column:
    """Return every prefix of ``path`` that ends just before a separator, shortest first."""
    placeholders = F.array_repeat(F.lit(0), separator_count(path, sep))
    return F.transform(
        placeholders,
        lambda _, index: F.call_function(
            "substring_index", path, F.lit(sep), index + 1
        ),
    )


def ancestor_folders(parent: Column, sep: str = "/") -> Column:
    """Return the relative folder ``parent`` and all its ancestors, including the root, without duplicates."""
    ancestors = F.array_remove(path_prefixes(parent, sep), "")
    return F.array_union(ancestors, F.array(parent, F.lit(ROOT_FOLDER)))
