"""Shared keys, predicates and aggregate expressions for catalog rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Files with these extensions are treated as archives.
ARCHIVE_EXTENSIONS = ("zip", "rar", "7z", "tar", "tgz")

LOSSY_EXTENSIONS = ("mp3", "ogg", "m4a")
LOSSLESS_EXTENSIONS = ("flac", "wav", "aiff")
AUDIO_EXTENSIONS = LOSSY_EXTENSIONS + LOSSLESS_EXTENSIONS

# Composite keys for content, files, folders and archives.
CONTENT_KEY = ["size_bytes", "hash_value"]
FILE_KEY = ["library_id", "full_path"]
FOLDER_KEY = ["library_id", "parent_path"]
ARCHIVE_KEY = ["library_id", "archive_full_path"]


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or NULL."""
    return F.when(condition, 1).otherwise(0)


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for empty or all-NULL input."""
    return F.coalesce(F.sum(column), F.lit(0))


def is_file() -> Column:
    return F.col("is_dir") == 0


def has_hash() -> Column:
    return F.col("hash_value").isNotNull() & (F.col("hash_value") != "")


def is_hashed_file() -> Column:
    """Match files with a size and a hash, both of which are required for duplicate detection."""
    return is_file() & F.col("size_bytes").isNotNull() & has_hash()


def has_content() -> Column:
    """Match non-empty hashed files."""
    return is_hashed_file() & (F.col("size_bytes") > 0)


def is_real_member() -> Column:
    """Exclude the header row that some listing tools emit for the archive itself."""
    return F.col("member_path") != F.col("archive_full_path")


def succeeded() -> Column:
    """Match log rows with a NULL error message. An empty message still counts as a failure."""
    return F.col("error_msg").isNull()
