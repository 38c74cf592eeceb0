"""Build indexes from scanned files and archive members, and convert the flat layout to the normalized one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import latest_per_key, skewed_lookup_join
from cratewise.functions.catalog import ARCHIVE_EXTENSIONS, flag, is_file, total
from cratewise.functions.paths import (
    dotted_extension,
    extension,
    file_name,
    has_extension,
    relative_parent,
    resolve_separator,
)
from cratewise.functions.times import iso_from_epoch
from cratewise.schemas import (
    ENTRIES_CSV,
    FLAT_INDEX_CSV,
    MEMBERS_CSV,
    conform_to_schema,
)

# The columns that identify an archive version in a flat index.
ARCHIVE_VERSION_KEYS = ["archive_path", "archive_size_bytes", "archive_mtime_iso"]

# The number of hex digits in a digest of each algorithm.
DIGEST_LENGTHS = {"md5": 32, "sha1": 40, "sha256": 64}


def is_readable() -> Column:
    return F.col("status") != "error"


def is_listed() -> Column:
    return F.col("listing_status") == "ok"


def with_path_parts(files: DataFrame, sep: Column | str = "/") -> DataFrame:
    """Add ``name``, its lower-cased ``ext``, and ``parent_path`` relative to ``root_path``."""
    path = F.col("full_path")
    parts = {
        "parent_path": relative_parent(path, F.col("root_path"), sep),
        "name": file_name(path, sep),
    }
    return files.withColumns(parts).withColumn("ext", extension(F.col("name")))


def classify_archives(
    files: DataFrame, archive_exts: Iterable[str] = ARCHIVE_EXTENSIONS
) -> DataFrame:
    """Add ``is_archive``, based only on the extension of ``name``."""
    return files.withColumn(
        "is_archive", flag(has_extension(F.col("name"), archive_exts))
    )


def filter_readable_archives(files: DataFrame) -> DataFrame:
    return files.filter(is_readable() & (F.col("is_archive") == 1))


def select_scan_scope(files: DataFrame, include_files: bool) -> DataFrame:
    """Return all rows if ``include_files`` is set, otherwise only archives and unreadable paths."""
    return files if include_files else filter_extensions(files, [])


def filter_extensions(files: DataFrame, extensions: str | Iterable[str]) -> DataFrame:
    """Keep all archives, plus the plain files that match ``extensions``, e.g. ``".mp3,.wav"``.

    Unreadable paths are also kept so that they get reported, since they may be folders containing archives.
    """
    return files.filter(
        (F.col("is_archive") == 1)
        | has_extension(F.col("name"), extensions)
        | ~is_readable()
    )


def build_entries(files: DataFrame) -> DataFrame:
    """Build the normalized file index, with one row per readable file."""
    with_mtime = files.filter(is_readable()).withColumn(
        "mtime_iso", iso_from_epoch(F.col("mtime_seconds"))
    )
    return conform_to_schema(with_mtime.withColumn("is_dir", F.lit(0)), ENTRIES_CSV)


def select_member_files(
    listings: DataFrame, hash_algo: str | None = None, owner: str = "root_path"
) -> DataFrame:
    """Select the file members of successful listings, with catalog column names and the ``owner`` column.

    Modification times and hashes are NULL unless the members were hashed with ``hash_algo``.
    """
    return listings.filter(is_listed() & is_file()).select(
        owner,
        F.col("full_path").alias("archive_full_path"),
        "member_no",
        "member_path",
        "member_size",
        F.when(F.lit(hash_algo is not None), F.col("member_mtime")).alias(
            "member_mtime"
        ),
        F.when(F.col("member_hash").isNotNull(), F.lit(hash_algo).cast("string")).alias(
            "hash_algo"
        ),
        F.col("member_hash").alias("hash_value"),
    )


def build_members(listings: DataFrame, hash_algo: str | None = None) -> DataFrame:
    """Build the normalized member index, with one row per file inside an archive."""
    return conform_to_schema(select_member_files(listings, hash_algo), MEMBERS_CSV)


def with_archive_version(files: DataFrame) -> DataFrame:
    """Add the ``ARCHIVE_VERSION_KEYS`` columns to scanned files."""
    values = [
        F.col("full_path"),
        F.col("size_bytes"),
        iso_from_epoch(F.col("mtime_seconds")),
    ]
    return files.withColumns(dict(zip(ARCHIVE_VERSION_KEYS, values)))


def flat_index(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the single-file flat index: one row per archive member (including folders) and one per plain file.

    Archives with no listed members are omitted.
    """
    members = listings.filter(is_listed()).withColumns(
        {
            "entry_path_in_archive": F.col("member_path"),
            "entry_ext": F.when(
                is_file(), dotted_extension(file_name(F.col("member_path")))
            ),
            "entry_size_bytes": F.col("member_size"),
        }
    )
    plain_files = files.filter(is_readable() & (F.col("is_archive") == 0))
    combined = members.unionByName(plain_files, allowMissingColumns=True).fillna(
        0, ["is_dir", "is_encrypted"]
    )
    enriched = combined.withColumns(
        {
            "archive_ext": dotted_extension(F.col("name")),
            "archive_hash": F.col("hash_value"),
        }
    )
    return conform_to_schema(with_archive_version(enriched), FLAT_INDEX_CSV)


def scan_errors(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each failed path with the failing step (``read`` or ``list``) and the cause."""
    read_errors = files.filter(~is_readable()).select(
        "root_path", "full_path", F.lit("read"), "error"
    )
    listing_errors = listings.filter(~is_listed()).select(
        "root_path", "full_path", F.lit("list"), "listing_error"
    )
    return read_errors.union(listing_errors).toDF(
        "root_path", "full_path", "step", "cause"
    )


def scan_summary(roots: DataFrame, files: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the plain files, archives, errors and bytes per scan root, including empty roots.

    An unreadable file counts only as an error. An archive that can't be listed counts as both an error and an archive.
    """
    listing_errors = listings.filter(~is_listed()).select("root_path", "listing_status")
    combined = (
        files.select("root_path", "status", "is_archive", "size_bytes")
        .unionByName(listing_errors, allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
    )
    return combined.groupBy("root_path").agg(
        F.count_if(is_readable() & (F.col("is_archive") == 0)).alias("plain_count"),
        F.count_if(is_readable() & (F.col("is_archive") == 1)).alias("archive_count"),
        F.count_if(~is_readable()).alias("read_errors"),
        F.count("listing_status").alias("listing_errors"),
        total(F.when(is_readable(), F.col("size_bytes"))).alias("total_bytes"),
    )


def _is_member_row() -> Column:
    return F.col("entry_path_in_archive").isNotNull()


def summarize_compression(flat_index: DataFrame) -> DataFrame:
    """Summarize each archive version in a flat index: its unpacked size, and whether it is encrypted or uncompressed."""
    archive_stats = (
        flat_index.filter(_is_member_row())
        .groupBy(*ARCHIVE_VERSION_KEYS)
        .agg(
            F.count_if(is_file()).alias("member_count"),
            total(F.when(is_file(), F.col("entry_size_bytes"))).alias("unpacked_bytes"),
            F.count_if(is_file() & (F.col("is_encrypted") == 1)).alias(
                "encrypted_members"
            ),
            flag(
                F.bool_and(F.when(is_file(), F.col("method").eqNullSafe("Store")))
            ).alias("all_stored"),
        )
    )
    return archive_stats.withColumn(
        "packed_ratio", F.try_divide("archive_size_bytes", "unpacked_bytes")
    )


def entries_from_flat_index(flat_index: DataFrame) -> DataFrame:
    """Convert a flat index with a ``root_path`` column to the normalized file index, adding ``member_count``.

    If a path has several indexed versions, the latest is kept, with ties broken by largest size. The flat layout
    doesn't record the hash algorithm, so it is inferred from the digest length.
    """
    versions = flat_index.groupBy("root_path", *ARCHIVE_VERSION_KEYS).agg(
        F.max("archive_hash"), F.count_if(_is_member_row() & is_file())
    )
    renamed = versions.toDF(
        "root_path",
        "full_path",
        "size_bytes",
        "mtime_iso",
        "hash_value",
        "member_count",
    )
    latest_versions = latest_per_key(
        renamed, ["root_path", "full_path"], ["mtime_iso", "size_bytes"]
    )
    sep = resolve_separator(F.col("root_path"))
    hash_algo = F.coalesce(
        *(
            F.when(F.length("hash_value") == length, name)
            for name, length in DIGEST_LENGTHS.items()
        )
    )
    entries = classify_archives(with_path_parts(latest_versions, sep)).withColumns(
        {"hash_algo": hash_algo, "is_dir": F.lit(0)}
    )
    return entries.select(*ENTRIES_CSV.names, "member_count")


def members_from_flat_index(flat_index: DataFrame, entries: DataFrame) -> DataFrame:
    """Build the normalized member index for the archive versions in ``entries_from_flat_index(flat_index)``."""
    join_keys = ["root_path", *ARCHIVE_VERSION_KEYS]
    latest_versions = entries.select(
        "root_path", "full_path", "size_bytes", "mtime_iso"
    ).toDF(*join_keys)
    members = skewed_lookup_join(
        flat_index.filter(_is_member_row() & is_file()),
        latest_versions,
        join_keys,
        "left_semi",
    )
    column_mapping = {
        "archive_path": "archive_full_path",
        "entry_path_in_archive": "member_path",
        "entry_size_bytes": "member_size",
    }
    return conform_to_schema(members.withColumnsRenamed(column_mapping), MEMBERS_CSV)
