"""Change detection between the catalog and later scans of its libraries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.reconciliation import find_differing_buckets
from cratewise.algorithms.skew import latest_per_key, lookup_join
from cratewise.functions.catalog import (
    CONTENT_KEY,
    FILE_KEY,
    flag,
    has_hash,
    is_file,
    is_hashed_file,
    succeeded,
)
from cratewise.functions.paths import folder_hash, path_prefixes, resolve_separator
from cratewise.functions.text import lower_ascii, null_if_empty
from cratewise.operators.indexes import classify_archives, with_path_parts
from cratewise.schemas import SCAN_SIGHTINGS, conform_to_schema
from cratewise.workspace import materialize

# File metadata collected by a scan.
OBSERVED_COLUMNS = ["size_bytes", "mtime", "hash_algo", "hash_value"]

_SIGHTING_ORDER = ["seen_at", "sighting_id"]


def diff_listings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Classify each path in two listings as ``removed``, ``unreadable``, ``new``, ``unchanged`` or ``changed``.

    Both inputs must have one row per library and path; other columns are returned in the ``old`` and ``new`` structs.
    A file is unchanged only if its size and mtime are both non-null and match. Hashes aren't compared,
    because a quick scan hashes only the files that appear to have changed.
    """

    def nest_columns(listing: DataFrame, struct_name: str) -> DataFrame:
        return listing.select(
            *FILE_KEY, F.struct(*listing.drop(*FILE_KEY).columns).alias(struct_name)
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(new.isNull(), "removed")
        .when(new["error_msg"].isNotNull(), "unreadable")
        .when(old.isNull(), "new")
        .when(
            (old["size_bytes"] == new["size_bytes"]) & (old["mtime"] == new["mtime"]),
            "unchanged",
        )
        .otherwise("changed")
    )
    return (
        nest_columns(previous, "old")
        .join(nest_columns(current, "new"), FILE_KEY, "full")
        .withColumn("change_type", change_type)
    )


def get_catalogued_files(entries: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return the latest catalog entry for each file path, filtered to the ``library_id`` values in ``libraries``."""
    files = lookup_join(
        entries.filter(is_file()), libraries, ["library_id"], "left_semi"
    )
    return latest_per_key(
        files.select(*FILE_KEY, "id", *OBSERVED_COLUMNS), FILE_KEY, ["id"]
    )


def to_observations(files: DataFrame) -> DataFrame:
    """Conform scanned files, with or without hashes, to the file columns of ``SCAN_SIGHTINGS``."""
    renamed = files.withColumnsRenamed({"mtime_seconds": "mtime", "error": "error_msg"})
    return conform_to_schema(
        renamed,
        StructType(
            [
                SCAN_SIGHTINGS[name]
                for name in (*FILE_KEY, *OBSERVED_COLUMNS, "error_msg")
            ]
        ),
    )


def detect_rescan_changes(entries: DataFrame, sightings: DataFrame) -> DataFrame:
    """Diff the catalog against the last sighting of each path in the latest scan of each rescanned library."""
    libraries, current = get_latest_scans(sightings)
    return diff_listings(get_catalogued_files(entries, libraries), current)


def get_latest_scans(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest scan number of each rescanned library, and the last sighting of each path in that scan."""
    latest_scans = materialize(
        sightings.groupBy("library_id").agg(F.max("scan_no").alias("scan_no"))
    )
    scan_sightings = lookup_join(
        sightings, latest_scans, ["library_id", "scan_no"], "left_semi"
    )
    return latest_scans, latest_per_key(
        scan_sightings.select(
            *FILE_KEY, *_SIGHTING_ORDER, *OBSERVED_COLUMNS, "error_msg"
        ),
        FILE_KEY,
        _SIGHTING_ORDER,
    )


class ChangedFolders:
    """Finds the folders where a listing differs from the catalog by comparing digests instead of joining the two.

    ``current`` must be a materialized table with sighting columns and one row per library and path. Files in all other
    folders are unchanged, so a small change to a large catalog shuffles little more than one row per folder.
    """

    def __init__(self, entries: DataFrame, libraries: DataFrame, current: DataFrame):
        self._files = lookup_join(
            entries.filter(is_file()), libraries, ["library_id"], "left_semi"
        )
        self._libraries = libraries
        self._current = current
        # A file with a read error or a null size or mtime must never cancel out its catalog entry in the digest.
        is_comparable = succeeded() & F.isnotnull("size_bytes") & F.isnotnull("mtime")
        old = self._files.withColumn("_comparable", F.lit(True))
        new = current.withColumn("_comparable", is_comparable)
        compare_cols = ["full_path", "size_bytes", "mtime", "_comparable"]
        self._sieve = find_differing_buckets(
            self._placed(old),
            self._placed(new),
            ["library_id", "_folder"],
            compare_cols,
        )

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to the rows that may be in a changed folder, based on ``library_id`` and ``full_path``."""
        return self._sieve.suspects(self._placed(df)).drop("_folder")

    def known_files(self) -> DataFrame:
        """Return the result of ``get_catalogued_files`` for the folders that may have changed."""
        return get_catalogued_files(self.select(self._files), self._libraries)

    def labels(self) -> DataFrame:
        """Return each path's ``change_type``, as defined by ``diff_listings``, with its ``entry_id`` and both sizes."""
        changes = diff_listings(self.known_files(), self.select(self._current))
        unchanged = self._sieve.others(self._placed(self._files))
        return build_change_report(changes).union(
            unchanged.selectExpr(*FILE_KEY, "'unchanged'", "id", *["size_bytes"] * 2)
        )

    @staticmethod
    def _placed(df: DataFrame) -> DataFrame:
        return df.withColumn("_folder", folder_hash(F.col("full_path")))


def build_change_report(changes: DataFrame) -> DataFrame:
    """Return each path with its ``change_type``, ``entry_id``, ``old_size`` and ``new_size``."""
    size_exprs = "old.size_bytes AS old_size", "new.size_bytes AS new_size"
    return changes.selectExpr(
        *FILE_KEY, "change_type", "old.id AS entry_id", *size_exprs
    )


def exclude_unreadable_folders(changes: DataFrame, sep: str = "/") -> DataFrame:
    """Exclude paths that only appear removed because an ancestor folder was unreadable."""
    folder_key = ["library_id", "folder"]
    unreadable = changes.filter(F.col("change_type") == "unreadable")
    removed = changes.filter(F.col("change_type") == "removed")
    unscanned = lookup_join(
        removed.withColumn("folder", F.explode(path_prefixes(F.col("full_path"), sep))),
        unreadable.select(*FILE_KEY).toDF(*folder_key),
        folder_key,
        "left_semi",
    )
    return lookup_join(changes, unscanned.select(*FILE_KEY), FILE_KEY, "left_anti")


def build_entry_updates(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the entries for changed and removed paths, with their new values and ``merge_action``."""
    outdated = changes.filter(F.col("change_type").isin("changed", "removed")).select(
        *FILE_KEY, "change_type", "new"
    )
    action = F.when(F.col("change_type") == "changed", "updated").otherwise("deleted")
    matched = lookup_join(entries.filter(is_file()), outdated, FILE_KEY)
    updated = matched.withColumns(
        {name: F.col("new")[name] for name in OBSERVED_COLUMNS}
    )
    return updated.select(*entries.columns, action.alias("merge_action"))


def build_new_entries(
    changes: DataFrame, libraries: DataFrame, sep: str | None = None
) -> DataFrame:
    """Build entries for new paths without assigning ids. Files in an unknown library are treated as root-level."""
    new_files = changes.filter(F.col("change_type") == "new").select(
        *FILE_KEY, *(f"new.{name}" for name in OBSERVED_COLUMNS)
    )
    with_root = lookup_join(
        new_files,
        libraries.select(F.col("id").alias("library_id"), "root_path"),
        ["library_id"],
        "left",
    )
    new_entries = classify_archives(
        with_path_parts(with_root, resolve_separator(F.col("full_path"), sep))
    ).drop("root_path")
    return new_entries.withColumns(
        {"is_dir": F.lit(0), "merge_action": F.lit("inserted")}
    )


def detect_moved_files(changes: DataFrame) -> DataFrame:
    """Detect moves and renames as one-to-one matches between removed and new paths on library, size and mtime."""
    is_removed = F.col("change_type") == "removed"

    def get_field(name: str) -> Column:
        return F.when(is_removed, F.col("old")[name]).otherwise(F.col("new")[name])

    candidates = changes.filter(F.col("change_type").isin("removed", "new")).select(
        *FILE_KEY,
        "change_type",
        "old.id",
        get_field("size_bytes").alias("size_bytes"),
        get_field("mtime").alias("mtime"),
        null_if_empty(lower_ascii(get_field("hash_value"))).alias("digest"),
    )
    hashes_match = F.when(
        F.count("digest") == 2, flag(F.min("digest") == F.max("digest"))
    )
    groups = (
        candidates.filter((F.col("size_bytes") > 0) & F.col("mtime").isNotNull())
        .groupBy("library_id", "size_bytes", "mtime")
        .agg(
            ((F.count("*") == 2) & (F.count_if(is_removed) == 1)).alias("is_move"),
            F.max("id").alias("entry_id"),
            F.max(F.when(is_removed, F.col("full_path"))).alias("old_path"),
            F.max(F.when(~is_removed, F.col("full_path"))).alias("new_path"),
            hashes_match.alias("hash_agrees"),
        )
    )
    return groups.filter("is_move").select(
        "entry_id", "library_id", "old_path", "new_path", "size_bytes", "hash_agrees"
    )


def detect_silent_corruption(entries: DataFrame, sightings: DataFrame) -> DataFrame:
    """Find files whose hash changed while size and mtime didn't, and count the other paths with the original content."""
    order_cols = ["scan_no", *_SIGHTING_ORDER]
    latest_checks = latest_per_key(
        sightings.filter(succeeded() & has_hash()).select(
            *FILE_KEY, *order_cols, *OBSERVED_COLUMNS
        ),
        FILE_KEY,
        order_cols,
    )
    files = entries.filter(is_hashed_file())
    check = F.col("check")
    digest = lower_ascii(F.col("hash_value")).alias("digest")
    is_corrupt = (
        (check["size_bytes"] == F.col("size_bytes"))
        & (check["mtime"] == F.col("mtime"))
        & (lower_ascii(check["hash_algo"]) == lower_ascii(F.col("hash_algo")))
        & (lower_ascii(check["hash_value"]) != digest)
    )
    scanned_libraries = materialize(sightings.select("library_id").distinct())
    candidates = lookup_join(files, scanned_libraries, ["library_id"], "left_semi")
    joined = lookup_join(
        candidates,
        latest_checks.select(
            *FILE_KEY, F.struct("scan_no", *OBSERVED_COLUMNS).alias("check")
        ),
        FILE_KEY,
    )
    corrupt_files = materialize(
        joined.filter(is_corrupt).select("id", *FILE_KEY, *CONTENT_KEY, "check", digest)
    )

    join_keys = ["size_bytes", "digest"]
    affected_keys = corrupt_files.select(*join_keys).distinct()
    copies = lookup_join(
        files.select("full_path", "size_bytes", digest),
        affected_keys,
        join_keys,
        "left_semi",
    )
    copy_counts = copies.groupBy(*join_keys).agg(
        (F.count_distinct("full_path") - 1).alias("other_copies")
    )
    return lookup_join(corrupt_files, copy_counts, join_keys).select(
        F.col("id").alias("entry_id"),
        *FILE_KEY,
        F.col("hash_value").alias("old_hash"),
        check["hash_value"].alias("new_hash"),
        "check.scan_no",
        "other_copies",
    )


def get_latest_scan_observations(sightings: DataFrame) -> DataFrame:
    """Return the latest successful sighting per path and scan. The output is also valid input, so it can be merged."""
    readable = (
        sightings.filter(succeeded()) if "error_msg" in sightings.columns else sightings
    )
    observations = readable.select(
        *FILE_KEY, "scan_no", *_SIGHTING_ORDER, "size_bytes", "mtime"
    )
    return latest_per_key(observations, [*FILE_KEY, "scan_no"], _SIGHTING_ORDER)


def build_file_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of scans in which a path's size and mtime were unchanged.

    Window partitions hold one row per scan of a path, regardless of how many sightings the path has.
    """
    scan_window = Window.partitionBy(*FILE_KEY).orderBy("scan_no")
    state = F.struct("size_bytes", "mtime")
    flagged = observations.withColumn(
        "starts_version", flag(~F.lag(state).over(scan_window).eqNullSafe(state))
    )
    versions = (
        flagged.withColumn(
            "version_no", F.sum("starts_version").over(scan_window).cast("int")
        )
        .groupBy(*FILE_KEY, "version_no")
        .agg(
            F.min("size_bytes").alias("size_bytes"),
            F.min("mtime").alias("mtime"),
            F.min("scan_no").alias("first_scan"),
            F.max("scan_no").alias("last_scan"),
            F.min_by("seen_at", "scan_no").alias("valid_from"),
        )
    )
    return versions.withColumn(
        "valid_to",
        F.lead("valid_from").over(Window.partitionBy(*FILE_KEY).orderBy("version_no")),
    )
