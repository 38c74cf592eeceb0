"""Schemas for the catalog tables, their source logs and the CSV formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "long": LongType(),
    "string": StringType(),
    "timestamp": TimestampType(),
}


def columns(**types: str) -> StructType:
    """Build a schema without a Spark session. A type that ends in ``!`` marks a non-nullable column."""
    return StructType(
        [
            StructField(name, _TYPES[dtype.rstrip("!")], not dtype.endswith("!"))
            for name, dtype in types.items()
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Nullable columns missing from ``df`` are filled with NULL."""
    existing_columns = set(df.columns)

    def build_cast_expr(field: StructField) -> str:
        value = (
            "NULL"
            if field.nullable and field.name not in existing_columns
            else f"`{field.name}`"
        )
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))


LIBRARIES = columns(
    id="long!",
    name="string!",
    root_path="string!",
    note="string",
    created_at="timestamp!",
)

FILE_ENTRIES = columns(
    id="long!",
    library_id="long!",
    full_path="string!",
    parent_path="string!",
    name="string!",
    ext="string",
    is_dir="int!",
    is_archive="int!",
    size_bytes="long",
    mtime="double",
    hash_algo="string",
    hash_value="string",
    extra_meta="string",
)

ARCHIVE_MEMBERS = columns(
    id="long!",
    library_id="long!",
    archive_full_path="string!",
    archive_entry_id="long",
    member_path="string!",
    member_size="long",
    member_mtime="double",
    hash_algo="string",
    hash_value="string",
    extra_meta="string",
)

FILE_LINKS = columns(
    library_id="long", full_path="string", file_id="string", link_count="long"
)

DELETE_PLAN = columns(
    id="long!",
    entry_id="long!",
    hash_value="string!",
    library_id="long!",
    full_path="string!",
    rn="int!",
    size_bytes="long",
    is_keep="int!",
    delete_flag="int!",
    verify_flag="int!",
    reason="string",
    safety_status="string",
    group_size="long",
    group_has_rn1="int",
    group_multi_rn1="int",
    group_bytes_total="long",
    bytes_to_free="long",
    created_at="timestamp!",
    deleted_at="timestamp",
    error_msg="string",
    attempts="long!",
    keeper_entry_id="long",
    keeper_library_id="long",
    keeper_path="string",
    edited="int!",
    decided_by="string",
    reviewer="string",
    decided_at="timestamp",
)

FOLDER_PREFERENCES = columns(
    rule_no="long!", pref_rank="int!", folder="string", subtree="string"
)

ARCHIVE_LISTINGS = columns(
    listing_id="long!",
    library_id="long!",
    archive_full_path="string!",
    listed_at="timestamp!",
    exit_code="int",
    listing="string",
)

CSV_IMPORTS = columns(
    import_id="long!",
    library_name="string!",
    root_path="string!",
    note="string",
    requested_at="timestamp!",
    entries_csv="string!",
    members_csv="string",
)

DISK_FILES = columns(
    full_path="string!",
    root_path="string!",
    is_dir="int!",
    link_target="string",
    modified_at="timestamp!",
    content="binary",
)

SCAN_SIGHTINGS = columns(
    sighting_id="long!",
    library_id="long!",
    scan_no="int!",
    full_path="string!",
    size_bytes="long",
    mtime="double",
    hash_algo="string",
    hash_value="string",
    error_msg="string",
    seen_at="timestamp!",
    received_at="timestamp!",
)

REVIEW_ACTIONS = columns(
    action_id="long!",
    entry_id="long!",
    verdict="string!",
    new_rn="int",
    reviewer="string",
    acted_at="timestamp!",
    received_at="timestamp!",
)

DELETION_LOG = columns(
    event_id="long!",
    entry_id="long!",
    ts="timestamp!",
    error_msg="string",
    received_at="timestamp!",
)

# The scanners' three CSV interchange formats: file index, member index and the legacy single-file flat index.
ENTRIES_CSV = columns(
    root_path="string!",
    full_path="string!",
    parent_path="string!",
    name="string!",
    ext="string",
    is_dir="int!",
    is_archive="int!",
    size_bytes="long",
    mtime_iso="string",
    hash_algo="string",
    hash_value="string",
)

MEMBERS_CSV = columns(
    root_path="string!",
    archive_full_path="string!",
    member_path="string!",
    member_size="long",
    member_mtime="double",
    hash_algo="string",
    hash_value="string",
)

FLAT_INDEX_CSV = columns(
    archive_path="string!",
    archive_ext="string",
    archive_size_bytes="long!",
    archive_mtime_iso="string!",
    archive_hash="string",
    entry_path_in_archive="string",
    entry_ext="string",
    entry_size_bytes="long",
    is_dir="int!",
    is_encrypted="int!",
    method="string",
)

# Flat index rows from multiple scans, each tagged with its scan's root path.
FLAT_INDEX_ROWS = StructType([*columns(root_path="string!"), *FLAT_INDEX_CSV])

# Manifest of pending imports in an inbox folder.
IMPORT_REQUESTS_CSV = columns(
    import_id="long!",
    library_name="string!",
    root_path="string!",
    note="string",
    entries_file="string!",
    members_file="string",
)

CATALOG_TABLES = {
    "libraries": LIBRARIES,
    "file_entries": FILE_ENTRIES,
    "archive_members": ARCHIVE_MEMBERS,
}

# Table names for a collection's second catalog, which indexes its attached file tree.
TREE_CATALOG = {
    "libraries": "tree_libraries",
    "file_entries": "tree_entries",
    "archive_members": "tree_members",
}

TABLES = {
    **CATALOG_TABLES,
    **{name: CATALOG_TABLES[table] for table, name in TREE_CATALOG.items()},
    "folder_preferences": FOLDER_PREFERENCES,
    "archive_listings": ARCHIVE_LISTINGS,
    "csv_imports": CSV_IMPORTS,
    "disk_files": DISK_FILES,
    "flat_index_rows": FLAT_INDEX_ROWS,
    "scan_sightings": SCAN_SIGHTINGS,
    "review_actions": REVIEW_ACTIONS,
    "deletion_log": DELETION_LOG,
}
