"""Validate and cast the records of scanner CSV files, and assign their catalog ids.

A request is one row with ``import_id``, ``library_name``, ``root_path`` and ``note``. It provides either file paths in
``entries_file`` and ``members_file``, or inline CSV text in ``entries_csv`` and ``members_csv``. The members
file is optional.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import running_totals
from cratewise.algorithms.skew import lookup_join
from cratewise.functions.text import parse_field
from cratewise.functions.times import epoch_from_iso
from cratewise.sources.csv_records import records_from_files, records_from_texts


class Field(NamedTuple):
    name: str
    data_type: str = "string"
    required: bool = False

    def typed(self) -> str:
        return parse_field(self.name, self.data_type)

    def problem(self) -> str:
        """Return a SQL expression that evaluates to ``missing``, ``malformed``, or NULL if the field is valid."""
        null_result = "'missing'" if self.required else "NULL"
        return f"CASE WHEN {self.name} IS NULL THEN {null_result} WHEN {self.typed()} IS NULL THEN 'malformed' END"


# The fields that are read from each kind of file. Any other column is ignored.
FIELDS = {
    "entries": [
        Field("full_path", required=True),
        Field("parent_path", required=True),
        Field("name", required=True),
        Field("ext"),
        Field("is_dir", "int"),
        Field("is_archive", "int"),
        Field("size_bytes", "long"),
        Field("mtime", "double"),
        Field("mtime_iso"),
        Field("hash_algo"),
        Field("hash_value"),
    ],
    "members": [
        Field("archive_full_path", required=True),
        Field("member_path", required=True),
        Field("member_size", "long"),
        Field("member_mtime", "double"),
        Field("hash_algo"),
        Field("hash_value"),
    ],
}


def read_import_records(requests: DataFrame) -> DataFrame:
    """Read the records of all requested files as strings, keyed by ``import_id``, ``file_kind`` and ``record_no``."""
    is_inline = "entries_csv" in requests.columns
    suffix, source_col, read_records = (
        ("csv", "text", records_from_texts)
        if is_inline
        else ("file", "path", records_from_files)
    )
    sources_by_kind = F.create_map(
        *(part for kind in FIELDS for part in (F.lit(kind), F.col(f"{kind}_{suffix}")))
    )
    sources = requests.select(
        "import_id", F.explode(sources_by_kind).alias("file_kind", source_col)
    )
    field_names = dict.fromkeys(
        field.name for fields in FIELDS.values() for field in fields
    )
    return read_records(
        sources.filter(F.col(source_col).isNotNull()), list(field_names)
    )


def find_invalid_fields(records: DataFrame) -> DataFrame:
    """Return one row per ``missing`` or ``malformed`` field, and one per ``unreadable`` file."""

    def build_error_struct(column_name: str, problem: str, raw_value: str) -> str:
        return f"struct(string({column_name}) AS column_name, {problem} AS problem, {raw_value} AS raw_value)"

    cases = {
        "read_error IS NOT NULL": [
            build_error_struct("NULL", "'unreadable'", "read_error")
        ]
    }
    for kind, fields in FIELDS.items():
        fields_to_validate = (
            field for field in fields if field.required or field.data_type != "string"
        )
        cases[f"file_kind = '{kind}'"] = [
            build_error_struct(f"'{field.name}'", field.problem(), field.name)
            for field in fields_to_validate
        ]
    when_clauses = " ".join(
        f"WHEN {condition} THEN array({', '.join(structs)})"
        for condition, structs in cases.items()
    )
    exploded = records.selectExpr(
        "import_id", "file_kind", "record_no", f"inline(CASE {when_clauses} END)"
    )
    return exploded.filter("problem IS NOT NULL")


def filter_valid_imports(records: DataFrame, errors: DataFrame) -> DataFrame:
    """Keep the records of imports that have no validation errors in either file."""
    return lookup_join(
        records, errors.select("import_id").distinct(), ["import_id"], "left_anti"
    )


def _cast_records(records: DataFrame, kind: str) -> DataFrame:
    cast_exprs = (f"{field.typed()} AS {field.name}" for field in FIELDS[kind])
    return records.filter(F.col("file_kind") == kind).selectExpr(
        "import_id", "record_no", *cast_exprs
    )


def with_epoch_mtime(entries: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Replace ``mtime_iso``, local to ``time_zone``, with an epoch ``mtime``. An existing ``mtime`` takes precedence."""
    existing_cols = ["mtime"] if "mtime" in entries.columns else []
    mtime = F.coalesce(*existing_cols, epoch_from_iso(F.col("mtime_iso"), time_zone))
    return entries.withColumn("mtime", mtime).drop("mtime_iso")


def parse_import_entries(records: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse entry records into typed rows. Empty flags default to 0, and unparseable timestamps become NULL."""
    return with_epoch_mtime(_cast_records(records, "entries"), time_zone).fillna(
        0, ["is_dir", "is_archive"]
    )


def parse_import_members(records: DataFrame) -> DataFrame:
    """Parse member records into typed rows, not yet linked to their archive entries."""
    return _cast_records(records, "members").withColumn(
        "archive_entry_id", F.lit(None).cast("long")
    )


def resolve_import_outcomes(
    requests: DataFrame, records: DataFrame, errors: DataFrame, last_ids: dict[str, int]
) -> DataFrame:
    """Mark each request as ``loaded`` or ``failed``, and reserve ids in ``import_id`` order.

    A loaded import gets the next library id, a range of entry ids and a range of member ids. Only the requests need
    sorting, because a record's id is derived from the start of its range and its record number.
    """
    row_kinds = records.select("import_id", "file_kind").union(
        errors.selectExpr("import_id", "'fault'")
    )
    counts = row_kinds.groupBy("import_id").agg(
        *(
            F.expr(f"count_if(file_kind = '{kind}') AS {kind}")
            for kind in ("entries", "members", "fault")
        )
    )
    request_cols = ["import_id", "library_name", "root_path", "note"]
    with_counts = (
        requests.select(*request_cols)
        .join(counts, "import_id", "left")
        .fillna(0, counts.columns[1:])
    )
    outcomes = with_counts.selectExpr(
        *request_cols,
        "IF(fault = 0, entries, 0) AS entry_count",
        "IF(fault = 0, members, 0) AS member_count",
        "fault AS fault_count",
        "IF(fault = 0, 'loaded', 'failed') AS status",
    )
    increments = {
        "libraries": "int(fault_count = 0)",
        "entries": "entry_count",
        "members": "member_count",
    }
    with_totals = running_totals(
        outcomes,
        [],
        ["import_id"],
        **{name: F.expr(expr) for name, expr in increments.items()},
    )
    id_exprs = {
        "library_id": f"libraries + {last_ids['libraries']}",
        "first_entry_id": f"entries - entry_count + {last_ids['file_entries'] + 1}",
        "first_member_id": f"members - member_count + {last_ids['archive_members'] + 1}",
    }
    reserved_ids = (
        f"IF(status = 'loaded', {expr}, NULL) AS {name}"
        for name, expr in id_exprs.items()
    )
    return with_totals.selectExpr(*outcomes.columns, *reserved_ids)


def with_catalog_ids(
    parsed_records: DataFrame, outcomes: DataFrame, first_id_col: str
) -> DataFrame:
    """Return the records of loaded imports with ``library_id`` and an ``id`` from the range starting at ``first_id_col``."""
    id_ranges = outcomes.filter(F.col("status") == "loaded").select(
        "import_id", "library_id", first_id_col
    )
    return lookup_join(parsed_records, id_ranges, ["import_id"]).withColumn(
        "id", F.col(first_id_col) + F.col("record_no") - 1
    )
