"""Detect and repair structural errors in chat conversations.

A conversation is the set of ``turn``, ``role`` and ``text`` rows that share a ``conv_id``. It is valid if it consists
of an optional system row followed by user/assistant pairs. ``role_grammar`` finds the minimum-cost edits that fix it.

A short conversation is shuffled once and repaired as a single part. A long one is split into parts of bounded size,
each part is parsed from every possible entry state, and ``routes`` selects the best path through those states. Both
approaches give the same result. Text stays in the JVM; the parser only receives one symbol per row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from cratewise.algorithms.skew import Groups, SmallGroups, lookup_join, apply_per_group
from cratewise.llm.frames import to_valid_utf8
from cratewise.llm.role_grammar import (
    DELETE,
    INSERT,
    KEEP,
    VALID_ROLE_PAIRS,
    NEW_ROLES,
    OTHER,
    START_STATE,
    TERMINALS,
    UNUSABLE,
    EditCosts,
    RoleParser,
)
from cratewise.llm.routes import ROUTES_TYPE, find_best_routes, rank_routes
from cratewise.schemas import columns
from cratewise.workspace import materialize

PART_ROWS = 256

# Each multiple of this many bytes of text counts as an extra row, which also bounds the byte size of a part.
_BYTES_PER_ROW = 16 << 10
_SPACE = " \t\n\v\f\r"
_ORDER = ["turn", "role", "text"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_REPORTS_PER_BATCH = 4096
_STEP = pa.struct({"source": pa.int32(), "edit": pa.string(), "role": pa.string()})
_REPAIR = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "steps": pa.list_(_STEP)}
)


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Return repaired rows: ``conv_id``, ``part``, ``place``, ``role``, ``text``, ``edit`` and the original ``turn``.

    Sort by ``part`` and ``place`` for conversation order. ``edit`` is K (kept), R (role replaced) or I (inserted, with
    empty text). Ties between equal-cost repairs are broken by the ASCII order of their edit sequences.

    Input rows are ordered by ``turn`` (NULLs first), role and text. Roles are identified by their first letter. A NULL
    role or text becomes a single space, and rows with a NULL ``conv_id`` form one conversation. Blank rows and
    duplicates (same role and text as an earlier row) are always deleted. Other columns are dropped, and empty input
    gives empty output. A task holds about ``part_rows`` rows of a conversation at a time, or one very long text.
    """
    short_df, long_parts_df = _split_and_repair(turns_df, costs, part_rows)
    exploded_df = short_df.union(long_parts_df).select(
        "conv_id", "part", F.posexplode("repaired").alias("place", "row")
    )
    return exploded_df.select("conv_id", "part", "place", "row.*")


def repair_report(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), part_rows: int = PART_ROWS
) -> DataFrame:
    """Return one row per ``conv_id`` with its error counts and the edits that ``repair_conversations`` applies.

    ``gaps`` counts missing turn numbers. A row is counted under the first match among ``blank``, ``duplicate`` and
    ``truncated`` (does not end in one of ``.!?``). ``illegal`` counts invalid role transitions between adjacent rows.
    ``cost`` and ``audit`` (one letter per edit, with D for a deletion) describe the repair, and ``repaired_sha256``
    is the hash of the repaired ``role:text`` lines. Hashing is sequential, so a single task streams each
    conversation's repaired parts without buffering them.
    """

    def serialize_transcript(df: DataFrame) -> DataFrame:
        transcript = F.array_join(
            F.transform("repaired", lambda row: F.concat_ws(":", row.role, row.text)),
            "\n",
        )
        return df.withColumn("repaired", transcript.cast("binary"))

    short_df, long_parts_df = map(
        serialize_transcript, _split_and_repair(turns_df, costs, part_rows)
    )
    sorted_parts_df = long_parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    report_fields = columns(
        **dict.fromkeys(_COUNTS, "long"), audit="string", repaired_sha256="string"
    )
    schema = StructType([short_df.schema["conv_id"], *report_fields]).toNullable()
    merge_reports = partial(_merge_report_batches, to_arrow_schema(schema))
    return short_df.mapInArrow(merge_reports, schema).union(
        sorted_parts_df.mapInArrow(merge_reports, schema)
    )


def _split_and_repair(
    turns_df: DataFrame, costs: EditCosts, part_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the repaired short (single-part) conversations and the repaired parts of the long conversations."""
    if part_rows < 2:
        raise ValueError("A part needs room for two rows.")
    filled_cols = (
        F.coalesce(to_valid_utf8(name), F.lit(" ")).alias(name)
        for name in ("role", "text")
    )
    rows_df = turns_df.select("conv_id", F.col("turn").cast("long"), *filled_cols)
    weight = F.expr(f"1 + octet_length(text) DIV {_BYTES_PER_ROW}")
    sizes_df = rows_df.groupBy("conv_id").agg(F.sum(weight).alias("size"))
    long_convs_df = materialize(sizes_df.where(F.col("size") > part_rows))
    parser = RoleParser(costs)

    def split_into_parts(df: DataFrame, groups: Groups) -> DataFrame:
        offsets_df = groups.running_totals(df, _ORDER, end=weight)
        keyed_df = offsets_df.withColumn("said", F.struct("role", F.sha2("text", 256)))
        first_seen_df = groups.aggregate(
            keyed_df, also_by=["said"], first_end=F.min("end")
        )
        return _collect_parts(
            first_seen_df.withColumn(
                "part", F.floor((F.col("end") - weight) / part_rows)
            )
        )

    short_df = split_into_parts(
        lookup_join(rows_df, long_convs_df, ["conv_id"], "left_anti").repartition(
            "conv_id"
        ),
        SmallGroups(["conv_id"]),
    )
    short_df = _repair_parts(
        short_df.withColumns(
            {"entry": F.lit(START_STATE), "exit": F.lit(parser.accepted)}
        ),
        parser,
    )
    if long_convs_df.isEmpty():
        return short_df, short_df.limit(0)
    long_rows_df = materialize(
        lookup_join(rows_df, long_convs_df, ["conv_id"], "left_semi")
    )
    parts_df = materialize(apply_per_group(long_rows_df, ["conv_id"], split_into_parts))
    sized_df = lookup_join(
        parts_df.select("conv_id", "part", "letters", "end"), long_convs_df, ["conv_id"]
    )
    routes_udf = F.arrow_udf(
        lambda *arrays: _compute_routes(parser, *arrays), from_arrow_type(ROUTES_TYPE)
    )
    routes_df = sized_df.select(
        "conv_id", "part", routes_udf("letters", F.col("end") == F.col("size"))
    )
    best_routes_df = find_best_routes(
        routes_df.toDF("chain", "part", "routes"), START_STATE, part_rows
    ).withColumnRenamed("chain", "conv_id")
    return short_df, _repair_parts(
        lookup_join(parts_df, materialize(best_routes_df), ["conv_id", "part"]), parser
    )


def _collect_parts(rows_df: DataFrame) -> DataFrame:
    """Collect each part's sorted ``rows``, label each with its ``fault``, and encode them as parser ``letters``."""
    trimmed = F.btrim("text", F.lit(_SPACE))
    initial = F.left("role", F.lit(1))
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("end") > F.col("first_end"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated")
    )

    def encode_row(row: Column) -> Column:
        symbol = F.when(row.initial.isin(*TERMINALS), row.initial).otherwise(OTHER)
        return (
            F.when(row.fault.isNull(), symbol)
            .when(row.fault == "truncated", F.upper(symbol))
            .otherwise(UNUSABLE)
        )

    row_struct = F.struct(
        "end", *_ORDER, initial.alias("initial"), fault.alias("fault")
    )
    parts_df = rows_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(row_struct)).alias("rows")
    )
    return parts_df.withColumns(
        {
            "letters": F.array_join(F.transform("rows", encode_row), ""),
            "end": F.array_max("rows.end"),
        }
    )


def _repair_parts(parts_df: DataFrame, parser: RoleParser) -> DataFrame:
    """Count each part's errors and apply the edits that take it from its ``entry`` state to its ``exit`` state."""
    repair_udf = F.arrow_udf(
        lambda *arrays: _compute_edits(parser, *arrays), from_arrow_type(_REPAIR)
    ).asNondeterministic()
    fault_count_exprs = (
        f"size(filter(rows, row -> row.fault = '{name}')) AS {name}"
        for name in _COUNTS[1:4]
    )
    return parts_df.withColumn(
        "repair", repair_udf("letters", "entry", "exit")
    ).selectExpr(
        "conv_id",
        "part",
        "array_min(rows.turn) AS first_turn",
        "array_max(rows.turn) AS last_turn",
        "rows[0].initial AS first_initial",
        "element_at(rows, -1).initial AS last_initial",
        "coalesce(last_turn - first_turn + 1 - size(array_distinct(array_compact(rows.turn))), 0) AS gaps",
        *fault_count_exprs,
        f"size(filter(rows, (row, at) -> get(rows, at - 1).initial || row.initial NOT IN {VALID_ROLE_PAIRS})) AS illegal",
        "repair.cost",
        "repair.audit",
        """transform(repair.steps, step -> struct(
            coalesce(step.role, get(rows, step.source).role) AS role, coalesce(get(rows, step.source).text, '') AS text,
            step.edit AS edit, get(rows, step.source).turn AS turn)) AS repaired""",
    )


def _compute_routes(
    parser: RoleParser, letters: pa.Array, is_last: pa.Array
) -> pa.Array:
    def compute_part_routes(symbols: str, is_last_part: bool) -> list[tuple]:
        parses = (
            (entry, parse)
            for entry in parser.resting
            for parse in parser.parse(symbols, entry, is_last_part).values()
        )
        return rank_routes(
            (parse.cost, parse.audit, (entry, parse.state)) for entry, parse in parses
        )

    return pa.array(
        map(compute_part_routes, letters.to_pylist(), is_last.to_pylist()), ROUTES_TYPE
    )


def _compute_edits(parser: RoleParser, *arrays: pa.Array) -> pa.Array:
    """Return each part's repair cost, audit string and steps (source index, edit and any new role per output row)."""

    @cache
    def repair_part(symbols: str, entry_state: int, exit_state: int) -> tuple:
        parse = parser.parse(symbols, entry_state, exit_state == parser.accepted)[
            exit_state
        ]
        source_indices = iter(range(len(symbols)))
        roles = iter(parse.roles)
        steps = []
        for edit in parse.audit:
            source_idx = None if edit == INSERT else next(source_indices)
            if edit != DELETE:
                role = next(roles)
                steps.append(
                    (source_idx, edit, None if edit == KEEP else NEW_ROLES[role])
                )
        return parse.cost, parse.audit, steps

    return pa.array(
        map(repair_part, *(column.to_pylist() for column in arrays)), _REPAIR
    )


def _merge_report_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    reports = (
        {"conv_id": conv_id, **_merge_part_reports(group)}
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(reports, _REPORTS_PER_BATCH)
    )


def _merge_part_reports(parts: Iterator[dict]) -> dict:
    """Merge a conversation's sorted parts into one report, including errors that span part boundaries."""
    counts = dict.fromkeys(_COUNTS, 0)
    audits = []
    digest = hashlib.sha256()
    separator = b""
    previous = None
    for part in parts:
        for name in _COUNTS:
            counts[name] += part[name]
        if previous:
            counts["illegal"] += (
                previous["last_initial"] + part["first_initial"] not in VALID_ROLE_PAIRS
            )
            if previous["last_turn"] is not None:
                counts["gaps"] += max(part["first_turn"] - previous["last_turn"] - 1, 0)
        if part["repaired"]:
            digest.update(separator + part["repaired"])
            separator = b"\n"
        audits.append(part["audit"])
        previous = part
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
