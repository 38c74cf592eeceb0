"""Convert legacy ARC crawls to WARC 1.1 (ISO 28500), and write, deduplicate and read WARC records.

A records DataFrame has one column per entry of ``HEADERS`` and stores the content block as ``http_head`` and
``payload``. The payload is the raw bytes after the HTTP headers. Only record framing and compression run in Python;
IDs, dates, types, digests and header blocks are built with column expressions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cratewise.algorithms.skew import lookup_join
from cratewise.llm.arc import VERSION_BLOCK_SCHEME, read_arc
from cratewise.llm.frames import temp_column_name
from cratewise.llm.record_files import (
    RecordStream,
    gzip_member,
    read_records,
    split_http_response,
    write_gzip_members,
)
from cratewise.schemas import columns, conform_to_schema
from cratewise.workspace import materialize

# Maps column names to standard WARC header fields.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
BLOCK_DIGEST = "WARC-Block-Digest"
CONTENT_LENGTH = "Content-Length"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

WARC_RECORD_SCHEMA = columns(
    **dict.fromkeys(HEADERS, "string"), http_head="binary", payload="binary"
)

_VERSION, _LINE_END = "WARC/1.1", "\r\n"
_HEADER_TO_COLUMN = {header.lower(): name for name, header in HEADERS.items()}
_HEADER_TO_COLUMN |= {
    BLOCK_DIGEST.lower(): "block_digest",
    CONTENT_LENGTH.lower(): "length",
}

SortOrder = Sequence[Column | str]


def convert_arc(
    files: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    order_by: SortOrder = ("date",),
    gzip_level: int = 1,
) -> DataFrame:
    """Convert ARC ``files`` to deduplicated WARC files in the new directory ``path`` and return the conversion log.

    The log has each record's source ``full_path`` and ``offset``, with either its new ``record_id`` or the ``error``
    that excluded it. The files are read twice, for digests and then for records, with no intermediate copy. A file
    listed twice is converted twice with the same IDs. See ``read_arc``, ``arc_to_warc_records``,
    ``deduplicate_responses`` and ``write_warc`` for the individual steps and their edge cases.
    """
    records = arc_to_warc_records(read_arc(files))
    conversion_log = materialize(
        _select_digests(records, order_by, "full_path", "offset", "error")
    )
    revisits = _find_duplicate_responses(conversion_log, min_revisit_bytes)
    write_warc(
        _convert_to_revisits(records.filter("error IS NULL"), revisits),
        path,
        gzip_level,
    )
    return conversion_log.select("full_path", "offset", "record_id", "error")


def arc_to_warc_records(captures: DataFrame) -> DataFrame:
    """Convert each ``read_arc`` row to a WARC record, preserving ``full_path``, ``offset`` and ``error``.

    Version blocks become ``warcinfo`` records, HTTP(S) and DNS captures ``response``, and everything else ``resource``.
    The ID is a name-based UUID of the record's location and payload, so it is stable across retries. Dates are UTC;
    short dates are right-padded with zeros, and invalid ones become ``UNKNOWN_DATE``.
    """
    url = F.col("url")
    is_info = url.startswith(VERSION_BLOCK_SCHEME)
    is_response = url.rlike("(?i)^(https?|dns):")
    iso_date = F.regexp_replace(
        F.rpad("date", 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    media_type = F.when(
        F.col("media_type").contains("/"), F.col("media_type")
    ).otherwise("application/octet-stream")
    with_digest = captures.withColumn("digest", _sha256(F.col("payload")))
    header_exprs = {
        "record_type": F.when(is_info, "warcinfo")
        .when(is_response, "response")
        .otherwise("resource"),
        "record_id": _record_id(F.concat_ws("#", "full_path", "offset", "digest")),
        "date": F.when(iso_date.try_cast("timestamp").isNull(), UNKNOWN_DATE).otherwise(
            iso_date
        ),
        "target_uri": F.when(~is_info, F.replace(url, F.lit(" "), F.lit("%20"))),
        "ip_address": F.when(~is_info & ~F.col("ip").isin("0", "0.0.0.0"), F.col("ip")),
        "payload_digest": F.when(~is_info, F.col("digest")),
        "content_type": F.when(
            F.length("http_head") > 0, HTTP_RESPONSE_CONTENT_TYPE
        ).otherwise(media_type),
    }
    header_cols = (
        F.when(F.isnull("error"), value).alias(name)
        for name, value in header_exprs.items()
    )
    return with_digest.select(
        "full_path", "offset", "error", *header_cols, "http_head", "payload"
    )


def deduplicate_responses(
    records: DataFrame, min_bytes: int = 100, order_by: SortOrder = ("date",)
) -> DataFrame:
    """Deduplicate responses of at least ``min_bytes`` by ``payload_digest``, converting all but the first to revisits.

    A revisit keeps its HTTP headers, drops its payload and refers to the first response. Ties in ``order_by`` are
    broken by the lowest ``record_id``, and NULL digests never match. Only digests are grouped, using an aggregation,
    so heavily duplicated payloads don't cause skew. ``records`` is read twice.
    """
    return _convert_to_revisits(
        records,
        _find_duplicate_responses(
            materialize(_select_digests(records, order_by)), min_bytes
        ),
    )


def write_warc(records: DataFrame, path: str, gzip_level: int = 1) -> None:
    """Write each partition as a ``.warc.gz`` file in the new directory ``path``, with one gzip member per record.

    Content lengths and block digests are computed on write. NULL or missing header fields are omitted, a NULL block is
    written as empty, and line breaks in header values become spaces. Other columns are ignored. ``gzip_level`` sets
    the compression level.
    """
    empty_bytes = F.lit(b"")
    block = F.concat(
        F.coalesce("http_head", empty_bytes), F.coalesce("payload", empty_bytes)
    )
    fields = {
        header: F.regexp_replace(name, "[\r\n]", " ")
        for name, header in HEADERS.items()
    }
    fields |= {
        BLOCK_DIGEST: _sha256(block),
        CONTENT_LENGTH: F.length(block).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{header}: "), value) for header, value in fields.items()
    )
    warc_header = F.concat_ws(
        _LINE_END, F.lit(_VERSION), *header_lines, F.lit(_LINE_END)
    ).cast("binary")
    serialized = F.concat(warc_header, block, F.lit(2 * _LINE_END.encode()))

    def compress(raw_records: pa.Array) -> pa.Array:
        return pa.array(
            [gzip_member(record.as_buffer(), gzip_level) for record in raw_records],
            pa.binary(),
        )

    write_gzip_members(
        conform_to_schema(records, WARC_RECORD_SCHEMA).select(
            F.arrow_udf(compress, "binary")(serialized).alias("member")
        ),
        path,
        ".warc.gz",
    )


def read_warc(files: DataFrame) -> DataFrame:
    """Read plain or gzipped WARC files from a file listing or ``read_archive_files``, without a shuffle.

    Returns one row per record: ``full_path``, the uncompressed ``offset``, the ``WARC_RECORD_SCHEMA`` columns and
    ``block_digest``. ``error`` is set if a hexadecimal SHA-256 digest doesn't match the block. Other corruption yields
    one row with only an ``error``, and reading resumes at the next record. See ``read_arc`` for file-level edge cases.
    """
    records = read_records(
        files,
        _parse_record,
        StructType([*WARC_RECORD_SCHEMA, *columns(block_digest="string")]),
    )
    digest = F.col("block_digest")
    is_mismatch = digest.rlike("^sha256:[0-9a-f]{64}$") & (
        digest != _sha256(F.concat("http_head", "payload"))
    )
    return records.withColumn(
        "error",
        F.when(is_mismatch, "The block doesn't fit its digest").otherwise(
            F.col("error")
        ),
    )


def resolve_revisits(
    records: DataFrame, lookup_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add ``original``, a struct of the ``lookup_cols`` from the record that each revisit ``refers_to``.

    This restores the payloads of deduplicated captures. ``original`` is NULL for non-revisit records, and when the
    referenced record is missing from ``records`` or is itself a revisit. Every row is returned once, with its other
    columns. If several originals share an ID, the minimum struct is used. ``records`` is read more than once. Only
    ``lookup_cols`` are joined, and the join tolerates skew from heavily revisited originals.
    """
    records = records.drop("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    referenced_ids = materialize(revisits.select("refers_to").dropna().distinct())
    candidates = non_revisits.select(
        F.col("record_id").alias("refers_to"), F.struct(*lookup_cols).alias("original")
    )
    originals = lookup_join(
        candidates, referenced_ids, ["refers_to"], "left_semi"
    ).groupBy("refers_to")
    resolved = lookup_join(
        revisits,
        originals.agg(F.min("original").alias("original")),
        ["refers_to"],
        "left",
    )
    return resolved.union(non_revisits.withColumn("original", F.lit(None)))


def audit_conversion(arc_files: DataFrame, warc_files: DataFrame) -> DataFrame:
    """Check whether each ARC record can be restored from the WARC files. Run this before deleting a legacy crawl.

    Returns one row per ``full_path`` and ``offset``, with its ``record_id`` and a ``verdict``. The verdict is
    ``restorable`` if a WARC record has the same ID, date, address, media type, HTTP headers and payload, after
    resolving revisits. Otherwise it is ``altered``, ``dangling`` (a revisit without its original) or ``missing``.
    A corrupt section of an ARC file is ``unreadable``. If several records share an ID, the best verdict is used.

    ARC file paths are part of the IDs, so they must be the same as at conversion time. Unrelated WARC records are
    ignored; see ``read_arc`` for file-level edge cases. Both inputs are read once. Declared digests aren't trusted:
    the stored bytes are rehashed, and only those hashes are shuffled.
    """

    def hash_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
        fields = (
            F.trim(name).alias(name)
            for name in ("date", "target_uri", "ip_address", "content_type")
        )
        metadata_hash = F.xxhash64(F.to_json(F.struct(*fields)), "http_head").alias(
            "capture"
        )
        return materialize(
            records.select(
                *passthrough_cols,
                metadata_hash,
                F.unhex(F.sha2("payload", 256)).alias("payload"),
            )
        )

    warc_hashes = hash_records(
        read_warc(warc_files).dropna(subset="record_id"),
        "record_id",
        "record_type",
        "refers_to",
    )
    restored = resolve_revisits(warc_hashes).selectExpr(
        "record_id",
        "capture AS new_capture",
        "IF(record_type = 'revisit', original.payload, payload) AS new_payload",
    )
    expected = hash_records(
        arc_to_warc_records(read_arc(arc_files)), "full_path", "offset", "record_id"
    )
    verdict_sql = """CASE WHEN record_id IS NULL THEN 'unreadable' WHEN count(new_capture) = 0 THEN 'missing'
        WHEN any(capture = new_capture AND payload = new_payload) THEN 'restorable'
        WHEN count(new_payload) = 0 THEN 'dangling' ELSE 'altered' END AS verdict"""
    joined = lookup_join(expected, restored, ["record_id"], "left")
    return joined.groupBy("full_path", "offset", "record_id").agg(F.expr(verdict_sql))


def _sha256(data: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(data, 256))


def _record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace (RFC 9562), as a URN in angle brackets."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return F.regexp_replace(
        F.overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _select_digests(
    records: DataFrame, order_by: SortOrder, *extra_cols: str
) -> DataFrame:
    """Select the metadata needed for deduplication, excluding the content block."""
    metadata_cols = [
        "record_type",
        "record_id",
        "target_uri",
        "date",
        "payload_digest",
        *extra_cols,
    ]
    return records.select(
        *metadata_cols,
        F.struct(*order_by).alias("order"),
        F.length("payload").alias("payload_bytes"),
    )


def _find_duplicate_responses(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``record_id`` of each duplicate response and the ``first`` response with the same payload."""
    responses = digests.filter(
        f"record_type = 'response' AND payload_bytes >= {min_bytes} AND payload_digest != ''"
    )
    first = (
        F.min(F.struct("order", "record_id", "target_uri", "date"))
        .dropFields("order")
        .alias("first")
    )
    duplicate_groups = (
        responses.groupBy("payload_digest")
        .agg(first, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup_join(
        responses, materialize(duplicate_groups), ["payload_digest"]
    ).filter("record_id != first.record_id")
    return materialize(duplicates.select("record_id", "first").distinct())


def _convert_to_revisits(records: DataFrame, revisits: DataFrame) -> DataFrame:
    temp_col = temp_column_name("first")
    original = F.col(temp_col)
    revisit_values = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_uri": original["target_uri"],
        "refers_to_date": original["date"],
        "payload": F.lit(b""),
    }
    current_values = {
        column: F.col(column) if column in records.columns else None
        for column in revisit_values
    }
    updates = {
        column: F.when(original.isNotNull(), value).otherwise(current_values[column])
        for column, value in revisit_values.items()
    }
    return (
        lookup_join(
            records, revisits.toDF("record_id", temp_col), ["record_id"], "left"
        )
        .withColumns(updates)
        .drop(temp_col)
    )


def _parse_record(stream: RecordStream, first_line: bytes, _: dict) -> dict:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("Not the start of a WARC record")
    fields, name = {}, None
    while (line := stream.line().decode(errors="replace")).strip():
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".lstrip()
        else:
            header, _, value = line.partition(":")
            fields[name := _HEADER_TO_COLUMN.get(header.lower())] = value.strip()
    content_length = fields.get("length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        raise ValueError("The record declares no length")
    block = stream.block(int(content_length))
    is_http = fields.get("content_type", "").startswith("application/http")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    return {**fields, "http_head": http_head, "payload": payload}
