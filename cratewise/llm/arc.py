"""Reader for ARC, the web archive format that preceded WARC (Burner and Kahle, 1996).

A file starts with a version block. Each subsequent record consists of a header line, the content and a newline. The
header fields depend on the version, and the last field is the content length in bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from cratewise.llm.record_files import RecordStream, read_records, split_http_response
from cratewise.schemas import columns

VERSION_BLOCK_SCHEME = "filedesc:"

# Header patterns for v1 and v2. Crawlers may leave spaces in URLs and media types, so the date anchors the match.
_CAPTURE = (
    r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:-]+) (?P<date>[0-9]{8,17}) (?P<media_type>.*?)"
)
_OUTCOME = (
    r" (?P<result_code>[0-9]{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+"
)
_LENGTH = r" (?P<length>[0-9]{1,18})\r?\n"
_HEADERS = {
    1: re.compile(_CAPTURE + _LENGTH),
    2: re.compile(_CAPTURE + _OUTCOME + _LENGTH),
}
_UNPRINTABLE = re.compile(rb"[^ -~\n](?<!\r(?=\n))")

_TEXT_FIELDS = [
    "url",
    "ip",
    "date",
    "media_type",
    "result_code",
    "checksum",
    "location",
]
_RECORD_SCHEMA = columns(
    version="int",
    **dict.fromkeys(_TEXT_FIELDS, "string"),
    http_head="binary",
    payload="binary",
)


def read_arc(files: DataFrame) -> DataFrame:
    """Read plain or gzipped ARC files from a listing or from ``read_archive_files``, without a shuffle.

    Returns one row per record with its ``full_path``, ``offset`` in the decompressed file, ``version``, header fields,
    and content split into ``http_head`` and ``payload``. Version blocks are also returned as rows, and each sets the
    version for the records that follow. Missing fields are NULL, and header bytes outside printable ASCII are
    percent-encoded.

    A corrupt record produces one row with only an ``error``, and parsing resumes at the next header line. This
    includes records whose declared length does not end on a line boundary. Empty or NULL files produce no rows,
    duplicate input files are read again, and other input columns are dropped. Each task holds one record in memory
    at a time.
    """
    return read_records(files, _parse_record, _RECORD_SCHEMA)


def _parse_record(stream: RecordStream, line: bytes, previous: dict) -> dict:
    if line.startswith(VERSION_BLOCK_SCHEME.encode()):
        # The v1 pattern matches both versions. Writers disagree on whether this length includes the blank line.
        content = stream.block(int(_parse_header(line, 1)["length"]), ends_line=False)
        if not (version_match := re.match(rb"([12]) ", content)):
            raise ValueError("The version block names no known version")
        header = _parse_header(line, version := int(version_match[1]))
    else:
        header = _parse_header(line, version := previous.get("version", 1))
        content = stream.block(int(header["length"]))
    fields = {name: value for name, value in header.items() if value not in ("", "-")}
    http_head, payload = (
        split_http_response(content) if line[:4].lower() == b"http" else (b"", content)
    )
    return {**fields, "version": version, "http_head": http_head, "payload": payload}


def _parse_header(line: bytes, version: int) -> dict[str, str]:
    escaped = _UNPRINTABLE.sub(lambda byte_match: b"%%%02X" % ord(byte_match[0]), line)
    if header_match := _HEADERS[version].fullmatch(escaped.decode()):
        return header_match.groupdict()
    raise ValueError(f"Not a header line of ARC version {version}")
