"""Tests for ARC and WARC processing, using synthetic crawls with some deliberately corrupted files."""

import gzip
import hashlib
import io
import random
import tracemalloc
import uuid
import zlib
from email.parser import BytesHeaderParser

import pytest

from cratewise.llm import arc, record_files
from cratewise.llm.arc import read_arc
from cratewise.llm.record_files import read_archive_files
from cratewise.llm.warc import (
    WARC_RECORD_SCHEMA,
    UNKNOWN_DATE,
    audit_conversion,
    convert_arc,
    deduplicate_responses,
    arc_to_warc_records,
    read_warc,
    resolve_revisits,
    write_warc,
)
from cratewise.schemas import columns
from cratewise.sources.tree import scan_tree
from cratewise.workspace import create_small_df
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, override_conf, values
from tests.llm.corpus import with_clashing_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_arc_record(
    version, url, content, date="19990102030405", media_type="text/html", length=None
):
    v2_fields = " 200 - - 0 crawl.arc" * (version == 2)
    header = f"{url} 192.0.2.7 {date} {media_type}{v2_fields} {len(content) if length is None else length}\n"
    return header.encode("latin-1") + content + b"\n"


def make_version_block(version):
    return make_arc_record(
        version,
        "filedesc://crawl.arc",
        b"%d 0 Test\nURL Length\n" % version,
        media_type="text/plain",
    )


def make_files_df(spark, *contents):
    rows = [(f"/{i}", content) for i, content in enumerate(contents)]
    return create_small_df(spark, rows, columns(full_path="string", content="binary"))


def make_records_df(spark, rows):
    return create_small_df(
        spark,
        [[row.get(name) for name in WARC_RECORD_SCHEMA.names] for row in rows],
        WARC_RECORD_SCHEMA,
    )


def read_stored_records(warc_dir):
    """Yield each record's headers and block, parsing one gzip member at a time without the reader under test."""
    for file in warc_dir.glob("*.warc.gz"):
        compressed = file.read_bytes()
        while compressed:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(compressed)
            compressed = decompressor.unused_data
            assert (
                decompressor.eof
                and record.startswith(b"WARC/1.1\r\n")
                and record.endswith(b"\r\n\r\n")
            )
            header_bytes, _, block = record[10:-4].partition(b"\r\n\r\n")
            yield BytesHeaderParser().parsebytes(header_bytes), block


def digest(data):
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def test_conversion_writes_every_capture_as_valid_warc(spark, tmp_path):
    rng, captures = random.Random(3), {}
    record_like_payload = (
        b"\n"
        + make_arc_record(1, "http://decoy.example/", b"x")
        + b"\r\n\r\nWARC/1.1\r\n" * 9
    )
    payloads = [b"", b"s" * 99, b"m" * 100, record_like_payload, rng.randbytes(3000)]
    (tmp_path / "arc").mkdir()
    for file_index, (version, encode) in enumerate(
        [(1, bytes), (2, bytes), (1, gzip.compress), (2, gzip.compress)]
    ):
        records = [make_version_block(version)]
        for page in range(40):
            url, date = (
                f"http://example.org/{file_index}/{page}",
                f"1999010203{page:02}{file_index:02}",
            )
            captures[url] = date, rng.choice([*payloads, rng.randbytes(200)])
            records.append(
                make_arc_record(version, url, HTTP_HEADER + captures[url][1], date)
            )
        (tmp_path / "arc" / f"{file_index}.arc").write_bytes(
            b"".join(map(encode, records))
        )
    with override_conf(spark, LARGE_SCALE_CONF):
        log_df = convert_arc(
            read_archive_files(spark, tmp_path / "arc"), tmp_path / "warc"
        )

    stored_records = list(read_stored_records(tmp_path / "warc"))
    ids_by_url = {
        headers["WARC-Target-URI"]: headers["WARC-Record-ID"]
        for headers, _ in stored_records
    }
    assert sorted(headers["WARC-Record-ID"] for headers, _ in stored_records) == sorted(
        set(values(log_df, "record_id"))
    )
    assert set(ids_by_url) == {None, *captures} and len(stored_records) == 164
    for headers, block in stored_records:
        assert (int(headers["Content-Length"]), headers["WARC-Block-Digest"]) == (
            len(block),
            digest(block),
        )
        if url := headers["WARC-Target-URI"]:
            date, payload = captures[url]
            _, original_url = min(
                (capture[0], other_url)
                for other_url, capture in captures.items()
                if capture[1] == payload
            )
            is_revisit = len(payload) >= 100 and original_url != url
            expected = (
                ("revisit", HTTP_HEADER, ids_by_url[original_url])
                if is_revisit
                else ("response", HTTP_HEADER + payload, None)
            )
            assert (headers["WARC-Type"], block, headers["WARC-Refers-To"]) == expected
            assert headers["WARC-Payload-Digest"] == digest(payload)
            assert headers["WARC-Date"] == f"1999-01-02T03:{date[-4:-2]}:{date[-2:]}Z"

    expected = [
        (headers["WARC-Record-ID"], headers["WARC-Type"], None, block)
        for headers, block in stored_records
    ]
    listing_df = scan_tree(spark, [tmp_path / "warc"]).filter(
        "full_path LIKE '%.warc.gz'"
    )
    for files_df in (read_archive_files(spark, tmp_path / "warc"), listing_df):
        actual_df = read_warc(files_df).selectExpr(
            "record_id", "record_type", "error", "http_head || payload"
        )
        assert_same_rows(actual_df, expected)
    resolved_df = resolve_revisits(read_warc(listing_df)).filter(
        "target_uri IS NOT NULL"
    )
    restored_df = resolved_df.selectExpr(
        "target_uri", "coalesce(original.payload, payload)"
    )
    assert_same_rows(
        restored_df, [(url, payload) for url, (_, payload) in captures.items()]
    )


def test_audit_reports_every_unrestorable_capture(spark, tmp_path):
    payloads = {
        "a1": b"A",
        "a2": b"A",
        "b1": b"B",
        "b2": b"B",
        "c1": b"C",
        "c2": b"C",
        "d1": b"D",
        "e1": b"",
    }
    captures = [
        make_arc_record(
            1,
            f"http://{name}/",
            HTTP_HEADER + payload * 200,
            f"1999010{name[1]}",
            "text/html ",
        )
        for name, payload in payloads.items()
    ]
    crawl_df = make_files_df(
        spark, b"".join([make_version_block(1), *captures, b"junk\n"]), None
    )
    convert_arc(crawl_df, tmp_path / "warc")
    valid_warc = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    remaining_records = [
        record
        for record in valid_warc.split(b"WARC/1.1")
        if b"WARC-Target-URI: http://c1/" not in record
    ]
    corrupt_warc = (
        b"WARC/1.1".join(remaining_records)
        .replace(b"B" * 200, b"?" * 200)
        .replace(b"http://d1/", b"http://dd/")
    )

    def collect_verdicts(*contents):
        audit_df = audit_conversion(
            with_clashing_columns(crawl_df.union(crawl_df)),
            make_files_df(spark, *contents),
        )
        return [verdict for _, verdict in values(audit_df, "offset", "verdict")]

    expected_failures = ["altered", "altered", "missing", "dangling", "altered"]
    assert collect_verdicts(corrupt_warc) == [
        *["restorable"] * 3,
        *expected_failures,
        "restorable",
        "unreadable",
    ]
    assert collect_verdicts(valid_warc, valid_warc) == [
        *["restorable"] * 9,
        "unreadable",
    ]
    assert collect_verdicts() == [*["missing"] * 9, "unreadable"]


def test_parses_arc_headers_using_preceding_version_block(spark):
    v2_record = b"http://b.example/ 192.0.2.8 20010203040506 text/html 302 abc123 http://c.example/ 77 x.arc 2\nhi\n"
    v2_block_with_blank_line = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain 200 - - 0 x.arc 12\n2 0 Test\nU\n\n"
    v1_record = make_arc_record(
        1, "http://a.example/a b\xe9", b"old", "199901020304", "text/html; charset=x"
    )
    non_http_records = make_arc_record(2, "dns:a.example", b"a", "19991399000000")
    non_http_records += make_arc_record(
        2, "ftp://a/", HTTP_HEADER, media_type="no-type"
    )
    captures_df = read_arc(
        make_files_df(
            spark,
            make_version_block(1)
            + v1_record
            + v2_block_with_blank_line
            + v2_record
            + non_http_records,
        )
    )
    assert values(
        captures_df.filter("url LIKE 'http%'"),
        "version",
        "media_type",
        "result_code",
        "location",
    ) == [
        (1, "text/html; charset=x", None, None),
        (2, "text/html", "302", "http://c.example/"),
    ]
    records = arc_to_warc_records(captures_df).orderBy("offset").collect()
    assert [
        (row.record_type, row.target_uri, row.date, row.content_type) for row in records
    ] == [
        ("warcinfo", None, "1999-01-02T03:04:05Z", "text/plain"),
        (
            "response",
            "http://a.example/a%20b%E9",
            "1999-01-02T03:04:00Z",
            "text/html; charset=x",
        ),
        ("warcinfo", None, "2001-02-03T04:05:06Z", "text/plain"),
        ("response", "http://b.example/", "2001-02-03T04:05:06Z", "text/html"),
        ("response", "dns:a.example", UNKNOWN_DATE, "text/html"),
        ("resource", "ftp://a/", "1999-01-02T03:04:05Z", "application/octet-stream"),
    ]
    uuid_name = f"/0#{len(make_version_block(1))}#{digest(b'old')}"
    assert records[1].record_id == f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"


@pytest.mark.parametrize("version", [1, 2])
def test_reports_corruption_once_and_reads_later_records(spark, version):
    record_a, record_b = (
        make_arc_record(version, f"http://{name}/", HTTP_HEADER + b"text")
        for name in "ab"
    )
    bad_length_records = [
        make_arc_record(version, "http://x/", b"some text", length=length)
        for length in (3, 20, 10**17)
    ]
    prefix = make_version_block(version) + record_a
    contents = [
        prefix + corrupt_bytes + record_b
        for corrupt_bytes in (b"junk\n\xff\xfe\n", *bad_length_records)
    ]
    contents += [
        prefix + record_b + record_a[:-9],
        gzip.compress(prefix + record_b) + gzip.compress(record_a)[:-20],
    ]
    captures_df = (
        read_arc(make_files_df(spark, *contents))
        .filter("url IS NULL OR url LIKE 'http%'")
        .fillna("error", "url")
    )
    expected = [
        (f"/{i}", url) for i in range(6) for url in ("error", "http://a/", "http://b/")
    ]
    assert values(captures_df, "full_path", "url") == expected


@pytest.mark.parametrize("storage", ["plain", "gzipped", "cut off"])
@pytest.mark.parametrize("sound_before", [0, 50])
@pytest.mark.parametrize("length", [7_000_003, 10**17])
def test_corrupt_length_does_not_load_file_into_memory(
    monkeypatch, storage, sound_before, length
):
    monkeypatch.setattr(record_files, "_MAX_UNPROBED_BYTES", 50_000)
    sizes = [60_000, *[40_000] * 300, 70_000]
    valid_records = [make_arc_record(1, "http://a/", b"x" * size) for size in sizes]
    corrupt_record = make_arc_record(1, "http://x/", b"text", length=length)
    content = b"".join(
        [*valid_records[:sound_before], corrupt_record, *valid_records[sound_before:]]
    )
    compressed = gzip.compress(content) + gzip.compress(valid_records[0])[:12] * (
        storage == "cut off"
    )
    stream = (
        io.BytesIO(content)
        if storage == "plain"
        else gzip.GzipFile(fileobj=io.BytesIO(compressed))
    )
    tracemalloc.start()
    try:
        records = record_files._iter_records(
            record_files.RecordStream(stream), arc._parse_record
        )
        actual_sizes = [
            len(next(records).get("payload", b"")) for _ in range(len(sizes) + 1)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual_sizes == [*sizes[:sound_before], 0, *sizes[sound_before:]]
    assert peak_bytes < len(content) / 10


def test_resolves_each_revisit_at_most_once(spark):
    originals = [("a", b"2"), ("a", b"1"), (None, b"0")]
    rows = [
        {"record_type": "response", "record_id": record_id, "payload": payload}
        for record_id, payload in originals
    ]
    revisits = {"b": "a", "c": "b", "d": "gone", "e": None}
    rows += [
        {"record_type": "revisit", "record_id": record_id, "refers_to": refers_to}
        for record_id, refers_to in revisits.items()
    ] * 2
    records_df = with_clashing_columns(make_records_df(spark, [*rows, {}])).selectExpr(
        "*", "1 AS original"
    )
    resolved_df = resolve_revisits(records_df)
    assert (
        resolved_df.columns == records_df.columns
        and resolved_df.count() == len(rows) + 1
    )
    matched_df = resolved_df.filter("original IS NOT NULL").select(
        "record_id", "original.payload"
    )
    assert_same_rows(matched_df, [("b", b"1")] * 2)
    assert resolve_revisits(make_records_df(spark, [])).isEmpty()


def test_reads_and_validates_third_party_warc(spark):
    valid_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  a:b\r\n"
    valid_record += b"X: y\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    bad_digest_record = valid_record.replace(
        b"X: y", b"WARC-Block-Digest: " + digest(b"ho").encode()
    )
    content = (
        valid_record
        + valid_record.replace(b": 2", b": 9")
        + bad_digest_record
        + valid_record.replace(b": 2", b": ?")
        + valid_record
    )
    rows = read_warc(make_files_df(spark, content)).orderBy("offset").collect()
    assert [(row.target_uri, row.payload) for row in rows] == [
        ("a:b", b"hi"),
        (None, None),
    ] * 2 + [("a:b", b"hi")]
    assert [row.error is not None for row in rows] == [False, True, True, True, False]


def test_deduplicates_only_responses_and_breaks_ties_by_lowest_id(spark):
    response = {
        "record_type": "response",
        "date": "d",
        "payload_digest": "x",
        "payload": b"p" * 100,
    }
    rows = [{**response, "record_id": record_id} for record_id in "bacc"]
    rows += [{**response, "record_id": "0", "record_type": "resource"}]
    rows += [
        {**response, "record_id": record_id, "payload_digest": None}
        for record_id in "de"
    ]
    deduplicated_df = deduplicate_responses(
        with_clashing_columns(make_records_df(spark, rows)).selectExpr(
            "*", "1 AS first"
        )
    )
    assert values(
        deduplicated_df.filter("record_type = 'revisit'"),
        "record_id",
        "refers_to",
        "payload",
        "first",
    ) == [(record_id, "a", b"", 1) for record_id in "bcc"]
    assert deduplicated_df.count() == len(rows)


def test_handles_edge_case_rows_and_large_payloads(spark, tmp_path):
    large_payload = bytes(range(256)) * 70_000
    rows = [
        {},
        {"target_uri": "a\r\nWARC-Type: b", "payload": large_payload},
        *[{"record_id": "é", "payload": b"\0"}] * 2,
    ]
    write_warc(
        with_clashing_columns(make_records_df(spark, rows)).coalesce(1),
        tmp_path / "odd",
    )
    actual_df = read_warc(
        with_clashing_columns(read_archive_files(spark, tmp_path / "odd"))
    )
    expected = [
        (None, None, b""),
        (None, "a  WARC-Type: b", large_payload),
        *[("é", None, b"\0")] * 2,
    ]
    assert (
        values(actual_df.filter("error IS NULL"), "record_id", "target_uri", "payload")
        == expected
    )
    for name, files_df in (
        ("none", make_files_df(spark)),
        ("empty", make_files_df(spark, None, b"")),
    ):
        assert convert_arc(files_df, tmp_path / name).isEmpty()
        assert read_warc(read_archive_files(spark, tmp_path / name)).isEmpty()
