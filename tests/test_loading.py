"""Test ingestion of scanner output files. The malformed inputs are synthetic."""

import csv
import gzip
import io
import random
from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from cratewise.operators import imports
from cratewise.plans import flows, loading, maintenance
from cratewise.plans.loading import ImportFailedError, ingest_library
from cratewise.schemas import FLAT_INDEX_CSV, IMPORT_REQUESTS_CSV, MEMBERS_CSV, columns
from cratewise.sources.catalog import Catalog, create_catalog
from cratewise.sources.csv_boundaries import PIECE_LINES_SETTING
from cratewise.sources.csv_records import (
    WHOLE_FILE_BYTES_SETTING,
    records_from_files,
    records_from_texts,
)
from cratewise.workspace import create_small_df
from tests.helpers import (
    LARGE_SCALE_CONF,
    make_entry,
    make_table_df,
    make_library,
    list_local_files,
    make_catalog,
    override_conf,
    fail_before_commit,
    values,
)

VALID_ENTRIES_CSV = (
    "full_path,parent_path,name,size_bytes,hash_value\n/r/a,.,a,1,h\n/r/b,.,b,1,h\n"
)
MEMBERS = "member_path,archive_full_path,member_size\nx.wav,/r/a,0\n"


def write(directory, name, content):
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(
        content if isinstance(content, bytes) else content.encode()
    )
    return directory / name


def write_requests(inbox, *rows):
    write(
        inbox, "requests.csv", "\n".join([",".join(IMPORT_REQUESTS_CSV.names), *rows])
    )


@pytest.fixture
def catalog(spark, tmp_path):
    return make_catalog(
        spark,
        tmp_path / "catalog",
        libraries=[make_library(4, "/aa")],
        file_entries=[make_entry(70, "old")],
    )


def override_split_sizes(spark, split_bytes, split_lines):
    """Override split sizes for text reads only, since splitting stored tables too would create many tasks per table."""
    original_read_text = DataFrameReader.text

    def read_in_splits(reader, paths):
        with override_conf(
            spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
        ):
            lines_df = original_read_text(reader, paths).select("value", "_metadata")
            return spark.createDataFrame(lines_df.toArrow())

    stack = ExitStack()
    stack.enter_context(mock.patch.object(DataFrameReader, "text", read_in_splits))
    stack.enter_context(
        override_conf(
            spark,
            {PIECE_LINES_SETTING: split_lines, WHOLE_FILE_BYTES_SETTING: split_bytes},
        )
    )
    return stack


@pytest.mark.parametrize(
    "piece_bytes, piece_lines", [(7, 1), (64, 100), (1 << 20, 3), (1 << 21, 1000)]
)
def test_parsed_records_are_independent_of_split_size(
    spark, tmp_path, piece_bytes, piece_lines
):
    rng = random.Random(piece_bytes)
    field_values = ["plain", "", '"', 'a\n"b",c\r\n\nd', "雨😀", "\n", ",", "\\"]
    expected = []
    for filename in ("1.csv", "2.csv"):
        buffer = io.StringIO()
        buffer.write(rng.choice(["", "\ufeff", "\ufeff\r\n"]))
        header = rng.sample(["a", "b", 'line\n"break'], 3)
        writer = csv.DictWriter(
            buffer, header, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writeheader()
        for _ in range(30):
            record = {"a": rng.choice(field_values), "b": rng.choice(field_values)}
            writer.writerow(record)
            buffer.write(rng.choice(["", "", "\n"]))
            expected.append(
                (len(expected) + 1, None, record["a"] or None, record["b"] or None)
            )
        write(tmp_path / "odd %20 #?", filename, buffer.getvalue())
    sources_df = create_small_df(
        spark,
        [(1, f"file:{tmp_path}/odd %20 #?")],
        columns(source="int", path="string"),
    )
    with override_split_sizes(spark, piece_bytes, piece_lines):
        assert (
            values(
                records_from_files(sources_df, ["a", "b"]),
                "record_no",
                "read_error",
                "a",
                "b",
            )
            == expected
        )


@pytest.mark.parametrize(
    "piece_bytes, piece_lines", [(50, 1), (200, 4), (1 << 20, 1000)]
)
def test_unescaped_quotes_parse_identically_from_text_and_file_at_any_split_size(
    spark, tmp_path, piece_bytes, piece_lines
):
    rng = random.Random(0)
    noise = "".join(
        rng.choices(['"', '"', '""', ",", ",", "\n", "\r\n", "x", " "], k=700)
    )
    text = f'a,b\n12" single,"x"y\n{noise}x"x\nlast,row\n'
    record_count = sum(map(bool, csv.reader(io.StringIO(text, newline="\n")))) - 1
    file_sources_df = create_small_df(
        spark,
        [(1, str(write(tmp_path, "e+.csv", text)))],
        columns(source="int", path="string"),
    )
    text_sources_df = create_small_df(
        spark, [(1, text)], columns(source="int", text="string")
    )
    expected = values(
        records_from_texts(text_sources_df, ["a", "b"]),
        "record_no",
        "read_error",
        "a",
        "b",
    )
    assert [row[:2] for row in expected] == [
        (index + 1, None) for index in range(record_count)
    ]
    assert expected[0][2] == '12" single' and expected[-1][2:] == ("last", "row")
    with override_split_sizes(spark, piece_bytes, piece_lines):
        assert (
            values(
                records_from_files(file_sources_df, ["a", "b"]),
                "record_no",
                "read_error",
                "a",
                "b",
            )
            == expected
        )


def test_malformed_ignored_column_does_not_mask_later_validation_errors(spark):
    text = 'full_path,parent_path,name,size_bytes,note\n/r/a,.,a,1,"x"y\n/r/b,.,,big,\n'
    records_df = imports.read_import_records(
        make_table_df(spark, "csv_imports", [{"import_id": 1, "entries_csv": text}])
    )
    errors = values(
        imports.find_invalid_fields(records_df), "record_no", "column_name", "problem"
    )
    assert errors == [(2, "name", "missing"), (2, "size_bytes", "malformed")]


def test_ingests_files_that_spark_treats_as_hidden(catalog, tmp_path):
    ingest_library(
        catalog,
        "disk",
        "/r",
        write(tmp_path, "_e.csv", f"\ufeff{VALID_ENTRIES_CSV}"),
        write(tmp_path, ".m", MEMBERS),
    )
    assert (
        values(catalog.entries, "name"),
        values(catalog.members, "member_path"),
    ) == (["a", "b", "old"], ["x.wav"])


def test_directory_import_never_silently_skips_csv_files(catalog, tmp_path, caplog):
    input_dir = write(tmp_path / "in", "notes.txt", "not an index").parent
    for name, content in {
        "b.csv": VALID_ENTRIES_CSV,
        "C.CSV": VALID_ENTRIES_CSV,
        "d.csv.gz": gzip.compress(VALID_ENTRIES_CSV.encode()),
    }.items():
        write(input_dir, name, content)
    for name in ("e.csv", "_a.csv"):
        write(input_dir / "deeper", name, VALID_ENTRIES_CSV)
    assert ingest_library(catalog, "disk", "/r", input_dir) == 5
    assert (
        catalog.entries.filter("library_id = 5").count() == 10
        and "notes.txt" in caplog.text
    )
    write(input_dir, "_f.csv.gz", gzip.compress(VALID_ENTRIES_CSV.encode()))
    with pytest.raises(ImportFailedError, match="underscore.*_f.csv.gz"):
        ingest_library(catalog, "disk", "/r", input_dir)


def test_file_in_overlapping_sources_is_read_once_per_source(spark, tmp_path):
    paths = [(1, str(write(tmp_path, "e.csv", VALID_ENTRIES_CSV))), (2, str(tmp_path))]
    records_df = records_from_files(
        create_small_df(spark, paths, columns(source="int", path="string")), ["name"]
    )
    assert values(records_df, "source", "record_no", "name") == [
        (1, 1, "a"),
        (1, 2, "b"),
        (2, 1, "a"),
        (2, 2, "b"),
    ]


def test_wide_records_are_parsed_or_reported_as_read_errors(spark):
    texts = [
        (1, "x," * 300 + "name\n" + "," * 300 + "last,surplus\n"),
        (2, "name\n" + "," * 30_000),
    ]
    records_df = records_from_texts(
        create_small_df(spark, texts, columns(source="int", text="string")), ["name"]
    )
    assert values(records_df, "source", "name", "read_error") == [
        (1, "last", None),
        (2, None, "More than 20000 commas"),
    ]


def test_inbox_reloads_with_new_ids_after_reset(spark, tmp_path):
    write(tmp_path, "e.csv", VALID_ENTRIES_CSV)
    write_requests(tmp_path, "1,one,/r,,e.csv,")
    catalog = flows.import_and_plan(spark, tmp_path, tmp_path / "flow")
    maintenance.reset_catalog(catalog)
    assert catalog.plan.isEmpty()
    catalog = flows.import_and_plan(spark, tmp_path, tmp_path / "flow")
    assert values(catalog.plan, "entry_id", "library_id") == [(3, 2), (4, 2)]


def test_columns_are_resolved_by_name_and_cast_to_schema(catalog, tmp_path):
    text = (
        "\ufeffname,surplus,size_bytes,parent_path,full_path,mtime_iso,mtime,is_archive\r\n"
        '" a,""b""\n",x,5000000000,.,"D:\\a\\",2024-01-01T09:00:00,,1\r\n'
        "b,x,0,.,D:\\b,2024-01-01T09:00:00,7.5,\r\n"
        "c,x,,.,D:\\c,yesterday\r\n"
    )
    files = write(tmp_path, "e.csv", text), write(tmp_path, "m.csv", MEMBERS)
    assert (
        ingest_library(
            catalog, "disk", "D:\\", *files, "a note", time_zone="Asia/Tokyo"
        )
        == 5
    )
    fields = [
        "id",
        "name",
        "full_path",
        "size_bytes",
        "mtime",
        "is_dir",
        "is_archive",
        "hash_value",
    ]
    assert values(catalog.entries.filter("library_id = 5"), *fields) == [
        (71, ' a,"b"\n', "D:\\a\\", 5_000_000_000, 1_704_067_200.0, 0, 1, None),
        (72, "b", "D:\\b", 0, 7.5, 0, 0, None),
        (73, "c", "D:\\c", None, None, 0, 0, None),
    ]
    assert values(
        catalog.members, "id", "library_id", "member_size", "archive_entry_id"
    ) == [(1, 5, 0, None)]
    library = catalog.libraries.filter("id = 5").first()
    assert (library.name, library.root_path, library.note) == (
        "disk",
        "D:\\",
        "a note",
    ) and library.created_at


@pytest.mark.parametrize(
    "entries, members, complaint",
    [
        (
            VALID_ENTRIES_CSV + "/r/c,.,c,1.5,h\n",
            None,
            "entries record 3: size_bytes is malformed",
        ),
        ("parent_path,name\n.,a\n", None, "full_path is missing"),
        (
            VALID_ENTRIES_CSV,
            MEMBERS + "y.wav,/r/a,?\n",
            "members record 2: member_size is malformed",
        ),
        (
            VALID_ENTRIES_CSV.encode() + b"/r/\xe9,.,c,1,h\n",
            None,
            "the file is unreadable",
        ),
        (VALID_ENTRIES_CSV + '"/r/cut off', None, "the file is unreadable"),
    ],
)
def test_failed_import_writes_no_partial_data(
    catalog, tmp_path, entries, members, complaint
):
    files = write(tmp_path, "e.csv", entries), members and write(
        tmp_path, "m.csv", members
    )
    with pytest.raises(ImportFailedError, match=complaint):
        ingest_library(catalog, "disk", "/r", *files)
    assert (
        catalog.libraries.count(),
        catalog.entries.count(),
        catalog.members.count(),
    ) == (1, 1, 0)


def test_known_root_is_reloaded_unless_reject_known_root_is_set(catalog, tmp_path):
    header_only = write(tmp_path, "e.csv", "full_path,parent_path,name\n")
    with pytest.raises(ImportFailedError, match="already in the catalog"):
        ingest_library(catalog, "again", "/aa", header_only, reject_known_root=True)
    library_ids = [
        ingest_library(catalog, "again", "/aa", header_only, import_id=import_id)
        for import_id in (None, None, 9, 9)
    ]
    assert library_ids == [5, 6, 7, 7]


def test_inbox_load_is_atomic_and_idempotent_and_retries_failed_imports(
    spark, catalog, tmp_path
):
    inbox = tmp_path / "inbox"
    write(inbox, "e.csv", VALID_ENTRIES_CSV)
    write_requests(inbox, f"2,two,/r,,{inbox}/e.csv,", "1,one,/r,,e.csv,late.csv")
    original_files = catalog.entries.inputFiles()
    with fail_before_commit():
        loading.load_imports(catalog, loading.read_inbox(spark, inbox))
    assert Catalog(spark, catalog.path).entries.count() == 1

    for _ in range(2):
        loading.load_imports(catalog, loading.read_inbox(spark, inbox))
        statuses = values(catalog.read("imports"), "import_id", "status", "library_id")
        assert statuses == [(1, "failed", None), (2, "loaded", 5)]
        assert values(catalog.read("import_faults"), "import_id", "problem") == [
            (1, "unreadable")
        ]

    write(inbox, "late.csv", MEMBERS)
    loading.load_imports(catalog, loading.read_inbox(spark, inbox))
    assert values(catalog.entries, "id", "library_id") == [
        (70, 1),
        (71, 5),
        (72, 5),
        (73, 6),
        (74, 6),
    ]
    assert catalog.read("import_faults").isEmpty()
    assert set(original_files) < set(catalog.entries.inputFiles())


def test_import_report_excludes_preexisting_orphan_entries(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path / "catalog",
        file_entries=[make_entry(70, "orphan", library_id=1)],
    )
    assert (
        ingest_library(
            catalog, "disk", "/r", write(tmp_path, "e.csv", VALID_ENTRIES_CSV)
        )
        == 1
    )
    assert values(
        loading.build_import_report(catalog),
        "entry_count",
        "member_count",
        "total_bytes",
    ) == [(2, 0, 2)]


def test_stored_entries_are_clustered_by_library_id(spark, tmp_path):
    write(tmp_path, "e.csv", VALID_ENTRIES_CSV)
    write_requests(
        tmp_path, *(f"{import_id},disk,/r,,e.csv," for import_id in range(12))
    )
    catalog = create_catalog(spark, tmp_path / "catalog")
    with override_conf(spark, LARGE_SCALE_CONF):
        loading.load_imports(catalog, loading.read_inbox(spark, tmp_path))
    rows = values(
        catalog.entries.select("_metadata.file_name", "library_id"),
        "file_name",
        "library_id",
    )
    assert len(dict(rows)) > 1 and [library_id for _, library_id in rows] == sorted(
        library_id for _, library_id in rows
    )


def test_duplicate_import_ids_are_rejected(spark, catalog, tmp_path):
    write(tmp_path, "e.csv", VALID_ENTRIES_CSV)
    write_requests(tmp_path, "1,one,/r,,e.csv,", "1,other,/s,,e.csv,")
    with pytest.raises(ImportFailedError, match="import_id of its own"):
        loading.load_imports(catalog, loading.read_inbox(spark, tmp_path))


def test_import_and_plan_resumes_after_last_completed_stage(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "flow"
    write(inbox, "e.csv", VALID_ENTRIES_CSV)
    write_requests(inbox, "1,one,/r,,e.csv,", "2,broken,/s,,missing.csv,", "3,,/t,,,")
    with fail_before_commit(3):
        flows.import_and_plan(spark, inbox, output_dir)
    interrupted = Catalog(spark, output_dir)
    assert (interrupted.libraries.count(), interrupted.entries.count()) == (
        1,
        2,
    ) and "delete_plan" not in interrupted

    resumed = flows.import_and_plan(spark, inbox, output_dir)
    assert resumed.tables["file_entries"] == interrupted.tables["file_entries"]
    assert values(resumed.plan, "full_path", "delete_flag") == [
        ("/r/a", 0),
        ("/r/b", 1),
    ]
    assert (
        flows.import_and_plan(spark, inbox, output_dir).tables["delete_plan"]
        == resumed.tables["delete_plan"]
    )


def test_migrated_flat_index_can_be_loaded(spark, tmp_path):
    rows = [
        ",".join(FLAT_INDEX_CSV.names),
        "W:\\Box\\a\\p.zip,.zip,9,2020-01-01T00:00:00,,old.wav,.wav,1,0,0,Store",
        f"W:\\Box\\a\\p.zip,.zip,8,2021-01-01T00:00:00,{'f' * 40},new.wav,.wav,2,0,0,Store",
        "W:\\Box\\a\\p.zip,.zip,8,2021-01-01T00:00:00,,disc,,0,1,0,Store",
        "W:\\Box\\b.MP3,.mp3,3,2021-01-01T00:00:00,,,,,0,0,",
    ]
    flat_index_path = write(tmp_path, "flat.csv", "\r\n".join(rows))
    migrated = loading.migrate_flat_index(
        spark, flat_index_path, tmp_path / "out", root="W:\\Box"
    )
    catalog = create_catalog(spark, tmp_path / "new")
    loading.load_imports(catalog, migrated.read("requests"))
    assert values(
        catalog.entries,
        "parent_path",
        "name",
        "is_archive",
        "size_bytes",
        "hash_algo",
        "mtime",
    ) == [
        (".", "b.MP3", 0, 3, None, 1_609_459_200.0),
        ("a", "p.zip", 1, 8, "sha1", 1_609_459_200.0),
    ]
    assert values(catalog.members, "member_path") == ["new.wav"]
    assert maintenance.audit_catalog(catalog).isEmpty()
    with pytest.raises(ImportFailedError, match="Record 1"):
        loading.migrate_flat_index(
            spark,
            write(tmp_path, "e.csv", VALID_ENTRIES_CSV),
            tmp_path / "out",
            root="/r",
        )


def test_migration_writes_header_only_members_file_for_root_without_members(
    spark, tmp_path
):
    flat_index_path = write(
        tmp_path,
        "flat.csv",
        ",".join(FLAT_INDEX_CSV.names) + "\n/r/b.mp3,.mp3,3,2021,,,,,0,0,\n",
    )
    (request,) = (
        loading.migrate_flat_index(spark, flat_index_path, tmp_path / "out", root="/r")
        .read("requests")
        .collect()
    )
    assert [file.read_text() for file in list_local_files(request.members_file)] == [
        ",".join(MEMBERS_CSV.names) + "\n"
    ]
