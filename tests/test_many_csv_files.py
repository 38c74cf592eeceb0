"""Tests that long lists of CSV files are read on the executors and yield the same records as short lists."""

import gzip
from unittest import mock

from cratewise.schemas import columns
from cratewise.sources import csv_records
from cratewise.workspace import create_small_df
from tests.helpers import assert_same_rows, override_conf, values, write_files


def test_small_mounted_file_paths_are_not_collected_to_driver(spark, tmp_path):
    small_files = {f"{i}.csv": f'b,a\n"x\ny",{i}\n'.encode() for i in range(40)}
    # The truncated file and the file with invalid encoding are synthetic test cases.
    small_files |= {
        "cut.csv": b'a\n"x',
        "latin.csv": b"a\n\xe9\n",
        "_a [1]%20.csv": b"\xef\xbb\xbfa\r\n1\r\n",
    }
    small_files |= {
        "parts/1.csv": b"a\n1\n",
        "parts/2.csv": b"a\n2\n",
        "header.csv": b"a,b\n",
    }
    fallback_files = {
        "empty.csv": b"",
        "packed.csv.gz": gzip.compress(b"a\n1\n"),
        "large.csv": b"a\n" + b"1\n" * 200,
    }
    write_files(tmp_path, small_files | fallback_files)
    fallback_paths = [
        f"file:{tmp_path}/{name}" for name in (*fallback_files, "parts", "missing.csv")
    ]
    paths = [
        *(f"file:{tmp_path}/{name}" for name in small_files),
        f"{tmp_path}/0.csv",
        f"{tmp_path}/0.csv",
        *fallback_paths,
    ]
    sources_df = create_small_df(
        spark, enumerate(paths), columns(source="int", path="string")
    )

    with override_conf(spark, {csv_records.WHOLE_FILE_BYTES_SETTING: "200"}):
        with mock.patch.object(
            csv_records, "_locations", wraps=csv_records._locations
        ) as locations_spy:
            records_df = csv_records.records_from_files(sources_df, ["a", "b"])
        assert sorted(locations_spy.call_args.args[1]) == sorted(fallback_paths)
        assert values(records_df.filter("source < 40"), "source", "a", "b") == [
            (n, str(n), "x\ny") for n in range(40)
        ]
        with mock.patch.object(csv_records, "_FEW_PATHS", len(paths)):
            assert_same_rows(
                records_df, csv_records.records_from_files(sources_df, ["a", "b"])
            )


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark):
    sources_df = create_small_df(
        spark,
        [(1, "\ufeffa,b\n\ufeff,1\n\ufeffx,2\n")],
        columns(source="int", text="string"),
    )
    records_df = csv_records.records_from_texts(sources_df, ["a", "b"])
    assert values(records_df, "record_no", "a", "b") == [
        (1, "\ufeff", "1"),
        (2, "\ufeffx", "2"),
    ]
