"""Tests that reading files on executors preserves each file's passthrough columns in the output rows."""

from cratewise.schemas import columns
from cratewise.sources.tasks import read_each
from tests.helpers import override_conf, values


def test_passthrough_columns_are_repeated_without_python_conversion(spark):
    # Python dates cannot represent the year 12,000, so converting this column to Python objects would fail.
    files_df = spark.range(0, 7, 1, 1).selectExpr(
        "string(id) AS full_path",
        "X'00' AS content",
        "nullif(id, 1) AS tag",
        "make_date(12000 + id, 1, 1) AS day",
    )
    row_counts = [0, 1, 5000, 0, 0, 0, 2]

    def read_rows(path, _):
        return zip(range(row_counts[int(path)]))

    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result_df = read_each(files_df, read_rows, columns(part="int")).selectExpr(
            "full_path", "part", "tag", "year(day) AS year"
        )
        actual = values(result_df, "full_path", "part", "tag", "year")
    expected_parts = [
        (n, part) for n, count in enumerate(row_counts) for part in range(count)
    ]
    assert actual == [
        (str(n), part, None if n == 1 else n, 12000 + n) for n, part in expected_parts
    ]
