"""Parse archive members from the output of an external lister. This is how RAR and 7z archives are cataloged.

A listing has an optional preamble ending in a line of ten dashes, followed by records of ``Key = value`` lines.
Blank lines separate the records. Parsing uses only Spark's string functions.
"""

from __future__ import annotations

import subprocess
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.functions.catalog import flag
from cratewise.functions.paths import dotted_extension, member_name
from cratewise.functions.text import null_if_empty, parse_field
from cratewise.schemas import columns
from cratewise.sources.tasks import describe_error, read_each
from cratewise.workspace import materialize

# Arguments that make 7-Zip print a listing in this format.
_LISTER_ARGUMENTS = ["l", "-slt"]

# In these patterns, (?md) makes ^ and $ match per line, with LF as the only line terminator.
_PREAMBLE_END = r"(?md)^[ \t]*-{10}[ \t]*$"
_BLANK_LINE = r"\n[ \t]*\n"

_LONG_LISTING_BYTES = 1 << 20


def listing_succeeded() -> Column:
    """Check that the lister exited with code 0 and its output is not NULL."""
    return F.col("exit_code").eqNullSafe(0) & F.col("listing").isNotNull()


def get_failed_listings(listings: DataFrame) -> DataFrame:
    """Return the failed lister runs with their exit codes."""
    return listings.filter(~listing_succeeded()).drop("listing")


def parse_listing_members(listings: DataFrame) -> DataFrame:
    """Explode each successful listing into one row per record that has a ``Path``, dropping the listing text.

    If a key repeats within a record, its last value is used. A missing or malformed size defaults to 0.
    """
    text = F.replace("listing", F.lit("\r\n"), F.lit("\n"))
    body = F.element_at(F.split(text, _PREAMBLE_END, 2), -1)
    records = F.filter(
        F.split(body, _BLANK_LINE), lambda record: record.rlike(_field_pattern("Path"))
    )
    passthrough_cols = listings.drop("listing").columns

    def explode_records(condition: Column) -> DataFrame:
        filtered = listings.filter(listing_succeeded() & condition)
        return filtered.select(
            *passthrough_cols, F.posexplode(records).alias("position", "record")
        )

    # Field extraction dominates the cost, so repartition the records of very long listings first.
    is_long = F.octet_length("listing") > _LONG_LISTING_BYTES
    repartitioned = explode_records(is_long).repartition(
        listings.sparkSession.sparkContext.defaultParallelism
    )
    fields = repartitioned.union(explode_records(~is_long)).select(
        *passthrough_cols,
        (F.col("position") + 1).alias("member_no"),
        _extract_field("Path").alias("member_path"),
        _extract_field("Size").alias("member_size"),
        flag(_extract_field("Attributes").startswith("D")).alias("is_dir"),
        flag(_extract_field("Encrypted") == "+").alias("is_encrypted"),
        _extract_field("Method").alias("method"),
    )
    return fields.withColumns(
        {
            "member_size": F.coalesce(
                F.expr(parse_field("member_size", "long")), F.lit(0)
            ),
            "method": null_if_empty(F.col("method")),
            "member_ext": F.when(
                F.col("is_dir") == 0,
                dotted_extension(member_name(F.col("member_path"))),
            ),
        }
    )


def run_lister(archives: DataFrame, program: str) -> DataFrame:
    """Run a 7-Zip compatible ``program`` on each archive and add ``exit_code``, ``listing`` and ``listing_error``."""

    def list_archive(_: str, local_path: str) -> Iterator[tuple]:
        command = [program, *_LISTER_ARGUMENTS, local_path]
        try:
            # With no stdin, a lister that prompts for a password fails instead of hanging.
            result = subprocess.run(
                command, stdin=subprocess.DEVNULL, capture_output=True
            )
        except OSError as error:
            yield None, None, f"The lister didn't start: {describe_error(error)}"
        else:
            error = (
                f"The lister ended with code {result.returncode}"
                if result.returncode
                else None
            )
            yield result.returncode, result.stdout.decode(errors="replace"), error

    return read_each(
        archives,
        list_archive,
        columns(exit_code="int", listing="string", listing_error="string"),
    )


def list_with_program(archives: DataFrame, program: str) -> DataFrame:
    """List members like ``list_archive_members``, using an external lister. A nonzero exit code means ``damaged``."""
    listings = materialize(run_lister(archives, program))
    failure_status = F.when(F.isnull("exit_code"), "unsupported").otherwise("damaged")
    failure_cols = {"member_no": F.lit(0), "listing_status": failure_status}
    members = parse_listing_members(listings).withColumn("listing_status", F.lit("ok"))
    result = members.unionByName(
        get_failed_listings(listings).withColumns(failure_cols),
        allowMissingColumns=True,
    )
    return result.drop("exit_code", "member_ext")


def _field_pattern(key: str) -> str:
    return rf"(?md)^[ \t]*{key}[ \t]*=(.*)$"


def _extract_field(key: str) -> Column:
    values = F.regexp_extract_all("record", F.lit(_field_pattern(key)), 1)
    return F.btrim(F.try_element_at(values, F.lit(-1)), F.lit(" \t"))
