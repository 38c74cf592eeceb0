"""The catalog: a store of libraries, their files and the members of their archives."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.schemas import CATALOG_TABLES, FILE_LINKS
from cratewise.sources.hadoop import HadoopPath
from cratewise.sources.store import Attach, Change, Snapshot, Store, build_truncate
from cratewise.workspace import create_small_df

# Maps each input table of a plan to the snapshot that is committed with the plan.
PLAN_INPUTS = {
    "libraries": "planned_libraries",
    "file_entries": "planned_entries",
    "file_links": "planned_links",
}

# The tables that the deletion lists are validated against.
_DELETION_LIST_INPUTS = {*PLAN_INPUTS, "delete_plan", "comparisons", "deletion_events"}


class Catalog(Store):
    """A store with the three catalog tables. Derived tables, such as the cleanup plan, are stored alongside them."""

    @property
    def libraries(self) -> DataFrame:
        return self.read("libraries")

    @property
    def entries(self) -> DataFrame:
        return self.read("file_entries")

    @property
    def members(self) -> DataFrame:
        return self.read("archive_members")

    @property
    def plan(self) -> DataFrame:
        return self.read("delete_plan")

    @property
    def links(self) -> DataFrame:
        """The paths that scans have found to share a physical file."""
        return (
            self.read("file_links")
            if "file_links" in self
            else create_small_df(self.spark, [], FILE_LINKS)
        )

    def commit(self, *changes: Change, marks: Mapping[str, Any] | None = None) -> None:
        """Commit the changes, truncating the deletion lists if their inputs change and the commit doesn't update them.

        A listed row may have been rejected, or have become the retained copy or the last copy. Invalidating here ensures
        that current lists have always been validated against the current state, whichever job makes the change.
        """
        changed_tables = {change.table for change in changes}
        if (
            "deletion_lists" in self
            and "deletion_lists" not in changed_tables
            and changed_tables & _DELETION_LIST_INPUTS
        ):
            changes = (*changes, build_truncate(self, "deletion_lists"))
        super().commit(*changes, marks=marks)

    def changed_since_planning(self) -> list[str]:
        """Return the ``PLAN_INPUTS`` tables whose data files have changed since the plan was built or last updated."""
        paths = {name: metadata.paths for name, metadata in self.tables.items()}
        return [
            table
            for table, snapshot in PLAN_INPUTS.items()
            if paths.get(table) != paths.get(snapshot)
        ]

    def last_ids(self) -> dict[str, int]:
        """Return the id high-water mark of each catalog table, or 0 if it has never held a row.

        Every job that adds or removes rows commits this as the mark ``last_ids``, so an id is never reused, even
        after its row is deleted. The tables are scanned only until the first such commit.
        """
        if "last_ids" in self.marks:
            return dict(self.marks["last_ids"])
        ids = [
            self.read(table).select(F.lit(table).alias("table"), "id")
            for table in CATALOG_TABLES
        ]
        max_ids = reduce(DataFrame.union, ids).groupBy("table").max("id").collect()
        return dict.fromkeys(CATALOG_TABLES, 0) | dict(max_ids)


def build_plan_snapshots() -> list[Snapshot]:
    """Build the changes that snapshot a plan's input tables, to be committed together with the plan."""
    return [Snapshot(snapshot, table) for table, snapshot in PLAN_INPUTS.items()]


def create_catalog(
    spark: SparkSession, path: str, start_from: Mapping[str, str] | None = None
) -> Catalog:
    """Open the catalog at ``path``, creating missing tables and leaving existing ones unchanged.

    ``start_from`` maps table names to existing Parquet data that seeds a newly created table. That data
    is neither copied nor modified, which allows a zero-copy clone of a catalog of any size.
    """
    catalog = Catalog(spark, path)
    sources = {
        table: [HadoopPath(spark, source).qualified()]
        for table, source in (start_from or {}).items()
    }
    missing = [table for table in CATALOG_TABLES if table not in catalog]
    if missing:
        catalog.commit(
            *(
                Attach(table, sources.get(table, []), CATALOG_TABLES[table])
                for table in missing
            )
        )
    return catalog
