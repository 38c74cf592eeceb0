"""Jobs that scan directories and build CSV indexes.

Each job writes its index to the store at ``output``, replacing the previous one, along with the
``scan_summary`` and ``scan_errors`` tables. Scanned files are never modified.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratewise.algorithms.sets import compute_fingerprints
from cratewise.algorithms.skew import lookup_join, apply_per_group, skewed_lookup_join
from cratewise.functions.catalog import ARCHIVE_EXTENSIONS
from cratewise.functions.paths import has_extension
from cratewise.operators import indexes
from cratewise.operators.hard_links import (
    propagate_results_to_links,
    find_linked_files,
    split_hard_links,
)
from cratewise.operators.indexes import ARCHIVE_VERSION_KEYS
from cratewise.operators.linking import DEFAULT_MAX_LINKS, build_link_plan, link_savings
from cratewise.operators.shared_bytes import find_shared_byte_matches
from cratewise.plans.portions import hash_listing
from cratewise.plans.unpacking import list_members_in_batches, read_members
from cratewise.schemas import FLAT_INDEX_CSV
from cratewise.sources.archive_formats import READABLE_EXTENSIONS
from cratewise.sources.archives import (
    MEMBER_ROW,
    archive_format,
    hash_and_list,
    hash_members_in_ranges,
    is_zip,
    list_archive_members,
)
from cratewise.sources.chunks import ChunkRule
from cratewise.sources.csv_records import read_typed_csv
from cratewise.sources.digests import check_algorithms, add_content_hashes
from cratewise.sources.listings import list_with_program
from cratewise.sources.store import Change, Export, Replace, Store
from cratewise.sources.tree import (
    Roots,
    get_range_bytes,
    build_roots_table,
    scan_tree,
    repartition_by_size,
)
from cratewise.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)

_HASHED = ["status", "error", "hash_algo", "hash_value"]


@dataclass(frozen=True)
class ScanOptions:
    """Options that control how a scan discovers and reads files."""

    hash_algo: str | None = None
    """Any ``hashlib`` algorithm, or None to disable hashing."""
    mount: str = ""
    """The mount point of the roots on the executors. It is not included in indexed paths."""
    archive_exts: Sequence[str] = ARCHIVE_EXTENSIONS
    """File extensions treated as archives. ``tar.gz`` may be added."""
    hash_members: bool = False
    """Also populate hashes and timestamps in the member index. This decompresses every archive in memory."""
    lister: str | None = None
    """A 7-Zip compatible program on the executors. Without one, members of RAR and 7z archives are not listed."""
    portion_bytes: int | None = field(default=None, repr=False)
    """Checkpoint hashes and members in batches of about this many bytes, so later scans don't read them again."""

    def __post_init__(self) -> None:
        check_algorithms([self.hash_algo] if self.hash_algo else [])
        if self.hash_members and not self.hash_algo:
            raise ValueError("Hashing members needs a hash algorithm.")

    @property
    def member_hash_algo(self) -> str | None:
        return self.hash_algo if self.hash_members else None


def find_files(spark: SparkSession, roots: Roots, options: ScanOptions) -> DataFrame:
    """List every file with its name, directory and type, without opening it. This is the first phase of a scan."""
    return indexes.classify_archives(
        indexes.with_path_parts(scan_tree(spark, roots, options.mount)),
        options.archive_exts,
    )


def read_files(
    files: DataFrame, options: ScanOptions, store: Store | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the files with their hashes, and the archive members. This is the second phase of a scan.

    Both results are computed only once. If ``options.portion_bytes`` is set, batches are checkpointed in ``store``.
    """
    needs_lister = F.lit(bool(options.lister)) & ~has_extension(
        F.col("name"), READABLE_EXTENSIONS
    )
    use_builtin_reader = (
        indexes.is_readable() & (F.col("is_archive") == 1) & ~needs_lister
    )
    is_batched = bool(options.portion_bytes and store)
    if options.hash_algo and not is_batched:
        files, members = _read_in_one_pass(files, use_builtin_reader, options)
    else:
        if options.hash_algo:
            files = materialize(
                hash_listing(store, files, options.hash_algo, options.portion_bytes)
            )
        else:
            files = files.withColumns(
                dict.fromkeys(["hash_algo", "hash_value"], F.lit(None).cast("string"))
            )
        if is_batched:
            members = list_members_in_batches(
                store,
                files,
                use_builtin_reader,
                options.member_hash_algo,
                options.portion_bytes,
            )
        else:
            members = read_members(materialize(files.filter(use_builtin_reader)), None)
    if not options.lister:
        return files, members
    lister_members = list_with_program(
        repartition_by_size(
            indexes.filter_readable_archives(files).filter(needs_lister)
        ),
        options.lister,
    )
    return files, members.unionByName(lister_members, allowMissingColumns=True)


def store_listing(
    spark: SparkSession, roots: Roots, output: str, mount: str = ""
) -> Store:
    """List the roots recursively and write the ``listing`` table, without opening any file."""
    store = Store(spark, output)
    with scratch_scope(spark):
        store.commit(Replace("listing", scan_tree(spark, roots, mount)))
    return store


def scan_digest(spark: SparkSession, roots: Roots, options: ScanOptions) -> str:
    """Return a fingerprint of the set of roots and the scan options, for change detection."""
    return f"{compute_fingerprints(build_roots_table(spark, roots, options.mount), [], ['root_path']).first()[0]} {options}"


def scan_index(
    spark: SparkSession,
    roots: Roots,
    output: str,
    options: ScanOptions = ScanOptions(),
    label: str | None = None,
) -> Store:
    """Write the ``entries`` file index and the ``members`` index, and set the ``scan`` mark to ``label``.

    The CSV schema cannot represent hard links, so they are written to the ``file_links`` table.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        roots = _materialize_roots(spark, roots, options)
        files, members = read_files(find_files(spark, roots, options), options, store)
        store.commit(
            Export("entries", indexes.build_entries(files)),
            Export("members", indexes.build_members(members, options.member_hash_algo)),
            Replace("file_links", find_linked_files(files)),
            *_build_scan_reports(roots, files, members),
            marks={"scan": label},
        )
    return store


def scan_flat_index(
    spark: SparkSession,
    roots: Roots,
    output: str,
    options: ScanOptions = ScanOptions(),
    include_files: bool = False,
    file_exts: str | Iterable[str] | None = None,
) -> Store:
    """Write the single-file index ``flat_index``.

    It contains the members of all archives, plus non-archive files if ``include_files`` is set. ``file_exts``, such
    as ``".mp3,.wav"``, filters those files by extension before hashing.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        roots = _materialize_roots(spark, roots, options)
        listing = indexes.select_scan_scope(
            find_files(spark, roots, options), include_files
        )
        if file_exts is not None:
            listing = indexes.filter_extensions(listing, file_exts)
        if not include_files or file_exts is not None:
            # Several steps read the listing. Materialize it so they don't each re-parse the filtered-out paths.
            listing = materialize(listing)
        files, members = read_files(listing, options, store)
        store.commit(
            Export("flat_index", indexes.flat_index(files, members)),
            *_build_scan_reports(roots, files, members),
        )
    return store


def resume_flat_index(
    spark: SparkSession,
    roots: Roots,
    earlier_csv: str,
    output: str,
    options: ScanOptions = ScanOptions(),
) -> Store:
    """Update a partial or stale flat index of archives and write the result as ``flat_index``.

    If an archive's path, size and modification time match the previous index, its rows are reused without opening
    or hashing it. These archives are listed in the ``reused_archives`` table. The previous index is not modified.
    """
    store = Store(spark, output)
    with scratch_scope(spark):
        roots = _materialize_roots(spark, roots, options)
        previous_index = _filter_intact_archives(
            read_typed_csv(spark, earlier_csv, FLAT_INDEX_CSV)
        )
        indexed_versions = (
            previous_index.select(*ARCHIVE_VERSION_KEYS)
            .distinct()
            .withColumn("reused", F.lit(True))
        )
        archives = indexes.with_archive_version(
            indexes.select_scan_scope(find_files(spark, roots, options), False)
        )
        archives = materialize(
            lookup_join(archives, indexed_versions, ARCHIVE_VERSION_KEYS, "left")
        )
        unchanged = archives.filter("reused")
        files, members = read_files(
            archives.filter(F.col("reused").isNull()), options, store
        )
        reused = skewed_lookup_join(
            previous_index,
            unchanged.select(*ARCHIVE_VERSION_KEYS).distinct(),
            ARCHIVE_VERSION_KEYS,
            "left_semi",
        )
        store.commit(
            Export("flat_index", reused.union(indexes.flat_index(files, members))),
            Replace("reused_archives", unchanged.select("archive_path")),
            *_build_scan_reports(
                roots, files.unionByName(unchanged, allowMissingColumns=True), members
            ),
        )
    return store


def hash_members(archives: DataFrame, hash_algo: str = "sha256") -> DataFrame:
    """Return the files inside archives with their timestamps and hashes. Hashes match those of the extracted files."""
    if "content" in archives.columns:
        return indexes.select_member_files(
            list_archive_members(archives, hash_algo), hash_algo
        )
    check_algorithms([hash_algo])
    # Partitioning the archives takes several passes. Materialize them to avoid filtering the full listing each time.
    return indexes.select_member_files(
        hash_members_in_ranges(materialize(archives), hash_algo), hash_algo
    )


def find_shared_bytes(
    store: Store,
    files: DataFrame,
    min_share: float = 0.5,
    rule: ChunkRule = ChunkRule(),
) -> DataFrame:
    """Write ``shared_bytes`` for each distinct file content, and export matched rows to the ``byte_matches`` CSV."""
    with scratch_scope(store.spark):
        staged = store.stage(
            "shared_bytes", find_shared_byte_matches(files, min_share, rule)
        )
    matches = (
        staged.read(store.spark)
        .dropna(subset="match_path")
        .orderBy(F.desc("match_bytes"), "full_path")
    )
    store.commit(staged, Export("byte_matches", matches))
    return store.read("shared_bytes")


def plan_links(
    store: Store,
    files: DataFrame,
    hash_algo: str = "sha256",
    max_links: int = DEFAULT_MAX_LINKS,
    min_size: int = 1,
) -> DataFrame:
    """Write ``link_plan`` for a file listing, its sorted CSV export ``link_list``, and ``link_savings`` per volume.

    Only files with the same size as another physical file are hashed, once per physical file. No links are created.
    """
    regular_files = files.filter("status = 'file' AND file_id IS NOT NULL").filter(
        F.col("size_bytes") >= min_size
    )
    sizes = regular_files.groupBy("size_bytes").agg(
        (F.min("file_id") < F.max("file_id")).alias("is_repeated")
    )
    with scratch_scope(store.spark):
        candidates = materialize(
            lookup_join(
                regular_files,
                materialize(sizes.filter("is_repeated")),
                ["size_bytes"],
                "left_semi",
            )
        )
        primary_files, extra_links = split_hard_links(candidates)
        hashed = propagate_results_to_links(
            materialize(_hash_files(primary_files, hash_algo)), extra_links, _HASHED
        )
        staged = store.stage("link_plan", build_link_plan(hashed, max_links, min_size))
    plan = staged.read(store.spark)
    sorted_plan = plan.orderBy("volume", "target_path", "full_path")
    store.commit(
        staged,
        Export("link_list", sorted_plan),
        Export("link_savings", link_savings(plan)),
    )
    return store.read("link_plan")


def staged_duplicate_scan(files: DataFrame, hash_algo: str = "sha256") -> DataFrame:
    """Find duplicate files in an unhashed listing, reading only those whose size occurs more than once.

    Returns one row per candidate with its ``copies`` count, where 1 means the file is unique.
    """
    regular_files = files.filter(F.col("status") == "file")
    # There are far fewer distinct sizes than files, so this side is normally broadcast and no content is shuffled.
    duplicate_sizes = materialize(
        regular_files.groupBy("size_bytes")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    hashed = _hash_files(
        lookup_join(regular_files, duplicate_sizes, ["size_bytes"], "left_semi"),
        hash_algo,
    )
    digests = materialize(
        hashed.filter(indexes.is_readable()).select(
            "full_path", "size_bytes", "hash_value"
        )
    )
    return apply_per_group(
        digests,
        ["hash_value"],
        lambda df, groups: groups.aggregate(df, copies=F.count("*")),
    )


def _materialize_roots(
    spark: SparkSession, roots: Roots, options: ScanOptions
) -> DataFrame:
    """Return the distinct roots. A DataFrame input may be large, so it is read once for both the scan and summary."""
    distinct_roots = build_roots_table(spark, roots, options.mount)
    return (
        materialize(distinct_roots) if isinstance(roots, DataFrame) else distinct_roots
    )


def _filter_intact_archives(records: DataFrame) -> DataFrame:
    """Drop flat index rows of archives that appear in or just before a malformed record, as they may be incomplete."""
    malformed = records.filter(~F.col("is_sound"))
    if not malformed.isEmpty():
        suspect_records = malformed.select(
            F.explode(F.array(F.col("record_no") - 1, "record_no")).alias("record_no")
        )
        paths = materialize(
            records.join(suspect_records, "record_no", "left_semi")
            .select("archive_path")
            .distinct()
        )
        log.warning(
            "The earlier index has broken records; %d of its archives will be scanned again",
            paths.count(),
        )
        records = lookup_join(records, paths, ["archive_path"], "left_anti")
    return records.select(*FLAT_INDEX_CSV.names)


def _read_in_one_pass(
    files: DataFrame, archive_filter: Column, options: ScanOptions
) -> tuple[DataFrame, DataFrame]:
    should_split = (
        F.lit(bool(options.hash_members))
        & is_zip()
        & (F.col("size_bytes") > get_range_bytes(files.sparkSession))
    )
    files, extra_links = split_hard_links(
        files, F.when(archive_filter, archive_format())
    )
    repartitioned = repartition_by_size(files)
    files, members = hash_and_list(
        repartitioned,
        archive_filter & ~should_split,
        options.hash_algo,
        options.member_hash_algo,
    )
    if options.hash_members:
        members = members.unionByName(
            hash_members_in_ranges(
                files.filter(archive_filter & should_split), options.hash_algo
            )
        )
    members = propagate_results_to_links(
        members,
        extra_links.filter(archive_filter),
        [*_HASHED, *MEMBER_ROW.names],
        ["member_no"],
    )
    return propagate_results_to_links(files, extra_links, _HASHED), members


def _hash_files(files: DataFrame, algorithm: str) -> DataFrame:
    hashed = add_content_hashes(
        repartition_by_size(files), [algorithm]
    ).withColumnRenamed(f"{algorithm}_hex", "hash_value")
    return hashed.withColumn(
        "hash_algo", F.when(F.col("hash_value").isNotNull(), algorithm)
    )


def _build_scan_reports(
    roots: DataFrame, files: DataFrame, members: DataFrame
) -> list[Change]:
    return [
        Replace("scan_summary", indexes.scan_summary(roots, files, members)),
        Replace("scan_errors", indexes.scan_errors(files, members)),
    ]
