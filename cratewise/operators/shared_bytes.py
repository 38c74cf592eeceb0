"""Partial-duplicate detection for files of any type that share many of their bytes, even at different offsets.

Files are compared using content-defined chunking. This finds matches that whole-file hashing misses: the same audio
with different tags, a truncated download, or a file stored uncompressed inside an archive.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.containment import find_best_containers
from cratewise.algorithms.sequences import assign_ids
from cratewise.algorithms.skew import lookup_join
from cratewise.sources.chunks import ChunkRule, read_chunks
from cratewise.sources.digests import add_content_hashes
from cratewise.sources.tree import repartition_by_size
from cratewise.workspace import materialize


def find_shared_byte_matches(
    files: DataFrame,
    min_overlap_ratio: float = 0.5,
    chunk_rule: ChunkRule = ChunkRule(),
) -> DataFrame:
    """Return byte overlap metrics for each distinct file in a listing, identified by its minimum ``full_path``.

    Each row has the file's ``size_bytes``, ``chunk_count`` and ``shared_bytes``, the total size of its chunks that also
    occur in another distinct file. ``match_path`` is the file with the largest overlap, with ties broken by minimum
    path, and ``match_bytes`` is the size of that overlap. Both are NULL unless the overlap is at least
    ``min_overlap_ratio`` of the file's size. Repeated chunks use the lower of the two files' counts (multiset
    intersection). Links, empty files and unreadable files are excluded.
    """
    if not 0 < min_overlap_ratio <= 1:
        raise ValueError(
            f"The share must be above 0 and at most 1, not {min_overlap_ratio}."
        )
    ratio = Fraction(min_overlap_ratio).limit_denominator(10_000)
    distinct_files = _deduplicate_by_content(
        files.filter("status = 'file' AND size_bytes > 0")
    )
    chunks = materialize(
        read_chunks(distinct_files, chunk_rule).groupBy("id", "chunk", "length").count()
    )
    chunks = lookup_join(
        chunks,
        materialize(chunks.filter("chunk IS NULL").select("id")),
        ["id"],
        "left_anti",
    )
    sizes = chunks.groupBy("id").agg(
        F.expr("sum(length * count) AS size_bytes"), F.sum("count").alias("chunk_count")
    )
    min_overlap_bytes = F.expr(
        f"(size_bytes * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator} AS need"
    )
    matches = find_best_containers(
        chunks.toDF("id", "item", "weight", "count"),
        sizes.select("id", min_overlap_bytes),
    )

    paths = distinct_files.select("id", "full_path")
    matches = lookup_join(matches, paths.toDF("match", "match_path"), ["match"], "left")
    report = paths.join(sizes, "id").join(matches, "id", "left").fillna(0, "shared")
    return report.selectExpr(
        "full_path",
        "size_bytes",
        "chunk_count",
        "shared AS shared_bytes",
        "match_path",
        "overlap AS match_bytes",
    )


def _deduplicate_by_content(files: DataFrame) -> DataFrame:
    """Deduplicate files by content hash, keeping the minimum path, and assign an ``id`` in path order."""
    file_cols = ["full_path", "size_bytes", *({"local_path"} & set(files.columns))]
    hashed = add_content_hashes(repartition_by_size(files), ["sha256"]).filter(
        "status = 'file'"
    )
    distinct_files = materialize(
        hashed.groupBy("sha256_hex")
        .agg(F.min(F.struct(*file_cols)).alias("file"))
        .select("file.*")
    )
    with_ids = assign_ids(distinct_files, ["full_path"])
    return (
        with_ids.join(files.select("full_path", "content"), "full_path")
        if "content" in files.columns
        else with_ids
    )
