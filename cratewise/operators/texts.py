"""Near-duplicate detection for text files, such as versions of the same notes or lyrics.

Similarity is the Jaccard index of two texts' three-word shingle sets, after lowercasing and splitting on
whitespace. Byte-identical files are deduplicated into one text, identified by its minimum path. Files that aren't
valid UTF-8 are excluded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sets import deduplicate_sets
from cratewise.algorithms.similarity import SetSimilarity
from cratewise.algorithms.skew import lookup_join
from cratewise.sources.tasks import ensure_min_partitions, with_content
from cratewise.workspace import materialize

TEXT_EXTENSIONS = ("txt", "lrc")
WORDS_PER_SHINGLE = 3


def find_similar_files(
    files: DataFrame,
    threshold: float = 0.8,
    extensions: Sequence[str] = TEXT_EXTENSIONS,
) -> DataFrame:
    """Return all pairs of distinct texts with similarity of at least ``threshold``, with the lower path first."""
    _, similarity = _build_text_similarity(
        _read_text_files(files, extensions), threshold
    )
    return similarity.pairs().select(
        F.col("owner_a.path").alias("path_a"),
        F.col("owner_b.path").alias("path_b"),
        F.col("shared").alias("shared_shingles"),
        "jaccard",
    )


def cluster_similar_files(
    files: DataFrame,
    threshold: float = 0.8,
    extensions: Sequence[str] = TEXT_EXTENSIONS,
) -> DataFrame:
    """Cluster similar texts into connected components and return each clustered file with its cluster's minimum path."""
    text_files = materialize(_read_text_files(files, extensions))
    texts, similarity = _build_text_similarity(text_files, threshold)
    clustered = texts.join(
        similarity.clusters().select("owner.path", "cluster"), "path"
    )
    cluster_stats = clustered.groupBy("cluster").agg(
        F.min("path").alias("cluster_path"),
        F.count("*").alias("text_count"),
        F.sum("files").alias("file_count"),
    )
    clusters_by_digest = lookup_join(
        clustered.select("digest", "cluster"), cluster_stats, ["cluster"]
    )
    return lookup_join(text_files, clusters_by_digest, ["digest"]).select(
        "full_path", "cluster_path", "text_count", "file_count"
    )


def _read_text_files(files: DataFrame, extensions: Sequence[str]) -> DataFrame:
    is_text = F.col("full_path").rlike(
        rf"(?i)\.(?:{'|'.join(map(re.escape, extensions))})\z"
    )
    loaded = with_content(files.filter((F.col("status") == "file") & is_text))
    text = F.col("content").cast("string").alias("text")
    return loaded.select(
        "full_path", F.sha2("content", 256).alias("digest"), text
    ).filter(F.is_valid_utf8("text"))


def _build_text_similarity(
    text_files: DataFrame, threshold: float
) -> tuple[DataFrame, SetSimilarity]:
    texts = materialize(
        text_files.groupBy("digest").agg(
            F.min("full_path").alias("path"),
            F.count("*").alias("files"),
            F.first("text").alias("text"),
        )
    )
    shingled = materialize(_hash_shingles(ensure_min_partitions(texts)))
    shingle_sets = deduplicate_sets(
        shingled,
        ["path"],
        lambda df: df.selectExpr("*", "explode(shingles) item", "1 weight"),
    )
    return texts, SetSimilarity(shingle_sets, threshold)


def _hash_shingles(texts: DataFrame) -> DataFrame:
    """Return each ``path`` with its distinct ``shingles``, hashed to 64 bits to avoid using text as a shuffle key."""
    words = F.col("words")
    shingle_starts = F.slice(
        words, 1, F.greatest(F.size(words) - (WORDS_PER_SHINGLE - 1), F.lit(0))
    )
    shingles = F.transform(
        shingle_starts,
        lambda _, i: F.xxhash64(F.slice(words, i + 1, WORDS_PER_SHINGLE)),
    )
    tokenized = texts.withColumn(
        "words", F.array_remove(F.split(F.lower("text"), r"\s+"), "")
    )
    return tokenized.select("path", F.array_distinct(shingles).alias("shingles"))
