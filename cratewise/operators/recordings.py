"""Near-duplicate detection for audio files that contain the same recording but differ at the byte level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sets import deduplicate_sets
from cratewise.algorithms.similarity import SetSimilarity
from cratewise.algorithms.skew import Groups, apply_per_group
from cratewise.functions.catalog import AUDIO_EXTENSIONS, flag
from cratewise.functions.paths import file_name, has_extension
from cratewise.sources.audio import audio_landmarks
from cratewise.sources.tree import repartition_by_size
from cratewise.workspace import materialize


def cluster_similar_audio(
    files: DataFrame,
    threshold: float = 0.35,
    min_shared: int = 8,
    decoder: Sequence[str] | None = None,
) -> DataFrame:
    """Cluster the audio files in a listing that contain the same recording with a different encoding, loudness or trim.

    Files are linked if their acoustic landmark sets are similar. Each cluster is identified by its minimum path, and
    ``is_best`` marks its largest file, normally the longest and least compressed. Returns one row per audio file, with
    a ``status`` of ``matched``, ``unmatched`` or ``undecodable`` (with the cause in ``decode_error``).
    """
    is_audio = has_extension(file_name(F.col("full_path")), AUDIO_EXTENSIONS)
    audio_files = repartition_by_size(
        files.filter((F.col("status") == "file") & is_audio)
    )
    keys = ["full_path", "size_bytes"]
    fingerprints = materialize(
        audio_landmarks(audio_files, decoder).select(
            *keys, F.col("landmark").alias("item"), "decode_error"
        )
    )
    landmarks = fingerprints.dropna(subset="item")
    landmark_sets = deduplicate_sets(
        landmarks, keys, lambda df: df.withColumn("weight", F.lit(1)), min_shared
    )

    def with_cluster_stats(versions: DataFrame, groups: Groups) -> DataFrame:
        best_path = F.min_by("full_path", F.struct(-F.col("size_bytes"), "full_path"))
        return groups.aggregate(
            versions,
            recording_path=F.min("full_path"),
            version_count=F.count("*"),
            best=best_path,
        )

    versions = (
        SetSimilarity(landmark_sets, threshold, min_shared)
        .clusters()
        .select("owner.*", "cluster")
    )
    matched = apply_per_group(versions, ["cluster"], with_cluster_stats).select(
        *keys,
        "recording_path",
        "version_count",
        flag(F.col("full_path") == F.col("best")).alias("is_best"),
    )
    status = F.when(F.isnotnull("decode_error"), "undecodable").when(
        F.isnotnull("is_best"), "matched"
    )
    report = fingerprints.drop("item").distinct().join(matched, keys, "left")
    return report.select(
        *matched.columns, status.otherwise("unmatched").alias("status"), "decode_error"
    )
