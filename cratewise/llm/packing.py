"""Pack document pieces into as few training sequences as possible.

Spark computes a histogram of piece lengths, and bin completion builds a layout from it. The histogram has one count
per length regardless of corpus size, so the packing is global and wastes no space at partition boundaries. Each piece
is then ranked among pieces of the same length, and its rank determines its slot in the layout.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratewise.llm.bin_completion import Layout, bins_used, complete_bins
from cratewise.llm.frames import shuffle_partition_count
from cratewise.schemas import columns
from cratewise.workspace import materialize, create_small_df

_SLOT_SCHEMA = columns(
    length="long",
    first_rank="long",
    end_rank="long",
    first_sequence="long",
    each="long",
    at="long",
)


def pack_pieces(
    pieces: DataFrame, max_length: int, max_nodes: int = 10_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence. Sequences are filled from 0 without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; a length outside 1 to ``max_length`` raises
    ``ValueError``. Other columns are passed through unless an output column overwrites them. Pieces of equal length,
    including duplicate rows, get their slots in an order determined by their ids. Full-length pieces each get their own
    sequence and aren't shuffled. Sequence ids are unique but not consecutive. Empty input gives empty output.

    ``max_nodes`` limits the search for a better layout than best-fit decreasing; every piece is placed regardless.
    """
    payload = F.struct("*").alias("payload")
    numbered = pieces.drop("sequence_id", "offset").select(
        payload, "length", F.monotonically_increasing_id()
    )
    materialized = materialize(numbered.toDF("payload", "length", "serial"))
    layout = complete_bins(_count_short_lengths(materialized, max_length), max_nodes)
    # Small enough to broadcast: a layout has fewer patterns than the number of search nodes plus two per length.
    slots = F.broadcast(
        create_small_df(pieces.sparkSession, _generate_slots(layout), _SLOT_SCHEMA)
    )
    ranked = _rank_within_length(
        materialized.filter(F.col("length") < max_length).drop("serial")
    )
    matched = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    packed = matched.selectExpr(
        "payload.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "at + (rank - first_rank) % each * length AS offset",
    )
    full_pieces = materialized.filter(F.col("length") == max_length)
    return packed.union(
        full_pieces.select(
            "payload.*", F.col("serial") + bins_used(layout), F.lit(0).cast("long")
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped = packed.groupBy("sequence_id").agg(parts)
    return grouped.select("sequence_id", ids, "parts.doc_id", "parts.offset").toDF(
        "sequence_id", "ids", "doc_ids", "offsets"
    )


def _count_short_lengths(pieces: DataFrame, max_length: int) -> np.ndarray:
    """Return a histogram of the piece lengths below ``max_length``."""
    valid_length = F.when(
        F.col("length").between(1, max_length), F.col("length")
    ).otherwise(0)
    counts = np.zeros(max_length + 1, np.int64)
    for length, count in pieces.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {max_length}")
    counts[max_length] = 0
    return counts


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0. Salting mitigates skew, and per-salt offsets keep ranks consecutive."""
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("payload.doc_id"), shuffle_partition_count(pieces))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "payload.doc_id", "payload.piece"
    )
    joined = salted.join(salt_offsets, ["length", "salt"])
    return joined.select(
        "payload",
        "length",
        (F.col("earlier") + F.row_number().over(salt_window) - 1).alias("rank"),
    )


def _generate_slots(layout: Layout) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each length in each packing pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern, n_bins in layout:
        offset = 0
        for length, pieces_per_bin in pattern:
            yield length, next_rank[length], next_rank[
                length
            ] + pieces_per_bin * n_bins, sequence_id, pieces_per_bin, offset
            next_rank[length] += pieces_per_bin * n_bins
            offset += pieces_per_bin * length
        sequence_id += n_bins
