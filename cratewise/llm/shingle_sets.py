"""Build compact per-document sets of word shingles for similarity joins.

A shingle unique to one document can't contribute to any intersection, so it is only counted. Shingles that occur in
exactly the same documents always match together, so they are merged into one *token* weighted by their count. The
intersection size of two documents then equals the total weight of their shared tokens, and a long near-duplicate
reduces to a few tokens.

Every shingle is shuffled once, packed in arrays. Texts are read twice and never shuffled. Spark sorts each task's
arrays by bucket, spilling if necessary, and Python holds one bucket in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.functions.catalog import total
from cratewise.llm.arrays import (
    HashIndex,
    lengths_to_offsets,
    mix64,
    flag_duplicates,
    owners,
    runs,
)
from cratewise.llm.frames import (
    PortableBroadcast,
    shuffle_partition_count,
    to_valid_utf8,
)
from cratewise.llm.texts import Words, iter_block_slices, to_struct_array
from cratewise.workspace import materialize

_CHUNK_BYTES = 3 << 20
_POSTINGS_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 8

# A shingle in this many documents of one chunk is a hot key candidate. The most frequent candidates are broadcast and
# salted by document instead of being sent to a single bucket. This affects only partitioning, never the result.
_HOT_IN_CHUNK = 4
_MAX_HOT_SHINGLES = 200_000

# Any other shingle is common once its bucket has seen it in this many documents, and its frequency is capped here. Its
# token then no longer depends on the remaining postings or their order, so they are emitted without buffering.
_COMMON_HOLDERS = 1 << 16

# A shingle is identified by its bucket and these bits of its hash. The bucket count scales with the corpus, so the
# probability of any hash collision within a given bucket stays at about 1 in 500.
_SENT_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)

Batches = Iterator[pa.RecordBatch]
Layout = Mapping[str, str]

_POSTING: Layout = {"doc": "<i8", "high": "<u4", "low": "<u2"}
_TOKEN: Layout = {"doc": "<i8", "frequency": "<u4", "token": "<u8", "weight": "<u4"}
_PARCELS = "bucket int, entries binary"
_SHARED = "doc_id long, n_shared long, tokens array<struct<frequency: long, token: long, weight: long>>"


@dataclass(frozen=True)
class ShingleSets:
    """``sizes`` holds ``n_shingles`` for every ``doc_id``. ``shared`` holds the documents with shared shingles: the
    count ``n_shared`` and ``tokens``, structs of document ``frequency``, ``token`` and ``weight``, rarest first.
    """

    sizes: DataFrame
    shared: DataFrame


def build_shingle_sets(docs: DataFrame, shingle_words: int) -> ShingleSets:
    """Shingle each full ``text``, lowercasing A-Z and splitting on ASCII whitespace. Document IDs must be unique."""
    texts = docs.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    ).dropna(subset="doc_id")
    counts = materialize(
        texts.mapInArrow(
            partial(_count_shingles, shingle_words),
            "key long, count long, is_doc boolean",
        )
    )
    sizes = counts.filter("is_doc").select(
        F.col("key").alias("doc_id"), F.col("count").alias("n_shingles")
    )
    hot = _find_hot_shingles(counts.filter("NOT is_doc"))
    buckets = max(
        shuffle_partition_count(docs),
        sizes.agg(total("n_shingles")).first()[0] // _POSTINGS_PER_BUCKET,
    )
    by_shingle = texts.mapInArrow(
        partial(_partition_postings, shingle_words, hot, buckets), _PARCELS
    )
    by_doc = _shuffle_by_bucket(by_shingle, buckets).mapInArrow(
        partial(_assign_token_ids, hot, buckets), _PARCELS
    )
    return ShingleSets(
        sizes,
        _shuffle_by_bucket(by_doc, buckets).mapInArrow(_aggregate_token_sets, _SHARED),
    )


def _shuffle_by_bucket(payloads: DataFrame, buckets: int) -> DataFrame:
    n_partitions = max(
        shuffle_partition_count(payloads), -(-buckets // _BUCKETS_PER_TASK)
    )
    return payloads.repartitionById(n_partitions, "bucket").sortWithinPartitions(
        "bucket"
    )


def _iter_distinct_shingles(
    shingle_words: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the document IDs, shingle set sizes and concatenated shingle sets for each chunk of documents."""
    for batch in batches:
        for chunk in iter_block_slices(batch["text"], _CHUNK_BYTES):
            texts, sizes, sets = batch["text"][chunk], [], []
            for block in iter_block_slices(texts):
                shingles = Words.between_spaces(pc.ascii_lower(texts[block])).shingles(
                    shingle_words
                )
                text_ids = owners(shingles.counts)
                _, is_first = flag_duplicates(
                    shingles.hashes + text_ids.view(np.uint64)
                )
                sizes.append(
                    np.bincount(text_ids[is_first], minlength=len(shingles.counts))
                )
                sets.append(shingles.hashes[is_first])
            yield batch["doc_id"][chunk].to_numpy(), np.concatenate(
                sizes
            ), np.concatenate(sets)


def _count_shingles(shingle_words: int, batches: Batches) -> Batches:
    """Yield each document's shingle set size, plus partial counts of the shingles that are frequent in each chunk."""
    for doc_ids, sizes, shingles in _iter_distinct_shingles(shingle_words, batches):
        shingles, counts = np.unique(
            (shingles & _SENT_BITS).view(np.int64), return_counts=True
        )
        is_frequent = counts >= _HOT_IN_CHUNK
        keys = np.append(doc_ids, shingles[is_frequent])
        counts = np.append(sizes, counts[is_frequent])
        yield pa.record_batch(
            {
                "key": keys,
                "count": counts,
                "is_doc": np.arange(len(keys)) < len(doc_ids),
            }
        )


def _find_hot_shingles(partial_counts: DataFrame) -> PortableBroadcast:
    """Broadcast the most frequent shingles, taking as many whole log2 count bins as fit in ``_MAX_HOT_SHINGLES``."""
    totals = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    bit_length = F.length(F.bin("count"))
    histogram = np.zeros(65, np.int64)
    for n_bits, n_shingles in totals.groupBy(bit_length).count().collect():
        histogram[n_bits] = n_shingles
    exceeds_limit = np.cumsum(histogram[::-1]) > _MAX_HOT_SHINGLES
    hot_shingles = totals.filter(bit_length >= int(exceeds_limit.sum())).toArrow()
    index = HashIndex(hot_shingles["key"].to_numpy().view(np.uint64))
    return PortableBroadcast(
        partial_counts.sparkSession, (index, hot_shingles["count"].to_numpy())
    )


def _partition_postings(
    shingle_words: int, hot: PortableBroadcast, buckets: int, batches: Batches
) -> Batches:
    for doc_ids, sizes, bucket_keys in _iter_distinct_shingles(shingle_words, batches):
        docs = np.repeat(doc_ids, sizes)
        shingles = bucket_keys & _SENT_BITS
        hot_rows, _ = hot.value[0].find(shingles)
        bucket_keys[hot_rows] += mix64(docs[hot_rows])
        hash_parts = {
            "high": shingles >> np.uint64(32),
            "low": shingles >> np.uint64(16),
        }
        yield _serialize_buckets(bucket_keys, buckets, _POSTING, doc=docs, **hash_parts)


def _assign_token_ids(
    hot: PortableBroadcast, buckets: int, batches: Batches
) -> Batches:
    for payloads in _iter_buckets(batches):
        for tokens in _build_bucket_tokens(
            *hot.value,
            _deserialize_columns(payloads, _POSTING, 2 * _POSTINGS_PER_BUCKET),
        ):
            yield _serialize_buckets(mix64(tokens["doc"]), buckets, _TOKEN, **tokens)


def _build_bucket_tokens(
    hot_index: HashIndex,
    hot_counts: np.ndarray,
    posting_batches: Iterator[list[np.ndarray]],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the tokens for one bucket's postings, buffering only shingles that are neither hot nor common."""
    docs = np.empty(0, np.int64)
    shingles = np.empty(0, np.uint64)
    common = np.empty(0, np.uint64)
    for new_docs, high, low in posting_batches:
        keys = high.astype(np.uint64) << np.uint64(32) | low.astype(
            np.uint64
        ) << np.uint64(16)
        hot_rows, hot_ids = hot_index.find(keys)
        yield _tokens_by_hash(
            new_docs[hot_rows],
            keys[hot_rows],
            np.minimum(hot_counts[hot_ids], 2**32 - 1),
        )

        docs = np.append(docs, np.delete(new_docs, hot_rows))
        shingles = np.append(shingles, np.delete(keys, hot_rows))
        order = np.argsort(shingles)
        docs, shingles = docs[order], shingles[order]
        starts, doc_freqs = runs(shingles)
        common = np.union1d(common, shingles[starts[doc_freqs >= _COMMON_HOLDERS]])
        is_common = np.isin(shingles, common)
        yield _tokens_by_hash(
            docs[is_common],
            shingles[is_common],
            np.full(is_common.sum(), _COMMON_HOLDERS),
        )
        docs = docs[~is_common]
        shingles = shingles[~is_common]
    yield _tokens_by_doc_set(docs, shingles)


def _tokens_by_hash(
    docs: np.ndarray, shingles: np.ndarray, frequencies: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "doc": docs,
        "frequency": frequencies,
        "token": shingles,
        "weight": np.ones(len(docs), np.int64),
    }


def _tokens_by_doc_set(docs: np.ndarray, shingles: np.ndarray) -> dict[str, np.ndarray]:
    """Derive each shared shingle's token ID by hashing its document set. ``shingles`` must be sorted."""
    starts, doc_freqs = runs(shingles)
    tokens = np.add.reduceat(mix64(docs), starts)
    is_shared = np.repeat(doc_freqs > 1, doc_freqs)
    docs = docs[is_shared]
    run_ids = owners(doc_freqs)[is_shared]
    rows, weights = _sum_token_weights(
        docs, tokens[run_ids], np.ones(len(docs), np.int64)
    )
    return {
        "doc": docs[rows],
        "frequency": doc_freqs[run_ids[rows]],
        "token": tokens[run_ids[rows]],
        "weight": weights,
    }


def _aggregate_token_sets(batches: Batches) -> Batches:
    return (
        _build_set_batch(*cols)
        for payloads in _iter_buckets(batches)
        for cols in _deserialize_columns(payloads, _TOKEN)
    )


def _build_set_batch(
    docs: np.ndarray, frequencies: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    rows, weights = _sum_token_weights(docs, tokens, weights.astype(np.int64))
    entries = {
        "frequency": frequencies[rows].astype(np.int64),
        "token": tokens[rows].view(np.int64),
        "weight": weights,
    }
    order = np.lexsort([entries["token"], entries["frequency"], docs[rows]])
    docs = docs[rows][order]
    starts, lengths = runs(docs)
    sorted_entries = to_struct_array(
        {name: values[order] for name, values in entries.items()}
    )
    token_sets = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), sorted_entries
    )
    n_shared = np.add.reduceat(weights[order], starts)
    return pa.record_batch(
        {"doc_id": docs[starts], "n_shared": n_shared, "tokens": token_sets}
    )


def _sum_token_weights(
    docs: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative row index and the total weight for each (document, token) pair."""
    pair_hashes = mix64(tokens) + docs.view(np.uint64)
    order = np.argsort(pair_hashes)
    starts, _ = runs(pair_hashes[order])
    return order[starts], np.add.reduceat(weights[order], starts)


def _serialize_buckets(
    bucket_keys: np.ndarray, buckets: int, layout: Layout, **columns: np.ndarray
) -> pa.RecordBatch:
    """Serialize ``columns`` into one row per non-empty bucket, as raw bytes in column-major order."""
    bucket_ids = (bucket_keys % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts, lengths = runs(bucket_ids[order])
    serialized = []
    for name, dtype in layout.items():
        offsets = (lengths_to_offsets(lengths) * np.dtype(dtype).itemsize).astype(
            np.int32
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(columns[name].astype(dtype, copy=False)[order]),
        ]
        serialized.append(pa.Array.from_buffers(pa.binary(), len(starts), buffers))
    entries = pc.binary_join_element_wise(*serialized, b"")
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), "entries": entries}
    )


def _iter_buckets(batches: Batches) -> Iterator[Iterator[bytes]]:
    """Group serialized payloads by bucket. The input rows must be sorted by bucket."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), batch["entries"])
    )
    return (
        (entries.as_py() for _, entries in group)
        for _, group in groupby(rows, itemgetter(0))
    )


def _deserialize_columns(
    payloads: Iterator[bytes], layout: Layout, batch_size: float = np.inf
) -> Iterator[list[np.ndarray]]:
    """Deserialize payloads into columns, flushing once at least ``batch_size`` entries are buffered and at the end."""
    offsets = lengths_to_offsets(
        np.array([np.dtype(dtype).itemsize for dtype in layout.values()])
    ).tolist()
    columns = [bytearray() for _ in layout]
    for payload in payloads:
        if len(columns[0]) >= batch_size * offsets[1]:
            yield [*map(np.frombuffer, columns, layout.values())]
            columns = [bytearray() for _ in layout]
        n_entries = len(payload) // offsets[-1]
        for column, start, end in zip(columns, offsets, offsets[1:]):
            column += payload[n_entries * start : n_entries * end]
    yield [*map(np.frombuffer, columns, layout.values())]
