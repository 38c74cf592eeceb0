import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cratewise.llm import tokens
from cratewise.llm.bin_completion import (
    best_fit_decreasing,
    bins_used,
    complete_bins,
    bin_count_lower_bound,
)
from cratewise.llm.packing import assemble_sequences, pack_pieces
from cratewise.llm.tokens import tokenize_and_chunk
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_text,
    random_text,
    with_clashing_columns,
)


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def length_histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def brute_force_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*bin_loads[:i], load + length, *bin_loads[i + 1 :])))
            for bin_loads in packings
            for i, load in enumerate((*bin_loads, 0))
            if load + length <= capacity
        }
    return min(map(len, packings))


def assert_valid_packing(packing, lengths, capacity):
    packed_counts = Counter()
    for pattern, n_bins in packing:
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            packed_counts[length] += count * n_bins
    assert packed_counts == Counter(lengths)


@hypothesis.settings(
    deadline=None, max_examples=300, suppress_health_check=list(hypothesis.HealthCheck)
)
@hypothesis.given(st.lists(st.integers(1, 20) | st.integers(4, 9), max_size=11))
def test_bin_completion_is_optimal_on_small_inputs(lengths):
    packing = complete_bins(length_histogram(lengths, 20), max_nodes=10**6)
    assert_valid_packing(packing, lengths, 20)
    assert (
        bin_count_lower_bound(length_histogram(lengths, 20))
        <= bins_used(packing)
        == brute_force_bin_count(lengths, 20)
    )


def test_bin_completion_improves_on_best_fit_with_large_item_counts():
    counts = length_histogram([4, 4, 3, 3, 3, 3], 10) * 3 * 10**9
    assert (
        bins_used(best_fit_decreasing(counts))
        == bins_used(complete_bins(counts, max_nodes=0))
        == 7 * 10**9
    )
    assert bins_used(complete_bins(counts, max_nodes=100)) == 6 * 10**9


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_distinct_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(3)
    fragments = [
        *"  \n\n\t\r.,'s1é雨😀\u00a0\u2003\u3000\u0085\u1680\u205f\x1c\0",
        "the",
        "'ll",
        "...",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    actual = []
    encoder = tokens._Encoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"))
    for _, token_ids, counts in encoder.encode(pa.array(texts)):
        actual += [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, np.cumsum(counts)[:-1])
        ]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [counts.tolist() for *_, counts in encoder.encode(pa.array([None, ""]))] == [
        [0, 0]
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [
        *EDGE_CASE_TEXTS,
        make_long_text(20_000),
        "a" + " a" * 62,
        *["same length"] * 150,
    ]
    texts += [random_text(rng, rng.randrange(60)) for _ in range(300)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    pieces_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, rows)), tokenizer_file(), 64, end_id=2
    )
    packed_df = pack_pieces(with_clashing_columns(pieces_df), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row["rank"] == row["a.b"] == "mine"
        )
        sequence_lengths[row.sequence_id] += row.length
        actual[
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        ] += 1
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(reversed(range(len(token_ids), 0, -64))):
            expected[
                doc_id, piece, max(end - 64, 0), *token_ids[max(end - 64, 0) : end]
            ] += 1
    assert actual == expected
    assert max(sequence_lengths.values()) == 64
    assert (
        len(sequence_lengths)
        <= bin_count_lower_bound(
            length_histogram([len(key) - 3 for key in expected.elements()], 64)
        )
        + 2
    )


def test_pack_pieces_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), tokenizer_file(), 64, 2), 64
    ).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(5, 65, NULL)) AS length"
            ),
            64,
        )
