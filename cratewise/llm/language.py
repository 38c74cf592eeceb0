"""Language identification by cross-parsing (Ziv and Merhav, IEEE Transactions on Information Theory, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, which a suffix automaton
finds in one step per byte. Encoding a phrase costs about log2 of the reference size in bits, so the phrase count,
scaled by that cost, estimates the cross entropy. The language that needs the fewest bits is predicted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cratewise.llm.arrays import lengths_to_offsets, owners, concat_ranges
from cratewise.llm.frames import (
    PortableBroadcast,
    temp_column_name,
    shuffle_partition_count,
    to_valid_utf8,
)
from cratewise.llm.texts import (
    Words,
    iter_block_slices,
    map_text_blocks,
    to_struct_array,
)
from cratewise.workspace import materialize

UNDETERMINED = "und"

# Texts are split into lanes of this many bytes so that thousands can be parsed in one vectorised pass. The last bytes
# of a lane almost always determine the start state of the next.
_LANE_BYTES = 256
_WARMUP_BYTES = 64
_PARSE_BLOCK_BYTES = 16 << 20
_PADDING = 0
_PREDICTION_SCHEMA = "bits double, place long, lang string, odds double, size long"


@dataclass(frozen=True)
class LanguageAutomaton:
    """The suffix automaton of a language's reference text. ``edges`` holds (source state, byte, target state) rows."""

    lang: str
    reference_bytes: int
    edges: np.ndarray

    @property
    def bits_per_phrase(self) -> float:
        """The cost of encoding a phrase as either a position in the reference or a literal byte."""
        return math.log2(self.reference_bytes + 256)

    def count_phrases(
        self, steps: np.ndarray, is_continuation: np.ndarray
    ) -> np.ndarray:
        """Count the phrases that start in each lane (a column of ``steps``).

        ``is_continuation`` marks lanes that continue the previous lane's text. All lanes are parsed at once, each from
        a speculative start state. If the previous lane ends in a different state, lanes are re-parsed byte by byte
        until the states agree, so the counts equal those of a sequential parse of the full text.
        """
        symbols, table, root = self._transitions()

        def parse(
            rows: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros(len(states), np.int32)
            for step in rows:
                states = table.take(states + symbols.take(step))
                phrase_counts += states < root
            return phrase_counts, states

        _, warmup_states = parse(
            steps[-_WARMUP_BYTES:], np.full(len(is_continuation), root, np.int32)
        )
        start_states = np.where(is_continuation, np.roll(warmup_states, 1), root)
        phrase_counts, end_states = parse(steps, start_states)
        transitions = memoryview(table)
        for lane in np.flatnonzero(
            is_continuation & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                lane < len(start_states)
                and is_continuation[lane]
                and start_states[lane] != end_states[lane - 1]
            ):
                state, count = int(end_states[lane - 1]), 0
                for symbol in symbols.take(steps[:, lane]).tolist():
                    state = transitions[state + symbol]
                    count += state < root
                start_states[lane], phrase_counts[lane], end_states[lane] = (
                    end_states[lane - 1],
                    count,
                    state,
                )
                lane += 1
        return phrase_counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column mapping, the dense transition table and the root state. States are row offsets.

        When a phrase can't be extended, the table moves to a copy of the state that the byte reaches from the root.
        The copies are stored before the root, so a single comparison detects a new phrase. Padding resets to the root.
        """
        source, byte, target = self.edges.T
        alphabet = np.unique(byte)
        width = len(alphabet) + 2
        symbols = np.ones(256, np.int32)
        symbols[_PADDING], symbols[alphabet] = 0, np.arange(2, width)
        table = np.tile(np.arange(width, dtype=np.int32), (width + target.max() + 1, 1))
        table[:, 0] = width
        non_root = source > 0
        table[width + source[non_root], symbols[byte[non_root]]] = (
            width + target[non_root]
        )
        table[symbols[byte[~non_root]]] = table[width + target[~non_root]]
        table *= width
        return symbols, table.ravel(), width * width


def fit_languages(
    labelled: DataFrame, max_rows: int = 1000, max_bytes: int = 150_000
) -> list[LanguageAutomaton]:
    """Build one automaton (about 4 MB) per ``lang`` from a sample of its untruncated texts.

    The sample has at most ``max_rows`` distinct texts and ends with the one that reaches ``max_bytes``. Sampling is
    hash-based, so duplicates and row order have no effect. It favours short texts, which keeps one long text from
    filling the sample when others are available. Rows with a NULL language or no letters are ignored.
    """
    texts = labelled.select(
        F.col("lang").cast("string"), to_valid_utf8("text").alias("text")
    ).dropna()
    texts = texts.withColumn("lot", F.xxhash64("text"))
    candidates = texts.filter(F.col("text").rlike(r"\p{L}")).selectExpr(
        "lang", "lot", "octet_length(text) AS size"
    )
    priority = F.expr(
        f"struct(size > {max_bytes}, (lot / pow(2, 64) + 0.5) * size, lot, size)"
    )
    # Pre-aggregate to the best text per hash bucket, so a task receives at most ``max_rows`` rows per language.
    buckets = candidates.groupBy("lang", F.pmod("lot", max_rows)).agg(
        F.min(priority).alias("best")
    )
    window = Window.partitionBy("lang").orderBy("best")
    size = F.col("best.size")
    ranked = buckets.withColumns(
        {"rank": F.row_number().over(window), "before": F.sum(size).over(window) - size}
    )
    ranked_keys = ranked.select("lang", "best.lot", "best.size", "rank", "before")
    sample_keys = materialize(
        ranked_keys.filter(f"rank = 1 OR before < {max_bytes} AND size <= {max_bytes}")
    )
    sample = (
        texts.join(sample_keys, ["lang", "lot"])
        .distinct()
        .repartition(shuffle_partition_count(texts), "lang")
    )
    rows = (
        sample.groupBy("lang")
        .applyInArrow(_build_language_automaton, "lang string, size long, edges binary")
        .collect()
    )
    return [
        LanguageAutomaton(lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
        for lang, size, edges in sorted(rows)
        if size
    ]


def identify_language(
    docs: DataFrame, automata: Sequence[LanguageAutomaton], per_pass: int = 32
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1 and its ``bits_per_byte``, computed from the full ``text``.

    Existing columns with those names are overwritten, and there is no shuffle. Case, digits and punctuation are
    ignored. Ties go to the first automaton. A text that is NULL or has no letters gets ``und`` with score 0, as does
    every text if ``automata`` is empty. Duplicate rows get the same prediction. Each text must fit in a task's memory.

    At most ``per_pass`` automata are broadcast per pass over the texts. The number of passes doesn't affect the result.
    """
    preds_col = temp_column_name("verdicts")
    mean_cost = sum(automaton.bits_per_phrase for automaton in automata) / max(
        len(automata), 1
    )
    docs = docs.withColumn(
        preds_col, F.array().cast(ArrayType(StructType.fromDDL(_PREDICTION_SCHEMA)))
    )
    for start in range(0, len(automata), per_pass):
        predict = partial(
            _predict_best_language,
            PortableBroadcast(docs.sparkSession, automata[start : start + per_pass]),
            start,
            mean_cost,
        )
        prediction = map_text_blocks(
            "text", predict, _PREDICTION_SCHEMA, _PARSE_BLOCK_BYTES
        )
        docs = (materialize(docs) if start else docs).withColumn(
            preds_col, F.array_append(preds_col, prediction)
        )
    best = F.array_min(F.filter(preds_col, lambda prediction: prediction["size"] > 0))
    odds = F.aggregate(
        preds_col,
        F.lit(0.0),
        lambda acc, x: acc + x.odds * F.exp((best.bits - x.bits) / mean_cost),
    )
    output_columns = {
        "lang_pred": F.coalesce(best.lang, F.lit(UNDETERMINED)),
        "score": F.coalesce(F.try_divide(F.lit(1.0), odds), F.lit(0.0)),
        "bits_per_byte": F.coalesce(best.bits / best["size"], F.lit(0.0)),
    }
    return docs.withColumns(output_columns).drop(preds_col)


def _predict_best_language(
    shared: PortableBroadcast, first: int, price: float, texts: pa.Array
) -> pa.StructArray:
    """Return the language in this batch with the fewest ``bits`` per text, and the batch's ``odds`` relative to it.

    ``first`` is the index of the batch's first automaton, and ``price`` is the mean bits per phrase over all automata.
    """
    automata = shared.value
    lanes, sizes = map(
        np.concatenate,
        zip(*(_pad_to_lanes(texts[block]) for block in iter_block_slices(texts))),
    )
    n_lanes = -(-sizes // _LANE_BYTES)
    steps = np.ascontiguousarray(lanes.T)
    is_continuation = concat_ranges(np.zeros_like(n_lanes), n_lanes) > 0
    phrase_counts = [
        np.diff(
            lengths_to_offsets(a.count_phrases(steps, is_continuation))[
                lengths_to_offsets(n_lanes)
            ]
        )
        for a in automata
    ]
    bits = phrase_counts * np.array([[a.bits_per_phrase] for a in automata])
    min_bits = bits.min(axis=0)
    best_idx = bits.argmin(axis=0)
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    langs = pa.array([a.lang for a in automata]).take(best_idx)
    odds = np.exp((min_bits - bits) / price).sum(axis=0)
    return to_struct_array(
        {
            "bits": min_bits,
            "place": first + best_idx,
            "lang": langs,
            "odds": odds,
            "size": sizes * has_letter,
        }
    )


def _pad_to_lanes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's space-terminated words padded to whole lanes, and each text's unpadded size in bytes."""
    words = Words.folded(texts, digits=False)
    lengths = words.ends - words.starts
    unpadded_offsets = lengths_to_offsets(lengths + 1)
    sizes = np.diff(unpadded_offsets[words.bounds])
    padding_before = lengths_to_offsets(-sizes % _LANE_BYTES)
    padded_offsets = unpadded_offsets[:-1] + padding_before[owners(words.counts)]
    lanes = np.full(sizes.sum() + padding_before[-1], _PADDING, np.uint8)
    lanes[concat_ranges(padded_offsets, lengths)] = words.data[
        concat_ranges(words.starts, lengths)
    ]
    lanes[padded_offsets + lengths] = ord(" ")
    return lanes.reshape(-1, _LANE_BYTES), sizes


def _build_language_automaton(sample: pa.Table) -> pa.Table:
    lanes, _ = _pad_to_lanes(sample.sort_by("rank")["text"].combine_chunks())
    reference = lanes[lanes != _PADDING].tobytes()
    edges = build_suffix_automaton(reference).tobytes()
    return pa.table(
        {"lang": sample["lang"][:1], "size": [len(reference)], "edges": [edges]}
    )


def build_suffix_automaton(reference: bytes) -> np.ndarray:
    """Return the edges of the suffix automaton, whose paths from state 0 spell all substrings (Blumer et al., 1985)."""
    transitions: list[dict[int, int]] = [{}]
    link, depth, last = [-1], [0], 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, state_depth: int
    ) -> int:
        transitions.append(state_transitions)
        link.append(suffix_link)
        depth.append(state_depth)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, depth[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = link[state]
        if state < 0:
            continue
        target = link[last] = transitions[state][byte]
        if depth[target] > depth[state] + 1:
            link[target] = link[last] = clone = add_state(
                dict(transitions[target]), link[target], depth[state] + 1
            )
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = link[state]
    return np.array(
        [
            (state, *edge)
            for state, edges in enumerate(transitions)
            for edge in edges.items()
        ],
        np.int32,
    )
