"""Results of on-disk file comparisons, keyed by entry pair so they can be reused across plans.

A comparison identifies its entries as ``low_id`` and ``high_id``, regardless of which was the keeper, and records the
catalog state of each. It remains valid until either entry changes or the pair is compared again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.skew import lookup_join
from cratewise.workspace import materialize

PAIR_KEYS = ["low_id", "high_id"]

_ENTRY_ID_COLUMNS = ["entry_id", "keeper_entry_id"]


def verdicts_to_comparisons(verdicts: DataFrame, entries: DataFrame) -> DataFrame:
    """Convert copy/keeper verdicts to comparison records, dropping unavailable copies as inconclusive."""
    pairs = _with_pair_keys(verdicts.filter("verdict != 'copy_unavailable'")).select(
        *PAIR_KEYS, "verdict"
    )
    return _with_file_states(pairs, entries)


def unproven_copies(
    plan: DataFrame, comparisons: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the ``entry_id`` of each flagged row affected by a failed comparison that is still valid.

    When two files differ, either may be corrupt, and a later plan may pair either with a third file. A row is therefore
    suspect if it or its keeper has failed any comparison, unless that exact pair was verified as identical.
    """

    def drop_stale(df: DataFrame) -> DataFrame:
        return _with_file_states(
            df.withColumnRenamed("states", "compared"), entries
        ).filter("compared = states")

    failed_pairs = drop_stale(materialize(comparisons.filter("verdict != 'identical'")))
    suspect_ids = materialize(
        failed_pairs.select(F.explode(F.array(*PAIR_KEYS)).alias("suspect")).distinct()
    )
    pair_members = plan.filter("delete_flag = 1").select(
        *_ENTRY_ID_COLUMNS, F.explode(F.array(*_ENTRY_ID_COLUMNS)).alias("suspect")
    )
    suspect_pairs = materialize(
        _with_pair_keys(
            lookup_join(pair_members, suspect_ids, ["suspect"], "left_semi")
            .drop("suspect")
            .distinct()
        )
    )
    verified_pairs = drop_stale(
        materialize(
            comparisons.filter("verdict = 'identical'").join(
                suspect_pairs, PAIR_KEYS, "left_semi"
            )
        )
    )
    return suspect_pairs.join(verified_pairs, PAIR_KEYS, "left_anti").select("entry_id")


def _with_pair_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "low_id": F.least(*_ENTRY_ID_COLUMNS),
            "high_id": F.greatest(*_ENTRY_ID_COLUMNS),
        }
    )


def _with_file_states(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    states = entries.select(
        "id", F.xxhash64("full_path", "size_bytes", "mtime", "hash_value")
    )
    for join_key in PAIR_KEYS:
        pairs = lookup_join(
            pairs, states.toDF(join_key, f"{join_key}_state"), [join_key], "left"
        )
    return pairs.withColumn("states", F.array("low_id_state", "high_id_state")).drop(
        "low_id_state", "high_id_state"
    )
