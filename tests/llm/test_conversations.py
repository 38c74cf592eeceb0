"""Tests for conversation repair. All chat turns are synthetic, and many are deliberately malformed."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from cratewise.llm.conversations import repair_conversations, repair_report
from cratewise.llm.role_grammar import EditCosts, RoleParser
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, override_conf, values
from tests.llm.corpus import make_long_text, with_clashing_columns

# Valid next roles for each role. The empty string is the start state.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, columns(conv_id="long", turn="long", role="string", text="string")
    )


def find_min_cost_repair(rows):
    """Return the cheapest (cost, audit, lines) for (role, text, fault) rows, using backward dynamic programming."""
    best = {"": (0, "", ()), "a": (0, "", ())}
    for row in [None, *reversed(rows)]:
        if row:
            (role, text, fault), suffix_best, best = row, best, {}
            for prev_role, next_roles in ROLE_TRANSITIONS.items():
                edits = [(3, "D", (), prev_role)]
                for next_role in next_roles * (fault in (None, "truncated")):
                    edits += [(bool(fault), "K", (f"{role}:{text}",), next_role)] * (
                        role[:1] == next_role
                    )
                    edits += [
                        (
                            2 + bool(fault),
                            "R",
                            (f"{ROLE_NAMES.get(next_role)}:{text}",),
                            next_role,
                        )
                    ] * (next_role in ROLE_NAMES)
                best[prev_role] = min(
                    tuple(a + b for a, b in zip(edit, suffix_best[next_role]))
                    for *edit, next_role in edits
                )
        for prev_role in [*ROLE_TRANSITIONS] * 2:
            if suffix := best.get(next_role := ROLE_TRANSITIONS[prev_role][-1]):
                insertion = (
                    2 + suffix[0],
                    "I" + suffix[1],
                    (f"{ROLE_NAMES[next_role]}:", *suffix[2]),
                )
                best[prev_role] = min(best.get(prev_role, insertion), insertion)
    return best[""]


def brute_force_report(conv_id, rows):
    """Compute the expected repair report for one conversation's (turn, role, text) rows."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    classified_rows, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else None if last_char in ".!?" else "truncated"
            )
        )
        classified_rows.append((role, text, fault))
        seen.add((role, text))
    turn_numbers = {turn for turn, *_ in rows} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(fault == name for *_, fault in classified_rows)
        for name in ("blank", "duplicate", "truncated")
    ]
    n_invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, lines = find_min_cost_repair(classified_rows)
    return (
        conv_id,
        n_missing_turns,
        *fault_counts,
        n_invalid_transitions,
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def random_chats(sizes):
    rng = random.Random(len(sizes))
    roles = ["user", "assistant"] * 4 + ["system", "tool", "us", "", None]

    def make_turn(size):
        text = rng.choice(
            [
                None,
                " \n",
                *(
                    f"é{rng.randrange(size)}{suffix}"
                    for suffix in (".", "? ", "!", ".\v", "", ".x")
                ),
            ]
        )
        return rng.choice([None, *range(-2, 2 * size)]), rng.choice(roles), text

    return {
        conv_id or None: [make_turn(size) for _ in range(size)]
        for conv_id, size in enumerate(sizes)
    }


def flatten_chats(chats):
    return [(conv_id, *row) for conv_id, rows in chats.items() for row in rows]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=2, insert=1, truncated=0)]
)
def test_parser_finds_min_cost_edit_script(costs):
    parser = RoleParser(costs)
    inserts = [(0, "", ""), (costs.insert, "I", "u"), (costs.insert, "I", "a")]
    inserts += [(2 * costs.insert, "II", "ua")]
    for symbols in (
        "".join(symbols)
        for size in range(4)
        for symbols in product("suaxU-", repeat=size)
    ):
        edit_choices = [inserts]
        for symbol in symbols:
            truncation_cost = costs.truncated * symbol.isupper()
            keep_edits = [
                (truncation_cost, "K", symbol.lower()),
                *((costs.rerole + truncation_cost, "R", role) for role in "ua"),
            ]
            edit_choices += [
                [(costs.delete, "D", ""), *keep_edits * (symbol != "-")],
                inserts,
            ]
        scripts = [(0, "", "")]
        for edits in edit_choices:
            scripts = [
                tuple(a + b for a, b in zip(script, edit))
                for script in scripts
                for edit in edits
            ]
            scripts = [
                script for script in scripts if re.fullmatch("s?(ua)*u?", script[2])
            ]
        expected = min(
            script for script in scripts if re.fullmatch("(s?(ua)+)?", script[2])
        )
        assert parser.parse(symbols)[parser.accepted][:3] == expected


@pytest.mark.parametrize(
    "part_rows, chosen_settings", [(1000, {}), (3, LARGE_SCALE_CONF)]
)
def test_report_matches_brute_force_regardless_of_partitioning(
    spark, part_rows, chosen_settings
):
    chats = random_chats([30, 70, *(1 + i % 11 for i in range(300))])
    with override_conf(spark, chosen_settings):
        report_df = repair_report(
            make_turns_df(spark, flatten_chats(chats)), part_rows=part_rows
        )
        assert_same_rows(
            report_df, [brute_force_report(*chat) for chat in chats.items()]
        )


def test_large_conversation_repair_is_distributed_across_tasks(spark):
    chats = random_chats([3000])
    with override_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "8"}
    ):
        repaired_df = repair_conversations(
            make_turns_df(spark, flatten_chats(chats)), part_rows=64
        )
        rows = repaired_df.withColumn("task", F.spark_partition_id()).collect()
    lines = [
        f"{row.role}:{row.text}"
        for row in sorted(rows, key=lambda row: (row.part, row.place))
    ]
    assert (
        hashlib.sha256("\n".join(lines).encode()).hexdigest()
        == brute_force_report(None, chats[None])[-1]
    )
    assert len({row.task for row in rows}) > 4


def test_handles_edge_case_rows_and_long_texts(spark):
    text = f"{make_long_text()}."
    rows = [
        (1, 0, "system", "Be brief."),
        *[(1, 1, "user", text)] * 2,
        (1, 3, None, "Yes!"),
        (1, 4, "user", "So?"),
    ]
    turns_df = with_clashing_columns(
        make_turns_df(spark, [*rows, (2, None, None, None)])
    ).selectExpr("*", "0 AS part", "0 AS end")
    assert values(
        repair_conversations(turns_df),
        "conv_id",
        "part",
        "place",
        "role",
        "text",
        "edit",
        "turn",
    ) == [
        (1, 0, 0, "system", "Be brief.", "K", 0),
        (1, 0, 1, "user", text, "K", 1),
        (1, 0, 2, "assistant", "Yes!", "R", 3),
        (1, 0, 3, "user", "So?", "K", 4),
        (1, 0, 4, "assistant", "", "I", None),
    ]
    assert values(repair_report(turns_df, part_rows=8), "conv_id", "cost", "audit") == [
        (1, 7, "KKDRKI"),
        (2, 3, "D"),
    ]
    assert (
        repair_report(make_turns_df(spark, [])).isEmpty()
        and repair_conversations(make_turns_df(spark, [])).isEmpty()
    )
