"""Tests for ranking, planning and approval, using a catalog where each duplicate group exercises one rule."""

import csv
from collections import defaultdict
from datetime import timedelta

import hypothesis
import pytest
from hypothesis import strategies as st

from cratewise.operators import approvals, duplicates, planning, ranking
from cratewise.operators.approvals import ApprovalRule
from cratewise.operators.preferences import (
    MAX_INLINE_RULES,
    Preference,
    with_preference_rank,
)
from cratewise.plans import cleanup
from cratewise.plans.cleanup import CleanupPolicy
from cratewise.queries.collection import (
    APPROVAL_RULES,
    create_planned_catalog,
    read_table,
)
from cratewise.schemas import columns
from cratewise.sources.catalog import Catalog
from cratewise.workspace import create_small_df
from tests.helpers import (
    NEW_YEAR,
    assert_same_rows,
    bag,
    make_entry,
    make_table_df,
    make_library,
    list_local_files,
    make_catalog,
    make_member,
    override_conf,
    fail_before_commit,
    values,
)

FILES = [
    (1, "master/deep/x/a.mp3", 100, "preference beats depth"),
    (2, "a.mp3", 100, "preference beats depth"),
    (3, "temp/a.mp3", 100, "preference beats depth"),
    (4, "longfolder/b.wav", 200, "depth beats length"),
    (5, "x/y/b.wav", 200, "depth beats length"),
    (6, "zz/c.flac", 300, "length beats folder order"),
    (7, "aaa/c.flac", 300, "length beats folder order"),
    (8, "B/d.jpg", 400, "capitals sort first"),
    (9, "a/d.jpg", 400, "capitals sort first"),
    (10, "音效/e1.mp3", 500, "length counts characters"),
    (11, "音效/e2.mp3", 500, "length counts characters"),
    (12, "TEMP/e3.mp3", 500, "length counts characters"),
    (13, "f.mp3", 600, "copy in another library"),
    (15, "n1.bin", 700, None),
    (16, "n2.bin", 700, None),
    (17, "s1.bin", 800, "two sizes"),
    (18, "s2.bin", 801, "two sizes"),
    (20, "z1", 0, "empty"),
    (21, "z2", 0, "empty"),
    (22, "q1.bin", 900, ""),
    (23, "q2.bin", 900, ""),
    (24, "u1.bin", None, "no size"),
    (25, "u2.bin", None, "no size"),
]
RANKS_IN_FIRST_LIBRARY = {
    1: 1,
    2: 2,
    3: 3,
    4: 1,
    5: 2,
    6: 1,
    7: 2,
    8: 1,
    9: 2,
    10: 1,
    11: 2,
    12: 3,
    20: 1,
    21: 2,
}

PREFERENCES = [
    Preference(1, "/cleaned", "/cleaned"),
    Preference(2, "/aa/master", "/aa/master"),
]
RULES = [
    ApprovalRule("pair", root="/aa", group_size=2),
    ApprovalRule("scratch", root="/aa", folder="/aa/temp"),
    ApprovalRule("trusted", keeper_root="/cleaned"),
]
POLICY = CleanupPolicy(PREFERENCES, RULES)


def tables(root="/aa", sep="/"):
    entries = [make_entry(*file, root=root, sep=sep, mtime=1.0) for file in FILES] + [
        make_entry(
            14,
            "deep/er/f.mp3",
            600,
            "copy in another library",
            library_id=2,
            root="/cleaned",
            sep=sep,
        ),
        make_entry(
            19, "dir", 100, "preference beats depth", root=root, sep=sep, is_dir=1
        ),
    ]
    members = [make_member(1, "/aa/a.mp3", "x"), make_member(2, "/aa/f.mp3", "y")]
    libraries = [make_library(1, root), make_library(2, "/cleaned")]
    return {"libraries": libraries, "file_entries": entries, "archive_members": members}


def make_review_action(action_id, entry_id, verdict, hour=0, **extra_fields):
    acted_at = NEW_YEAR + timedelta(hours=hour)
    return {
        "action_id": action_id,
        "entry_id": entry_id,
        "verdict": verdict,
        "acted_at": acted_at,
        **extra_fields,
    }


def approved(plan_df):
    return values(plan_df.filter("verify_flag = 1"), "entry_id")


@pytest.fixture
def catalog(spark, tmp_path):
    return make_catalog(spark, tmp_path, **tables())


@pytest.mark.parametrize("root, sep", [("/aa", "/"), ("D:\\aa", "\\")])
def test_rank_entries_applies_sort_keys_in_priority_order(spark, tmp_path, root, sep):
    catalog = make_catalog(spark, tmp_path, **tables(root, sep))
    preferences = [Preference(2, subtree=f"{root}{sep}master")]
    ranked_df = ranking.rank_entries(
        catalog.entries, catalog.libraries, preferences, library_ids=[1], sep=sep
    )
    assert dict(values(ranked_df, "entry_id", "rn")) == RANKS_IN_FIRST_LIBRARY


def test_plan_cleanup_matches_separate_rank_and_plan_steps(catalog):
    one_step_df = planning.plan_cleanup(
        catalog.entries, catalog.libraries, PREFERENCES, as_of=NEW_YEAR
    )
    two_step_df = planning.delete_plan(
        ranking.rank_entries(catalog.entries, catalog.libraries, PREFERENCES), NEW_YEAR
    )
    assert_same_rows(one_step_df.drop("id"), two_step_df.drop("id"))
    assert tuple(
        one_step_df.selectExpr(
            "count(*)", "sum(delete_flag)", "sum(bytes_to_free)"
        ).first()
    ) == (16, 9, 2700)
    assert set(bag(one_step_df.select("created_at", "deleted_at", "error_msg"))) == set(
        bag([(NEW_YEAR, None, None)])
    )


def test_unsafe_groups_are_not_flagged_for_deletion(spark):
    groups = {
        "sound": [(1, "a"), (2, "b"), (3, "b")],
        "alone": [(1, "a")],
        "no keeper": [(2, "a"), (3, "b")],
        "two keepers": [(1, "a"), (1, "b"), (2, "c")],
        "keeper twice": [(1, "a"), (2, "a"), (3, "b")],
        "rank zero": [(0, "a"), (1, "b")],
    }
    rows = [
        (0, 1, 10, digest, rn, path)
        for digest, copies in groups.items()
        for rn, path in copies
    ]
    schema = columns(
        entry_id="long",
        library_id="long",
        size_bytes="long",
        hash_value="string",
        rn="int",
        full_path="string",
    )
    plan_df = planning.delete_plan(create_small_df(spark, rows, schema))
    totals_df = plan_df.groupBy("hash_value", "safety_status").sum()
    assert values(totals_df, "hash_value", "safety_status", "sum(delete_flag)") == [
        ("alone", "OK", 0),
        ("keeper twice", "ERROR_SAME_PATH", 0),
        ("no keeper", "ERROR_NO_KEEP", 0),
        ("rank zero", "OK", 0),
        ("sound", "OK", 2),
        ("two keepers", "ERROR_MULTI_KEEP", 0),
    ]


def test_min_size_excludes_empty_files(catalog):
    plan_df = CleanupPolicy(min_size=1).plan(catalog.entries, catalog.libraries)
    assert values(plan_df, "entry_id") == list(range(1, 15))


def test_each_approval_rule_approves_only_matching_entries(catalog):
    plan_df = cleanup.rebuild_plan(catalog, CleanupPolicy(PREFERENCES))
    libraries_df = catalog.libraries
    assert tuple(planning.approved_totals(plan_df).first()) == (0, None)
    assert approved(approvals.approve_by_group_size(plan_df, libraries_df, "/aa")) == [
        5,
        7,
        9,
        13,
        21,
    ]
    assert approved(
        approvals.approve_by_folder(plan_df, libraries_df, "/aa", "/aa/temp")
    ) == [3, 12]
    assert (
        approved(approvals.approve_by_folder(plan_df, libraries_df, "/aa", "/aa/t_m."))
        == []
    )
    assert approved(approvals.approve_by_keeper(plan_df, libraries_df, "/cleaned")) == [
        13
    ]
    assert (
        approved(approvals.approve_by_keeper(plan_df, libraries_df, "/unknown")) == []
    )
    assert approved(
        cleanup.approve_plan(catalog, [ApprovalRule("empty", where="size_bytes = 0")])
    ) == [21]


def test_first_matching_rule_takes_precedence_and_rules_are_idempotent(catalog):
    plan_df = cleanup.rebuild_plan(catalog, POLICY)
    assert tuple(planning.approved_totals(plan_df).first()) == (7, 2100)
    assert (
        plan_df.filter("entry_id = 13").first().reason
        == "auto: rn>1, single keep per hash; auto-verified: pair"
    )
    assert_same_rows(cleanup.approve_plan(catalog, RULES[::-1]), plan_df)


def test_approval_rule_requires_condition():
    with pytest.raises(ValueError, match="no condition"):
        ApprovalRule("everything")


def test_duplicate_root_resolves_to_lowest_library_id(spark, catalog):
    libraries_df = make_table_df(
        spark, "libraries", [make_library(2, "/twice"), make_library(1, "/twice")]
    )
    assert set(
        values(
            approvals.filter_by_library(catalog.entries, libraries_df, "/twice"),
            "library_id",
        )
    ) == {1}
    assert approvals.filter_by_library(
        catalog.entries, libraries_df, "/unknown"
    ).isEmpty()


def test_review_decisions_persist_and_override_rules(spark, catalog):
    cleanup.rebuild_plan(catalog, POLICY)
    rows = [
        make_review_action(1, 5, "reject", 1),
        make_review_action(2, 2, "approve"),
        make_review_action(3, 1, "approve"),
        make_review_action(4, 99, "approve"),
    ]
    actions_df = make_table_df(spark, "review_actions", rows)
    merged_df = cleanup.merge_decisions(catalog, actions_df)
    assert approved(merged_df) == [2, 3, 7, 9, 12, 13, 21]
    inapplicable_decisions = values(
        catalog.read("unusable_decisions"), "entry_id", "problem"
    )
    assert inapplicable_decisions == [(1, "not_flagged"), (99, "not_planned")]
    assert_same_rows(cleanup.merge_decisions(catalog, actions_df), merged_df)
    assert_same_rows(cleanup.approve_plan(catalog, RULES), merged_df)
    stale_actions_df = make_table_df(
        spark, "review_actions", [make_review_action(0, 5, "approve")]
    )
    assert_same_rows(cleanup.merge_decisions(catalog, stale_actions_df), merged_df)


def test_incomplete_rank_swap_is_reported_as_unsafe(spark, catalog):
    rows = [
        make_review_action(1, 5, "set_rank", new_rn=1),
        make_review_action(2, 6, "set_rank", new_rn=2),
        make_review_action(3, 7, "set_rank", new_rn=1),
    ]
    plan_df = cleanup.rebuild_plan_with_edits(
        catalog, make_table_df(spark, "review_actions", rows), POLICY
    )
    unsafe_rows = values(catalog.read("unsafe_groups"), "entry_id", "safety_status")
    assert unsafe_rows == [(4, "ERROR_MULTI_KEEP"), (5, "ERROR_MULTI_KEEP")]
    assert values(plan_df.filter("edited = 1"), "entry_id", "delete_flag") == [
        (5, 0),
        (6, 1),
        (7, 0),
    ]


def test_interrupted_rebuild_preserves_approved_plan(spark, catalog):
    before_df = cleanup.rebuild_plan(catalog, POLICY)
    with fail_before_commit():
        cleanup.rebuild_plan(catalog)
    reopened_catalog = Catalog(spark, catalog.path)
    assert_same_rows(reopened_catalog.plan, before_df)
    assert approved(cleanup.rebuild_plan(reopened_catalog)) == []


def test_deletion_lists_contain_only_entries_confirmed_by_rescan(spark, catalog):
    cleanup.rebuild_plan(catalog, POLICY)
    sighting_rows = [
        {**row, "sighting_id": row["id"], "scan_no": 1, "seen_at": NEW_YEAR}
        for row in tables()["file_entries"]
        if row["id"] in (4, 5, 7, 13)
    ]
    checked_df = cleanup.export_deletion_lists(
        catalog, make_table_df(spark, "scan_sightings", sighting_rows)
    )
    verdicts = dict(values(checked_df, "entry_id", "verdict"))
    assert (verdicts[5], verdicts[7], verdicts[13]) == ("safe", "unsafe", "unverified")
    assert values(catalog.read("deletion_lists"), "library_id", "full_path") == [
        (1, "/aa/x/y/b.wav")
    ]
    assert list_local_files(catalog.location("deletion_lists"), "library_id=1/*.csv")


def test_deletion_outcomes_are_recorded_and_applied_to_next_plan(spark, catalog):
    cleanup.rebuild_plan(catalog, POLICY)
    attempts = [
        (3, "locked"),
        (3, None),
        (3, "gone"),
        (2, None),
        (5, ""),
        (99, None),
        (10, None),
    ]
    rows = [
        {"event_id": event_id, "entry_id": entry_id, "ts": NEW_YEAR, "error_msg": error}
        for event_id, (entry_id, error) in enumerate(attempts)
    ]
    log_df = make_table_df(spark, "deletion_log", rows + rows)
    merged_df = cleanup.merge_outcomes(catalog, log_df)
    attempted_df = merged_df.filter("attempts > 0").select(
        "entry_id", "attempts", "deleted_at", "error_msg"
    )
    assert_same_rows(attempted_df, [(3, 3, NEW_YEAR, "gone"), (5, 1, None, "")])
    unexpected_deletions = values(
        catalog.read("stray_deletions"), "entry_id", "problem"
    )
    assert unexpected_deletions == [
        (2, "not_approved"),
        (10, "not_approved"),
        (99, "not_planned"),
    ]
    assert_same_rows(cleanup.merge_outcomes(catalog, log_df), merged_df)

    ranks = dict(
        values(cleanup.replan_after_cleanup(catalog, log_df, POLICY), "entry_id", "rn")
    )
    assert 1 not in ranks and ranks[11] == 1
    assert values(catalog.members, "id") == [2]
    assert not {2, 3, 10} & set(values(catalog.entries, "id"))
    assert_same_rows(catalog.read("previous_plan"), merged_df)


def test_joined_and_inlined_preference_rules_produce_same_ranks(spark, odd_dir):
    rules_df = read_table(spark, odd_dir, "folder_preferences")
    padding_rules = [
        {"rule_no": 1000 + i, "pref_rank": 7, "subtree": f"Q:\\{i}"}
        for i in range(MAX_INLINE_RULES)
    ]
    files_df = duplicates.with_file_location(
        read_table(spark, odd_dir, "file_entries"),
        read_table(spark, odd_dir, "libraries"),
        "\\",
    )
    joined_df = with_preference_rank(
        files_df,
        rules_df.union(make_table_df(spark, "folder_preferences", padding_rules)),
        "\\",
    )
    assert_same_rows(joined_df, with_preference_rank(files_df, rules_df, "\\"))
    assert set(values(joined_df, "pref_rank")) == {2, 3, 99, 120}


def test_exports_are_globally_sorted_across_part_files(spark, sample_dir):
    catalog = create_planned_catalog(spark, sample_dir)
    cleanup.rebuild_duplicates(catalog)
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        cleanup.export_review_report(catalog)
        cleanup.export_duplicate_report(catalog)
    for table, secondary_key in (
        ("review_list", "full_path"),
        ("duplicate_report", "filename"),
    ):
        part_files = list_local_files(catalog.location(table))
        sort_keys = []
        for part_file in part_files:
            with part_file.open(newline="", encoding="utf-8") as csv_file:
                sort_keys += [
                    (row["hash_value"], row[secondary_key])
                    for row in csv.DictReader(csv_file)
                ]
        assert len(part_files) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("size", [20, 1001])
def test_review_sample_is_unbiased_and_deterministic(spark, data_root, size):
    catalog = create_planned_catalog(spark, str(data_root / "sf0.1"), APPROVAL_RULES)
    sample_df = cleanup.export_review_sample(catalog, size, seed=3)
    assert_same_rows(
        approvals.sample_for_review(catalog.plan.repartition(5), size, seed=3),
        sample_df,
    )
    assert bag(approvals.sample_for_review(catalog.plan, size, seed=4)) != bag(
        sample_df
    )

    populations = defaultdict(list)
    samples = defaultdict(list)
    for library_id, entry_id in values(
        catalog.plan.filter("verify_flag = 1"), "library_id", "entry_id"
    ):
        populations[library_id].append(entry_id)
    for row in sample_df.orderBy("draw_no").collect():
        samples[row.library_id].append(row)
    lower_half_flags = []
    for library_id, population in populations.items():
        sampled_rows, expected_size = samples[library_id], min(size, len(population))
        assert [row.draw_no for row in sampled_rows] == list(
            range(1, expected_size + 1)
        )
        assert (
            len({row.entry_id for row in sampled_rows} & set(population))
            == expected_size
        )
        assert {(row.population, row.weight) for row in sampled_rows} == {
            (len(population), len(population) / expected_size)
        }
        if len(population) > 2 * size:
            lower_half_flags += [
                row.entry_id < population[len(population) // 2] for row in sampled_rows
            ]
    assert 0.4 < sum(lower_half_flags) / len(lower_half_flags) < 0.6


random_files = st.tuples(
    st.sampled_from(["a", "b", "temp/a", "master/x/a"]),
    st.sampled_from([None, 0, 5, 5, 5]),
    st.sampled_from([None, "", "x", "y", "z"]),
    st.sampled_from([(1, "/aa"), (2, "/cleaned"), (3, "/aa"), (4, "/unknown")]),
)


@hypothesis.settings(max_examples=12, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(random_files, min_size=6, max_size=20))
def test_plan_never_deletes_last_copy(spark, files):
    rows = [
        make_entry(entry_id, path, size, digest, *library)
        for entry_id, (path, size, digest, library) in enumerate(files)
    ]
    libraries_df = make_table_df(
        spark,
        "libraries",
        [make_library(1, "/aa"), make_library(2, "/cleaned"), make_library(3, "/aa")],
    )
    groups = defaultdict(list)
    for row in POLICY.plan(
        make_table_df(spark, "file_entries", rows), libraries_df
    ).collect():
        groups[row.hash_value].append(row)
    for group in groups.values():
        (keeper,) = (row for row in group if row.is_keep)
        assert sorted(row.rn for row in group) == list(range(1, len(group) + 1))
        assert all(
            row.full_path != keeper.full_path for row in group if row.delete_flag
        )
        assert all(row.verify_flag <= row.delete_flag for row in group)
        retained_bytes = sum(row.size_bytes for row in group if not row.delete_flag)
        assert (
            retained_bytes + sum(row.bytes_to_free for row in group)
            == keeper.group_bytes_total
        )
