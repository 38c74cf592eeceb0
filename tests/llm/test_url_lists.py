"""Tests for URL list filtering, using synthetic hosts and lists."""

import random
from urllib.parse import urlsplit

import pytest

from cratewise.llm.url_lists import filter_captures
from cratewise.schemas import columns
from cratewise.workspace import create_small_df
from tests.helpers import LARGE_SCALE_CONF, override_conf
from tests.llm.corpus import (
    assert_passed_through,
    collect_sorted,
    with_clashing_columns,
)

ENTRY_SCHEMA = columns(
    list_name="string",
    pattern="string",
    action="string",
    listed_at="long",
    expires_at="long",
)
ACTION_PRIORITY = {"remove": 0, "allow": 1, "block": 2}
NO_EXPIRY = float("inf")


def make_captures_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return create_small_df(
        spark, rows_with_ids, columns(page_id="long", url="string", fetched_at="long")
    )


def split_url(url):
    parts = urlsplit(url if "//" in url else f"//{url}")
    labels = (parts.hostname or "").split(".")
    return tuple(filter(None, labels)), tuple(filter(None, parts.path.split("/")))


def brute_force_verdict(url, fetched_at, entries):
    if url is None or fetched_at is None:
        return False, 0
    (host, path), latest = split_url(url), {}
    for list_name, pattern, action, listed_at, expires_at in entries:
        if (
            pattern
            and action in ACTION_PRIORITY
            and listed_at is not None
            and listed_at <= fetched_at
        ):
            labels, segments = split_url(pattern)
            if host[-len(labels) :] == labels and path[: len(segments)] == segments:
                entry, key = (
                    listed_at,
                    ACTION_PRIORITY[action],
                    expires_at or NO_EXPIRY,
                ), (list_name, len(labels), len(segments))
                latest[key] = max(latest.get(key, entry), entry)
    active = [
        (*key[1:], priority)
        for key, (_, priority, expiry) in latest.items()
        if priority and fetched_at < expiry
    ]
    return bool(active) and max(active)[-1] == ACTION_PRIORITY["block"], len(active)


@pytest.mark.parametrize("overrides", [{}, LARGE_SCALE_CONF])
def test_verdicts_match_brute_force(spark, overrides):
    rng = random.Random(12)
    patterns = ["a.test"] * 5 + [
        "A.test.",
        "www.a.test",
        "a.test/x",
        "http://a.test/x/y/",
        "b.test/X",
        "",
        None,
    ]
    actions = ["block", "block", "allow", "remove", "unknown", None]
    days = [None, *range(1, 30)]
    pools = ["one", None], patterns, actions, days, days + [None] * 30
    entries = [tuple(map(rng.choice, pools)) for _ in range(150)]
    hosts = ["a.test"] * 4 + [
        "user@WWW.a.test:80",
        "aa.test",
        "b.test",
        "a.test.c.test",
    ]
    paths = ["", "/x", "/x/y?q=/z", "/xy", "/X#a", "/x" * 20_000]
    rows = [
        (f"https://{rng.choice(hosts)}{rng.choice(paths[:-1])}", rng.choice(days))
        for _ in range(500)
    ]
    rows += [(None, 5), ("", 5), ("not a url", 5), (f"https://a.test{paths[-1]}", 20)]
    with override_conf(spark, overrides):
        result_df = filter_captures(
            with_clashing_columns(make_captures_df(spark, rows)),
            create_small_df(spark, entries * 2, ENTRY_SCHEMA),
        )
        actual = collect_sorted(result_df, "page_id")
    expected = [
        brute_force_verdict(url, fetched_at, entries) for url, fetched_at in rows
    ]
    assert [(row.blocked, row.n_active) for row in actual] == expected
    assert 50 < sum(blocked for blocked, _ in expected) < 450
    assert_passed_through(actual[0])


def test_handles_empty_lists_and_empty_captures(spark):
    entries_df = create_small_df(
        spark, [("one", "a.test", "block", 1, None)], ENTRY_SCHEMA
    )
    assert (
        filter_captures(make_captures_df(spark, [("a.test", 2)]), entries_df.limit(0))
        .first()
        .blocked
        is False
    )
    assert filter_captures(make_captures_df(spark, []), entries_df).isEmpty()
