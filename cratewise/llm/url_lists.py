"""Match web captures against the URL blocklists and allowlists in effect at fetch time.

Each list is a changelog of timestamped entries with these columns:

- ``list_name``: each list has its own history;
- ``pattern``: a host, which also matches its subdomains, and an optional path prefix;
- ``action``: ``block``, ``allow``, or ``remove`` to delete the pattern from the list;
- ``listed_at``, and ``expires_at`` if the entry expires automatically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratewise.algorithms.sequences import add_row_numbers, running_totals
from cratewise.algorithms.skew import lookup_join
from cratewise.llm.frames import temp_column_name, with_struct_fields
from cratewise.workspace import materialize

# In ascending order of precedence, for breaking ties.
_ACTIONS = ("remove", "allow", "block")
_HISTORY_KEYS = ["list_name", "pattern"]

# Scheme, user, host (group 1), port and path (group 2).
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build non-overlapping validity intervals, numbered by ``interval_no`` in list, pattern and time order.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_to``: the earlier of its expiry and the next entry for
    the same list and pattern, or NULL if there is neither. Timestamp ties are broken by action (``block``, then
    ``allow``, then ``remove``) and then by latest expiry, which also deduplicates rows. Entries without a timestamp,
    a host or a known action are ignored.
    """
    labels, segments = _split_url(F.col("pattern"))
    normalized = entries.filter(F.size(labels) > 0).select(
        F.col("list_name").cast("string"),
        _build_url_pattern(labels, segments).alias("pattern"),
        F.col("listed_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(list(_ACTIONS)), F.lower("action")).alias("strength"),
        F.lower("action").alias("action"),
        F.col("expires_at").cast("timestamp"),
    )
    top_entry = F.max(
        F.struct("strength", F.isnull("expires_at"), "expires_at", "action")
    ).alias("entry")
    deduplicated = (
        normalized.filter("strength > 0 AND valid_from IS NOT NULL")
        .groupBy(*_HISTORY_KEYS, "valid_from")
        .agg(top_entry)
    )
    numbered = add_row_numbers(
        deduplicated, [], [*_HISTORY_KEYS, "valid_from"], "interval_no"
    )
    successors = numbered.selectExpr(
        *_HISTORY_KEYS, "interval_no - 1 AS interval_no", "valid_from AS replaced_at"
    )
    return lookup_join(
        numbered, successors, [*_HISTORY_KEYS, "interval_no"], "left"
    ).selectExpr(
        *_HISTORY_KEYS,
        "interval_no",
        "entry.action",
        "valid_from",
        "least(entry.expires_at, replaced_at) AS valid_to",
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the best matching entry to each capture, based on ``url`` and ``fetched_at``.

    The entry is returned as ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``, all NULL if no
    active entry matches. ``n_active`` counts the active matches. Existing columns with these names are replaced.
    The longest host takes precedence, then the longest path, then ``block``. Hosts are case-insensitive; paths are
    case-sensitive and match on whole segments. Nothing matches if the capture has no timestamp or host, or if the
    lists are empty. Duplicate captures get the same result.
    """
    intervals = materialize(build_validity_intervals(entries))
    capture = F.struct(
        F.col("url").cast("string").alias("url"),
        F.col("fetched_at").cast("timestamp").alias("at"),
    )
    active_matches = _as_of_join(
        _match_candidate_patterns(captures.select(capture.alias("capture")), intervals),
        intervals,
    )

    entry = F.struct("action", *_HISTORY_KEYS, "valid_from", "valid_to").alias("entry")
    best_match = F.max(F.struct(*map(F.size, _split_url(F.col("pattern"))), entry))[
        "entry"
    ]
    join_key = temp_column_name("capture")
    match_col = temp_column_name("found")
    match_summary = F.struct(best_match.alias("entry"), F.count("*").alias("n"))
    matches = (
        active_matches.groupBy("capture").agg(match_summary).toDF(join_key, match_col)
    )
    output_fields = F.struct(
        F.col(f"{match_col}.entry.action").eqNullSafe("block").alias("blocked"),
        *(
            F.col(f"{match_col}.entry.{name}")
            for name in (*_HISTORY_KEYS, "action", "valid_from", "valid_to")
        ),
        F.coalesce(f"{match_col}.n", F.lit(0)).alias("n_active"),
    )
    return with_struct_fields(
        lookup_join(
            captures.withColumn(join_key, capture), matches, [join_key], "left"
        ),
        output_fields,
    ).drop(join_key, match_col)


def _match_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each distinct capture to every matching list and pattern.

    Candidate patterns are generated only up to the maximum host and path depths in the lists.
    """
    max_depths = intervals.agg(
        *(F.max(F.size(part)) for part in _split_url(F.col("pattern")))
    ).first()
    parsed = captures.dropna(subset=["capture.at"]).select(
        "capture", *_split_url(F.col("capture.url"))
    )
    parsed = parsed.toDF("capture", "labels", "segments").filter(F.size("labels") > 0)
    n_labels = F.explode(
        F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_depths[0] or 1)))
    )
    n_segments = F.explode(
        F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_depths[1] or 0)))
    )
    pattern = _build_url_pattern(
        F.slice("labels", -F.col("n_labels"), F.col("n_labels")),
        F.slice("segments", 1, "n_segments"),
    )
    candidates = parsed.withColumn("n_labels", n_labels).withColumn(
        "n_segments", n_segments
    )
    list_patterns = materialize(intervals.select(*_HISTORY_KEYS).distinct())
    return lookup_join(
        candidates.select("capture", pattern.alias("pattern")),
        list_patterns,
        ["pattern"],
    ).distinct()


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe to the block or allow interval that was active for its list and pattern at capture time.

    Probes and interval starts are sorted together by list, pattern and time, so the running count of starts identifies
    the only interval that can contain a probe. The sort uses range partitioning to spread a hot host over many tasks.
    """
    start_events = intervals.selectExpr(
        *_HISTORY_KEYS, "valid_from AS at", "1 AS is_start"
    )
    probe_events = probes.selectExpr(
        *_HISTORY_KEYS, "capture.at", "0 AS is_start", "capture"
    )
    timeline = materialize(
        probe_events.unionByName(start_events, allowMissingColumns=True)
    )
    order_by = [*_HISTORY_KEYS, "at", F.desc("is_start"), "capture"]
    numbered = running_totals(timeline, [], order_by, interval_no=F.col("is_start"))
    joined = lookup_join(
        numbered.filter("is_start = 0"), intervals, [*_HISTORY_KEYS, "interval_no"]
    )
    return joined.filter("action != 'remove' AND (valid_to IS NULL OR at < valid_to)")


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its host labels (lowercased) and path segments."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    return F.regexp_extract_all(host, F.lit(r"[^.*]+"), 0), F.regexp_extract_all(
        path, F.lit("[^/]+"), 0
    )


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
