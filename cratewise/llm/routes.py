"""Find the minimum-cost route through a chain of parts too long for one task, using hierarchical dynamic programming.

Each part lists its ``routes``, each with an entry state, an exit state, a cost and a tie-breaking rank. A tree
reduction merges adjacent parts until one remains, then backtracking from its best route selects the route for each
child part. A task never holds more than ``fan_in`` parts of a chain.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cratewise.algorithms.skew import lookup_join
from cratewise.workspace import materialize

# For a merged part, ``stops`` holds the states at the boundaries of its child parts.
ROUTES_TYPE = pa.list_(
    pa.struct(
        {
            **dict.fromkeys(["entry", "exit", "cost", "rank"], pa.int64()),
            "stops": pa.list_(pa.int64()),
        }
    )
)


def rank_routes(routes: Iterable[tuple[int, Sequence, Sequence[int]]]) -> list[tuple]:
    """Convert ``(cost, tie_breaker, path)`` tuples to ``ROUTES_TYPE`` entries, dense-ranked by tie-breaker."""
    routes = list(routes)
    tie_breakers = sorted({tie_breaker for _, tie_breaker, _ in routes})
    return [
        (path[0], path[-1], cost, tie_breakers.index(tie_breaker), path)
        for cost, tie_breaker, path in routes
    ]


def find_best_routes(parts: DataFrame, start_state: int, fan_in: int) -> DataFrame:
    """Return the ``entry`` and ``exit`` states of each ``chain`` and ``part`` on the best route from ``start_state``.

    The best route has the lowest cost, with ties broken by the lowest rank in the first part where routes differ. Parts
    are numbered in order from 0, with gaps allowed. All routes in a chain's last part must have the same exit state.
    """
    parts = materialize(parts)
    if parts.where("part > 0").isEmpty():
        return (
            _explode_routes(parts)
            .where(F.col("entry") == start_state)
            .select("chain", "part", "entry", "exit")
        )
    grouped = parts.groupBy("chain", F.expr(f"part DIV {fan_in} AS part"))
    children = grouped.agg(
        F.sort_array(F.collect_list(F.struct("part", "routes"))).alias("inner")
    )
    merged_routes = F.arrow_udf(_merge_route_groups, from_arrow_type(ROUTES_TYPE))(
        "inner.routes"
    ).alias("routes")
    merged = materialize(
        children.select(
            "chain", "part", merged_routes, F.col("inner.part").alias("parts")
        )
    )
    best_endpoints = find_best_routes(merged.drop("parts"), start_state, fan_in)
    best_routes = lookup_join(
        _explode_routes(merged), best_endpoints, best_endpoints.columns, "left_semi"
    )
    return best_routes.selectExpr(
        "chain", "stops", "posexplode(parts) AS (at, part)"
    ).selectExpr("chain", "part", "stops[at] AS entry", "stops[at + 1] AS exit")


def _explode_routes(parts: DataFrame) -> DataFrame:
    return parts.select("*", F.inline("routes")).drop("routes")


def _merge_route_groups(groups: pa.Array) -> pa.Array:
    return pa.array([_merge_routes(group.as_py()) for group in groups], ROUTES_TYPE)


def _merge_routes(parts: list[list[dict]]) -> list[tuple]:
    best = {(route["entry"],) * 2: (0, (), (route["entry"],)) for route in parts[0]}
    for routes in parts:
        candidates = [
            (cost + route["cost"], (*ranks, route["rank"]), (*path, route["exit"]))
            for cost, ranks, path in best.values()
            for route in routes
            if route["entry"] == path[-1]
        ]
        best = {
            (path[0], path[-1]): (cost, ranks, path)
            for cost, ranks, path in sorted(candidates, reverse=True)
        }
    return rank_routes(best.values())
