"""Minimum-cost repair of chat role sequences using a generalised LR parser (Tomita, 1985).

All parses advance in lockstep on a graph-structured stack, each with its own top node and sharing the nodes below.
Besides shifting and reducing, a parse may delete a row, reassign its role or insert a row, each at a cost. Parses with
the same top state have the same continuations, so only the cheapest is retained, with ties broken by audit string.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# A Chat is empty or a Dialogue: an Opening (an optional system row) followed by pairs of user and assistant rows.
GRAMMAR = (("C", ""), ("C", "D"), ("D", "Oua"), ("D", "Dua"), ("O", ""), ("O", "s"))
TERMINALS = "sua"
VALID_ROLE_PAIRS = ("su", "ua", "au")
# Roles that a repair can assign, keyed by initial.
NEW_ROLES = {"u": "user", "a": "assistant"}

# Edit operation codes used in the audit string.
DELETE, INSERT, KEEP, REROLE = "DIKR"

# Each row is encoded as its role's initial or OTHER (uppercase if the row is truncated), or as UNUSABLE.
OTHER, UNUSABLE = "x", "-"

START_STATE = 0


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit. ``truncated`` is a penalty added for each truncated row that isn't deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("Every edit must cost something.")


class ParseState(NamedTuple):
    """A partial parse: its edits, the resulting roles, and its stack (top ``state`` and parent node ``below``)."""

    cost: int
    audit: str
    roles: str
    state: int
    below: tuple = ()


class RoleParser:
    """LR(0) automaton for ``GRAMMAR``. It is a tree, so a state determines its stack and parsing can resume from it."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves: list[dict[str, int]] = []
        self._reductions: list[list[tuple[str, int]]] = []
        self._below: list[tuple] = []
        self._add_state([("", GRAMMAR[0][0], 0)], ())
        self.accepted = self._moves[START_STATE][GRAMMAR[0][0]]
        self.resting = [
            START_STATE,
            *(goto[role] for goto in self._moves for role in TERMINALS if role in goto),
        ]

    def parse(
        self, rows: str, entry_state: int = START_STATE, is_last: bool = True
    ) -> dict[int, ParseState]:
        """Parse ``rows`` from ``entry_state`` and return the best parse for each reachable end state.

        Parsing stops right after the last row, in one of the ``resting`` states. If these rows end the conversation
        (``is_last``), it continues to the ``accepted`` state, inserting any missing rows.
        """
        active = {
            entry_state: ParseState(0, "", "", entry_state, self._below[entry_state])
        }
        for row in rows:
            active = {
                parse.state: parse
                for parse in sorted(self._consume(active, row), reverse=True)
            }
        return (
            {self.accepted: self._between_rows(active.values())[self.accepted]}
            if is_last
            else active
        )

    def _consume(self, active: dict[int, ParseState], row: str) -> Iterator[ParseState]:
        for parse in active.values():
            yield parse._replace(
                cost=parse.cost + self._costs.delete, audit=parse.audit + DELETE
            )
        if row != UNUSABLE:
            penalty = self._costs.truncated * row.isupper()
            for parse in self._between_rows(active.values()).values():
                yield from self._shift(parse, row.lower(), KEEP, penalty)
                yield from self._shift(
                    parse, NEW_ROLES, REROLE, self._costs.rerole + penalty
                )

    def _between_rows(self, parses: Iterable[ParseState]) -> dict[int, ParseState]:
        """Find the best parse for each state reachable by reductions and insertions, using Dijkstra's algorithm."""
        heap, best = sorted(parses), {}
        while heap:
            parse = heapq.heappop(heap)
            if best.setdefault(parse.state, parse) is parse:
                for successor in (
                    *self._reduce(parse),
                    *self._shift(parse, NEW_ROLES, INSERT, self._costs.insert),
                ):
                    heapq.heappush(heap, successor)
        return best

    def _shift(
        self, parse: ParseState, roles: Iterable[str], edit: str, edit_cost: int
    ) -> Iterator[ParseState]:
        goto = self._moves[parse.state]
        node = (parse.state, parse.below)
        for role in filter(goto.__contains__, roles):
            yield ParseState(
                parse.cost + edit_cost,
                parse.audit + edit,
                parse.roles + role,
                goto[role],
                node,
            )

    def _reduce(self, parse: ParseState) -> Iterator[ParseState]:
        for head, body_length in self._reductions[parse.state]:
            state, parent = parse.state, parse.below
            for _ in range(body_length):
                state, parent = parent
            yield parse._replace(state=self._moves[state][head], below=(state, parent))

    def _add_state(self, items: list[tuple[str, str, int]], parent: tuple) -> int:
        """Add the state for these LR(0) items, recursively add its successors, and return its index."""
        for _, body, dot in items:
            items += [
                (*rule, 0)
                for rule in GRAMMAR
                if rule[0] == body[dot : dot + 1] and (*rule, 0) not in items
            ]
        state, goto = len(self._moves), {}
        self._moves.append(goto)
        self._reductions.append(
            [(head, dot) for head, body, dot in items if head and dot == len(body)]
        )
        self._below.append(parent)
        for symbol in sorted({body[dot] for _, body, dot in items if dot < len(body)}):
            kernel_items = [
                (head, body, dot + 1)
                for head, body, dot in items
                if body[dot : dot + 1] == symbol
            ]
            goto[symbol] = self._add_state(kernel_items, (state, parent))
        return state
