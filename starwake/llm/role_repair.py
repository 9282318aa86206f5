"""Find the minimum-cost edits that make a sequence of chat roles valid, by dynamic programming.

A valid chat is an optional system turn followed by alternating user and assistant turns, ending
with the assistant. This is modelled as a state machine whose state is the role of the last turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

START = "start"
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}
FINAL_ROLE = ASSISTANT


class Costs(NamedTuple):
    """Costs of merging a turn into the previous one, relabelling it, and inserting an empty turn.

    Merging into a turn with a different role incurs both the merge and relabel costs.
    """

    merge: int = 2
    relabel: int = 3
    insert: int = 4


class Edit(NamedTuple):
    """A single edit: ``keep``, ``relabel`` or ``merge`` the next turn, or ``insert`` an empty one."""

    action: str
    role: str


class Repair(NamedTuple):
    """A sequence of edits, stored as a linked list of the last edit and the preceding repair."""

    cost: int = 0
    last: Edit | None = None
    earlier: Repair | None = None

    def edits(self) -> list[Edit]:
        """Return the edits in the order they are applied."""
        edits, repair = [], self
        while repair.last:
            edits.append(repair.last)
            repair = repair.earlier
        return edits[::-1]


def find_min_cost_repairs(
    roles: Sequence[str | None], costs: Costs, initial_state: str = START
) -> dict[str, Repair]:
    """Return the minimum-cost repair for each end state reachable from ``initial_state``.

    Any role other than the three valid ones must be relabelled. Ties are broken deterministically.
    """
    best = _with_insertions({initial_state: Repair()}, costs)
    for role in roles:
        next_best = {}
        for state, repair in best.items():
            for edit_cost, edit in _candidate_edits(state, role, costs):
                _update_best(next_best, Repair(repair.cost + edit_cost, edit, repair))
        best = _with_insertions(next_best, costs)
    return best


def _candidate_edits(
    state: str, role: str | None, costs: Costs
) -> Iterator[tuple[int, Edit]]:
    for next_role in ALLOWED_TRANSITIONS[state]:
        yield (
            (0, Edit("keep", next_role))
            if role == next_role
            else (costs.relabel, Edit("relabel", next_role))
        )
    if state != START:
        yield costs.merge + (role != state) * costs.relabel, Edit("merge", state)


def _with_insertions(best: dict[str, Repair], costs: Costs) -> dict[str, Repair]:
    """Extend the repairs with up to two insertions, which is enough for any reachable state.

    Insertions win ties, so empty turns are inserted as late as possible.
    """
    for _ in range(2):
        padded = {}
        for state, repair in best.items():
            for next_role in ALLOWED_TRANSITIONS[state]:
                _update_best(
                    padded,
                    Repair(
                        repair.cost + costs.insert, Edit("insert", next_role), repair
                    ),
                )
        for state, repair in padded.items():
            if state not in best or repair.cost <= best[state].cost:
                best[state] = repair
    return best


def _update_best(best: dict[str, Repair], repair: Repair) -> None:
    state = repair.last.role
    if state not in best or repair.cost < best[state].cost:
        best[state] = repair
