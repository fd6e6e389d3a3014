"""Minimum-cost edits to repair a conversation into an optional system turn and user/assistant pairs.

Edits depend only on a conversation's *shape*, a string with one character per turn: ``x`` if it
must be deleted, otherwise ``s``, ``u``, ``a`` or ``o`` for its role (system, user, assistant or
other), in upper case if its text is truncated. ``$`` marks the end of the conversation. An *audit*
is the edit script, with one letter per edit: K (keep), R (reassign role), D (delete) or I (insert).
"""

from collections.abc import Iterator, Sequence

from metercast.llm.audit_trails import Transition, find_min_cost_paths

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# States of the state machine that accepts well-formed conversations.
START, INSTRUCTED, ASKED, ANSWERED, END = range(5)

# Maps each state to (expected role, next state).
_EXPECTED_TURN = {
    START: ("user", ASKED),
    INSTRUCTED: ("user", ASKED),
    ASKED: ("assistant", ANSWERED),
    ANSWERED: ("user", ASKED),
}
_FINAL_INSERTIONS = {START: "", INSTRUCTED: "II", ASKED: "I", ANSWERED: ""}


def _iter_transitions(symbol: str) -> Iterator[Transition]:
    """Yield the state transitions that consume one shape symbol.

    Inserting twice before a turn, or inserting before a deletion, is never optimal and is omitted.
    """

    def build_transition(source: int, target: int, edits: str) -> Transition:
        penalty = TRUNCATION_COST if symbol.isupper() and edits != "D" else 0
        return Transition(
            source, target, sum(map(COSTS.get, edits)) + penalty, edits.encode()
        )

    for source in _EXPECTED_TURN:
        if symbol == "$":
            yield build_transition(source, END, _FINAL_INSERTIONS[source])
            continue
        yield build_transition(source, source, "D")
        for prefix, state in (
            () if symbol == "x" else (("", source), ("I", _EXPECTED_TURN[source][1]))
        ):
            role, target = _EXPECTED_TURN[state]
            yield build_transition(
                source, target, prefix + ("K" if symbol.lower() == role[0] else "R")
            )
    if symbol in "sS":
        yield build_transition(START, INSTRUCTED, "K")


_TRANSITIONS = {symbol: list(_iter_transitions(symbol)) for symbol in "suaoSUAOx$"}


def best_edits(shape: str, entry: int = START, goal: int = END) -> dict:
    """Return the minimum ``cost`` from ``entry`` to ``goal``, with its ``audit`` and ``turns``.

    Ties are broken by the ASCII order of the audit. Each output turn has the ``index`` of its
    source turn (None if inserted) and a ``role`` (None if unchanged).
    """
    cost, trail = find_min_cost_paths(map(_TRANSITIONS.get, shape), entry)[goal]
    audit = bytes(trail.letters()).decode()
    turns = []
    index = 0
    state = entry
    for edit in audit:
        if edit != "D":
            role, state = _EXPECTED_TURN[state]
            if edit == "K":
                role = None
                state = INSTRUCTED if shape[index] in "sS" else state
            turns.append({"index": None if edit == "I" else index, "role": role})
        index += edit != "I"
    return {"cost": cost, "audit": audit, "turns": turns}


def crossings(shape: str) -> list[list[int]]:
    """Return the optimal paths through a conversation chunk as (entry, goal, cost, audit rank)."""
    paths = []
    for entry in _EXPECTED_TURN:
        best_by_goal = find_min_cost_paths(map(_TRANSITIONS.get, shape), entry)
        by_audit = sorted(
            (trail, goal, cost) for goal, (cost, trail) in best_by_goal.items()
        )
        paths += [
            [entry, goal, cost, rank] for rank, (_, goal, cost) in enumerate(by_audit)
        ]
    return paths


def states_between(parts: Sequence[Sequence[Sequence[int]]]) -> list[int]:
    """Return the optimal path's state at every chunk boundary, given each chunk's ``crossings``."""
    steps = (
        [Transition(entry, goal, cost, [rank]) for entry, goal, cost, rank in paths]
        for paths in parts
    )
    states = [START]
    for paths, best_rank in zip(
        parts, find_min_cost_paths(steps, START)[END][1].letters(), strict=True
    ):
        states += [
            goal
            for entry, goal, _, rank in paths
            if (entry, rank) == (states[-1], best_rank)
        ]
    return states
