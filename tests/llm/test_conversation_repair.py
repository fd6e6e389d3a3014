"""Conversation repair matches an exhaustive edit search. All conversations are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from functools import reduce
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metercast.llm import audit_trails, turn_edits
from metercast.llm.audit_trails import Trail
from metercast.llm.conversation_repair import repair_conversations, report
from tests.compare import to_records
from tests.llm.corpus import (
    make_df,
    sort_rows,
    generate_text,
    collect_tuples,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("user", "assistant")


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        violations.append(next(filter(checks.get, checks), None))
        seen.add((role, text))
    return violations


def search_edits(rows: list[tuple], violations: list) -> tuple[int, str, tuple]:
    """Search edit sequences in (cost, audit) order until one yields a valid conversation."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, n_read, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        state = n_read, initials[-1:]
        if not re.fullmatch("s?(ua)*u?", initials) or state in visited:
            continue
        visited.add(state)
        if n_read == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        options = [(2, "I", 0, [(role, "")]) for role in ROLES]
        if n_read < len(rows):
            options.append((3, "D", 1, []))
            if violations[n_read] in (None, "truncated"):
                penalty = violations[n_read] is not None
                options.append((penalty, "K", 1, [rows[n_read]]))
                options += [
                    (2 + penalty, "R", 1, [(role, rows[n_read][1])]) for role in ROLES
                ]
        for edit_cost, edit, step, new_turns in options:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_read + step,
                    (*repaired, *new_turns),
                ),
            )


def reference_report(turns: list[tuple]) -> list[tuple]:
    conversations, results = defaultdict(list), []
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [row[2:] for row in sorted(conv_turns)], {
            row[1] for row in conv_turns if row[0]
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        violations = find_violations(rows)
        n_illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
        )
        cost, audit, repaired = search_edits(rows, violations)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        counts = map(violations.count, ("blank", "duplicate", "truncated"))
        results.append(
            (conv_id, gaps, *counts, n_illegal_transitions, cost, audit, digest)
        )
    return sort_rows(results)


def make_malformed_turns() -> list[tuple]:
    rng = random.Random(3)
    roles = [*ROLES * 4, "system", "tool", "User", "admin", "", None]
    endings = [".", "!", "?\n ", "", ",", ". ", "。"]
    sizes = {None: 9, 0: 150, **{n: rng.randint(1, 12) for n in range(1, 120)}}
    turns = []
    for conv_id, size in sizes.items():
        for _ in range(size):
            texts = [f"say {rng.randrange(size * 2)}{rng.choice(endings)}"] * 8 + [
                None,
                "",
                " \t",
            ]
            turn = rng.choice([None, *[rng.randrange(-size, size * 2)] * 12])
            turns += [
                (conv_id, turn, rng.choice(roles), rng.choice(texts))
            ] * rng.choice([1, 1, 2])
    long_text = generate_text(1, 50_000)
    turns += [
        (200, 0, "user", long_text),
        (200, 1, "user", long_text + "."),
        (200, 2, "user", long_text),
    ]
    return turns + [(201, 5, "user", "Again.")] * 20 + [(202, None, None, None)] * 7


@pytest.mark.parametrize("modulus", [audit_trails.MODULUS, 3, 1])
@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2)),
    st.lists(st.integers(0, 2)),
    st.lists(st.integers(0, 2)),
)
def test_trails_compare_lexicographically_despite_hash_collisions(
    modulus, prefix, suffix_a, suffix_b
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audit_trails, "MODULUS", modulus)
        prefix_trail = reduce(Trail, prefix, Trail())
        trail_a = reduce(Trail, suffix_a, prefix_trail)
        trail_b = reduce(Trail, suffix_b, prefix_trail)
    assert trail_a.letters() == prefix + suffix_a
    assert (trail_a < trail_b, trail_b < trail_a) == (
        suffix_a < suffix_b,
        suffix_b < suffix_a,
    )


def test_tie_breaking_in_long_conversation_does_not_materialize_trails(monkeypatch):
    calls, original_letters = [], Trail.letters
    monkeypatch.setattr(
        Trail, "letters", lambda trail: calls.append(1) or original_letters(trail)
    )
    assert turn_edits.best_edits("o" * 20_001 + "$")["audit"] == "D" + "R" * 20_000
    assert len(calls) == 1


@pytest.mark.parametrize("n_turns", range(5))
def test_best_edits_match_exhaustive_search_for_all_short_patterns(n_turns):
    for pattern in product("suaoSUAOx", repeat=n_turns):
        violations = [
            "blank" if c == "x" else "truncated" if c.isupper() else None
            for c in pattern
        ]
        cost, audit, _ = search_edits([(c.lower(), "") for c in pattern], violations)
        edits = turn_edits.best_edits("".join(pattern) + "$")
        assert (edits["cost"], edits["audit"]) == (cost, audit)


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("user", "Yes."),
        ("a", " "),
    ]
    turns = [
        (1, 2 * n, role, text)
        for n, (role, text) in enumerate([*messages, ("user", "Bye!")])
    ]
    (repaired,) = to_records(repair_conversations(make_df(spark, turns, TURNS_SCHEMA)))
    assert (repaired["audit"], repaired["cost"], repaired["gaps"]) == ("KKDIKDR", 11, 5)
    assert [tuple(turn.values()) for turn in repaired["turns"]] == [
        (0, "system", "Be brief"),
        (2, "user", "Hi?"),
        (None, "assistant", ""),
        (6, "user", "Yes."),
        (10, "assistant", "Bye!"),
    ]


@pytest.mark.parametrize("segment_turns", [1024, 5, 1])
def test_report_matches_reference_for_any_segment_size(spark, segment_turns):
    turns = make_malformed_turns()
    turns_df = with_conflicting_columns(
        make_df(spark, turns, TURNS_SCHEMA), "key", "rows", "segment", "place", "count"
    )
    assert collect_tuples(
        report(repair_conversations(turns_df, segment_turns))
    ) == reference_report(turns)


def test_long_conversation_is_repaired_across_multiple_partitions(spark):
    turns = [(1, n, ROLES[n % 2], f"Turn {n}.") for n in range(400)]
    segments_df = repair_conversations(
        make_df(spark, turns, TURNS_SCHEMA), 20
    ).selectExpr("audit", "spark_partition_id()")
    audits, partition_ids = zip(*collect_tuples(segments_df))
    assert audits == ("K" * 20,) * 20 and len(set(partition_ids)) > 1


def test_gap_count_is_null_on_int64_overflow(spark):
    turns = [(1, -(2**63), "user", "First?"), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_tuples(
        report(repair_conversations(make_df(spark, turns, TURNS_SCHEMA))),
        "gaps",
        "audit",
    ) == [(None, "KK")]


def test_empty_input_returns_empty_report(spark):
    assert (
        collect_tuples(report(repair_conversations(make_df(spark, [], TURNS_SCHEMA))))
        == []
    )
