"""Synthetic conversations and a reference repair implementation that searches all edit scripts."""

import heapq
import random
import re
from itertools import groupby, pairwise
from typing import NamedTuple


class Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str | None
    text: str | None


ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "admin", "tool", "User", "", None]
)
TEXTS = [
    "Hi.",
    "Why?\n",
    "No!",
    "and",
    "Yes. But",
    "é \N{GRINNING FACE}.",
    "Ok.\N{NO-BREAK SPACE}",
    " \t",
    "",
    None,
]


def generate_turns(seed: int, num_conversations: int, max_turns: int) -> list[Turn]:
    """Generate random turns with gaps, ties, duplicates and nulls in every column."""
    rng, turns = random.Random(seed), []
    for conv_id in [None, *range(1, num_conversations)]:
        size = rng.randint(1, max_turns)
        for _ in range(size):
            text = (
                rng.choice(TEXTS)
                if rng.random() < 0.4
                else f"Line {rng.randrange(size)}{rng.choice('..!, ')}"
            )
            turns += [
                Turn(
                    conv_id,
                    rng.choice([None, *range(2 * size)]),
                    rng.choice(ROLES),
                    text,
                )
            ]
    return turns + rng.sample(turns, len(turns) // 10)


def group_by_conversation(turns: list[Turn]) -> dict[int | None, list[Turn]]:
    normalized = [
        turn._replace(role=turn.role or "", text=turn.text or "") for turn in turns
    ]
    normalized.sort(
        key=lambda t: (
            t.conv_id is not None,
            t.conv_id,
            t.turn is not None,
            t.turn,
            t.role,
            t.text,
        )
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(normalized, lambda turn: turn.conv_id)
    }


def find_violations(turns: list[Turn]) -> list[str]:
    violations, seen = [], set()
    for turn in turns:
        last_char = turn.text.rstrip(" \t\n\v\f\r")[-1:]
        is_duplicate = turn[2:] in seen
        violations.append(
            "blank"
            if not last_char
            else (
                "duplicate"
                if is_duplicate
                else "" if last_char in ".!?" else "truncated"
            )
        )
        seen.add(turn[2:])
    return violations


def reference_repair(turns: list[Turn]) -> tuple[int, str, list[tuple[str, str]]]:
    """Return ``cost, audit, repaired`` by best-first search over all edit scripts, validating role order by regex."""
    violations = find_violations(turns)
    queue = [(0, "", 0, "", [])]
    visited = {}
    while True:
        cost, audit, index, initials, repaired = heapq.heappop(queue)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or visited.setdefault((index, initials[-1:]), audit) != audit
        ):
            continue
        transitions = [("I", 2, 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(turns):
            transitions.append(("D", 3, 1, []))
            if violations[index] in ("", "truncated"):
                penalty, (role, text) = len(violations[index]) > 0, turns[index][2:]
                transitions.append(("K", penalty, 1, [(role, text)]))
                transitions += [
                    ("R", 2 + penalty, 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, step, added in transitions:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    index + step,
                    next_initials,
                    repaired + added,
                ),
            )


def reference_report(turns: list[Turn]) -> tuple:
    """Return ``gaps, blank, duplicate, truncated, illegal, cost, audit, transcript`` for one conversation."""
    turn_numbers, (cost, audit, repaired) = {turn.turn for turn in turns} - {
        None
    }, reference_repair(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    counts = map(find_violations(turns).count, ("blank", "duplicate", "truncated"))
    return gaps, *counts, illegal, cost, audit, "\n".join(map(":".join, repaired))
