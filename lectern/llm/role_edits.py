"""Find the minimum-cost edits that make a sequence of roles match ``(s?(ua)+)?``, as a shortest-path problem.

Each path's *weight* is packed into one integer. The high bits hold the cost. The low bits hold the edit script
(``audit``), one octal digit per edit, left-aligned and zero-padded to a fixed width. Taking the minimum weight
therefore minimises cost and breaks ties by the ASCII order of the edit script.

Each graph node pairs a turn with a *state*: the initial of the previous role, or ``START_STATE``. Consecutive inserts
are never optimal, so only one insert is allowed before each turn and one at the end, which keeps the graph acyclic.
"""

from typing import NamedTuple

START_STATE = "^"
STATES = START_STATE + "sua"
# One-character codes for the first fault found in a turn. SOUND means no fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# Delete, Insert, Keep and Relabel the role. Each edit is encoded as its 1-based position in this dict.
_EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
_EDIT_TO_DIGIT = {edit: digit for digit, edit in enumerate(_EDIT_COSTS, 1)}
_DIGIT_TO_EDIT = str.maketrans(
    {str(digit): edit for edit, digit in _EDIT_TO_DIGIT.items()}
)
_DIGIT_BITS = 3
_EXPECTED_NEXT_ROLE = {START_STATE: "u", "s": "u", "u": "a", "a": "u"}
_ACCEPTING_STATES = START_STATE + "a"
_ROLES = {"u": "user", "a": "assistant"}


class RepairStep(NamedTuple):
    """A turn of the repaired conversation, with its input index ``at`` (None if inserted) and its new role, if any."""

    edit: str
    at: int | None
    role: str | None


class Path(NamedTuple):
    cost: int
    audit: str
    steps: list[RepairStep]


def cheapest_path(
    initials: str, faults: str, entry: str = START_STATE, end: str | None = None
) -> Path | None:
    """Return the minimum-cost path from state ``entry`` to state ``end``, or to an accepting state if ``end`` is None.

    Return None if the target is unreachable. An accepting state is always reachable from ``START_STATE``.
    """
    max_edits = 2 * len(initials) + 1
    audit_bits = _DIGIT_BITS * max_edits
    audit_mask = (1 << audit_bits) - 1

    def prepend_edit(edit: str, suffix_weight: int, penalty: int = 0) -> int:
        cost = (suffix_weight >> audit_bits) + _EDIT_COSTS[edit] + penalty
        return (
            cost << audit_bits
            | (_EDIT_TO_DIGIT[edit] << audit_bits | suffix_weight & audit_mask)
            >> _DIGIT_BITS
        )

    def relax_inserts(weights: dict[str, int]) -> dict[str, int]:
        return {
            state: min(
                weights[state], prepend_edit("I", weights[_EXPECTED_NEXT_ROLE[state]])
            )
            for state in STATES
        }

    def min_turn_weight(
        state: str, initial: str, fault: str, next_weights: dict[str, int]
    ) -> int:
        candidates = [prepend_edit("D", next_weights[state])]
        if fault in (SOUND, TRUNCATED):
            candidates.append(
                prepend_edit(
                    "K" if initial == _EXPECTED_NEXT_ROLE[state] else "R",
                    next_weights[_EXPECTED_NEXT_ROLE[state]],
                    fault == TRUNCATED,
                )
            )
            if (state, initial) == (START_STATE, "s"):
                candidates.append(
                    prepend_edit("K", next_weights["s"], fault == TRUNCATED)
                )
        return min(candidates)

    unreachable = (max(_EDIT_COSTS.values()) + 1) * max_edits << audit_bits
    weights = {
        state: 0 if state in (end or _ACCEPTING_STATES) else unreachable
        for state in STATES
    }
    if end is None:
        weights = relax_inserts(weights)
    for initial, fault in zip(reversed(initials), reversed(faults)):
        weights = relax_inserts(
            {state: min_turn_weight(state, initial, fault, weights) for state in STATES}
        )
    if weights[entry] >= unreachable:
        return None
    audit = f"{weights[entry] & audit_mask:o}".rstrip("0").translate(_DIGIT_TO_EDIT)
    return Path(
        weights[entry] >> audit_bits, audit, _build_repair_steps(audit, initials, entry)
    )


def crossings(initials: str, faults: str) -> list[tuple[str, str | None, int, int]]:
    """Return ``entry, end, price, length`` for each feasible state transition across a segment of a conversation.

    Paths from one entry state to different end states diverge within the segment, so later segments matter only by
    their cost. Tie-breaking therefore needs only the edit script's rank: ``price`` is ``cost * len(STATES) + rank``.
    """
    transitions = []
    for entry in STATES:
        paths = {
            end: path
            for end in STATES
            if (path := cheapest_path(initials, faults, entry, end))
        }
        for rank, (end, path) in enumerate(
            sorted(paths.items(), key=lambda item: item[1].audit)
        ):
            transitions.append(
                (entry, end, path.cost * len(STATES) + rank, len(path.steps))
            )
        accepting_path = cheapest_path(initials, faults, entry)
        if accepting_path:
            transitions.append(
                (
                    entry,
                    None,
                    accepting_path.cost * len(STATES),
                    len(accepting_path.steps),
                )
            )
    return transitions


def _build_repair_steps(audit: str, initials: str, state: str) -> list[RepairStep]:
    steps = []
    turn_indices = iter(range(len(initials)))
    for edit in audit:
        turn_index = None if edit == "I" else next(turn_indices)
        if edit != "D":
            state = initials[turn_index] if edit == "K" else _EXPECTED_NEXT_ROLE[state]
            steps.append(
                RepairStep(edit, turn_index, None if edit == "K" else _ROLES[state])
            )
    return steps
