"""Tests for conversation repair. All chat turns are synthetic."""

from hashlib import sha256
from itertools import product

import pytest

from lectern.llm import queries
from lectern.llm.conversations import TURNS_PER_SEGMENT, repair_conversations
from lectern.llm.digests import concat_sha256_by_key
from lectern.llm.role_edits import cheapest_path
from lectern.llm.tables import CONVERSATIONS_SCHEMA
from lectern.session import MIN_SPLIT_ROWS, session_settings
from tests.llm.chats import (
    Turn,
    group_by_conversation,
    generate_turns,
    reference_repair,
    reference_report,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_df, read_table_rows


def test_short_conversations_minimize_cost_and_break_ties_lexicographically():
    turn_types = [*product("sua?", ".t"), ("u", "b")]
    for size in range(5):
        for specs in product(turn_types, repeat=size):
            texts = [
                {".": f"{i}.", "t": f"{i}", "b": ""}[violation]
                for i, (_, violation) in enumerate(specs)
            ]
            expected = reference_repair(
                [
                    Turn(1, i, spec[0], text)
                    for i, (spec, text) in enumerate(zip(specs, texts))
                ]
            )
            assert (
                cheapest_path(
                    "".join(s[0] for s in specs), "".join(s[1] for s in specs)
                )[:2]
                == expected[:2]
            )


@pytest.mark.parametrize(
    "initials, faults, cost, audit",
    [
        ("", "", 0, ""),
        ("s", ".", 3, "D"),
        ("u", "t", 3, "D"),
        ("uu", "..", 2, "KR"),
        ("aua", "...", 2, "IKKK"),
    ],
)
def test_cheapest_path_matches_known_examples(initials, faults, cost, audit):
    assert cheapest_path(initials, faults)[:2] == (cost, audit)


@pytest.mark.parametrize("stretch, split_rows", [(256, 50_000), (7, 1), (1, 50_000)])
def test_repair_matches_reference_for_any_segment_size(spark, stretch, split_rows):
    hot_key_turns = [
        turn._replace(conv_id=900) for turn in generate_turns(2, 4, 300)
    ] + [Turn(900, 5, "user", "Again.")] * 300
    turns = (
        generate_turns(1, 150, 12)
        + hot_key_turns
        + [Turn(901, 0, "user", "long " * 100_000), Turn(902, 1, "system", "Hi.")]
    )
    with session_settings(
        spark, {TURNS_PER_SEGMENT.name: stretch, MIN_SPLIT_ROWS.name: split_rows}
    ):
        repair = repair_conversations(
            add_conflicting_columns(
                create_df(spark, CONVERSATIONS_SCHEMA, turns), "place", "at", "whole"
            )
        )
    assert repair.stretches.selectExpr("max(size(turns))").first()[0] == stretch

    conversations = group_by_conversation(turns)
    reports = [
        (conv_id, *reference_report(rows)) for conv_id, rows in conversations.items()
    ]
    assert_same_rows(repair.report(), [report[:-1] for report in reports])
    digests = [
        (report[0], sha256(report[-1].encode()).hexdigest()) for report in reports
    ]
    assert_same_rows(concat_sha256_by_key(repair.transcripts(), "conv_id"), digests)
    expected_turns = [
        (conv_id, pos, *turn)
        for conv_id, rows in conversations.items()
        for pos, turn in enumerate(reference_repair(rows)[2])
    ]
    assert_same_rows(repair.turns().drop("edit", "turn"), expected_turns)


def test_repaired_turns_record_edit_and_source_turn(spark):
    turns = [
        Turn(1, 2, "assistant", "Hi."),
        Turn(1, 5, "tool", "Sum?"),
        Turn(1, 6, "ai", "4."),
    ]
    expected = [
        ("user", "", "I", None),
        ("assistant", "Hi.", "K", 2),
        ("user", "Sum?", "R", 5),
        ("ai", "4.", "K", 6),
    ]
    repaired_df = repair_conversations(
        create_df(spark, CONVERSATIONS_SCHEMA, turns)
    ).turns()
    assert_same_rows(
        repaired_df, [(1, position, *turn) for position, turn in enumerate(expected)]
    )


def test_repair_matches_reference_on_sample_data(spark, small_tables):
    conversations = group_by_conversation(
        [Turn(**vars(row)) for row in read_table_rows(small_tables, "conversations")]
    )
    expected = [
        (conv_id, pos, *turn)
        for conv_id, rows in conversations.items()
        for pos, turn in enumerate(reference_repair(rows)[2])
    ]
    assert_same_rows(
        queries.repaired_conversations(spark, small_tables).drop("edit", "turn"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(create_df(spark, CONVERSATIONS_SCHEMA, []))
    assert (
        repair.report().collect()
        == repair.turns().collect()
        == repair.transcripts().collect()
        == []
    )
