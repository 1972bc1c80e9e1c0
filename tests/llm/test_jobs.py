"""End-to-end job tests, from the CLI to the output files. All chat turns and low-quality texts are synthetic."""

import json
import re
from collections import Counter, defaultdict
from statistics import mean

import pyarrow.parquet as pq
import pytest

from lectern.llm import jobs
from lectern.llm.cli import main
from lectern.llm.divergence import SourceProfiles
from lectern.llm.quality import BAD, GOOD, RULES, LabelModel, LabelingRule
from lectern.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.chats import group_by_conversation, generate_turns, reference_repair
from tests.llm.corpus import Doc, create_docs_df, generate_text, add_conflicting_columns
from tests.llm.test_divergence import dense_audit
from tests.llm.test_quality import reference_counts
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    stopping,
    read_output_lines,
)


def test_conversation_repair_writes_examples_with_complete_turn_pairs(spark, tmp_path):
    turns = generate_turns(3, 60, 30)
    output = tmp_path / "out"
    jobs.write_repaired_conversations(
        create_df(spark, CONVERSATIONS_SCHEMA, turns), str(output), max_pairs=3
    )
    repairs = {
        conv_id: reference_repair(rows)
        for conv_id, rows in group_by_conversation(turns).items()
    }

    messages = defaultdict(list)
    for example in sorted(
        map(json.loads, read_output_lines(output / "examples")),
        key=lambda example: example["part"],
    ):
        assert re.fullmatch(
            "(system)?(userassistant){1,3}",
            "".join(message["role"] for message in example["messages"]),
        )
        messages[example["conv_id"]] += [
            (m["role"][0], m["content"], m["train"]) for m in example["messages"]
        ]
    for conv_id, (_, edit_script, repaired) in repairs.items():
        turn_edits = zip(repaired, edit_script.replace("D", ""), strict=True)
        assert messages[conv_id] == [
            (role[0], text, role[0] == "a" and edit != "I")
            for (role, text), edit in turn_edits
        ]

    costs, edit_scripts, _ = zip(*repairs.values())
    totals = (
        len(edit_scripts),
        sum(bool(s.strip("K")) for s in edit_scripts),
        *map("".join(edit_scripts).count, "KRDI"),
        sum(costs),
    )
    assert_same_rows(pq.read_table(output / "totals"), [totals])


def test_source_audit_writes_reports_and_reloadable_profiles(
    spark, docs, docs_dir, tmp_path
):
    main(["audit-sources", docs_dir, str(output := tmp_path / "out")], spark)
    audit = dense_audit(docs)
    neighbours = {(doc.lang or "", doc.source or ""): [] for doc in docs}
    for name, part in (("distances", "pair"), ("terms", "term")):
        assert_same_rows(
            pq.read_table(output / name),
            [row[:2] + row[3:] for row in audit if row[2] == part],
        )
    for lang, source, other, distance, _ in collect_sorted_rows(
        pq.read_table(output / "distances")
    ):
        neighbours[lang, source].append((distance, other))
    overview = [
        (
            (
                *group,
                *min(entries)[::-1],
                float(mean(distance for distance, _ in entries)),
            )
            if entries
            else (*group, None, None, None)
        )
        for group, entries in neighbours.items()
    ]
    assert_same_rows(
        pq.read_table(output / "overview").drop_columns("occurrences"), overview
    )
    reloaded_terms_df = SourceProfiles.load(
        spark, str(output / "profiles")
    ).telling_terms(2)
    assert_same_rows(
        reloaded_terms_df,
        [row[:2] + row[3:] for row in audit if row[2] == "term" and row[-1] <= 2],
    )


def test_quality_filter_keeps_or_rejects_every_document_with_reasons(
    spark, docs, docs_dir, tmp_path
):
    main(["filter-quality", docs_dir, str(output := tmp_path / "out")], spark)
    model = LabelModel.load(spark, str(output / "model.json"))
    kept = []
    rejected = []
    vote_counts = Counter()
    for row in model.score(create_docs_df(spark, docs)).collect():
        failed_checks, label = reference_counts(row.text)[-1], (
            GOOD if row.quality >= 0.5 else BAD
        )
        vote_counts.update(
            (rule.name, vote, label) for rule, vote in zip(RULES, row.votes)
        )
        if failed_checks or label == BAD:
            rejected.append(
                (
                    *row[:5],
                    row.quality,
                    failed_checks,
                    [r.name for r, v in zip(RULES, row.votes) if v == BAD],
                )
            )
        else:
            kept.append(row[:5])
    assert_same_rows(pq.read_table(output / "kept"), kept)
    assert_same_rows(pq.read_table(output / "rejected"), rejected)
    assert kept and any(not row[-2] for row in rejected)

    def summarize_votes(name: str) -> list[int]:
        totals = [
            vote_counts[name, vote, GOOD] + vote_counts[name, vote, BAD]
            for vote in (GOOD, BAD)
        ]
        return [
            *totals,
            len(docs) - sum(totals),
            vote_counts[name, GOOD, BAD] + vote_counts[name, BAD, GOOD],
        ]

    report = [
        (rule.name, *summarize_votes(rule.name), *accuracies)
        for rule, *accuracies in zip(RULES, model.on_good, model.on_bad)
    ]
    assert_same_rows(pq.read_table(output / "rules"), report)


def test_saved_model_filters_new_rows_and_interrupted_run_leaves_no_output(
    spark, tmp_path
):
    model = LabelModel(
        (LabelingRule("long", good="n_words > 100", bad="n_words <= 100"),),
        0.5,
        (0.9,),
        (0.9,),
    )
    model.save(spark, str(tmp_path / "model.json"))
    assert LabelModel.load(spark, str(tmp_path / "model.json")) == model
    docs_df = create_docs_df(
        spark,
        [
            Doc(1, generate_text(1, 200)),
            Doc(1, generate_text(1, 200)),
            Doc(2, generate_text(2, 80)),
        ],
    )
    input_df = add_conflicting_columns(docs_df, "votes", "stats", "row", "objections")
    output = tmp_path / "out"
    with stopping(LabelModel, "save"):
        jobs.write_quality_filter(input_df, str(output), model)
    assert not output.exists()
    jobs.write_quality_filter(input_df, str(output), model)
    assert_same_rows(input_df.where("doc_id = 1"), pq.read_table(output / "kept"))
    assert_same_rows(
        pq.read_table(output / "rejected", columns=["doc_id", "objections"]),
        [(2, ["long"])],
    )


def test_jobs_handle_empty_input(spark, tmp_path):
    jobs.write_repaired_conversations(
        create_df(spark, CONVERSATIONS_SCHEMA, []), str(tmp_path / "chats")
    )
    jobs.write_source_audit(create_docs_df(spark, []), str(tmp_path / "audit"))
    jobs.write_quality_filter(create_docs_df(spark, []), str(tmp_path / "quality"))
    assert_same_rows(pq.read_table(tmp_path / "chats/totals"), [(0,) * 7])
    assert not any(
        len(pq.read_table(tmp_path / name))
        for name in ("chats/turns", "audit/overview", "quality/kept")
    )
