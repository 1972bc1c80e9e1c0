"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import size

from lectern.llm import pii, queries
from lectern.llm.disguises import standard_transducers
from tests.llm.corpus import Doc, create_docs_df, add_conflicting_columns
from tests.support import assert_same_rows

TRANSDUCERS = standard_transducers()


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    products = "".join(
        str(digit * (1 + i % 2))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(extract_digits(products)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_unobfuscated_spans_match_regex_reference():
    rng = random.Random(0)
    fragments = "a|b.c|@|@|.|_|-| |+1|0|00|1.|25.|256|4242|(|é| dot ".split("|")
    texts = [
        "".join(rng.choices(fragments, rng.choices(range(1, 30), k=18), k=80))
        for _ in range(5000)
    ]
    seen_kinds = set()
    for text in texts:
        spans = [
            span[:3] for span in pii.find_spans(text, TRANSDUCERS) if not span.disguised
        ]
        assert spans == reference_spans(text)
        seen_kinds |= {kind for kind, _, _ in spans}
    assert seen_kinds == set(RULES)


@pytest.mark.parametrize(
    "kind, disguise",
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)mail.example.org"),
        ("email", "jo dot doe at example dot org"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}\N{FULLWIDTH COMMERCIAL AT}exam\N{ZERO WIDTH SPACE}ple.org",
        ),
        ("email", "jo_at_example_dot_org"),
        ("email", "jo AT example.org"),
        ("email", "&#106;o&#x40;example&period;or&#103;"),
        ("email", "jo%40example.org"),
        ("phone", "+1 202 triple five zero one Double four"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        (
            "card",
            "four two 42 "
            + "\N{FULLWIDTH DIGIT FOUR}\N{MATHEMATICAL BOLD DIGIT TWO}" * 5
            + " Four-Two",
        ),
        ("phone", "plus one 202 five five five 01\N{ARABIC-INDIC DIGIT FOUR}3"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, disguise):
    prefix = "\N{GRINNING FACE} seven cats\N{SOFT HYPHEN} (dot) sat: "
    text = f"{prefix}{disguise}; nine lives"
    spans = pii.find_spans(text, TRANSDUCERS)
    assert spans == [(kind, len(prefix), len(prefix + disguise), True)]
    assert pii.mask_spans(text, spans) == f"{prefix}<{kind.upper()}>; nine lives"


def test_detects_randomly_obfuscated_pii_at_expected_offsets():
    rng = random.Random(0)
    digit_words = "zero one two three four five six seven eight nine".split()
    width_variants = {
        char: [char, chr(ord(char) + 0xFEE0)]
        for char in "0123456789abcdefghijklmnopqrstuvwxyz"
    }
    variants = width_variants | {
        "@": [" [at] ", "(AT)", "&#64;", "%40"],
        ".": [" dot ", "[.]", " (dot) ", "&period;"],
    }

    def obfuscate(value: str) -> str:
        return "".join(rng.choice(variants.get(char, [char])) for char in value)

    for _ in range(300):
        digits = "".join(rng.choices("0123456789", k=10))
        identifiers = {
            "email": obfuscate(f"{''.join(rng.choices('bcfgh', k=6))}@example.org"),
            "ip": obfuscate(".".join(str(rng.randrange(256)) for _ in range(4))),
            "phone": "plus " + " ".join(digit_words[int(digit)] for digit in digits),
        }
        text, expected = "", []
        for kind in rng.sample(list(identifiers), 3):
            text += rng.choice(
                ["é; ", "\N{GRINNING FACE}\N{ZERO WIDTH SPACE}; ", "&#38; so; "]
            )
            expected.append((kind, len(text), len(text) + len(identifiers[kind]), True))
            text += identifiers[kind] + "; "
        assert pii.find_spans(text, TRANSDUCERS) == expected


def test_adjacent_numbers_are_masked_separately():
    text = "call +1 (202) 555-0143 4242424242424242 192.0.2.7 4242 4242 4242 4242 now"
    assert (
        pii.mask_spans(text, pii.find_spans(text, TRANSDUCERS))
        == "call <PHONE> <CARD> <IP> <CARD> now"
    )


@pytest.mark.parametrize(
    "text",
    [
        "Meet us at example.org at one.",
        "MEET US AT EXAMPLE.ORG",
        "someone at home, on the dot today",
        "v1.2.3.400",
        "3 apples @ 1.50",
        "the dial stood at one dot five",
        "row.created_at_utc.year",
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert pii.find_spans(text, TRANSDUCERS) == []


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "1 ", " ", "@", "a@", "+1(", "a at ", "_at_a", "&#46;", "one ", "語"],
)
def test_long_repetitive_input_scans_in_linear_time(unit):
    assert pii.find_spans(unit * 100_000, TRANSDUCERS) == []


def test_findings_count_and_hash_unobfuscated_spans(spark, docs, write_docs):
    def format_spans(spans: list[tuple]) -> str:
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)

    rows = [*docs, Doc(1000, "jo@example.org or jo [at] example.org")]
    expected = []
    for doc in rows:
        plain_spans, all_spans = reference_spans(doc.text or ""), pii.find_spans(
            doc.text or "", TRANSDUCERS
        )
        counts = [sum(kind == span[0] for span in plain_spans) for kind in RULES]
        expected.append(
            (
                doc.doc_id,
                *counts,
                sha256(format_spans(plain_spans).encode()).hexdigest(),
                format_spans(all_spans),
            )
        )
    assert expected[-1][-1] == "email:0:14,email:18:37"
    assert_same_rows(queries.pii_findings(spark, write_docs(rows)), expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        None: None,
        "": "",
        "to 192.0.2.1@example.org or x [at] example.org.": "to <EMAIL> or <EMAIL>.",
    }
    df = add_conflicting_columns(
        create_docs_df(spark, [Doc(1, text) for text in cases] * 2), "pii", "masked"
    )
    assert_same_rows(
        pii.redact_pii(df),
        [(*Doc(1, masked), *["mine"] * 3) for masked in cases.values()] * 2,
    )
    assert_same_rows(pii.scan_pii(df).select(size("pii")), [(0,), (0,), (3,)] * 2)
    assert pii.scan_pii(pii.redact_pii(create_docs_df(spark, []))).collect() == []
