"""Tests for secret detection and redaction. All credentials are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from lectern.llm import queries
from lectern.llm.secrets import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    redact_secrets,
    scan_secrets,
)
from lectern.llm.tables import load_documents
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FAKE_KEY = "q8Zr3LmX0vTnB5kWy7HcJd2PsGf9AeUo"
FRAGMENTS = [
    "token",
    "ToKen",
    "api_key",
    "secret",
    "=",
    ":",
    " ",
    '"',
    "\n",
    "AKIA",
    "ABCD234",
    "0a1b2c3d",
    "x",
    "é",
]


def find_known_format_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), format_index, kind, match.end())
        for format_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_FORMATS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def find_high_entropy_spans(text: str) -> list[tuple]:
    spans = []
    for match in re.finditer(r"[A-Za-z0-9+/_-]{20,}={0,2}", text):
        if any(re.search(pattern, match[0]) for pattern in ALLOW_LIST):
            continue
        for char_class in CHARACTER_CLASSES:
            windows = (
                match[0][i : i + char_class.window]
                for i in range(len(match[0]) - char_class.window + 1)
            )
            if any(
                set(window) <= set(char_class.alphabet)
                and entropy(window) >= char_class.min_bits
                for window in windows
            ):
                spans.append((char_class.kind, *match.span()))
                break
    return spans


def format_spans(spans: list[tuple]) -> str:
    return ",".join(":".join(map(str, span)) for span in spans)


def test_findings_on_stored_table_match_reference(spark, docs, write_docs):
    rng = random.Random(0)
    fragments = [*FRAGMENTS, "\N{GRINNING FACE}", "\N{KELVIN SIGN}"]
    texts = ["".join(rng.choices(fragments, k=120)) for _ in range(300)] + [
        "é 0123456789abcdef" * 5000,
        "a" * 200_000,
    ]
    for alphabet in [char_class.alphabet for char_class in CHARACTER_CLASSES] + [
        string.ascii_letters,
        string.digits,
    ]:
        keys = [
            "".join(rng.choices(alphabet, k=length)) + rng.choice(["", "==", "dummy"])
            for length in range(15, 75)
        ]
        texts += [
            rng.choice(["é ", "sha256-", "token=", "x" * 40]) + key for key in keys
        ]
    rows = docs + [Doc(n, text) for n, text in enumerate(texts, 1000)]
    expected = []
    for doc in rows:
        known_spans = find_known_format_spans(doc.text or "")
        counts = [
            sum(kind == span[0] for span in known_spans) for kind in SECRET_FORMATS
        ]
        all_spans = sorted(
            known_spans + find_high_entropy_spans(doc.text or ""),
            key=lambda span: span[1],
        )
        expected.append(
            (
                doc.doc_id,
                *counts,
                sha256(format_spans(known_spans).encode()).hexdigest(),
                format_spans(all_spans),
            )
        )
    assert all(
        sum(char_class.kind in row[-1] for row in expected) > 10
        for char_class in CHARACTER_CLASSES
    )
    findings_df = queries.secret_findings(spark, write_docs(rows))
    assert_same_rows(findings_df, expected)
    assert not uses_python_udf(findings_df)


@pytest.mark.parametrize(
    "kind", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_per_window_recomputation(spark, kind):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(kind.alphabet[: rng.randint(1, 70)], k=length))
        for length in range(15, 90)
    ]
    windows = {
        text: [text[i : i + kind.window] for i in range(len(text) - kind.window + 1)]
        for text in texts
    }
    peak_entropy_df = create_df(spark, "text string", zip(texts)).select(
        "text", kind.peak_entropy(col("text"))
    )
    assert_same_rows(
        peak_entropy_df,
        [(text, max(map(entropy, windows[text]), default=None)) for text in texts],
    )


def test_detects_high_entropy_strings_unless_allow_listed(spark):
    cases = {
        FAKE_KEY + "==": "entropy_base64",
        "z" * 300 + FAKE_KEY + "z" * 300: "entropy_base64",
        "9F3A7C1E5B8D20466A0BE7D4": "entropy_hex",
        "JX4WQ7ZK2MNR6TVY3PLH": "entropy_base32",
        "3f2b8c1e-9a47-4d60-b5e3-7c0a1d9e8f26": None,
        "sha256-" + FAKE_KEY: None,
        FAKE_KEY + "EXAMPLE": None,
        "TheQuickBrownFoxJumpsOverALazyDog": None,
        "90817263544536271809918273": None,
        "ab1" * 20: None,
    }
    df = create_df(
        spark,
        "text string",
        [(f"\N{GRINNING FACE} {candidate}.",) for candidate in cases],
    )
    for text, spans in scan_secrets(df).collect():
        expected_kind = cases[text[2:-1]]
        assert [span[:3] for span in spans if span.by_entropy] == (
            [(expected_kind, 2, len(text) - 1)] if expected_kind else []
        )
    assert scan_secrets(df, allow_list=[]).where("size(secrets) > 0").count() >= 8


def test_allow_list_does_not_suppress_known_formats(spark):
    df = add_conflicting_columns(
        create_docs_df(spark, [Doc(1, f"token={FAKE_KEY}")]), "secrets", "kind", "start"
    )
    scanned_df = scan_secrets(df, allow_list=[re.escape(FAKE_KEY)])
    assert scanned_df.columns == df.columns and [
        span.kind for span in scanned_df.first().secrets
    ] == ["assign"]
    assert scan_secrets(create_docs_df(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, write_docs):
    cases = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        f"\N{GRINNING FACE} token = '{FAKE_KEY}' and {FAKE_KEY}": "\N{GRINNING FACE} <SECRET>' and <SECRET>",
        f"{FAKE_KEY} é " * 600: "<SECRET> é " * 600,
    }
    df = add_conflicting_columns(
        load_documents(spark, write_docs([Doc(1, text) for text in cases])),
        "spans",
        "done",
    )
    assert_same_rows(
        redact_secrets(df),
        [(*Doc(1, masked), *["mine"] * 3) for masked in cases.values()],
    )
