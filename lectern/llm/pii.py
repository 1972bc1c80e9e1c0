"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs in two passes: first on the raw text, then on the deobfuscated text with adjacent numbers separated.
Matches found only by the second pass are flagged as ``disguised``. Their offsets are mapped back to the original
text, so redaction leaves all other characters unchanged.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from lectern.functions.batches import python_values
from lectern.llm.disguises import PlainText, Transducer, standard_transducers
from lectern.llm.vectorized import text_udf

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_ALPHABETIC_TLD = re.compile(r"\.[A-Za-z]{2}[^.]*\Z")
# The lookbehind anchors matches to the first digit of a run, which keeps matching linear on long runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
# A card number with unambiguous boundaries: one block of digits, or four blocks of four.
_STRICT_CARD = re.compile(
    r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
)
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("disguised", pa.bool_()),
    ]
)


class Span(NamedTuple):
    """A PII match at ``start:end``, with offsets in code points."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans. Matching the domain first and scanning backward avoids trying a local part at every word."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()


def _make_validated_detector(
    pattern: re.Pattern, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (
        match.span() for match in pattern.finditer(text) if is_valid(match[0])
    )


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(char.isdigit() for char in match) <= 15


_DETECTORS = {
    "email": _find_emails,
    "ip": _make_validated_detector(_IP, _is_ip),
    "card": _make_validated_detector(_CARD, _is_card),
    "phone": _make_validated_detector(_PHONE, _is_phone),
}
PII_KINDS = tuple(_DETECTORS)


def _detect(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *span) for kind, detect in _DETECTORS.items() for span in detect(text)
    ]


def _detect_adjacent_numbers(
    text: str, matches: list[tuple[str, int, int]]
) -> list[tuple[str, int, int]]:
    """Mask unambiguous matches and rerun detection, since adjacent numbers otherwise match as one overlong number."""
    unambiguous_matches = [
        ("card", *span)
        for span in _make_validated_detector(_STRICT_CARD, _is_card)(text)
    ]
    unambiguous_matches += [match for match in matches if match[0] in ("email", "ip")]
    if not unambiguous_matches:
        return []
    chars = list(text)
    for _, start, end in unambiguous_matches:
        chars[start:end] = "#" * (end - start)
    return unambiguous_matches + _detect("".join(chars))


def find_spans(text: str, transducers: list[Transducer]) -> list[Span]:
    """Return the PII spans in a text, sorted by start, then ``PII_KINDS`` order, then end. Spans may overlap."""
    disguised_by_match = dict.fromkeys(_detect(text), False)
    normalized = PlainText.of(text, transducers)
    normalized_matches = (
        list(disguised_by_match)
        if normalized.text == text
        else _detect(normalized.text)
    )
    for kind, start, end in normalized_matches + _detect_adjacent_numbers(
        normalized.text, normalized_matches
    ):
        # Require an alphabetic TLD for obfuscated emails to avoid false positives such as "3 apples @ 1.50".
        if kind != "email" or _ALPHABETIC_TLD.search(normalized.text, start, end):
            disguised_by_match.setdefault(
                (kind, *normalized.source_span(start, end)), True
            )
    spans = [Span(*match, disguised) for match, disguised in disguised_by_match.items()]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace sorted spans with tags such as ``<EMAIL>``. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def pii_spans(text: Column | str) -> Column:
    """Apply ``find_spans`` to a text column, returning an array of ``kind, start, end, disguised`` structs."""
    transducers = standard_transducers()

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(value or "", transducers) for value in python_values(texts)],
            pa.list_(_SPAN_TYPE),
        )

    return text_udf(
        scan_batch,
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )(text)


def scan_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace the ``pii`` column with the PII spans found in each full text.

    Null and empty texts have no spans, and runtime is linear in text length. Rows are processed independently, so
    duplicates are preserved and empty input yields empty output.
    """
    return docs.withColumn("pii", pii_spans(text))


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Mask every span that ``scan_pii`` detects. Null texts stay null, and all rows and other columns are preserved."""
    transducers = standard_transducers()

    def redact_batch(texts: pa.Array) -> pa.Array:
        values = python_values(texts)
        return pa.array(
            [
                value and mask_spans(value, find_spans(value, transducers))
                for value in values
            ],
            pa.string(),
        )

    return docs.withColumn(text, text_udf(redact_batch, "string")(text))
