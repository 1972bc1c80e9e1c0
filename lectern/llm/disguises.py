"""Normalise obfuscated identifiers while tracking character offsets into the original text.

A transducer rewrites the matches of one pattern and records each replacement that changes the length. After a chain of
transducers, these edits map a span of the normalised text back to its span in the original.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic and Greek letters and the ideographic full stop, paired with the ASCII characters they resemble.
_HOMOGLYPHS = (
    "аеіјорсѕухАВЕІЈКМНОРСЅТХαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。",
    "aeijopcsyxABEIJKMHOPCSTXaikvopuABEZHIKMNOPTYX.",
)
# The soft hyphen, zero-width spaces and joiners, direction marks and the byte-order mark.
_INVISIBLE = r"[\xad\u200b-\u200f\u2060\ufeff]"
# HTML entities and URL percent-encoding.
_ESCAPED = r"&(?:#[0-9]{2,3}|#x[0-9A-Fa-f]{2}|commat|period|plus);|%40"
_DIGIT_NAMES = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_REPEATS = {"double ": 2, "triple ": 3, "": 1}
_SPELLED_DIGIT = rf"({'|'.join(_REPEATS)})({'|'.join(_DIGIT_NAMES)})\b"
_OBFUSCATED_DOT = r" ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot |_dot_"
# To avoid false positives such as "Meet us at example.org", a bare "at" matches only before an obfuscated dot, or in
# uppercase between lowercase words.
_BARE_AT = rf"(?: at |_at_)(?=[a-z0-9.-]++(?:{_OBFUSCATED_DOT}))|(?-i: AT (?<=[a-z0-9] AT )(?=[a-z]))"
_OBFUSCATED_AT = r" ?[\[({<] ?(?:at|@) ?[\])}>] ?| @ |" + _BARE_AT


class Edit(NamedTuple):
    """Maps the span ``start:end`` of a transducer's output to ``source_start:source_end`` of its input."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def replace_and_record(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_and_record, text), edits


@dataclass(frozen=True)
class PlainText:
    """Text normalised by a chain of transducers, with the edits from each pass."""

    text: str
    passes: list[list[Edit]]

    @classmethod
    def of(cls, text: str, transducers: list[Transducer]) -> "PlainText":
        passes = []
        for transducer in transducers:
            text, edits = transducer.apply(text)
            passes.append(edits)
        return cls(text, passes)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the span of the original text that corresponds to ``text[start:end]``."""
        for edits in reversed(self.passes):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end


def standard_transducers() -> list[Transducer]:
    """Return transducers that unescape, drop invisible characters and normalise homoglyphs, digits, ``+``, ``@`` and ``.``."""
    homoglyphs = _build_homoglyph_table()
    flags = re.IGNORECASE | re.ASCII
    return [
        Transducer(
            re.compile(_ESCAPED), lambda match: html.unescape(unquote(match[0]))
        ),
        Transducer(re.compile(_INVISIBLE), lambda _: ""),
        # Skip accented Latin letters, which are common and are not obfuscation.
        Transducer(
            re.compile(r"[^\x00-\x9f\xc0-\xff][^\x00-\x7f]*"),
            lambda match: match[0].translate(homoglyphs),
        ),
        Transducer(
            re.compile(rf"\b{_SPELLED_DIGIT}(?:[ -](?={_SPELLED_DIGIT}))?", flags),
            lambda match: _REPEATS[match[1].lower()]
            * str(_DIGIT_NAMES.index(match[2].lower())),
        ),
        Transducer(re.compile(r"\bplus ?(?=[0-9])", flags), lambda _: "+"),
        Transducer(re.compile(_OBFUSCATED_AT, flags), lambda _: "@"),
        Transducer(re.compile(_OBFUSCATED_DOT, flags), lambda _: "."),
    ]


def _build_homoglyph_table() -> dict[int, str]:
    """Map homoglyphs and Unicode digits, dashes, spaces and compatibility forms to single ASCII characters."""
    table = {
        ord(homoglyph): ascii_char
        for homoglyph, ascii_char in zip(*_HOMOGLYPHS, strict=True)
    }
    for code_point in range(0x80, 0x20000):
        char = chr(code_point)
        category = unicodedata.category(char)
        if category == "Nd":
            table[code_point] = str(unicodedata.decimal(char))
        elif category in ("Pd", "Zs"):
            table[code_point] = "-" if category == "Pd" else " "
        elif (
            len(normalized := unicodedata.normalize("NFKC", char)) == 1
            and normalized.isascii()
        ):
            table[code_point] = normalized
    return table


def _find_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1
