"""Porter stemmer as a single Spark SQL expression. It matches ``porter`` but runs in Spark's generated code.

The word is reversed first, so each suffix becomes a start-anchored regex that fails fast on most words, and each
condition on the remaining stem becomes a lookahead. Every replacement references its input once, so the expression
stays small however the optimizer inlines it. A y that acts as a consonant is temporarily encoded as Y.
"""

from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    when,
)

from lectern.functions.porter import DERIVED_SUFFIXES, DOUBLE_SUFFIXES, FINAL_SUFFIXES

_V, _C = "[aeiouy]", "[^aeiouy]"
_HAS_VOWEL = f"{_C}*+{_V}"
_MEASURE_1 = f"{_V}*+{_C}++{_V}"
_MEASURE_2 = f"{_V}*+{_C}++{_V}++{_C}++{_V}"
_SHORT_STEM = rf"[^aeiouywxY]{_V}{_C}++\z"


def stem(word: Column | str) -> Column:
    """Return the Porter stem of a lowercase word, or null if the input is null."""
    y_encoded = when(
        contains(word, lit("y")), regexp_replace(word, f"(^|{_V})y", "$1Y")
    )
    reversed_word = reverse(coalesce(y_encoded, word))
    for pattern, replacement in _REPLACEMENTS:
        reversed_word = regexp_replace(
            reversed_word, f"^(?:{pattern})", replacement[::-1]
        )
    stemmed = replace(reverse(reversed_word), lit("Y"), lit("y"))
    return coalesce(when(length(word) > 2, stemmed), word)


def _cuts(
    replacements: dict[str, str], stem_condition: str, new_ending: str = ""
) -> str:
    """Build a regex matching the reversed characters to strip, for the rules that then append ``new_ending``.

    Only the longest matching suffix of a word is considered.
    """
    alternatives = []
    for suffix, replacement in replacements.items():
        prefix = commonprefix([suffix, replacement])
        if replacement == prefix + new_ending:
            extensions = [
                other.removesuffix(suffix)
                for other in replacements
                if other != suffix and other.endswith(suffix)
            ]
            lookahead = (
                "(?=[st])"
                if suffix == "ion"
                else "".join(f"(?!{letters[::-1]})" for letters in extensions)
            )
            alternatives.append(
                f"{suffix.removeprefix(prefix)[::-1]}(?={prefix[::-1]}{lookahead}{stem_condition})"
            )
    return "|".join(alternatives)


def _chain_patterns(*patterns: str) -> str:
    """Combine removal-only steps into one regex, each matching from where the previous one ended."""
    return "".join(f"(?:{pattern})?+" for pattern in patterns)


_ED_OR_ING = f"(?:de(?!e)|gni)(?={_HAS_VOWEL})"
# (pattern, replacement) pairs in step order. Each pattern matches the reversed ending to remove.
_REPLACEMENTS = [
    ("se(?=ss|i)|s(?!s)", ""),
    (f"{_ED_OR_ING}(?=ta|lb|zi|{_SHORT_STEM})", "e"),
    (rf"d(?=ee{_MEASURE_1})|{_ED_OR_ING}(?:([^aeiouylsz])(?=\1)|Y(?=y))?", ""),
    (f"[yY](?={_HAS_VOWEL})", "i"),
    *[
        (_cuts(DOUBLE_SUFFIXES, _MEASURE_1, new_ending), new_ending)
        for new_ending in ("e", "le")
    ],
    (
        _chain_patterns(
            _cuts(DOUBLE_SUFFIXES, _MEASURE_1),
            _cuts(DERIVED_SUFFIXES, _MEASURE_1),
            _cuts(FINAL_SUFFIXES, _MEASURE_2),
            f"e(?={_MEASURE_1})(?!{_SHORT_STEM})",
            f"l(?=l)(?={_MEASURE_2})",
        ),
        "",
    ),
]
