"""Native Spark expressions for splitting text into lines, words and tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    instr,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    split,
    substr,
    substring_index,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

LINE_END = r"\r\n|\r|\n"
WORD_PATTERN = r"[^ \t\n\r\f]+"
TOKEN_PATTERN = r"\p{L}++|\p{Nd}++|(\P{IsWhite_Space})\1*+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def lines(text: Column | str) -> Column:
    """Split text on LF, CR or CRLF. A trailing line ending adds no empty line; empty text yields an empty array."""
    parts = split(text, LINE_END)
    is_unterminated = ~right(text, lit(1)).isin("", "\n", "\r")
    return when(is_unterminated, parts).otherwise(F.slice(parts, 1, size(parts) - 1))


def words(text: Column | str) -> Column:
    """Split text into words on spaces, tabs, line endings and form feeds; punctuation stays attached."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def tokens(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters, of digits, or of any other single non-whitespace character.

    For example, ``42nd...`` yields ``42``, ``nd`` and ``...``.
    """
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def substring_before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return substring_index(text, separator, 1)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first single-character separator, or the whole string if there is none."""
    return substr(text, instr(text, separator) + 1)


def substring_after_last(text: Column | str, separator: str) -> Column:
    """Return the substring after the last separator, or the whole string if there is none."""
    return substring_index(text, separator, -1)


def substring_before_last(text: Column | str, separator: str) -> Column:
    """Return the substring before the last separator, or an empty string if there is none."""
    return left(
        text,
        length(text) - length(substring_after_last(text, separator)) - len(separator),
    )
