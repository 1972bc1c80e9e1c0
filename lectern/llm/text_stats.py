"""Surface-level text statistics used as inputs to the quality rules."""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import col

from lectern.llm.vectorized import text_udf

_SYMBOLS = b"#*$%&|<>"
_SHORT_WORD_LETTERS = 3
# Space-delimited letters, optionally joined by hyphens or apostrophes and enclosed in quotes or brackets,
# with at most one trailing punctuation mark.
_PLAIN_WORD = regex.compile(
    r""" [\p{Ps}\p{Pi}"'¿¡]?([\p{L}\p{M}]++(?:['’-][\p{L}\p{M}]++)*+)[\p{Pe}\p{Pf}"']?[.,;:!?]?[\p{Pe}\p{Pf}"']?(?= )"""
)
_SENTENCE_END = regex.compile(r"""\p{Sentence_Terminal}[\p{Pe}\p{Pf}"']? """)


class TextStats(NamedTuple):
    """Counts for one text. Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored."""

    n_words: int
    # Total code points across all words.
    word_chars: int
    # Occurrences of the characters ``#*$%&|<>``.
    n_symbols: int
    n_lines: int
    # Lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by a trigram that occurs more than once.
    n_repeat_words: int
    n_distinct_words: int
    # Occurrences of the most frequent word.
    n_top_word: int
    # Words made of letters and ordinary punctuation; the next two counts are subsets of these.
    n_plain_words: int
    n_short_words: int
    n_upper_words: int
    n_sentence_ends: int


def compute_text_stats(text: bytes) -> TextStats:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    normalized = b" ".join([b"", *words, b""]).decode(errors="replace")
    plain_words = _PLAIN_WORD.findall(normalized)
    frequencies = Counter(words)
    return TextStats(
        n_words=len(words),
        word_chars=len(normalized) - len(words) - 1,
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=len(frequencies),
        n_top_word=max(frequencies.values(), default=0),
        n_plain_words=len(plain_words),
        n_short_words=sum(map(_SHORT_WORD_LETTERS.__ge__, map(len, plain_words))),
        n_upper_words=sum(map(str.isupper, plain_words)),
        n_sentence_ends=len(_SENTENCE_END.findall(normalized)),
    )


def text_stats(text: Column | str) -> Column:
    """Return the ``TextStats`` of the full text as a struct column. All fields are 0 for null input."""
    struct_type = pa.struct(dict.fromkeys(TextStats._fields, pa.int64()))

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_text_stats(value.as_py() or b"") for value in texts], struct_type
        )

    text_bytes = (col(text) if isinstance(text, str) else text).cast("binary")
    return text_udf(
        compute_batch_stats, ", ".join(f"{name} long" for name in TextStats._fields)
    )(text_bytes)


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(start, start + 3)
        }
    )
