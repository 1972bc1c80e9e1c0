"""Finding credentials in text, by their known forms and by how random they look.

A candidate string counts as a secret if some window of it, within one class of characters, has a high Shannon
entropy, unless the allow-list says that it is harmless. Everything here is a SQL expression on one row: there is no
shuffle and no Python on the executors.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from lectern.llm.arrays import array_indices, let, build_struct, cumulative_scan
from lectern.llm.columns import ROW, wrap_rows, null_to_empty, unwrap_rows


@dataclass(frozen=True)
class SecretPattern:
    """A pattern whose matches are secrets if their ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def kind_of(self, match: Column) -> Column:
        return when(
            length(regexp_extract(match, self.pattern, self.group)) >= self.min_length,
            self.kind,
        )


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet in which ``window`` consecutive characters with ``min_bits`` of entropy each look random."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    def kind_of(self, candidate: Column) -> Column:
        stretches = regexp_extract_all(
            candidate, lit(_build_run_pattern(self.alphabet, self.window)), 0
        )
        return when(
            exists(
                stretches, lambda stretch: self.peak_entropy(stretch) >= self.min_bits
            ),
            self.kind,
        )

    def peak_entropy(self, stretch: Column) -> Column:
        """The highest entropy of any window of a string over the alphabet; null if it is shorter than a window.

        Entropy is ``log2(window) - mass / window``, where ``mass`` sums ``c * log2(c)`` over the characters' counts.
        Sliding by one character changes two counts, and the mass by two table entries.
        """
        masses = [count * math.log2(max(count, 1)) for count in range(self.window + 1)]
        gain = lit([more - less for less, more in zip(masses, masses[1:])])

        def scan(symbols: Column) -> Column:
            def slide(now: Column, position: Column) -> Column:
                entering = symbols[position]
                leaving = get(symbols, position - self.window)

                def without_leaving(symbol: Column) -> Column:
                    return now["counts"][symbol] - symbol.eqNullSafe(leaving).cast(
                        "int"
                    )

                lost = when(
                    position >= self.window, gain[without_leaving(leaving)]
                ).otherwise(0.0)
                mass = now["mass"] - lost + gain[without_leaving(entering)]
                counts = transform(
                    now["counts"],
                    lambda _, s: without_leaving(s) + (s == entering).cast("int"),
                )
                least = F.least(now["least"], when(position >= self.window - 1, mass))
                return build_struct(counts=counts, mass=mass, least=least)

            zeros = array_repeat(lit(0), len(self.alphabet))
            start = build_struct(
                counts=zeros, mass=lit(0.0), least=lit(None).cast("double")
            )
            return (
                math.log2(self.window)
                - aggregate(array_indices(symbols), start, slide)["least"] / self.window
            )

        return let(
            transform(
                split(stretch, ""),
                lambda char: F.position(char, lit(self.alphabet)) - 1,
            ),
            scan,
        )


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, group=2, min_length=12),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)
# Narrowest first: a candidate is named after the first class in which it looks random.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, min_bits=3.5
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.1,
    ),
)
# Harmless strings: words, numbers, UUIDs, integrity hashes, placeholders and spelled-out alphabets.
ALLOW_LIST = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|dummy",
    r"(?i)0123456789|abcdefghij",
)


def secret_spans(
    text: Column | str,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """The secrets of a text as ``kind, start, end, by_entropy``, in code points with the end exclusive.

    Spans come by start and then in the order of ``forms``, with random-looking candidates last; those of different
    kinds may overlap. The allow-list, a list of patterns, suppresses candidates but never a known form.
    """

    def kind_by_entropy(candidate: Column) -> Column:
        allowed = (
            candidate.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else lit(False)
        )
        return when(
            ~allowed,
            coalesce(
                *[character_class.kind_of(candidate) for character_class in classes]
            ),
        )

    detectors = [(form.pattern, form.kind_of) for form in forms]
    if classes:
        alphabet = "".join(character_class.alphabet for character_class in classes)
        shortest = min(character_class.window for character_class in classes)
        detectors.append(
            (_build_run_pattern(alphabet, shortest) + "={0,2}", kind_by_entropy)
        )

    def reported(span: Column) -> Column:
        by_entropy = span["detector"] == len(forms)
        return build_struct(
            kind=span["kind"],
            start=span["start"],
            end=span["end"],
            by_entropy=by_entropy,
        )

    found = [
        _find_match_spans(null_to_empty(text), number, *detector)
        for number, detector in enumerate(detectors)
    ]
    return transform(sort_array(concat(*found)), reported)


def scan_secrets(
    docs: DataFrame, text: str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Add ``secrets``, the ``secret_spans`` of each whole text, replacing any column of that name.

    Null and empty texts have no spans. Every row is answered alone, so repeated rows stay and no rows give no rows.
    """
    return docs.withColumn("secrets", secret_spans(text, allow_list=allow_list))


def redact_secrets(
    docs: DataFrame, text: str = "text", allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Replace all that ``scan_secrets`` finds by ``<SECRET>``, once for overlapping spans. A null text stays null."""
    scanned = wrap_rows(
        docs, text=col(text), spans=secret_spans(text, allow_list=allow_list)
    )
    # ``done[n]`` is how far the spans before the n-th reach.
    scanned = scanned.withColumn(
        "done", array_prepend(cumulative_scan(col("spans.end"), greatest), 0)
    )

    def masked(parts: Column) -> Column:
        chars, done = parts["chars"], parts["done"]

        def stretch(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end), lambda at: when(at < end, chars[at])),
                "",
            )

        def up_to_tag(start: Column, n: Column) -> Column:
            return when(
                start >= done[n], concat(stretch(done[n], start), lit("<SECRET>"))
            )

        return concat_ws(
            "",
            transform("spans.start", up_to_tag),
            stretch(element_at(done, -1), size(chars)),
        )

    # A substring costs as much as the text before it, whereas an array of characters is reached at once.
    redacted = let(build_struct(chars=split("text", ""), done=col("done")), masked)
    new_text = when(size("spans") > 0, redacted).otherwise(col("text"))
    return unwrap_rows(scanned.withColumn(ROW, col(ROW).withField(text, new_text)))


def _build_run_pattern(alphabet: str, shortest: int) -> str:
    """A pattern for whole runs of these characters."""
    any_of = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"(?<!{any_of}){any_of}{{{shortest},}}"


def _find_match_spans(
    text: Column, detector: int, pattern: str, kind_of: Callable[[Column], Column]
) -> Column:
    """``start, detector, end, kind`` for those matches of a pattern that have a kind.

    SQL has no function for the positions of all matches, but they follow from the lengths of matches and gaps.
    """

    def judged(match: Column) -> Column:
        return build_struct(length=length(match), kind=kind_of(match))

    def span(match: Column, end: Column) -> Column:
        return build_struct(
            start=end - match["length"],
            detector=lit(detector),
            end=end,
            kind=match["kind"],
        )

    def has_kind(found: Column) -> Column:
        return found["kind"].isNotNull()

    def placed(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["length"])
        )
        spans = F.filter(zip_with(matches, ends, span), has_kind)
        return when(exists(matches, has_kind), spans).otherwise(array())

    return let(transform(regexp_extract_all(text, lit(pattern), 0), judged), placed)
