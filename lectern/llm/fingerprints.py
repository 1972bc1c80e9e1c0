"""Subtractable document fingerprints based on invertible Bloom lookup tables (Eppstein et al., 2011).

Each paragraph's digest is inserted into one cell in each of three subtables. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs. The difference is then
decoded by peeling: a pure cell (one with a single digest) yields that digest, and removing it can make other cells
pure. If decoding fails, both versions are sketched again with wider subtables.

Sketches are sparse and store only non-empty cells, so their cost scales with the paragraph count rather than the
width. Everything here is a row-level SQL expression, with no shuffle and no Python on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    lit,
    pmod,
    raise_error,
    replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from lectern.llm.arrays import let, build_struct, group_sorted_runs
from lectern.llm.columns import wrap_rows, null_to_empty, unwrap_rows

# Cells per subtable. Three subtables of this width can decode a difference of about 50 paragraphs.
DEFAULT_SKETCH_WIDTH = 32
_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_RETRIES = 12
# Each round peels all pure cells. A sketch that needs more rounds is near capacity, and counts as a decoding failure.
_PEELING_ROUNDS = 24


def paragraph_digests(text: Column | str) -> Column:
    """Return a 64-bit digest per non-empty line, split on LF, CR or CRLF. Duplicate lines get distinct digests."""
    lines = split(replace(null_to_empty(text), lit("\r"), lit("\n")), "\n")
    hashes = transform(array_remove(lines, ""), lambda paragraph: xxhash64(paragraph))

    def salt_duplicates(run: Column) -> Column:
        return transform(
            run, lambda digest, i: when(i == 0, digest).otherwise(xxhash64(digest, i))
        )

    return flatten(
        transform(group_sorted_runs(hashes, lambda digest: digest), salt_duplicates)
    )


def build_sketch(digests: Column, width: Column | int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Build a sketch of the digests as an array of non-empty ``position, count, digest, checksum`` cells."""
    return _merge_cells(_cell_updates(digests, 1, lit(width)))


def subtract_sketches(old: Column, new: Column) -> Column:
    """Subtract two sketches of equal width, returning the sketch of their symmetric difference."""
    return _merge_cells(
        concat(
            old, transform(new, lambda cell: cell.withField("count", -cell["count"]))
        )
    )


def peel_sketch(cells: Column, width: Column | int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Decode a subtracted sketch into ``removed`` and ``added`` digests, and whether decoding was ``complete``."""
    empty_array = array().cast("array<long>")

    def make_state(
        remaining: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return build_struct(
            cells=remaining, removed=removed, added=added, moving=made_progress
        )

    def peel_round(state: Column, _: Column) -> Column:
        def find_pure_digests(sign: int) -> Column:
            pure_cells = F.filter(
                state["cells"],
                lambda c: (c["count"] == sign)
                & (c["checksum"] == _checksum(c["digest"])),
            )
            return array_distinct(pure_cells["digest"])

        def peel_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            inverse_updates = [
                _cell_updates(removed, -1, lit(width)),
                _cell_updates(added, 1, lit(width)),
            ]
            remaining = _merge_cells(concat(state["cells"], *inverse_updates))
            made_progress = size(removed) + size(added) > 0
            return make_state(
                remaining,
                concat(state["removed"], removed),
                concat(state["added"], added),
                made_progress,
            )

        should_continue = state["moving"] & (size(state["cells"]) > 0)
        return when(
            should_continue,
            let(array(find_pure_digests(1), find_pure_digests(-1)), peel_digests),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        removed = sort_array(state["removed"])
        added = sort_array(state["added"])
        return build_struct(
            removed=removed, added=added, complete=size(state["cells"]) == 0
        )

    rounds = sequence(lit(1), lit(_PEELING_ROUNDS))
    return aggregate(
        rounds,
        make_state(cells, empty_array, empty_array, lit(True)),
        peel_round,
        finalize,
    )


def version(text: Column | str, width: int = DEFAULT_SKETCH_WIDTH) -> Column:
    """Prepare a text for comparison, returning its sketch's ``cells`` and ``width``, plus ``digests`` for retries."""

    def build_version(digests: Column) -> Column:
        width_col = lit(width).cast("long")
        return build_struct(
            digests=digests, width=width_col, cells=build_sketch(digests, width_col)
        )

    return let(paragraph_digests(text), build_version)


def fingerprint(text_version: Column) -> Column:
    """Serialize a version's sketch to a bounded-length string: the width, then each cell's four fields, in hex."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            *[F.hex(cell[name]) for name in ("position", "count", "digest", "checksum")]
        )

    return let(
        text_version,
        lambda v: concat_ws(
            " ", F.hex(v["width"]), transform(v["cells"], serialize_cell)
        ),
    )


def difference(old_version: Column, new_version: Column) -> Column:
    """Compare two versions, returning a struct of ``removed, added, width, likeness``.

    These are the digests of the removed and added paragraphs, the width at which decoding succeeded, and the Jaccard
    similarity of the versions' paragraphs. Pass columns computed by an earlier ``select``: inlining everything in one
    expression nests the lambdas too deeply for Spark's analyzer to resolve.
    """

    def compare(versions: Column) -> Column:
        old, new = versions[0], versions[1]

        def try_decode(old_cells: Column, new_cells: Column, width: Column) -> Column:
            return build_struct(
                width=width,
                peeled=peel_sketch(subtract_sketches(old_cells, new_cells), width),
            )

        def retry(attempt: Column, _: Column) -> Column:
            next_width = attempt["width"] * _GROWTH_FACTOR
            next_attempt = try_decode(
                build_sketch(old["digests"], next_width),
                build_sketch(new["digests"], next_width),
                next_width,
            )
            return when(attempt["peeled"]["complete"], attempt).otherwise(next_attempt)

        def finalize(attempt: Column) -> Column:
            removed = attempt["peeled"]["removed"]
            added = attempt["peeled"]["added"]
            old_count = size(old["digests"])
            similarity = coalesce(
                try_divide(old_count - size(removed), old_count + size(added)), lit(1.0)
            )
            result = build_struct(
                removed=removed,
                added=added,
                width=attempt["width"],
                likeness=similarity,
            )
            return when(attempt["peeled"]["complete"], result).otherwise(
                raise_error("the widest sketch is stuck")
            )

        retries = sequence(lit(1), lit(_MAX_RETRIES))
        return aggregate(
            retries,
            try_decode(old["cells"], new["cells"], old["width"]),
            retry,
            finalize,
        )

    return let(array(old_version, new_version), compare)


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add the ``difference`` between two text columns, replacing any existing column of that name.

    Null is treated as an empty text, which has no paragraphs; two empty texts have a ``likeness`` of 1. Paragraph order
    is ignored, but duplicate paragraphs are counted. Texts are never truncated. Rows are processed independently, so
    duplicate rows are preserved and empty input produces empty output.
    """
    versions = wrap_rows(df, old=version(old_col, width), new=version(new_col, width))
    return unwrap_rows(
        versions.withColumn("difference", difference(col("old"), col("new"))),
        "difference",
    )


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Add a ``fingerprint`` of each full text, replacing any existing column of that name.

    Null is treated as an empty text. Rows are processed independently, so duplicate rows are preserved and empty input
    produces empty output.
    """
    versions = wrap_rows(docs, own=version(text_col, width))
    return unwrap_rows(
        versions.withColumn("fingerprint", fingerprint(col("own"))), "fingerprint"
    )


def compare_fingerprints(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Add a ``difference`` struct of ``removed, added, complete`` computed from two stored fingerprints alone.

    Only rows that are not ``complete`` need to fall back to ``compare_versions`` on the original texts. The difference
    is null if either fingerprint is null or the widths differ. Duplicate rows are preserved, and empty input produces
    empty output.
    """
    sketches = wrap_rows(
        df, old=_parse_fingerprint(old_col), new=_parse_fingerprint(new_col)
    )
    sketches = sketches.withColumn(
        "cells", subtract_sketches(col("old.cells"), col("new.cells"))
    )
    decoded = when(
        col("old.width") == col("new.width"),
        peel_sketch(col("cells"), col("old.width")),
    )
    return unwrap_rows(sketches.withColumn("difference", decoded), "difference")


def _parse_fingerprint(fingerprint_col: str) -> Column:
    """Parse a serialized ``fingerprint`` into a struct of ``width, cells``."""

    def parse_hex(digits: Column) -> Column:
        return conv(digits, 16, -10).cast("long")

    def parse_cell(part: Column) -> Column:
        return let(
            transform(split(part, ":"), parse_hex),
            lambda x: _make_cell(x[0], x[1].cast("int"), x[2], x[3]),
        )

    def parse_sketch(parts: Column) -> Column:
        return build_struct(
            width=parse_hex(parts[0]),
            cells=transform(F.slice(parts, 2, size(parts)), parse_cell),
        )

    return let(split(fingerprint_col, " "), parse_sketch)


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _make_cell(
    position: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return build_struct(
        position=position, count=count, digest=digest, checksum=checksum
    )


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign=1``) or delete (``sign=-1``) the digests."""

    def build_updates(digest: Column) -> Column:
        positions = [
            width * table + pmod(xxhash64(digest, lit(table)), width)
            for table in range(_NUM_SUBTABLES)
        ]
        return array(
            *[
                _make_cell(position, lit(sign), digest, _checksum(digest))
                for position in positions
            ]
        )

    return flatten(transform(digests, build_updates))


def _merge_cells(entries: Column) -> Column:
    """Merge the entries into one cell per position, dropping cells that cancel to zero."""

    def add_cells(a: Column, b: Column) -> Column:
        xors = [a[name].bitwiseXOR(b[name]) for name in ("digest", "checksum")]
        return _make_cell(a["position"], a["count"] + b["count"], *xors)

    def reduce_run(run: Column) -> Column:
        return when(size(run) == 1, run[0]).otherwise(
            aggregate(F.slice(run, 2, size(run)), run[0], add_cells)
        )

    cells = transform(
        group_sorted_runs(entries, lambda entry: entry["position"]), reduce_run
    )
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )
