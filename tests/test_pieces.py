"""Test that reading articles in byte ranges gives the same results as reading whole files, using synthetic text."""

import gzip
import random

import pytest

from lectern.corpus import counts
from lectern.corpus.pieces import needs_chunking
from lectern.session import session_settings
from lectern.sources.byte_ranges import RANGE_BYTES
from lectern.sources.scratch import materialize
from tests.support import read_output_lines, write_files

WORDS = [
    "a",
    "b",
    "The",
    "(x)",
    "ΟΔΟΣ",
    "é\N{SEEDLING}",
    "no\N{NO-BREAK SPACE}break",
    "v\vt",
    "long" * 9,
]


def articles() -> dict[str, str]:
    def generate_text(num_words: int, separators: list[str]) -> str:
        return "".join(
            rng.choice(WORDS) + rng.choice(separators) for _ in range(num_words)
        )

    rng = random.Random(0)
    return {
        "1.txt": generate_text(400, [" ", " ", "\t", "\f", " " * 30]) + "end",
        "2 +%.txt": generate_text(400, [" "] * 9 + ["\n", "\r", "\r\n", " \n\n "]),
        "3.txt": "alone",
        "4.txt": " " * 40,
        "5.txt": "",
    }


def test_commands_chunk_large_files_unless_compressed(spark, lectern, tmp_path):
    long_gap_text = "near" + " " * 40_000 + "x" * 40_000 + " far\nnext"
    input_dir = write_files(tmp_path / "in", articles() | {"6.txt": long_gap_text})
    lectern("stripes", input_dir, tmp_path / "whole", "--distance", 4)
    with session_settings(spark, {RANGE_BYTES.name: 1000}):
        assert needs_chunking(spark, str(input_dir))
        lectern("stripes", input_dir, tmp_path / "cut", "--distance", 4)
        (input_dir / "7.txt.gz").write_bytes(gzip.compress(b"packed"))
        assert not needs_chunking(spark, str(input_dir))
    assert sorted(read_output_lines(tmp_path / "cut")) == sorted(
        read_output_lines(tmp_path / "whole")
    )
