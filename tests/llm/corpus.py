"""Small test documents. All text, names and credentials are synthetic."""

import random
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lectern.llm.tables import DOCUMENTS_SCHEMA
from tests.support import create_df, get_physical_plan, read_table_rows


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def generate_text(seed: int, num_words: int, vocab_size: int = 300) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


EDGE_CASE_DOCS = [
    Doc(-1, None),
    Doc(-2, ""),
    Doc(-3, " \t\r\n\v\f"),
    Doc(-4, "One", None, None),
    Doc(-5, "ÉCOLE École \N{NO-BREAK SPACE} \N{GRINNING FACE}\x00\x1c end\r\n"),
    Doc(-6, generate_text(6, 40_000), source="long"),
    *[Doc(-7, "the same row twice")] * 2,
    Doc(-7, "another text under the same id"),
    Doc(None, "a text without an id"),
    Doc(None, None, None, None),
    Doc(2**63 - 1, "the greatest id", source=None),
]


def create_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, docs)


def load_sample_docs(data_dir: str) -> list[Doc]:
    return [Doc(**vars(row)) for row in read_table_rows(data_dir, "documents")]


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Pandas", "Arrow")
    )
