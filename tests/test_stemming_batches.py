"""Test that Python worker memory usage during stemming does not grow with corpus size."""

from unittest import mock

import pyarrow as pa

from lectern.functions import terms
from lectern.learning.article_vectors import VectorSpace


def test_long_articles_are_stemmed_in_small_batches(spark):
    def get_batch_sizes(tokens: pa.Array, _) -> pa.Array:
        return pa.repeat(str(tokens.nbytes), len(tokens))

    articles_df = spark.range(0, 150, 1, 1).selectExpr(
        "string(id) AS file_name", "repeat('x', if(id < 120, 1e5, 0)) body"
    )
    with mock.patch.object(terms, "_once_per_value", get_batch_sizes):
        batch_sizes = [
            int(row.term)
            for row in VectorSpace.of(articles_df, terms.Analyzer()).weights.collect()
        ]
    assert 1 << 20 < max(batch_sizes) < 5 << 20


def test_large_vocabulary_is_stemmed_in_chunks():
    tokens = [f"t{n % 50_000}" for n in range(70_000)]
    mock_stemmer = mock.Mock(side_effect=lambda chunk: [*map(str.upper, chunk)])
    assert terms._once_per_value(
        pa.array([*tokens, None]), mock_stemmer
    ).to_pylist() == [*map(str.upper, tokens), None]
    assert max(len(call.args[0]) for call in mock_stemmer.call_args_list) < 20_000
