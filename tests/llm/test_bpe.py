import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.llm import bpe, queries, recipe
from tests.llm.corpus import EDGE_CASE_DOCS, create_docs_df, add_conflicting_columns
from tests.support import assert_same_rows, create_df

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def encoding() -> bpe.BytePairEncoding:
    return recipe.load_encoding()


@pytest.fixture(scope="module")
def codec(encoding) -> bpe.Codec:
    return bpe.Codec(encoding.ranks, encoding.split_pattern)


@pytest.fixture(scope="module")
def merged(encoding):
    """Provide the reference merge-based encoder from tiktoken, which defines the format."""
    reference = tiktoken.Encoding(
        "test",
        pat_str=PUBLISHED_PATTERN,
        mergeable_ranks=encoding.ranks,
        special_tokens={},
    )
    return reference.encode_ordinary


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"])
        | st.sampled_from(" \n\t\x1c\x85'stlrevdm1")
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, merged, text):
    assert codec.round_trip(pa.array([text])).to_pylist() == [
        {"token_ids": merged(text), "decoded": text.encode()}
    ]


def test_pretokenization_matches_tiktoken_across_unicode_planes(codec, merged):
    # The contraction is a separate pre-token after a letter or digit, but any other symbol absorbs its apostrophe.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    texts = [
        "'s".join(map(chr, code_points[start : start + 500])) + "'s"
        for start in range(0, len(code_points), 500)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [merged(text) for text in texts]


def test_backtracking_on_concatenated_tokens_matches_tiktoken(encoding, codec, merged):
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore").strip() for token in encoding.ranks]
    texts = [
        "".join(rng.choices(tokens[: rng.choice([1000, 60_000])], k=6))
        for _ in range(5000)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [merged(text) for text in texts]


@pytest.mark.parametrize("unit", ["a", " ", "the", "0", "語", "-="])
def test_encodes_very_long_pretokens(codec, merged, unit):
    assert codec.encode(pa.array([unit * 5001])).to_pylist() == [merged(unit * 5001)]
    assert (
        codec.round_trip(pa.array([unit * 100_001]))[0]["decoded"].as_py()
        == unit.encode() * 100_001
    )


def test_full_cache_does_not_affect_encoding(monkeypatch, encoding, merged, docs):
    monkeypatch.setattr(bpe, "_MEMO_SIZE", 5)
    small_cache_codec = bpe.Codec(encoding.ranks, encoding.split_pattern)
    assert small_cache_codec.encode(pa.array([docs[0].text])).to_pylist() == [
        merged(docs[0].text)
    ]


def test_report_hashes_token_ids_and_decoded_bytes(spark, docs, docs_dir, merged):
    expected = []
    for doc in docs:
        token_ids = merged(doc.text or "")
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text or "")
        ]
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, docs_dir), expected)


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []], ids=["odd rows", "no rows"])
def test_documents_round_trip(spark, encoding, docs):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, docs), "token_ids", "decoded"
    )
    decoded_df = bpe.decode_documents(bpe.encode_documents(docs_df, encoding), encoding)
    assert decoded_df.columns == docs_df.columns
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc.doc_id, (doc.text or "").encode()) for doc in docs],
    )


def test_unknown_ids_decode_to_null_and_incomplete_vocabulary_raises(spark, encoding):
    ids_df = create_df(
        spark, "token_ids array<int>", [(None,), ([10**6],), ([-1],), ([0, None],)]
    )
    assert [
        row.decoded for row in bpe.decode_documents(ids_df, encoding).collect()
    ] == [b"", None, None, None]
    with pytest.raises(ValueError, match="every byte"):
        bpe.BytePairEncoding({b"a": 0})
