"""Tokenize texts and encode them as blocks of word ids, with no limit on vocabulary size.

Texts are split on ASCII whitespace, with A to Z lowercased, and followed by one end token. Words are keyed by their
128-bit XXH3 hash, since 64-bit hashes would collide across billions of words. Ids are assigned in descending order of
frequency, which keeps the ids of frequent words small and allows a word's count to be derived from its id.

Each block is one row with its document ids (``docs``), their ``lengths`` in tokens, their ``training`` flags, and all
their ``tokens``. Before encoding, tokens are indices into the block's local dictionary, ``words``.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from lectern.functions.batches import python_values
from lectern.llm.columns import null_to_empty
from lectern.llm.ordering import with_exclusive_prefix_sum
from lectern.llm.parcels import (
    TokenBlocks,
    distinct,
    encode_varints,
    decode_responses,
    decode_varints,
)
from lectern.llm.vectorized import to_list_array, rebatch_by_text_bytes
from lectern.session import Setting
from lectern.sources.scratch import materialize, materialized

# Target bytes of text per block.
BLOCK_BYTES = Setting("spark.lectern.llm.blockBytes", 4 << 20)

# Ids for out-of-vocabulary words, start-of-text padding, and the most frequent word.
UNKNOWN, START, FIRST_WORD = 0, 1, 2

_WORD_KEY = ["word_high", "word_low"]


@contextmanager
def tokenized(docs: DataFrame, training: Column) -> Iterator[TokenBlocks]:
    """Tokenize documents with ``doc_id`` and ``text`` into blocks that stay materialized until the context exits."""
    block_bytes = BLOCK_BYTES.of(docs.sparkSession)
    df = docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        coalesce(training, lit(False)).alias("training"),
    )
    id_type = df.schema["doc_id"].dataType.simpleString()
    schema = f"docs array<{id_type}>, lengths array<int>, training array<boolean>, words binary, tokens binary"
    blocks = df.mapInArrow(
        lambda batches: _tokenize_batches(batches, block_bytes), schema
    )
    with materialized(
        blocks.withColumn("block", monotonically_increasing_id())
    ) as materialized_blocks:
        lengths = materialized_blocks.select(
            posexplode("lengths").alias("place", "length")
        )
        num_tokens, num_blocks = lengths.agg(
            F.sum("length"), count_if(col("place") == 0)
        ).first()
        yield TokenBlocks(materialized_blocks, num_tokens or 0, num_blocks)


def get_document_values(block: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy(zero_copy_only=False)


def training_token_mask(block: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the block's tokens that belong to training documents."""
    return np.repeat(
        get_document_values(block, "training"), get_document_values(block, "lengths")
    )


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table ``word_high, word_low, id, count`` of the words in the training texts."""

    words: DataFrame

    @classmethod
    def of(cls, blocks: TokenBlocks) -> "Vocabulary":
        def count_words(block: pa.RecordBatch) -> np.ndarray:
            words = _decode_word_keys(block)
            tokens = decode_varints(block["tokens"])[0]
            return np.column_stack(
                [
                    words,
                    np.bincount(
                        tokens[training_token_mask(block)], minlength=len(words)
                    ),
                ]
            )

        with materialized(blocks.count(count_words, _WORD_KEY)) as counts:
            with_sort_key = counts.withColumn("rarity", -col("count"))
            ranked = with_exclusive_prefix_sum(
                with_sort_key, "rank", lit(1), [], ["rarity", *_WORD_KEY]
            )
            return cls(
                materialize(
                    ranked.select(
                        *_WORD_KEY, (col("rank") + FIRST_WORD).alias("id"), "count"
                    )
                )
            )

    def frequency_classes(self) -> np.ndarray:
        """Return a three-row array of each distinct count's first id (ascending), the count, and its number of words.

        N tokens have fewer than ``sqrt(2 * N)`` distinct counts, so only millions are collected for a 100 TB corpus.
        """
        classes = (
            self.words.groupBy("count")
            .agg(F.min("id").alias("id"), count("*").alias("words"))
            .toArrow()
        )
        return np.array(
            [
                classes.sort_by("id")[name].to_numpy()
                for name in ("id", "count", "words")
            ]
        )

    def encode(self, blocks: TokenBlocks) -> TokenBlocks:
        """Replace each block's local token indices with vocabulary ids."""

        def replace_tokens(block: pa.Table, responses: pa.Table) -> pa.Table:
            ids = decode_responses(responses, 1)[decode_varints(block["tokens"])[0], 0]
            return block.drop_columns("tokens").append_column(
                "tokens", encode_varints(ids, [0])
            )

        lookup_results = blocks.look_up(
            _decode_word_keys, self.words.select(*_WORD_KEY, "id"), len(_WORD_KEY)
        )
        with materialized(lookup_results) as responses:
            df = blocks.rows.drop("words")
            encoded = (
                df.groupBy("block")
                .cogroup(responses.groupBy("block"))
                .applyInArrow(replace_tokens, df.schema)
            )
            return TokenBlocks(materialize(encoded), blocks.tokens, blocks.size)


def _decode_word_keys(block: pa.RecordBatch) -> np.ndarray:
    return decode_varints(block["words"])[0].reshape(-1, len(_WORD_KEY))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in map(_tokenize, rebatch_by_text_bytes(batches, block_bytes)):
        # Arrow's pool would otherwise retain freed memory for the worker's lifetime, while all later steps use NumPy.
        pa.default_memory_pool().release_unused()
        yield block


def _tokenize(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"]))
    # The end token is the empty string, which splitting produces after a trailing space and for an empty text.
    terminated = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_join_element_wise(texts, "", " ")
    )
    token_lists = pc.ascii_split_whitespace(terminated)
    encoded = token_lists.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_128_digest, python_values(encoded.dictionary.cast(pa.binary()))
        ),
        "V16",
    )
    words, word_indices = distinct(
        hashes.view(">i8").astype(np.int64).reshape(-1, len(_WORD_KEY))
    )
    columns = {
        "docs": docs["doc_id"],
        "lengths": token_lists.value_lengths(),
        "training": docs["training"],
    }
    list_columns = {
        name: to_list_array(values, [len(docs)]) for name, values in columns.items()
    }
    tokens = word_indices[encoded.indices.to_numpy()]
    return pa.record_batch(
        list_columns
        | {"words": encode_varints(words, [0]), "tokens": encode_varints(tokens, [0])}
    )
