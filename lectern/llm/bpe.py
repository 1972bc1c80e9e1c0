"""Byte-level BPE encoding (by backtracking) and decoding.

A token sequence is the canonical BPE encoding if and only if every adjacent pair is *compatible*: running the merges on
the pair's bytes alone yields the same two tokens (Berglund and van der Merwe, 2023). The encoder therefore takes the
longest matching token that is compatible with the previous one, and backtracks if there is none. It never revisits a
position it has backtracked from, so it runs in linear time, even for a word of a million letters.

Tokens are stored as Latin-1 strings, one character per byte, because the Aho-Corasick trie matches characters.
"""

import base64
import math
import os
from array import array
from collections.abc import Callable, Hashable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from lectern.llm.vectorized import to_list_array, text_udf

# The standard pre-tokenization pattern. It splits text into independently encoded pieces: words, English contractions,
# numbers, other symbols and whitespace. Words are tried first because they are the most common.
SPLIT_PATTERN = (
    r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum number of entries in each of a worker's caches (pieces and token pairs).
_MEMO_SIZE = 680_000
# Longer pieces are unlikely to recur, so they are not cached.
_MAX_CACHED_LENGTH = 64
# A noncharacter code point, which no Unicode version will assign.
_UNASSIGNED = "\uffff"


class _BoundedCache(dict):
    """Memoises a function. The cache is cleared when full, which is cheaper than tracking usage for eviction."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, key: Hashable):
        result = self._function(key)
        if len(self) >= _MEMO_SIZE:
            self.clear()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = result
        return result


class RegexSplitter:
    """Splits texts into the matches of a pattern, using Arrow's definition of letters and numbers.

    Arrow uses the same Unicode version as tiktoken, whereas ``regex`` may use a newer one. Characters that only
    ``regex`` recognises are masked with an unassigned code point during matching.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        all_chars = (
            np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
        )
        regex_alnum = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
        unknown_to_arrow = regex_alnum.filter(
            pc.invert(pc.utf8_is_alnum(regex_alnum))
        ).to_pylist()
        self._hidden = dict.fromkeys(map(ord, unknown_to_arrow), _UNASSIGNED)
        code_points = np.unique([*self._hidden, ord(_UNASSIGNED)])
        ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        self._any_hidden = (
            "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges) + "]"
        )

    def pieces(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pieces of each text, or an empty list for null."""
        for text, needs_masking in zip(
            texts, pc.match_substring_regex(texts, self._any_hidden).to_pylist()
        ):
            value = text.as_py() or ""
            if needs_masking:
                yield [
                    value[slice(*match.span())]
                    for match in self._pattern.finditer(value.translate(self._hidden))
                ]
            else:
                yield self._pattern.findall(value, concurrent=False)


class Codec:
    """Encodes and decodes Arrow arrays inside a worker."""

    def __init__(self, ranks: dict[bytes, int], split_pattern: str):
        self._tokens = pa.array(ranks.keys(), pa.binary())
        self._ids = pa.array(ranks.values(), pa.int32())
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        # Intern the tokens so that cached pairs share these strings instead of holding copies.
        self._spellings = {token: token for token in self._ranks}
        self._longest = max(map(len, self._ranks))
        self._trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self._ranks:
            self._trie.add_word(token)
        self._splitter = RegexSplitter(split_pattern)
        self._compatible, self._packed_ids = _BoundedCache(
            self._merges_back
        ), _BoundedCache(self._encode_piece)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        packed, lengths = bytearray(), []
        for pieces in self._splitter.pieces(texts):
            ids = b"".join(map(self._packed_ids.__getitem__, pieces))
            packed += ids
            lengths.append(len(ids) // 4)
        return to_list_array(np.frombuffer(packed, np.int32), lengths)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(pc.index_in(id_lists.flatten(), self._ids))
        return pc.binary_join(
            to_list_array(tokens, id_lists.value_lengths().fill_null(0).to_numpy()), b""
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return array("i", map(self._ranks.get, tokens)).tobytes()

    def _backtrack(self, data: str) -> list[str]:
        get_token = self._spellings.get
        compatible = self._compatible
        longest_prefix = self._trie.longest_prefix
        max_token_len = self._longest
        tokens, dead_ends = [], set()
        start = 0
        end = longest_prefix(data[:max_token_len])
        while True:
            token = get_token(data[start:end])
            if (
                token
                and end not in dead_ends
                and (not tokens or compatible[tokens[-1], token])
            ):
                tokens.append(token)
                if end == len(data):
                    return tokens
                start = end
                end = end + longest_prefix(data[end : end + max_token_len])
            elif end - start > 1:
                end -= 1
            else:
                dead_ends.add(start)
                start, end = start - len(tokens.pop()), start - 1

    def _merges_back(self, pair: tuple[str, str]) -> bool:
        parts = list(pair[0] + pair[1])
        get_rank = self._ranks.get
        while len(parts) > 1:
            merge_ranks = [
                get_rank(left + right, math.inf) for left, right in pairwise(parts)
            ]
            if (min_rank := min(merge_ranks)) == math.inf:
                break
            index = merge_ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
        return tuple(parts) == pair


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary in which each token's id is also its merge rank. There are no special tokens."""

    ranks: dict[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if b"" in self.ranks or any(
            bytes([byte]) not in self.ranks for byte in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary has a token for every byte, and no empty one"
            )

    @classmethod
    def load(
        cls,
        file_name: str,
        directory: str | None = None,
        split_pattern: str = SPLIT_PATTERN,
    ) -> "BytePairEncoding":
        """Load a local file of ``base64-token rank`` lines. ``directory`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
        ) as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries},
            split_pattern,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null input returns an empty array."""
        return self._in_workers(Codec.encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null input returns empty bytes; a null or out-of-vocabulary id returns null."""
        return self._in_workers(Codec.decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and then decode a text in a single Python UDF call, returning ``token_ids, decoded``."""
        return self._in_workers(
            Codec.round_trip, "token_ids array<int>, decoded binary"
        )(text)

    def _in_workers(
        self, method: Callable[[Codec, pa.Array], pa.Array], return_type: str
    ) -> Callable[..., Column]:
        # A reused worker keeps broadcast values across tasks, so storing the codec there preserves its caches.
        broadcast = SparkSession.active().sparkContext.broadcast(
            {"vocabulary": (self.ranks, self.split_pattern)}
        )

        def transcode(values: pa.Array) -> pa.Array:
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = Codec(*broadcast.value["vocabulary"])
            return method(broadcast.value["codec"], values)

        return text_udf(transcode, return_type)


def encode_documents(
    docs: DataFrame, encoding: BytePairEncoding, text: str = "text"
) -> DataFrame:
    """Add ``token_ids``, replacing any existing column of that name.

    Null and empty texts have no tokens, and long texts are not truncated. Ties between merges go to the leftmost.
    Rows are encoded independently, so duplicates are preserved and empty input produces empty output.
    """
    return docs.withColumn("token_ids", encoding.encode(text))


def decode_documents(
    docs: DataFrame, encoding: BytePairEncoding, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the UTF-8 bytes of the encoded text, replacing any existing column of that name."""
    return docs.withColumn("decoded", encoding.decode(ids))
