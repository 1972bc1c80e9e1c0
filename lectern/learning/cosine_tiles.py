"""Per-task cosine similarity kernels for ``related``: score a block of focus articles against a corpus block."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# CSR layout: articles are sorted by name, and ``starts`` holds their entry offsets. ``floors`` are similarity
# thresholds, ``rests`` are suffix norms, and ``by_term`` sorts the entries by term and suffix norm.
BLOCK_SCHEMA = (
    "names array<string>, floors array<double>, starts array<int>, terms array<string>, "
    "codes array<int>, weights array<double>, rests array<double>, by_term array<int>"
)
# Rounding scale for detecting ties: equal cosines may differ in their last bits, depending on summation order.
TIE_SCALE = 1e12

# Max fraction of the threshold that pruned terms may contribute. Raising it prunes more but fully scores more pairs.
_SKIPPED_SHARE = 0.5
_ROUNDING_TOLERANCE = 1e-9


def packed(entries: pa.Table) -> pa.Table:
    """Pack the ``file_name, term, weight, rest, floor`` entries of complete articles into one ``BLOCK_SCHEMA`` row."""
    names = pc.unique(entries["file_name"]).sort()
    article_ids = pc.index_in(entries["file_name"], names).to_numpy()
    entries = entries.take(np.argsort(article_ids, kind="stable"))
    offsets = np.r_[0, np.bincount(article_ids).cumsum()].astype(np.int32)
    terms = entries["term"].combine_chunks().dictionary_encode()
    thresholds, weights, suffix_norms = (
        entries[name].to_numpy() for name in ("floor", "weight", "rest")
    )
    by_term = np.lexsort((suffix_norms, terms.indices.to_numpy())).astype(np.int32)
    fields = {
        "names": names,
        "floors": thresholds[offsets[:-1]],
        "starts": offsets,
        "terms": terms.dictionary,
    }
    fields |= {
        "codes": terms.indices,
        "weights": weights,
        "rests": suffix_norms,
        "by_term": by_term,
    }
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in fields.items()
        }
    )


class Block:
    """A ``BLOCK_SCHEMA`` row unpacked into arrays."""

    def __init__(self, row: pa.StructScalar):
        self.names = row["names"].values
        self.terms = row["terms"].values
        self.floors, self.weights, self.rests = (
            row[field].values.to_numpy() for field in ("floors", "weights", "rests")
        )
        self.starts, self.codes, self.by_term = (
            row[field].values.to_numpy().astype(np.intp)
            for field in ("starts", "codes", "by_term")
        )
        self.sizes = np.diff(self.starts)


class Tile:
    """A focus block and a corpus block. Focus articles are scored one at a time, so no array is longer than a block."""

    def __init__(self, focus: Block, corpus: Block):
        self.focus, self.corpus = focus, corpus
        self._articles = np.repeat(np.arange(len(corpus.names)), corpus.sizes)[
            corpus.by_term
        ]
        self._weights = corpus.weights[corpus.by_term]
        self._namesakes = _find_indices(focus.names, corpus.names)
        self._codes = _find_indices(focus.terms, corpus.terms)[focus.codes]
        # Suffix norms are at most 1, so these keys are sorted and each focus term needs one contiguous postings range.
        sort_keys = (2 * corpus.codes + corpus.rests)[corpus.by_term]
        pruning_bounds = np.repeat(focus.floors, focus.sizes) * _SKIPPED_SHARE
        min_suffix_norms = np.minimum(
            pruning_bounds / np.maximum(focus.rests, _ROUNDING_TOLERANCE), 1.5
        )
        self._firsts = np.searchsorted(sort_keys, 2 * self._codes + min_suffix_norms)
        self._counts = (
            np.bincount(corpus.codes, minlength=len(corpus.terms) + 1).cumsum()[
                self._codes
            ]
            - self._firsts
        )

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield the article pair and weight product for each shared term that is not pruned."""
        for query_id in range(len(self.focus.names)):
            article_ids, products = self._products(query_id)
            yield self._pairs(
                np.full(len(article_ids), query_id), article_ids, products
            )

    def nearest(self, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each focus article's top ``k`` pairs that meet its threshold, with their exact cosine similarities."""
        results = []
        buffer = np.zeros(len(self.corpus.terms) + 1)
        for query_id, threshold in enumerate(self.focus.floors):
            article_ids = self._contenders(query_id, k)
            if len(article_ids):
                cosines = self._cosines(query_id, article_ids, buffer)
                eligible = np.flatnonzero(cosines >= threshold - _ROUNDING_TOLERANCE)
                top_k = eligible[
                    np.argsort(-np.rint(cosines[eligible] * TIE_SCALE), kind="stable")[
                        :k
                    ]
                ]
                results.append(
                    (np.full(len(top_k), query_id), article_ids[top_k], cosines[top_k])
                )
        if results:
            yield self._pairs(*map(np.concatenate, zip(*results)))

    def _products(self, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        query_slice = slice(
            self.focus.starts[query_id], self.focus.starts[query_id + 1]
        )
        postings = _concat_ranges(self._firsts[query_slice], self._counts[query_slice])
        products = self._weights.take(postings) * self.focus.weights[
            query_slice
        ].repeat(self._counts[query_slice])
        return self._articles.take(postings), products

    def _contenders(self, query_id: int, k: int) -> np.ndarray:
        """Return the articles whose score upper bound reaches both the threshold and the k-th best partial score."""
        threshold = self.focus.floors[query_id]
        pruning_bound = threshold * _SKIPPED_SHARE + _ROUNDING_TOLERANCE
        partial_scores = np.bincount(
            *self._products(query_id), len(self.corpus.names) + 1
        )
        partial_scores[self._namesakes[query_id]] = 0
        article_ids = np.flatnonzero(partial_scores > max(threshold - pruning_bound, 0))
        scores = partial_scores[article_ids]
        return (
            article_ids[scores + pruning_bound >= np.partition(scores, -k)[-k]]
            if len(article_ids) > k
            else article_ids
        )

    def _cosines(
        self, query_id: int, article_ids: np.ndarray, buffer: np.ndarray
    ) -> np.ndarray:
        """Compute exact cosine similarities. ``buffer`` must hold a zero per term, and is reset before returning."""
        query_slice = slice(
            self.focus.starts[query_id], self.focus.starts[query_id + 1]
        )
        sizes = self.corpus.sizes[article_ids]
        entries = _concat_ranges(self.corpus.starts[article_ids], sizes)
        buffer[self._codes[query_slice]] = self.focus.weights[query_slice]
        products = buffer.take(
            self.corpus.codes.take(entries)
        ) * self.corpus.weights.take(entries)
        buffer[self._codes[query_slice]] = 0
        return np.add.reduceat(products, sizes.cumsum() - sizes)

    def _pairs(
        self, query_ids: np.ndarray, article_ids: np.ndarray, similarities: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            self.focus.names.take(query_ids),
            self.corpus.names.take(article_ids),
            similarities,
        ]
        return pa.record_batch(columns, ["focus_name", "file_name", "similarity"])


def _find_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is absent."""
    return (
        pc.index_in(values, value_set)
        .fill_null(len(value_set))
        .to_numpy()
        .astype(np.intp)
    )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Runs of consecutive numbers, one after the other."""
    ends = counts.cumsum()
    return (starts - ends + counts).repeat(counts) + np.arange(ends[-1])
