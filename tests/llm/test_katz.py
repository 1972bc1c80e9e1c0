import math
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from lectern.llm import katz, queries
from lectern.llm.parcels import COHORT_SIZE, KEYS_PER_SHARD, TokenBlocks, decode_varints
from lectern.llm.vocabulary import (
    BLOCK_BYTES,
    FIRST_WORD,
    UNKNOWN,
    Vocabulary,
    tokenized,
)
from lectern.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    create_docs_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

START, END, UNSEEN = "start", "end", "unseen"


def reference_tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatz:
    """Pure-Python reference implementation of the Katz backoff n-gram model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(order):
                    self.followers[context[offset:]][word] += 1
        self.words = self.followers[()]
        self.with_count = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.seen_after, self.backoff = cache(self.seen_after), cache(self.backoff)

    def events(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + reference_tokenize(text)
        return [
            (tuple(padded[n : n + self.order - 1]), word)
            for n, word in enumerate(reference_tokenize(text))
        ]

    def ratio(self, context_length: int, r: int) -> float:
        n = [self.with_count[context_length, count] for count in range(8)]
        if r > 5 or n[1] <= 6 * n[6]:
            return 1
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 1e-12 < ratio < 1 else 1

    def seen_after(self, context: tuple) -> dict:
        counts = self.followers[context]
        discounted = {
            word: n * self.ratio(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: n / total for word, n in discounted.items()}

    def backoff(self, context: tuple) -> float:
        seen_probs = self.seen_after(context)
        normalizer = (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else len(seen_probs) + 1
        )
        return (1 - sum(seen_probs.values())) / normalizer

    def probability(self, context: tuple, word) -> float:
        if word in self.seen_after(context):
            return self.seen_after(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def report(self, text: str | None) -> tuple:
        tokens = reference_tokenize(text)
        n = self.words.total()
        unigram_score = sum(
            math.log10((self.words[word] + 1) / (n + len(self.words) + 1))
            for word in tokens
        )
        katz_score = sum(
            math.log10(self.probability(*event)) for event in self.events(text)
        )
        return (
            len(tokens),
            sum(word in self.words for word in tokens),
            n,
            unigram_score,
            katz_score,
        )


def is_held_out(doc: Doc) -> bool:
    return doc.doc_id is not None and crc32(str(doc.doc_id).encode()) % 7 == 2


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceKatz(
        [generate_text(seed, 60) for seed in range(30)] + ["always together"] * 9, 3
    )
    for context in [*reference.followers, (UNSEEN, UNSEEN), (UNSEEN, b"w1")]:
        oov_mass = (len(reference.words) + 1) * reference.probability(context, UNSEEN)
        assert oov_mass > 0 and oov_mass + sum(
            reference.probability(context, word) for word in reference.words
        ) == pytest.approx(1)


def test_scores_match_reference(spark, docs, docs_dir):
    reference = ReferenceKatz([doc.text for doc in docs if not is_held_out(doc)], 2)
    expected = [
        (doc.doc_id, is_held_out(doc), *reference.report(doc.text)) for doc in docs
    ]
    with session_settings(spark, {BLOCK_BYTES.name: 30_000, KEYS_PER_SHARD.name: 3000}):
        assert_same_rows(queries.katz_scores(spark, docs_dir), expected)


def test_scores_match_reference_with_multi_tier_key_routing(spark):
    docs = [Doc(n, generate_text(n, 60)) for n in range(40)] + [
        Doc(40, None),
        Doc(None, ""),
    ]
    df = create_docs_df(spark, docs)
    reference = ReferenceKatz([doc.text for doc in docs[:30]], 2)
    with session_settings(
        spark, {BLOCK_BYTES.name: 500, KEYS_PER_SHARD.name: 200, COHORT_SIZE.name: 3}
    ):
        with tokenized(df, lit(True)) as blocks:
            assert blocks.size == blocks.rows.count() and len(blocks.tiers()) >= 3
        scores_df = katz.train_and_score(df, col("doc_id") < 30)
        assert_same_rows(
            scores_df, [(doc.doc_id, *reference.report(doc.text)) for doc in docs]
        )


@pytest.mark.parametrize("blocks", [50, 500, 5000])
def test_hot_key_in_every_block_does_not_overload_any_shard(spark, blocks):
    with session_settings(spark, {COHORT_SIZE.name: 50}):
        tiers = TokenBlocks(spark.range(blocks), blocks * 700_000, blocks).tiers()
    # Use the ID that the first block of each partition would get.
    senders, key = [n << 33 for n in range(blocks)], np.array([[2, 3]])
    for tier in tiers:
        senders = Counter(
            tier.send(sender, key, 2)["shard"][0].as_py() for sender in senders
        )
        assert max(senders.values()) <= 75
    assert len(senders) == 1


def test_vocabulary_distinguishes_words_with_partial_hash_collisions(spark):
    hash_one, hash_two = (
        np.frombuffer(xxhash.xxh3_128_digest(word), ">i8").tolist()
        for word in (b"one", b"two")
    )
    vocabulary_rows = [
        (*hash_one, FIRST_WORD, 1),
        (hash_two[0], 0, FIRST_WORD + 1, 1),
        (0, hash_two[1], FIRST_WORD + 2, 1),
    ]
    vocabulary = Vocabulary(
        create_df(
            spark, "word_high long, word_low long, id long, count long", vocabulary_rows
        )
    )
    with tokenized(create_docs_df(spark, [Doc(1, "ONE two")]), lit(False)) as blocks:
        ids, _ = decode_varints(vocabulary.encode(blocks).rows.toArrow()["tokens"])
    assert ids.tolist() == [FIRST_WORD, UNKNOWN, UNKNOWN]


def test_saved_trigram_model_scores_new_texts(spark, tmp_path):
    train_docs = [Doc(n, generate_text(n, 80) + " a fixed phrase") for n in range(60)]
    train_df = add_conflicting_columns(
        create_docs_df(spark, train_docs), "training", "block", "tokens"
    )
    katz.KatzModel.train(train_df, order=3).save(str(tmp_path / "model"))
    new_docs = [*EDGE_CASE_DOCS, Doc(1, "a fixed phrase"), Doc(2, "phrase fixed a")]
    reference = ReferenceKatz([d.text for d in train_docs], 3)
    scores_df = katz.KatzModel.load(spark, str(tmp_path / "model")).score(
        add_conflicting_columns(create_docs_df(spark, new_docs), "score")
    )
    assert_same_rows(
        scores_df, [(doc.doc_id, *reference.report(doc.text)) for doc in new_docs]
    )
    assert (
        reference.report("a fixed phrase")[-1]
        > reference.report("phrase fixed a")[-1] + 3
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([Doc(1, "two words")], [(1, 3, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    assert_same_rows(
        katz.train_and_score(create_docs_df(spark, rows), lit(False)), expected
    )


def test_good_turing_discounted_mass_equals_singleton_count():
    n = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 44}
    assert sum(n[r] * katz.good_turing_discounts(n)[r] for r in n) == pytest.approx(
        n[1]
    )
