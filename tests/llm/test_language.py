import random
import string
from collections import Counter
from zlib import crc32

from lectern.llm import language, queries
from lectern.llm.language import LANGUAGES_PER_PASS, PROFILE_SIZE, LanguageProfiles
from lectern.session import session_settings
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    load_sample_docs,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def reference_profile(texts: list[str | None]) -> dict[str, int]:
    letters = "".join(
        char if char.isalpha() else " "
        for text in texts
        for char in f"{text or ''} ".lower()
    )
    padded = [f" {word} " for word in letters.split()]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:PROFILE_SIZE])}


def reference_language_profiles(docs: list[Doc]) -> dict[str, dict]:
    langs = {doc.lang for doc in docs} - {None}
    return {
        lang: reference_profile([doc.text for doc in docs if doc.lang == lang])
        for lang in langs
    }


def nearest(text: str | None, profiles: dict[str, dict]) -> tuple[str, float, float]:
    doc_profile = reference_profile([text])
    if not doc_profile:
        return "und", 0.0, 0.0
    (distance, lang), (runner_up_distance, _), *_ = sorted(
        (
            sum(
                abs(rank - ranks[ngram]) if ngram in ranks else PROFILE_SIZE
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    max_distance = len(doc_profile) * PROFILE_SIZE
    return (
        lang,
        1 - distance / max_distance,
        (runner_up_distance - distance) / max_distance,
    )


def is_held_out(doc: Doc) -> bool:
    return doc.doc_id is not None and crc32(str(doc.doc_id).encode()) % 4 == 2


def test_predictions_match_reference(spark, docs, docs_dir):
    profiles = reference_language_profiles(
        [doc for doc in docs if not is_held_out(doc)]
    )
    expected = [
        (doc.doc_id, is_held_out(doc), *nearest(doc.text, profiles)[:2]) for doc in docs
    ]
    assert Counter(
        map(tuple, queries.language_predictions(spark, docs_dir).collect())
    ) == Counter(expected)


def test_held_out_accuracy(spark, medium_tables):
    labels = {doc.doc_id: doc.lang for doc in load_sample_docs(medium_tables)}
    held_out = (
        queries.language_predictions(spark, medium_tables).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 200
    )


def test_handles_ties_non_latin_scripts_and_conflicting_columns(spark):
    train_docs = [
        Doc(1, "aba", "y"),
        Doc(2, "aba", "x"),
        Doc(3, "да нет", "ru"),
        Doc(4, "42", "digits"),
    ]
    profiles = LanguageProfiles.learn(
        add_conflicting_columns(
            create_docs_df(spark, train_docs), "gram", "count", "place"
        )
    )
    df = add_conflicting_columns(
        create_docs_df(
            spark, [Doc(1, "ABA!"), Doc(2, "Нет, да"), Doc(3, "42 ?"), Doc(4, "語")]
        ),
        "language",
    )
    predictions_df = language.identify_languages(df, profiles).select(
        "doc_id", "language.*"
    )
    assert_same_rows(
        predictions_df,
        [
            (1, "x", 1.0, 0.0),
            (2, "ru", 1.0, 1.0),
            (3, "und", 0.0, 0.0),
            (4, "ru", 0.0, 0.0),
        ],
    )
    assert_same_rows(
        language.filter_identified(df, profiles, 0.0, 0.0), df.where("doc_id = 2")
    )


def test_handles_empty_training_set(spark):
    empty_df = create_docs_df(spark, [])
    docs_df = create_docs_df(spark, [Doc(1, "a", "x"), Doc(2, "b", "y")])
    empty_profiles = LanguageProfiles.learn(empty_df)
    assert language.identify_languages(empty_df, empty_profiles).collect() == []
    assert_same_rows(
        language.identify_languages(docs_df, empty_profiles).select("language.*"),
        [("und", 0.0, 0.0)] * 2,
    )


def test_predictions_match_reference_when_languages_need_multiple_passes(
    spark, write_docs
):
    rng = random.Random(0)
    alphabets = {
        f"l{n}": [*rng.sample(string.ascii_lowercase, 5), " "] for n in range(300)
    }
    docs = [
        Doc(n, "".join(rng.choices(alphabets[lang], k=20)), lang)
        for n, lang in enumerate([*alphabets] * 3)
    ]
    profiles = reference_language_profiles(
        [doc for doc in docs if not is_held_out(doc)]
    )
    assert len(profiles) > LANGUAGES_PER_PASS.default
    expected = [
        (doc.doc_id, is_held_out(doc), *nearest(doc.text, profiles)[:2]) for doc in docs
    ]
    assert_same_rows(queries.language_predictions(spark, write_docs(docs)), expected)


def test_tie_breaking_and_margins_are_consistent_across_passes(spark):
    docs = [
        Doc(1, "aba", "y"),
        Doc(2, "aba", "x"),
        Doc(3, "да нет", "ru"),
        Doc(4, "abc", "z"),
        Doc(5, None, None),
    ]
    df = create_docs_df(spark, docs)
    with session_settings(spark, {LANGUAGES_PER_PASS.name: 1}):
        predictions_df = language.identify_languages(
            df, LanguageProfiles.learn(df)
        ).select("doc_id", "language.*")
    assert_same_rows(
        predictions_df,
        [
            (doc.doc_id, *nearest(doc.text, reference_language_profiles(docs)))
            for doc in docs
        ],
    )
