"""Validate approximations and trained models against brute-force implementations or held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from lectern.corpus import counts
from lectern.enrollment import registry
from lectern.functions.terms import Analyzer
from lectern.learning import clusters, passing, related, topics
from lectern.learning.article_vectors import VectorSpace
from lectern.plans import corpus, corpus_sql, enrollment, enrollment_sql, grades
from lectern.plans.inputs import load_analyzer, load_articles
from lectern.sources.scratch import materialize
from lectern.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(params=["medium_tables", "odd_tables_at_scale"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def create_articles_df(spark, bodies):
    return create_df(
        spark, "focus_articles", [(f"{n}.txt", body) for n, body in enumerate(bodies)]
    )


def load_matrix_cells(
    data_dir: str,
) -> tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]:
    cells = run_sql(corpus_sql.NEIGHBOR_COUNTS, data_dir).to_pandas()
    words = pd.Index(cells.word.unique())
    return (
        words,
        words.get_indexer(cells.word),
        words.get_indexer(cells.neighbor),
        cells.n.to_numpy(float),
    )


def load_unit_vectors(sql: str, data_dir: str) -> pd.DataFrame:
    scores = run_sql(sql, data_dir).to_pandas().query("score > 0")
    dense = scores.pivot(index="file_name", columns="term", values="score").fillna(0)
    return dense.div(np.linalg.norm(dense, axis=1), axis=0)


def distances(vectors: pd.DataFrame, centroids: pd.DataFrame) -> pd.DataFrame:
    vectors = vectors.reindex(columns=centroids.columns, fill_value=0)
    return pd.DataFrame(
        {
            c: np.linalg.norm(vectors - centroid, axis=1)
            for c, centroid in centroids.iterrows()
        },
        vectors.index,
    )


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positive = is_positive.sum()
    return (
        scores.rank()[is_positive].sum() - num_positive * (num_positive + 1) / 2
    ) / (num_positive * (~is_positive).sum())


def test_related_articles_finds_best_match_not_top_ranked_for_any_term(spark):
    weight = math.sqrt(0.5)
    single_term_articles = [
        (f"{term}{n}", term, 1.0) for term in "xy" for n in range(20)
    ]
    schema = "file_name string, term string, weight double"
    articles = create_df(
        spark,
        schema,
        [*single_term_articles, ("both", "x", weight), ("both", "y", weight)],
    )
    focus = create_df(spark, schema, [("f", "x", weight), ("f", "y", weight)])
    assert_same_rows(
        related.find_related_articles(focus, articles, k=1), [("f", "both", 1.0)]
    )


def test_related_articles_matches_low_weight_common_terms_and_breaks_ties_by_name(
    spark,
):
    schema = "file_name string, term string, weight double"
    low_weight_terms = [(f"t{n}", 0.1) for n in range(100)]
    articles = [
        (f"only {term} {n}", term, 1.0)
        for term, _ in low_weight_terms
        for n in range(8)
    ]
    articles += [
        (name, *entry)
        for name in ("f", "copy 3", "copy 1", "copy 2")
        for entry in low_weight_terms
    ]
    focus = [("f", *entry) for entry in low_weight_terms] + [
        ("g", "t0", 1.0),
        ("h", "unknown", 1.0),
    ]
    actual = related.find_related_articles(
        create_df(spark, schema, focus), create_df(spark, schema, articles), k=2
    )
    expected = [
        ("f", "copy 1"),
        ("f", "copy 2"),
        ("g", "only t0 0"),
        ("g", "only t0 1"),
    ]
    assert_same_rows(actual, [(*pair, 1.0) for pair in expected])


def test_similarity_bounds_prune_most_products_and_candidate_pairs(
    spark, medium_tables
):
    vectors = VectorSpace.of(
        load_articles(spark, medium_tables), load_analyzer(spark, medium_tables)
    ).vectors
    index = related.CosineIndex.of(vectors)
    queries = index.queries(vectors, k=5)
    num_articles = vectors.select("file_name").distinct().count()
    total_products = index.terms.table.selectExpr("sum(df * df)").first()[0]
    assert (
        index.matches(queries).count() < 0.3 * total_products
        and index.candidates(queries, 5).count() < 0.1 * num_articles**2
    )


def test_large_groups_of_short_duplicates_form_separate_clusters(spark, tmp_path):
    rng = random.Random(2)
    long_articles = [
        " ".join(str(rng.randrange(3000)) for _ in range(100)) for _ in range(60)
    ]
    articles = create_articles_df(spark, ["stub", "gone", "moved"] * 40 + long_articles)
    assignments = clusters.write_cluster_model(
        articles, Analyzer(), str(tmp_path / "model")
    )
    assert (
        assignments.where(
            "int(split_part(file_name, '.', 1)) < 120 AND distance = 0"
        ).count()
        == 120
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(1)
    prefixes = ["kag", "lom", "nup"]
    vocabulary = {
        prefix: [prefix + suffix for suffix in "bcdfghjkmnpr"] for prefix in prefixes
    }
    bodies = [
        " ".join(rng.choices(vocabulary[prefixes[n % 3]] + ["common"], k=60))
        for n in range(150)
    ]
    settings = topics.TopicSettings(topics=6, words_per_topic=5)
    shares = topics.compute_article_topics(
        create_articles_df(spark, [*bodies, None, "common"]), Analyzer(), settings
    ).toPandas()
    np.testing.assert_allclose(shares.groupby("file_name").share.sum(), np.ones(151))
    dominant_words = shares.sort_values("share").groupby("file_name").words.last()
    assert all(
        {word[:3] for word in dominant_words[f"{n}.txt"]} == {prefixes[n % 3]}
        for n in range(150)
    )


def test_topic_model_recovers_rare_term_topic_in_large_vocabulary(spark):
    common_bodies = [
        " ".join(map(str, range(11_000 * (n % 3), 11_000 * (n % 3 + 1))))
        for n in range(9)
    ]
    rare_terms = [f"zq{a}{b}" for a in "bcfgh" for b in "bcfgh"]
    articles = create_articles_df(spark, common_bodies + [" ".join(rare_terms)] * 2)
    shares = topics.compute_article_topics(
        articles, Analyzer(), topics.TopicSettings(topics=4)
    ).toPandas()
    dominant = shares.sort_values("share").groupby("file_name").last()
    assert dominant.share.min() > 0.95 and dominant.topic.nunique() == 4
    assert (
        set(dominant.words["9.txt"]) == set(dominant.words["10.txt"]) <= set(rare_terms)
    )


def test_newly_trained_model_scores_after_merge_and_observed_metrics(spark, odd_tables):
    grades.merge_into_document_store(spark, odd_tables)
    # Using an Observation leaves non-serializable state in the session.
    spark.range(1).observe(Observation(), count("*")).collect()
    attempts = materialize(
        passing.build_attempts(load_table(spark, odd_tables, "enrollments"))
    )
    scores = passing.PassModel.train(attempts).score(attempts).collect()
    assert (
        len({row.pass_probability for row in scores}) > 1
        and len(scores) == attempts.count()
    )


def test_student_results_do_not_leak_into_own_pass_probability(
    spark, odd_tables, tmp_path
):
    rows = read_table_rows(odd_tables, "enrollments")
    enrollments_df = create_df(
        spark, "enrollments", [tuple(vars(row).values()) for row in rows]
    )
    scores = passing.write_predictions(enrollments_df, str(tmp_path / "given"))
    assert_same_rows(
        scores.drop("pass_probability"),
        run_sql(enrollment_sql.COURSE_ATTEMPTS, odd_tables),
    )
    assert spark.read.json(str(tmp_path / "given" / "quality")).first().auc > 0

    for row in rows:
        if row.student_id == "s0":
            row.exam_result, row.obtained_marks_grade = "Fail", "F"
    attempts = materialize(
        passing.build_attempts(
            create_df(spark, "enrollments", [tuple(vars(row).values()) for row in rows])
        )
    )
    rescored = passing.PassModel.train(attempts).score(attempts)
    before, after = (
        collect_sorted_rows(df.where("student_id = 's0'").drop("passed"))
        for df in (scores, rescored)
    )
    assert [row[-1] for row in after] == pytest.approx(
        [row[-1] for row in before], abs=1e-6
    )


@pytest.mark.parametrize(
    "result, allowed", [(None, {0.5}), ("Pass", {0.5, 1.0}), ("Fail", {0.0, 0.5})]
)
def test_pass_predictions_with_unlabeled_or_single_class_data(
    spark, tmp_path, result, allowed
):
    rows = [
        (student, None, "C1", *[None] * 10, result, None)
        for student in ("s1", "s2", "s3")
    ]
    scores = passing.write_predictions(
        create_df(spark, "enrollments", rows), str(tmp_path / "out")
    )
    assert (
        scores.count() == 3
        and {row.pass_probability for row in scores.collect()} <= allowed
    )


def test_approx_document_frequency_is_within_tolerance(spark, data_dir):
    exact = dict(collect_sorted_rows(run_sql(corpus_sql.DOCUMENT_FREQUENCY, data_dir)))
    assert dict(
        collect_sorted_rows(corpus.approx_document_frequency(spark, data_dir))
    ) == pytest.approx(exact, rel=0.04)


def test_sketches_of_overlapping_batches_count_each_file_once(spark):
    files = spark.range(50_000).selectExpr(
        "id", "string(id) AS file_name", "'word' AS body"
    )
    first, second = (
        counts.build_document_sketches(files.where(predicate), Analyzer())
        for predicate in ("id < 30000", "id >= 20000")
    )
    combined = counts.estimate_document_frequency(first.union(second))
    assert combined.first().df_estimate == pytest.approx(50_000, rel=0.03)


def test_attendance_estimates_are_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for program, course, student, attendance in collect_sorted_rows(
        run_sql(enrollment_sql.REPORTED_ATTENDANCE, data_dir)
    ):
        groups[program, course].append((attendance, student))
    summary = collect_sorted_rows(enrollment.approx_attendance_summary(spark, data_dir))
    assert len(summary) == len(groups)
    for program, course, n_rows, n_students, *percentiles in summary:
        values, ids = zip(*sorted(groups[program, course]))
        assert n_rows == len(values) and n_students == pytest.approx(
            len(set(ids)), rel=0.04
        )
        for quantile, estimate in zip([0.1, 0.5, 0.9], percentiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * n_rows) for rank in ranks)
                <= 0.01 * n_rows + 1
            )


def test_attendance_estimates_for_single_large_group(spark):
    rows = spark.range(100_000).selectExpr(
        "'P' AS program",
        "'C' AS course",
        "string(id % 60000) AS student_id",
        "string(id) AS avg_attendance_percent",
    )
    summary = registry.attendance_summary(rows).first()
    assert summary.students_estimate == pytest.approx(60_000, rel=0.03)
    assert [summary.p10, summary.p50, summary.p90] == pytest.approx(
        [10_000, 50_000, 90_000], abs=300
    )
