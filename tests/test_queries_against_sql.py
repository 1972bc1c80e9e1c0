"""Test that every query expressible in SQL matches its reference SQL on both typical and edge-case tables."""

import pytest

from lectern.plans import (
    corpus,
    corpus_sql,
    enrollment,
    enrollment_sql,
    grades,
    grades_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_OF = {
    corpus.article_lines_load: corpus_sql.ARTICLE_LINES,
    corpus.positional_index: corpus_sql.POSITIONAL_INDEX,
    corpus.latest_word_by_position: corpus_sql.LATEST_WORD_BY_POSITION,
    corpus.latest_word_by_document_position: corpus_sql.LATEST_WORD_BY_DOCUMENT_POSITION,
    corpus.word_counts: corpus_sql.WORD_COUNTS,
    corpus.top_words: corpus_sql.TOP_WORDS,
    corpus.top_words_per_count: corpus_sql.TOP_WORDS_PER_COUNT,
    corpus.top_words_caseless_stop: corpus_sql.TOP_WORDS_CASELESS_STOP,
    corpus.stop_word_hits: corpus_sql.STOP_WORD_HITS,
    corpus.stem_dictionary: corpus_sql.STEM_DICTIONARY,
    corpus.term_frequency: corpus_sql.TERM_FREQUENCY,
    corpus.document_frequency: corpus_sql.DOCUMENT_FREQUENCY,
    corpus.document_frequency_update: corpus_sql.DOCUMENT_FREQUENCY_CHANGES,
    corpus.cooccurrence_pairs: corpus_sql.COOCCURRENCE_PAIRS,
    corpus.cooccurrence_pairs_stemmed: corpus_sql.COOCCURRENCE_PAIRS_STEMMED,
    corpus.cooccurrence_window_sweep: corpus_sql.COOCCURRENCE_WINDOW_SWEEP,
    corpus.cooccurrence_stripes: corpus_sql.COOCCURRENCE_STRIPES,
    corpus.word_associations: corpus_sql.WORD_ASSOCIATIONS,
    corpus.tfidf_rarest_terms: corpus_sql.TFIDF_RAREST_TERMS,
    corpus.tfidf_commonest_terms: corpus_sql.TFIDF_COMMONEST_TERMS,
    corpus.tfidf_all_terms: corpus_sql.TFIDF_ALL_TERMS,
    corpus.article_keywords: corpus_sql.ARTICLE_KEYWORDS,
    corpus.inverted_index: corpus_sql.INVERTED_INDEX,
    corpus.phrase_search: corpus_sql.PHRASE_SEARCH,
    corpus.ranked_search: corpus_sql.RANKED_SEARCH,
    enrollment.attendance_report: enrollment_sql.ATTENDANCE_REPORT,
    enrollment.attendance_report_legacy: enrollment_sql.LEGACY_ATTENDANCE_REPORT,
    enrollment.faculty_pass_rates: enrollment_sql.FACULTY_PASS_RATES,
    enrollment.student_details_export: enrollment_sql.STUDENT_DETAILS,
    enrollment.enrollment_csv_load: enrollment_sql.TYPED_EXPORTS,
    enrollment.enrollment_registry_update: enrollment_sql.UPDATED_REGISTRY,
    enrollment.enrollment_csv_audit: enrollment_sql.EXPORT_AUDIT,
    enrollment.program_overview: enrollment_sql.PROGRAM_OVERVIEW,
    enrollment.student_transcripts: enrollment_sql.STUDENT_TRANSCRIPTS,
    enrollment.pass_rate_trend: enrollment_sql.PASS_RATE_TREND,
    enrollment.faculty_ranking: enrollment_sql.FACULTY_RANKING,
    grades.grade_table_create: grades_sql.LOAD_CANDIDATES,
    grades.grade_upsert: grades_sql.UPSERTED_GRADES,
    grades.grade_insert_if_absent: grades_sql.FIRST_WRITER_GRADES,
    grades.grade_update_existing: grades_sql.UPDATED_GRADES,
    grades.grade_lookup: grades_sql.GET_RESULTS,
    grades.grade_delete: grades_sql.UNDELETED_GRADES,
    grades.grade_partition_replace: grades_sql.GRADES_AFTER_LATEST_DAY,
    grades.store_recovery: grades_sql.RECOVERED_GRADES,
    grades.store_repair: grades_sql.REPAIR_ACTIONS,
    grades.reconcile_logs: grades_sql.CURRENT_GRADES,
    grades.log_compaction: grades_sql.COMPACTED_LOGS,
    grades.grade_history: grades_sql.GRADE_HISTORY,
    grades.grades_as_of: grades_sql.GRADES_AS_OF,
    grades.grade_distribution: grades_sql.GRADE_DISTRIBUTION,
    grades.grade_enrollment_audit: grades_sql.ENROLLMENT_FINDINGS,
    grades.convergence_check: grades_sql.GRADE_MISMATCHES,
    grades.stale_reads: grades_sql.STALE_READS,
    grades.write_conflicts: grades_sql.WRITE_CONFLICTS,
    grades.replication_gaps: grades_sql.REPLICATION_GAPS,
    grades.log_runs: grades_sql.LOG_RUNS,
    grades.tombstone_purge: grades_sql.TOMBSTONES,
    grades.convergence_by_hash_tree: grades_sql.GRADE_MISMATCHES,
    grades.store_healing: grades_sql.RECONCILIATION_ACTIONS,
    grades.grade_lookup_newest_day: grades_sql.LATEST_DAY_GET_RESULTS,
}


@pytest.mark.parametrize("query", SQL_OF)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(SQL_OF[query], data_dir))


@pytest.mark.parametrize("query", SQL_OF)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_tables, query):
    assert_same_rows(query(spark, empty_tables), run_sql(SQL_OF[query], empty_tables))


def test_job_chain_record_counts_match_reference_sql(spark, odd_tables):
    record_counts = dict(corpus.corpus_job_chain(spark, odd_tables).collect())
    assert len(record_counts) == 7
    assert record_counts == {
        job: run_sql(SQL_OF[getattr(corpus, job)], odd_tables).num_rows
        for job in record_counts
    }
