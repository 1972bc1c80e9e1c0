"""Aggregations of the registry's enrollment table by program, student, period and faculty member."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from lectern.enrollment.reports import parse_attendance, is_passed
from lectern.functions.values import percent
from lectern.operators.joins import lookup_join
from lectern.operators.sequences import Sequences, max_before, lag, row_number
from lectern.sources.scratch import materialize

# An HLL sketch with 2**14 registers has a standard error of 0.8%; percentile rank error is at most 1/1000 of the rows.
_SKETCH_PRECISION = 14
_PERCENTILE_ACCURACY = 1000


def program_overview(enrollments: DataFrame) -> DataFrame:
    """Roll up student count, mean attendance and pass rate per course, program and overall, labeled by ``level``."""
    records = enrollments.where("student_id IS NOT NULL").withColumn(
        "attendance", parse_attendance()
    )
    measures = [
        count_distinct("student_id").alias("students"),
        avg("attendance").alias("avg_attendance"),
        percent(count_if(is_passed()), count("exam_result")).alias("pass_rate"),
    ]
    level = when(grouping("course") == 0, "course").otherwise("program").alias("level")
    subtotals = records.groupingSets(
        [("program", "course"), ("program",)], "program", "course"
    ).agg(level, *measures)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total = records.agg(lit("all").alias("level"), *measures)
    overview = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return overview.select(
        "level", "program", "course", "students", "avg_attendance", "pass_rate"
    )


def transcripts(enrollments: DataFrame) -> DataFrame:
    """Summarize each student's courses taken and passed, credits (once per course), open courses and last period."""
    attempts = enrollments.dropna(subset=["student_id", "course"])
    student_courses = attempts.groupBy("student_id", "course").agg(
        (count_if(is_passed()) > 0).alias("passed"),
        F.max(when(is_passed(), col("course_credit"))).alias("credit"),
        F.max("period").alias("period"),
    )
    return student_courses.groupBy("student_id").agg(
        count("*").alias("courses"),
        count_if("passed").alias("courses_passed"),
        zeroifnull(F.sum("credit")).alias("credits"),
        sort_array(collect_list(when(~col("passed"), col("course")))).alias(
            "open_courses"
        ),
        F.max("period").alias("last_period"),
    )


def pass_rate_trend(enrollments: DataFrame) -> DataFrame:
    """Return each course's pass rate per period, with the previous period's rate and the cumulative rate."""
    # The window runs over one pre-aggregated row per period, regardless of course size.
    period_window = Window.partitionBy("course").orderBy("period")
    return _count_results(enrollments, ["course", "period"]).select(
        "course",
        "period",
        "results",
        _pass_rate(),
        F.lag(_pass_rate()).over(period_window).alias("previous_rate"),
        percent(
            F.sum("passes").over(period_window), F.sum("results").over(period_window)
        ).alias("running_rate"),
    )


def faculty_ranking(enrollments: DataFrame) -> DataFrame:
    """Rank each course's faculty by pass rate, alongside the overall course rate. Ties share a ``place``."""
    return rank_faculty_from_counts(
        _count_results(enrollments, ["course", "faculty_name"])
    )


def rank_faculty_from_counts(result_counts: DataFrame) -> DataFrame:
    """Compute ``faculty_ranking`` from the ``results`` and ``passes`` counts per course and faculty member."""
    faculty_stats = materialize(
        result_counts.withColumn("failing", _exact_fail_share())
    )
    ranking = Sequences.of(faculty_stats, ["course"], ["failing", "faculty_name"])
    ranking = ranking.scan(row=row_number(), ahead=lag(col("failing")))
    new_rank = when(~col("failing").eqNullSafe(col("ahead")), col("row"))
    ranked = ranking.scan(shared_place=max_before(new_rank)).rows
    course_rates = faculty_stats.groupBy("course").agg(
        percent(F.sum("passes"), F.sum("results")).alias("course_rate")
    )
    rank = coalesce(new_rank, "shared_place").cast("int").alias("place")
    return lookup_join(ranked, course_rates, ["course"]).select(
        "course", "faculty_name", "results", _pass_rate(), "course_rate", rank
    )


def attendance_summary(enrollments: DataFrame) -> DataFrame:
    """Return approximate distinct student counts and attendance percentiles per program and course.

    Each task emits one bounded-size sketch per group, so raw student ids and attendance values are not shuffled.
    """
    valid_records = enrollments.withColumn("attendance", parse_attendance()).dropna(
        subset=["student_id", "attendance"]
    )
    approx_students = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("student_id"), _SKETCH_PRECISION)
    )
    percentiles = percentile_approx("attendance", [0.1, 0.5, 0.9], _PERCENTILE_ACCURACY)
    return valid_records.groupBy("program", "course").agg(
        count("*").alias("n_rows"),
        approx_students.alias("students_estimate"),
        *[percentiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])],
    )


def _count_results(enrollments: DataFrame, group_cols: list[str]) -> DataFrame:
    results = enrollments.dropna(subset=["student_id", "exam_result", *group_cols])
    return results.groupBy(group_cols).agg(
        count("*").alias("results"), count_if(is_passed()).alias("passes")
    )


def _pass_rate() -> Column:
    return percent(col("passes"), col("results")).alias("pass_rate")


def _exact_fail_share() -> Column:
    """Compute the failure rate to 36 decimal places, to distinguish fractions that would be equal as doubles."""
    scale = f"CAST({10**18} AS DECIMAL(19))"
    scaled_failures = f"(results - passes) * {scale}"
    return expr(
        f"struct({scaled_failures} DIV results AS high, {scaled_failures} % results * {scale} DIV results AS low)"
    )
