"""Enrollment reports maintained incrementally from a stream of CSV export lines."""

from pyspark.sql import DataFrame

from lectern.enrollment import exports, reports
from lectern.streaming.live_table import LiveAggregate


class LivePassRates(LiveAggregate):
    """Maintains the pass count, total student count and pass rate per faculty member and course."""

    schema = "faculty_name string, course string, pass_count bigint, total_students bigint, pass_rate double"
    key = reports.FACULTY_COURSE_KEY

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return reports.pass_rates(exports.parse_student_records(batch_df))

    def combine(self, partials_df: DataFrame) -> DataFrame:
        return reports.combine_pass_rates(partials_df)
