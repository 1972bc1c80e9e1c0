"""DuckDB reference SQL for the enrollment queries, written for clarity and sharing no logic with the Spark code."""


def _try_cast_decimal(text: str, sql_type: str = "DOUBLE") -> str:
    is_decimal = rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *')"
    return f"CASE WHEN {is_decimal} THEN TRY_CAST(trim({text}) AS {sql_type}) END"


def _try_cast_int(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN TRY_CAST(trim({text}) AS INT) END"


def _fields(table: str) -> str:
    return f"(SELECT list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS f FROM {table})"


_PASS_COUNT = "count(*) FILTER (exam_result = 'Pass')"
_PASS_RATE = f"{_PASS_COUNT} * 100 / nullif(count(exam_result), 0)"

_WITH_RECORDS = f"""
WITH records AS (
    SELECT f[1] AS student_id, f[3] AS course, f[4] AS program, f[5] AS batch, f[6] AS faculty_name,
           {_try_cast_decimal("f[10]")} AS attendance, f[14] AS exam_result
    FROM {_fields("enrollment_lines")} WHERE f[1] != 'student_id')"""

ATTENDANCE_REPORT = f"""{_WITH_RECORDS}
SELECT program, course, avg(attendance) AS avg_attendance, count(DISTINCT student_id) AS student_count
FROM records WHERE attendance IS NOT NULL GROUP BY ALL"""

LEGACY_ATTENDANCE_REPORT = f"""
SELECT f[4] AS program, f[3] AS course, avg(attendance) AS avg_attendance, count(DISTINCT f[1]) AS student_count
FROM (SELECT f, {_try_cast_decimal("f[11]")} AS attendance FROM {_fields("legacy_enrollment_lines")})
WHERE attendance IS NOT NULL GROUP BY ALL HAVING student_count > 5"""

FACULTY_PASS_RATES = f"""{_WITH_RECORDS}
SELECT faculty_name, course, {_PASS_COUNT} AS pass_count, count(*) AS total_students, {_PASS_RATE} AS pass_rate
FROM records WHERE exam_result IS NOT NULL GROUP BY ALL"""

STUDENT_DETAILS = f"""{_WITH_RECORDS}
SELECT course, student_id, coalesce(faculty_name, 'N/A') AS faculty_name, program,
       coalesce(batch, 'Unassigned') AS batch
FROM records WHERE course IS NOT NULL AND program IS NOT NULL"""

_CSV_FIELD = '(?:"(?:[^"]|"")*"|[^",]*),'


def _build_typed_exports_sql(attendance_expr: str) -> str:
    return f"""
WITH lines AS (
    SELECT 'current' AS layout, * FROM enrollment_lines UNION ALL SELECT 'legacy', * FROM legacy_enrollment_lines),
cut AS (
    SELECT *, list_transform(regexp_extract_all(line || ',', '{_CSV_FIELD}'),
        lambda field: nullif(
            CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE rtrim(field, ',') END, '')
    ) AS given
    FROM lines WHERE regexp_full_match(line || ',', '(?:{_CSV_FIELD}){{15}}')),
arranged AS (
    SELECT *, CASE layout WHEN 'legacy' THEN given[1:5] || given[7:15] || given[6:6] ELSE given END AS f FROM cut)
SELECT layout, file_name, line_no, f[1] AS student_id, f[2] AS student_name, f[3] AS course, f[4] AS program,
       f[5] AS batch, f[6] AS faculty_name, f[7] AS course_type, {_try_cast_int("f[8]")} AS classes_attended,
       {_try_cast_int("f[9]")} AS classes_absent, {attendance_expr} AS avg_attendance_percent,
       f[11] AS enrollment_date, {_try_cast_decimal("f[12]", "FLOAT")} AS course_credit, f[13] AS obtained_marks_grade,
       f[14] AS exam_result, f[15] AS period
FROM arranged WHERE lower(f[1]) != 'student_id'"""


TYPED_EXPORTS = _build_typed_exports_sql(_try_cast_decimal("f[10]", "FLOAT"))

UPDATED_REGISTRY = f"""
WITH winners AS (
    SELECT * EXCLUDE (layout, file_name, line_no) FROM ({_build_typed_exports_sql("f[10]")})
    WHERE course IS NOT NULL AND period IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, course, period ORDER BY layout = 'current' DESC, file_name DESC, line_no DESC) = 1)
SELECT *, 'kept' AS action FROM enrollments ANTI JOIN winners USING (student_id, course, period)
UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN enrollments USING (student_id, course, period)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN enrollments USING (student_id, course, period)"""

EXPORT_AUDIT = f"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (f[1] = 'student_id') AS headers,
       count(*) FILTER (f[1] != 'student_id' AND lower(f[1]) = 'student_id') AS leaked_headers,
       count(*) FILTER (f[1] = '') AS no_id,
       count(*) FILTER (len(f) < 15) AS too_few,
       count(*) FILTER (len(f) > 15) AS too_many,
       count(*) FILTER (f[10] != '' AND {_try_cast_decimal("f[10]")} IS NULL) AS bad_attendance,
       count(*) - count(DISTINCT line) AS repeats
FROM (SELECT *, string_split(line, ',') AS f FROM enrollment_lines) GROUP BY file_name"""

PROGRAM_OVERVIEW = f"""
SELECT CASE grouping(program, course) WHEN 0 THEN 'course' WHEN 1 THEN 'program' ELSE 'all' END AS level,
       program, course, count(DISTINCT student_id) AS students,
       avg({_try_cast_decimal("avg_attendance_percent")}) AS avg_attendance, {_PASS_RATE} AS pass_rate
FROM enrollments WHERE student_id IS NOT NULL GROUP BY ROLLUP (program, course)"""

STUDENT_TRANSCRIPTS = f"""
SELECT student_id, count(*) AS courses, count(*) FILTER (passes > 0) AS courses_passed,
       coalesce(sum(credit::DOUBLE), 0) AS credits,
       coalesce(list(course ORDER BY course) FILTER (passes = 0), []) AS open_courses, max(period) AS last_period
FROM (SELECT student_id, course, {_PASS_COUNT} AS passes, max(course_credit) FILTER (exam_result = 'Pass') AS credit,
             max(period) AS period
      FROM enrollments WHERE student_id IS NOT NULL AND course IS NOT NULL GROUP BY ALL)
GROUP BY student_id"""

_VALID_RESULTS = "enrollments WHERE student_id IS NOT NULL AND course IS NOT NULL AND exam_result IS NOT NULL"

PASS_RATE_TREND = f"""
SELECT course, period, results, pass_rate, lag(pass_rate) OVER periods AS previous_rate,
       sum(passes) OVER periods * 100 / sum(results) OVER periods AS running_rate
FROM (SELECT course, period, count(*) AS results, {_PASS_COUNT} AS passes, {_PASS_RATE} AS pass_rate
      FROM {_VALID_RESULTS} AND period IS NOT NULL GROUP BY ALL)
WINDOW periods AS (PARTITION BY course ORDER BY period)"""

FACULTY_RANKING = f"""
WITH teachers AS (
    SELECT course, faculty_name, count(*) AS results, {_PASS_COUNT} AS passes, {_PASS_RATE} AS pass_rate
    FROM {_VALID_RESULTS} AND faculty_name IS NOT NULL GROUP BY ALL)
SELECT course, faculty_name, results, pass_rate,
       (SELECT sum(passes) * 100 / sum(results) FROM teachers o WHERE o.course = t.course) AS course_rate,
       (SELECT count(*) + 1 FROM teachers o
        WHERE o.course = t.course AND o.passes * t.results > t.passes * o.results)::INT AS place
FROM teachers t"""

REPORTED_ATTENDANCE = f"""
SELECT program, course, student_id, {_try_cast_decimal("avg_attendance_percent")} AS attendance
FROM enrollments WHERE student_id IS NOT NULL AND attendance IS NOT NULL"""

COURSE_ATTEMPTS = f"""
SELECT student_id, course, period, max(exam_result = 'Pass') AS passed,
       avg(stated) FILTER (stated BETWEEN 0 AND 100) AS attendance
FROM (SELECT *, {_try_cast_decimal("avg_attendance_percent")} AS stated FROM enrollments)
WHERE student_id IS NOT NULL AND course IS NOT NULL GROUP BY ALL"""
