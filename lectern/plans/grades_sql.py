"""DuckDB reference SQL for the grade queries, written for clarity and sharing no logic with the Spark code.

Parsers and order-dependent replays are not covered here; the tests compare them with sequential reference models.
"""

_NEWEST_FIRST = "clock DESC, store DESC, op_id DESC, entry_id DESC"

_WITH_WRITES = f"""
WITH writes AS (
    SELECT * REPLACE (CASE op WHEN 'SET' THEN grade END AS grade), coalesce(ts, TIMESTAMP '1970-01-01') AS clock
    FROM oplog WHERE op = 'DELETE' OR op = 'SET' AND grade != ''),
winners AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY sid, course ORDER BY {_NEWEST_FIRST}) = 1),
grades AS (SELECT sid, course, grade, ts, store FROM winners WHERE op = 'SET'),
last_sets AS (
    SELECT * FROM writes WHERE op = 'SET' QUALIFY entry_id = max(entry_id) OVER (PARTITION BY store, sid, course)),
stores AS (SELECT unnest(['HIVE', 'MONGO', 'SQL']) AS store)"""

CURRENT_GRADES = f"{_WITH_WRITES} SELECT * FROM grades"

COMPACTED_LOGS = f"""{_WITH_WRITES}
SELECT store, sid, course, entry_id, op_id, op, grade, ts,
       count(*) OVER (PARTITION BY store, sid, course) - 1 AS superseded
FROM writes QUALIFY row_number() OVER (PARTITION BY store, sid, course ORDER BY {_NEWEST_FIRST}) = 1"""

GRADES_AS_OF = f"""{_WITH_WRITES}
SELECT as_of, sid, course, grade, ts
FROM (SELECT *, unnest(['2026-02-01', '2026-03-01', '2026-04-01'])::TIMESTAMP AS as_of FROM writes)
WHERE clock <= as_of
QUALIFY op = 'SET'
    AND row_number() OVER (PARTITION BY as_of, sid, course ORDER BY {_NEWEST_FIRST}) = 1"""

GRADE_HISTORY = f"""{_WITH_WRITES},
kept AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY sid, course, clock ORDER BY store DESC, op_id DESC, entry_id DESC) = 1),
changes AS (SELECT * FROM kept QUALIFY grade IS DISTINCT FROM lag(grade) OVER (PARTITION BY sid, course ORDER BY clock))
SELECT sid, course, clock AS valid_from, lead(clock) OVER (PARTITION BY sid, course ORDER BY clock) AS valid_to, grade
FROM changes QUALIFY grade IS NOT NULL"""

GRADE_DISTRIBUTION = f"""{_WITH_WRITES}
SELECT course, grade, count(*) AS students, count(*) * 100 / sum(count(*)) OVER (PARTITION BY course) AS share
FROM grades GROUP BY course, grade"""

ENROLLMENT_FINDINGS = f"""{_WITH_WRITES},
registry AS (
    SELECT student_id AS sid, split_part(course, ' / ', 1) AS course, true AS enrolled,
           list_sort(list(DISTINCT obtained_marks_grade) FILTER (obtained_marks_grade != '')) AS marks
    FROM enrollments WHERE student_id IS NOT NULL AND course IS NOT NULL GROUP BY 1, 2)
SELECT sid, course,
       CASE WHEN enrolled IS NULL THEN 'not_enrolled'
            WHEN grade IS NULL THEN CASE WHEN marks IS NOT NULL THEN 'not_logged' END
            WHEN marks IS NULL OR NOT list_contains(marks, grade) THEN 'differs' END AS finding,
       grade AS logged_grade, coalesce(marks, []) AS registry_grades
FROM grades FULL JOIN registry USING (sid, course) WHERE finding IS NOT NULL"""

GRADE_MISMATCHES = """
SELECT sid, course, max(grade) FILTER (store = 'MONGO') AS mongo_grade, max(grade) FILTER (store = 'SQL') AS sql_grade,
       max(grade) FILTER (store = 'HIVE') AS hive_grade,
       list_filter(['HIVE', 'MONGO', 'SQL'], lambda name: NOT list_contains(list(store), name)) AS missing_in
FROM grade_rows GROUP BY sid, course
HAVING count(*) < 3 OR mongo_grade IS DISTINCT FROM sql_grade OR sql_grade IS DISTINCT FROM hive_grade"""

RECONCILIATION_ACTIONS = f"""{_WITH_WRITES},
versions AS (
    SELECT sid, course, true AS is_row, store, grade, ts, coalesce(ts, TIMESTAMP '1970-01-01') AS clock FROM grade_rows
    UNION ALL SELECT sid, course, false, store, NULL, clock, clock FROM writes WHERE op = 'DELETE'),
settled AS (
    SELECT * FROM versions SEMI JOIN ({GRADE_MISMATCHES}) USING (sid, course)
    QUALIFY row_number() OVER (PARTITION BY sid, course ORDER BY clock DESC, is_row DESC, store DESC) = 1)
SELECT w.target AS store, w.sid, w.course,
       CASE WHEN r.sid IS NULL THEN 'insert' WHEN is_row THEN 'update' ELSE 'delete' END AS action,
       r.grade AS old_grade, w.grade AS new_grade, w.ts
FROM (SELECT *, unnest(['HIVE', 'MONGO', 'SQL']) AS target FROM settled) w
LEFT JOIN grade_rows r ON r.store = w.target AND r.sid = w.sid AND r.course = w.course
WHERE CASE WHEN r.sid IS NULL THEN is_row ELSE NOT is_row OR r.grade IS DISTINCT FROM w.grade END"""

REPAIR_ACTIONS = f"""{_WITH_WRITES}
SELECT w.target AS store, w.sid, w.course,
       CASE WHEN r.sid IS NULL THEN 'insert' WHEN w.op = 'SET' THEN 'update' ELSE 'delete' END AS action,
       r.grade AS old_grade, w.grade AS new_grade, w.ts
FROM (SELECT *, unnest(['HIVE', 'MONGO', 'SQL']) AS target FROM winners) w
LEFT JOIN grade_rows r ON r.store = w.target AND r.sid = w.sid AND r.course = w.course
WHERE CASE WHEN r.sid IS NULL THEN w.op = 'SET' ELSE coalesce(r.ts, TIMESTAMP '1970-01-01') < w.clock END"""

LOAD_CANDIDATES = """
SELECT sid, course, grade,
       coalesce(fault, CASE WHEN count(*) OVER (PARTITION BY sid, course, fault) > 1
                            THEN 'duplicate_key' ELSE 'loaded' END) AS status
FROM (SELECT *, CASE WHEN sid IS NULL OR course IS NULL THEN 'null_key'
                     WHEN length(sid) > 255 OR length(course) > 255 OR length(grade) > 10 THEN 'too_long' END AS fault
      FROM (SELECT DISTINCT student_id AS sid, course, obtained_marks_grade AS grade FROM enrollments))"""

UPSERTED_GRADES = f"""{_WITH_WRITES}
SELECT s.sid, s.course, s.grade, s.ts, CASE WHEN r.sid IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM last_sets s LEFT JOIN grade_rows r ON (r.store, r.sid, r.course) = (s.store, s.sid, s.course) WHERE s.store = 'SQL'
UNION ALL
SELECT sid, course, grade, ts, 'kept'
FROM grade_rows ANTI JOIN last_sets USING (store, sid, course) WHERE store = 'SQL'"""

FIRST_WRITER_GRADES = f"""{_WITH_WRITES},
offers AS (
    SELECT sid, course, grade, ts, NULL AS entry_id FROM grade_rows WHERE store = 'HIVE'
    UNION ALL SELECT sid, course, grade, ts, entry_id FROM writes WHERE store = 'HIVE' AND op = 'SET')
SELECT sid, course, grade, ts, CASE WHEN entry_id IS NULL THEN 'kept' ELSE 'inserted' END AS action,
       count(*) OVER (PARTITION BY sid, course) - 1 AS ignored_sets
FROM offers QUALIFY row_number() OVER (PARTITION BY sid, course ORDER BY entry_id NULLS FIRST) = 1"""

UPDATED_GRADES = f"""{_WITH_WRITES}
SELECT sid, course, grade, ts, true AS updated
FROM last_sets SEMI JOIN grade_rows USING (store, sid, course) WHERE store = 'MONGO'
UNION ALL
SELECT sid, course, grade, ts, false
FROM grade_rows ANTI JOIN last_sets USING (store, sid, course) WHERE store = 'MONGO'"""

GET_RESULTS = """
SELECT g.entry_id, g.store, g.sid, g.course, r.sid IS NOT NULL AS found, r.grade
FROM oplog g LEFT JOIN grade_rows r ON r.store = g.store AND r.sid = g.sid AND r.course = g.course WHERE g.op = 'GET'"""

UNDELETED_GRADES = "SELECT * FROM grade_rows ANTI JOIN (FROM oplog WHERE op = 'DELETE') USING (store, sid, course)"

GRADES_AFTER_LATEST_DAY = f"""{_WITH_WRITES},
batch AS (
    SELECT * FROM writes WHERE store = 'HIVE' AND ts::DATE = (SELECT max(ts)::DATE FROM writes WHERE store = 'HIVE')
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY sid, course))
SELECT sid, course, grade, ts FROM batch WHERE op = 'SET'
UNION ALL SELECT sid, course, grade, ts FROM grade_rows ANTI JOIN batch USING (sid, course) WHERE store = 'HIVE'"""

RECOVERED_GRADES = f"""{_WITH_WRITES},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY store, sid, course ORDER BY entry_id NULLS FIRST) AS nth
    FROM (SELECT *, 'SET' AS op FROM grade_rows UNION ALL BY NAME SELECT * FROM writes)),
undeleted AS (
    SELECT * FROM steps
    QUALIFY nth > max(CASE op WHEN 'DELETE' THEN nth ELSE 0 END) OVER (PARTITION BY store, sid, course))
SELECT store, sid, course, grade, ts FROM undeleted
QUALIFY row_number() OVER (PARTITION BY store, sid, course ORDER BY if(store = 'HIVE', nth, -nth)) = 1"""

STALE_READS = """
WITH events AS (
    SELECT *, CASE WHEN op != 'GET' THEN ts END AS written FROM oplog
    WHERE ts IS NOT NULL AND (op IN ('GET', 'DELETE') OR op = 'SET' AND grade != ''))
SELECT entry_id, store, sid, course, ts AS read_ts,
       max(written) OVER (PARTITION BY store, sid, course ORDER BY entry_id) AS seen_ts,
       max(written) OVER (PARTITION BY sid, course ORDER BY ts) AS newest_ts
FROM events QUALIFY op = 'GET' AND newest_ts IS NOT NULL AND (seen_ts IS NULL OR seen_ts < newest_ts)"""

WRITE_CONFLICTS = f"""{_WITH_WRITES}
SELECT entry_id AS winner_entry_id, lag(entry_id) OVER turns AS loser_entry_id, sid, course, grade AS winner_grade,
       lag(grade) OVER turns AS loser_grade, epoch_us(ts) - lag(epoch_us(ts)) OVER turns AS gap_micros
FROM writes WHERE ts IS NOT NULL
WINDOW turns AS (PARTITION BY sid, course ORDER BY ts, store, op_id, entry_id)
QUALIFY store != lag(store) OVER turns AND gap_micros <= 60000000 AND winner_grade IS DISTINCT FROM loser_grade"""

REPLICATION_GAPS = f"""{_WITH_WRITES},
changes AS (SELECT sid, course, ts, list(DISTINCT store) AS holders FROM writes GROUP BY op, sid, course, grade, ts),
compared AS (
    SELECT s.store AS source, t.store AS target, sid, course, ts, NOT list_contains(holders, t.store) AS lost
    FROM stores s JOIN stores t ON s.store != t.store LEFT JOIN changes ON list_contains(holders, s.store))
SELECT source, target, count(sid) AS changes, count(*) FILTER (lost) AS missing,
       count(DISTINCT (sid, course)) FILTER (lost) AS missing_keys, min(ts) FILTER (lost) AS oldest_missing
FROM compared GROUP BY source, target"""

LOG_RUNS = """
WITH starts AS (
    SELECT *, coalesce(op_id < lag(op_id) OVER (PARTITION BY store ORDER BY entry_id), true) AS fresh FROM oplog),
runs AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY store ORDER BY entry_id) AS run_no FROM starts),
timed AS (SELECT *, max(ts) OVER (PARTITION BY store, run_no ORDER BY entry_id) AS newest FROM runs)
SELECT store, run_no, min(entry_id) AS first_entry_id, count(*) AS entries, count(*) - count(DISTINCT op_id) AS repeats,
       max(op_id) - min(op_id) + 1 - count(DISTINCT op_id) AS lost, count(*) FILTER (ts < newest) AS late,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM timed GROUP BY store, run_no"""

HOURLY_ACTIVITY = """
SELECT store, date_trunc('hour', ts) AS hour_start, count(*) FILTER (op = 'SET') AS sets,
       count(*) FILTER (op = 'GET') AS gets, count(*) FILTER (op = 'DELETE') AS deletes,
       count(*) FILTER (op NOT IN ('SET', 'GET', 'DELETE')) AS other_ops
FROM oplog WHERE ts IS NOT NULL GROUP BY ALL"""

SYNCED_DOCUMENT_STORE = f"""{_WITH_WRITES},
offers AS (
    SELECT *, 'SET' AS op, coalesce(ts, TIMESTAMP '1970-01-01') AS clock FROM grade_rows WHERE store = 'MONGO'
    UNION ALL BY NAME SELECT * FROM writes WHERE store != 'MONGO')
SELECT sid, course, grade, ts FROM offers
QUALIFY op = 'SET' AND row_number() OVER (
    PARTITION BY sid, course ORDER BY clock DESC, store = 'MONGO' DESC, store DESC, op_id DESC, entry_id DESC) = 1"""

LATEST_DAY_GET_RESULTS = f"""
SELECT * FROM ({GET_RESULTS}) WHERE entry_id IN (
    SELECT entry_id FROM oplog WHERE op = 'GET' QUALIFY ts::DATE = max(ts::DATE) OVER ())"""

TOMBSTONES = f"""{_WITH_WRITES},
lagging AS (
    SELECT sid, course, store FROM writes
    QUALIFY row_number() OVER (PARTITION BY store, sid, course ORDER BY {_NEWEST_FIRST}) = 1 AND op = 'SET'
    UNION
    SELECT sid, course, held.store FROM grade_rows held JOIN winners USING (sid, course)
    WHERE coalesce(held.ts, TIMESTAMP '1970-01-01') < winners.clock),
newest AS (SELECT store, max(clock) AS clock FROM writes GROUP BY store),
laggards AS (SELECT sid, course, list(store ORDER BY store) AS names FROM lagging GROUP BY ALL),
deleted AS (
    SELECT *, names IS NULL AND (SELECT count(*) FROM newest WHERE newest.clock > winners.clock) = 3 AS purged
    FROM winners LEFT JOIN laggards USING (sid, course) WHERE op = 'DELETE')
SELECT sid, course, ts AS deleted_at, coalesce(names, []) AS waiting_for, purged, if(purged, n, 0) AS removed
FROM deleted JOIN (SELECT sid, course, count(*) AS n FROM writes GROUP BY ALL) USING (sid, course)"""

GRADE_CHANGES = f"""{_WITH_WRITES},
ranked AS (SELECT *, row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS age FROM writes),
held AS (
    SELECT *, arg_min_null(grade, age) OVER (PARTITION BY sid, course ORDER BY entry_id) AS new_grade FROM ranked),
steps AS (SELECT *, lag(new_grade) OVER (PARTITION BY sid, course ORDER BY entry_id) AS old_grade FROM held)
SELECT entry_id, store, sid, course,
       CASE WHEN old_grade IS NULL THEN 'insert' WHEN new_grade IS NULL THEN 'delete' ELSE 'update' END AS action,
       old_grade, new_grade, ts
FROM steps WHERE old_grade IS DISTINCT FROM new_grade"""
