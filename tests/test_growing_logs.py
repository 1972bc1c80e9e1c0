"""Test tailing append-only logs and replicating them to standbys. Malformed lines are synthetic."""

from itertools import accumulate, pairwise
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lectern.session import session_settings
from lectern.sources.byte_ranges import BYTE_ORDER_MARK, RANGE_BYTES
from lectern.sources.growing_text import LINES_PER_FILE, AppendOnlyText
from lectern.sources.locations import Location
from lectern.sources.versioned import VersionedFolder
from lectern.streaming.grades import LiveLog
from lectern.streaming.standby import Standby
from lectern.streaming.tail import TailReader, tail
from tests.store_model import parse_entry, replay_on_standby
from tests.support import (
    assert_same_rows,
    create_df,
    stopping,
    read_table_rows,
    read_output_lines,
    write_files,
)

FRAGMENTS = st.sampled_from(
    [b"\n", b"\n", b"\r\n", b"\r", b"a", "é\N{SEEDLING}".encode(), b"x" * 20_000]
)


def append(path: Path, data: bytes) -> None:
    with path.open("ab") as file:
        file.write(data)


@settings(deadline=None)
@given(
    st.lists(FRAGMENTS, max_size=20),
    st.lists(st.floats(0, 1), max_size=4),
    st.integers(1, 60),
    st.booleans(),
)
def test_reads_complete_lines_once_across_append_and_range_boundaries(
    tmp_path_factory, fragments, fractions, num_ranges, has_bom
):
    path = tmp_path_factory.mktemp("logs") / "a b%.log"
    bom = BYTE_ORDER_MARK * has_bom
    data, offset, rows = bom + b"".join(fragments), {}, []
    for start, end in pairwise(
        [0, *sorted(int(fraction * len(data)) for fraction in fractions), len(data)]
    ):
        append(path, data[start:end])
        reader = TailReader(path.as_uri(), len(data) // num_ranges + 1)
        ranges, offset = (
            reader.partitions(offset, reader.latestOffset()),
            reader.latestOffset(),
        )
        rows += [
            row
            for partition in ranges
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
    lines = data[len(bom) : data.rfind(b"\n") + 1].splitlines(keepends=True)
    positions = accumulate(map(len, lines), initial=len(bom))
    assert [(row["position"], row["line"]) for row in rows] == list(
        zip(positions, lines)
    )


@pytest.mark.parametrize(
    "replacement", [b"", b"one\n", b"one\nTWO\n", b"ONE\ntwo\nthree\n"]
)
def test_truncated_or_rewritten_log_raises(tmp_path, replacement):
    reader = TailReader(tmp_path.as_uri(), 100)
    append(tmp_path / "sql.log", b"one\ntwo\n")
    offset = reader.latestOffset()
    (tmp_path / "sql.log").write_bytes(replacement)
    with pytest.raises(OSError, match="no longer begins"):
        reader.partitions(offset, TailReader(tmp_path.as_uri(), 100).latestOffset())


def rotate_log(log: Path, dated: bool = False) -> None:
    """Rotate the log using a numeric or date suffix, without overwriting previously rotated files."""
    num_rotated = len(list(log.parent.glob(f"{log.name}?*")))
    for number in () if dated else range(num_rotated, 0, -1):
        Path(f"{log}.{number}").rename(f"{log}.{number + 1}")
    log.rename(f"{log}-2026-01-{num_rotated + 1:02}" if dated else f"{log}.1")


def read_in_order(reader: TailReader, ranges: list) -> bytes:
    rows = [
        tuple(row.values())
        for partition in ranges
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    return b"".join(line for *_, line in sorted(rows))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["write", "write", "rotate", "step", "step"]), max_size=60
    ),
    *[st.booleans()] * 2,
)
def test_reads_lines_once_and_in_order_across_rotations(
    tmp_path_factory, events, dated, tail_folder
):
    log = tmp_path_factory.mktemp("logs") / "sql.log"
    written = []
    consumed = []

    def run_micro_batches():
        """Yield after each micro-batch phase (get offset, plan, read), using a new reader for each phase."""
        start = {}
        uri = (log.parent if tail_folder else log).as_uri()
        while True:
            end = TailReader(uri, 16).latestOffset()
            yield
            ranges = TailReader(uri, 16).partitions(start, end)
            start = end
            yield
            yield consumed.append(read_in_order(TailReader(uri, 16), ranges))

    stream = run_micro_batches()
    for n, event in enumerate([*events, *["step"] * 6]):
        if event == "write":
            written.append(f"line {n:02}\n".encode())
            append(log, written[-1])
        elif event == "step":
            next(stream)
        elif log.exists():
            rotate_log(log, dated)
    assert b"".join(consumed) == b"".join(written)


def test_detects_rotation_between_listing_and_measuring_files(tmp_path):
    log = tmp_path / "sql.log"
    reader = TailReader(tmp_path.as_uri(), 100)
    original_measure = TailReader._finished_part
    append(log, b"one\n")
    offset = reader.latestOffset()
    append(log, b"two\n")

    def rotate_then_measure(self, path: str) -> list[int]:
        if not Path(f"{log}.1").exists():
            rotate_log(log)
            append(log, b"three and more\n")
        return original_measure(self, path)

    with mock.patch.object(TailReader, "_finished_part", rotate_then_measure):
        assert (
            read_in_order(reader, reader.partitions(offset, reader.latestOffset()))
            == b"two\nthree and more\n"
        )


def test_copytruncate_rotation_does_not_duplicate_lines(tmp_path):
    reader = TailReader((tmp_path / "sql.log").as_uri(), 100)
    offset = {}
    batches = []
    copy_steps = [
        {"sql.log": "a\nb\n"},
        {"sql.log.1": "a\n"},
        {"sql.log": "a\nb\nc\n", "sql.log.1": "a\nb\n"},
    ]
    for files in [
        *copy_steps,
        {"sql.log": "", "sql.log.1": "a\nb\nc\nd\n"},
        {"sql.log": "e\n"},
    ]:
        write_files(tmp_path, files)
        start, offset = offset, reader.latestOffset()
        batches.append(read_in_order(reader, reader.partitions(start, offset)))
    assert batches == [b"a\nb\n", b"", b"c\n", b"d\n", b"e\n"]


def test_tolerates_expired_oldest_file_and_skips_compressed_archives(tmp_path):
    reader = TailReader(tmp_path.as_uri(), 100)
    write_files(tmp_path, {"sql.log.1": "old\n", "sql.log": "read\n"})
    offset = reader.latestOffset()
    write_files(
        tmp_path,
        {
            "sql.log.2.gz": "packed\n",
            "sql.log.1": "read\nunread\n",
            "sql.log": "newest\n",
        },
    )
    assert (
        read_in_order(reader, reader.partitions(offset, reader.latestOffset()))
        == b"unread\nnewest\n"
    )


def test_standby_resumes_interrupted_batch_from_rotated_file(spark, lectern, tmp_path):
    log, table, standby_log = (tmp_path / name for name in ("sql.log", "table", "own"))
    lines = [
        f"{n}, {op} (s,C, G{n}, 2026)"
        for n, op in enumerate(["SET", "SET", "DELETE", "SET"])
    ]
    append(log, f"{lines[0]}\n{lines[1][:9]}".encode())
    with stopping(VersionedFolder, "commit"):
        lectern("ship-logs", f"SQL={log},{table},{standby_log}")
    append(log, f"{lines[1][9:]}\n".encode())
    for line in lines[2:]:
        rotate_log(log)
        append(log, f"{line}\n".encode())
    lectern("ship-logs", f"SQL={log},{table},{standby_log}")
    entries = (
        Standby(spark, str(table), str(standby_log)).entries().drop("path", "position")
    )
    assert_same_rows(
        entries, [entry[:-1] for entry in replay_on_standby(dict(enumerate(lines)))[1]]
    )


def test_ingests_appended_lines_and_defers_partial_line(spark, lectern, tmp_path):
    def ingest_and_collect() -> list[tuple]:
        lectern(
            "follow",
            "log-lines",
            f"SQL={tmp_path}/my logs/oplog_mysql.log",
            tmp_path / "table",
        )
        return sorted(
            map(
                tuple,
                LiveLog(spark, str(tmp_path / "table"))
                .read()
                .select("op_id", "grade")
                .collect(),
            )
        )

    assert ingest_and_collect() == []
    (tmp_path / "my logs").mkdir()
    append(
        tmp_path / "my logs/oplog_mysql.log", b"1, SET (s,C, A, 2026)\r\n2, SET (s,C, B"
    )
    assert ingest_and_collect() == [(1, "A")]
    append(tmp_path / "my logs/oplog_mysql.log", b"+\xff, 2026)\n")
    assert ingest_and_collect() == [(1, "A"), (2, "B+\N{REPLACEMENT CHARACTER}")]


@pytest.mark.usefixtures("large_scale_plans")
def test_standby_matches_reference_model_across_appends_and_interruptions(
    spark, lectern, odd_tables, tmp_path
):
    texts = [row.line for row in read_table_rows(odd_tables, "oplog_lines")]
    lines = dict(
        zip(accumulate((len(text.encode()) + 1 for text in texts), initial=0), texts)
    )
    data, (log, table, standby_log) = "".join(f"{text}\n" for text in texts).encode(), (
        tmp_path / n for n in "abc"
    )
    interruptions = [
        stopping(VersionedFolder, "commit"),
        stopping(Location, "move_file_to", after_calls=1),
    ]
    with session_settings(
        spark, {RANGE_BYTES.name: len(data) // 7, LINES_PER_FILE.name: 20}
    ):
        for chunk_index, interruption in enumerate(interruptions):
            append(
                log,
                data[len(data) * chunk_index // 3 : len(data) * (chunk_index + 1) // 3],
            )
            with interruption:
                lectern("ship-logs", f"SQL={log},{table},{standby_log}")
        partial_output = read_output_lines(standby_log)
        append(log, data[len(data) * 2 // 3 :])
        lectern("ship-logs", f"SQL={log},{table},{standby_log}")

    standby, (expected, entries) = Standby(
        spark, str(table), str(standby_log)
    ), replay_on_standby(lines)
    assert_same_rows(standby.read(), expected.table())
    assert_same_rows(standby.entries().drop("path"), entries)
    reasons = [
        (position, line, parse_entry(line).reject_reason)
        for position, line in lines.items()
    ]
    assert_same_rows(
        standby.quarantine().drop("path"), [row for row in reasons if row[-1]]
    )
    expected_lines = [
        f"{n}, {op} ({sid},{course}, {grade}, {ts or ''})"
        for n, op, sid, course, grade, ts, *_ in entries
    ]
    assert (
        read_output_lines(standby_log) == expected_lines
        and partial_output == expected_lines[:20]
    )

    cascading_standby = Standby(spark, str(tmp_path / "d"), str(tmp_path / "e"))
    assert_same_rows(
        cascading_standby.catch_up(tail(spark, str(standby_log))),
        replay_on_standby(dict(enumerate(expected_lines)))[0].table(),
    )


def test_append_only_text_rejects_line_number_gap(spark, tmp_path):
    with pytest.raises(ValueError, match="do not continue"):
        AppendOnlyText(spark, str(tmp_path)).extend(
            create_df(spark, "line_no bigint, line string", [(2, "b")])
        )
