"""Generators for small input tables of edge cases. All names, IDs and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from lectern.enrollment.exports import FIELDS, LAYOUTS
from tests.support import write_tables

STORES = ["HIVE", "MONGO", "SQL"]
WORDS = (
    "the The THE of and don't running runs Run relational ponies skies f(x) ( ) (()) , ,, a,b a:1 ... ?! U.S. 42nd"
    ' 3.14 "quoted" back\\slash ÉCOLE straße ΟΔΟΣ İzmir слово 丠両 e\u0301 x² ٤٢ 🌱🌱 no\u00a0break em\u2003space'
    " next\u0085line line\u2028mark nul\x00byte null None"
).split(" ")
# Use few distinct timestamps so that ties are common. One falls in a DST gap and two are after the merge time.
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(1970, 1, 1),
    datetime(2026, 2, 1),
    datetime(2026, 2, 1, 0, 0, 0, 1),
    datetime(2026, 2, 1, 0, 1),
    datetime(2026, 3, 8, 1, 59, 30),
    datetime(2026, 3, 8, 2, 0, 10, 250000),
    datetime(2026, 3, 8, 3, 0, 5),
    *[datetime(2026, 4, day, 12) for day in range(1, 9)],
    datetime(2026, 6, 2),
    datetime(2026, 6, 2, 8),
]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    articles = _articles(rng)
    revised_articles = [
        (articles[10][0], None),
        (articles[11][0], _text(rng)),
        ("new.txt", "unseen runs"),
    ]
    phrases = [
        None,
        "",
        " \t",
        "the",
        "THE  the",
        "the the",
        "of\nand",
        "runs ,",
        "unheard",
        "so so so",
    ]
    return write_tables(
        output_dir,
        articles=[(name, body, datetime(2026, 1, 5)) for name, body in articles],
        focus_articles=articles[:12:3] + revised_articles,
        stop_lines=enumerate(
            [
                "the\r",
                "\r",
                " of \r",
                "\u00a0and\r",
                "the\r",
                "don't\r",
                "Run\r",
                "unused\r",
            ],
            1,
        ),
        search_phrases=enumerate(phrases, 1),
        enrollments=[_generate_enrollment(rng) for _ in range(300)],
        enrollment_lines=_generate_export_lines(rng, "current"),
        legacy_enrollment_lines=_generate_export_lines(rng, "legacy"),
        oplog=_generate_oplog(rng, 600),
        oplog_lines=_generate_log_lines(rng),
        grade_rows=[
            (
                store,
                f"s{n}",
                course,
                rng.choice(["A", "A", "B", "a", "", None]),
                rng.choice(TIMES),
            )
            for store in STORES
            for n in range(40)
            for course in ("C1", "")
            if rng.random() < 0.7
        ],
        script_lines=[
            line
            for script_id in range(1, 13)
            for line in _generate_script(rng, script_id)
        ],
    )


def _text(rng: random.Random) -> str:
    separators = [" "] * 12 + ["  ", "\t", "\f", "\n", "\r", "\r\n", "\n\n"]
    n_words = rng.randrange(80)
    return "".join(
        rng.choice(WORDS[: rng.choice([6, len(WORDS)])]) + rng.choice(separators)
        for _ in range(n_words)
    )


def _articles(rng: random.Random) -> list[tuple]:
    bodies = [None, "", " \t", "\n", "alone", "so so so so\r\n", "\r\nlate start\r\r\n"]
    bodies += [_text(rng) for _ in range(14)]
    file_names = [f"{n}.txt" for n in range(1, 15)]
    file_names += [
        "80.txt",
        "80.v2.txt",
        "0080.txt",
        "draft (1), b.txt",
        "77",
        ".txt",
        "1" * 19 + ".txt",
    ]
    return [
        *zip(file_names, bodies, strict=True),
        ("5000000000.txt", "(newest) ( word"),
        ("copy.txt", bodies[9]),
    ]


def _generate_enrollment(rng: random.Random) -> tuple:
    field_choices = [
        [f"s{rng.randrange(30)}"] * 6 + ["s0", "s0", " s1", "S2", ""],
        ["Ann Example", 'Bo "B" Example, Jr.'],
        ["C1 / One"] * 5 + ["C1", "C2 / Two / Too", "C3 / Sums, Parts", "C" * 300],
        ["Arts"] * 4 + ["arts", "NULL"],
        ["2024", " "],
        ["Cy", "Di", "Ed", "Flo", "Gil"],
        ["Core", "Lab"],
        [0, 20, -1],
        [0, 5],
        [
            "87.50",
            " 12 ",
            "87.",
            ".5",
            "-1",
            "+140",
            "87%",
            "n/a",
            "1e2",
            "NaN",
            "",
            ".",
            "5\t",
        ],
        ["2024-02-30"],
        [2.0, 4.5],
        ["A", "A", "B", "a", "", "far too long a grade"],
        ["Pass", "Pass", "Pass", "Fail", "pass", "Pass "],
        ["2024-T1", "2024-T2", "2025-T1"],
    ]
    return tuple(
        None if rng.random() < 0.07 else rng.choice(values) for values in field_choices
    )


def _generate_export_lines(rng: random.Random, layout: str) -> list[tuple]:
    header = ",".join(LAYOUTS[layout])
    lines = [
        header,
        header.upper(),
        "",
        ",",
        header.replace("student_id", '"Student_ID"'),
    ]
    for _ in range(250):
        record = dict(zip(FIELDS, _generate_enrollment(rng)))
        record["classes_absent"] = rng.choice(["5", " +7 ", "2.0", "2147483648", "x"])
        values = [
            "" if record[name] is None else str(record[name])
            for name in LAYOUTS[layout]
        ]
        line = ",".join(
            '"' + v.replace('"', '""') + '"' if "," in v or rng.random() < 0.01 else v
            for v in values
        )
        lines += [_maybe_corrupt_line(rng, line, '",')] * rng.choice([1, 1, 1, 2])
    return [(f"export {n % 2}.csv", n // 2 + 1, line) for n, line in enumerate(lines)]


def _generate_oplog(rng: random.Random, n_entries: int) -> list[tuple]:
    """Generate a skewed oplog in which about a third of the entries share one hot key."""
    return [
        (
            entry_id * 3,
            rng.choice(STORES),
            rng.randrange(1, 25),
            rng.choice(["SET"] * 8 + ["DELETE"] * 4 + ["GET"] * 3 + ["set"]),
            *(
                ("s0", "C1")
                if rng.random() < 1 / 3
                else (f"s{rng.randrange(35)}", rng.choice(["C1", "C1", ""]))
            ),
            rng.choice(["A"] * 6 + ["B", "B", "a", "", None]),
            rng.choice(TIMES),
        )
        for entry_id in rng.sample(range(1, n_entries + 1), n_entries)
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "",
        "7",
        "7, ",
        "x, SET (a,b, A, t)",
        "1" * 19 + ", GET (a,b)",
        "2, SET a,b",
    ]
    lines += [
        "3, SET a,b)(, A",
        "4,  SET (a,b,c)",
        "5, SET ((a,b)), None, ))",
        "6, SET (,, , , extra",
    ]
    lines += ["\u00a08 , DELETE ( a\u2003,b)\t", "9, SET (a,b, A, 2026"]
    for _, _, op_id, op, sid, course, grade, ts in _generate_oplog(rng, 300):
        line = (
            f"{op_id}, {op} ({sid},{course}, {grade}, {ts.isoformat() if ts else ''})"
        )
        lines += [_maybe_corrupt_line(rng, line, "(), ")] * rng.choice([1, 1, 2])
    return [(2 * n, rng.choice(STORES), line) for n, line in enumerate(lines)]


def _generate_script(rng: random.Random, script_id: int) -> list[tuple]:
    """Generate a script that may have tied or out-of-order timestamps and self-merges. Script 1 is the longest."""
    lines = [
        "",
        " \u00a0",
        "# note",
        " 3 ,  SQL . SET( s0 ,C1,  A, late ) # seen",
        "4, HIVE.GET(,)",
    ]
    lines += [
        "5, SQL.SET(s0, C1, 3.5)",
        "6, SQL.SET (s0, C1, A)",
        "SQLITE.MERGE(HIVE)",
        "HIVE.MERGE(SQL, MONGO)",
    ]
    lines += ["7, MONGO.GET", "8, SQL.SET(s0, C1, )"]
    for n in range(150 if script_id == 1 else 25):
        op = rng.choice(["SET"] * 4 + ["GET"] * 3 + ["DELETE"] * 2)
        command = f"{n}, {rng.choice(STORES)}.{op}(s{rng.choice('0012')}, C1, {rng.choice('AAB')})"
        lines.append(_maybe_corrupt_line(rng, command, "().,"))
    for _ in range((script_id + 3) % 6):
        lines.append(
            f"{rng.choice(STORES)} . MERGE( {rng.choice(STORES).lower()} ) at 9.30"
        )
    rng.shuffle(lines)
    return [
        (
            script_id,
            n,
            datetime(2026, 3, 8, 2) + timedelta(seconds=n + rng.randrange(-8, 8) / 2),
            line,
        )
        for n, line in enumerate(lines, 1)
    ]


def _maybe_corrupt_line(rng: random.Random, line: str, noise_chars: str) -> str:
    """With probability 1/6, truncate the line, delete a character or insert one from ``noise_chars``."""
    pos = rng.randrange(len(line))
    corrupted_lines = [
        line[:pos],
        line[:pos] + line[pos + 1 :],
        line[:pos] + rng.choice(noise_chars) + line[pos:],
    ]
    return rng.choice(corrupted_lines) if rng.random() < 1 / 6 else line
