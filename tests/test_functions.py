import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from lectern.corpus import counts
from lectern.functions import porter, porter_sql, text, values
from lectern.functions.terms import Analyzer
from lectern.plans.inputs import load_analyzer, load_articles
from lectern.session import BROADCAST_BYTES, session_settings
from tests.support import assert_same_rows, create_df, get_physical_plan

# Word/final stem pairs from Porter's paper, followed by cases for later algorithm revisions and non-ASCII input.
STEMS = """
caresses caress, ponies poni, ties ti, caress caress, cats cat, feed feed, agreed agre, plastered plaster, bled bled,
motoring motor, sing sing, conflated conflat, troubled troubl, sized size, hopping hop, tanned tan, falling fall,
hissing hiss, fizzed fizz, failing fail, filing file, happy happi, sky sky, relational relat, conditional condit,
rational ration, valenci valenc, digitizer digit, radicalli radic, differentli differ, vileli vile,
analogousli analog, vietnamization vietnam, predication predic, operator oper, feudalism feudal, decisiveness decis,
hopefulness hope, callousness callous, formaliti formal, sensitiviti sensit, sensibiliti sensibl, triplicate triplic,
formative form, electriciti electr, goodness good, revival reviv, allowance allow, airliner airlin,
gyroscopic gyroscop, defensible defens, irritant irrit, replacement replac, dependent depend, adoption adopt,
communism commun, homologous homolog, bowdlerize bowdler, probate probat, rate rate, cease ceas, controll control,
roll roll, generalizations gener, oscillators oscil, hesitanci hesit, conformabli conform, formalize formal,
electrical electr, hopeful hope, inference infer, adjustable adjust, adjustment adjust, homologou homolog,
activate activ, angulariti angular, effective effect,
is is, ies i, possibly possibl, archaeology archaeolog, agreement agreement, opinion opinion, syzygy syzygi,
yyying yy, toying toi, éing éing, cafés café, 2000 2000, ... ...
"""


def evaluate(spark, function, inputs: list) -> list:
    df = create_df(spark, "given string", [(value,) for value in inputs])
    return [result for (result,) in df.select(function(col("given"))).collect()]


def test_porter_stems():
    expected = dict(pair.split() for pair in STEMS.split(","))
    assert {word: porter.stem(word) for word in expected} == expected


def test_sql_stemmer_matches_python_stemmer(spark):
    rng = random.Random(0)
    expected = dict(pair.split() for pair in STEMS.split(",")) | {None: None, "": ""}
    suffixes = [
        *porter.DOUBLE_SUFFIXES,
        *porter.DERIVED_SUFFIXES,
        *porter.FINAL_SUFFIXES,
    ]
    endings = "s ss sses ies eed ed ing y e ll at bl iz".split() * 4 + suffixes
    for _ in range(60_000):
        root = rng.choices("aeiyyybtslzwxé\N{SEEDLING}\n", k=rng.randrange(7))
        word = "".join(root + rng.choices(endings, k=rng.randrange(4)))
        expected[word] = porter.stem(word)
    assert (
        dict(zip(expected, evaluate(spark, porter_sql.stem, list(expected))))
        == expected
    )


def test_word_counts_plan_has_no_python_udfs(spark, small_tables):
    plan = get_physical_plan(
        counts.word_counts(
            load_articles(spark, small_tables), load_analyzer(spark, small_tables)
        )
    )
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.lines,
            {None: None, "": [], "\n": [""], "a\r\n": ["a"], "a\n\rb": ["a", "", "b"]},
        ),
        (text.lines, {"a\u2028b ": ["a\u2028b "]}),
        (
            text.words,
            {" a\tb\fc(d), ": ["a", "b", "c(d),"], "a\xa0b": ["a\xa0b"], " ": []},
        ),
        (
            text.tokens,
            {
                "don't": ["don", "'", "t"],
                "42nd...?!": ["42", "nd", "...", "?", "!"],
                "a\xa0🌱🌱": ["a", "🌱🌱"],
            },
        ),
        (text.strip, {"\xa0 a b\r\u3000": "a b", "\t": "", "\u200bx": "\u200bx"}),
        (values.plain_decimal, {" 87.50 ": 87.5, "87.": 87, ".5": 0.5, "-1": -1}),
        (values.plain_decimal, {"87%": None, "1e2": None, "NaN": None, ".": None}),
        (values.whole_number, {" +7 ": 7, "-2147483648": -(2**31), "2147483648": None}),
        (values.whole_number, {"2.0": None, "٤": None, "3\n": None}),
        (
            values.serial_number,
            {"007": 7, "9" * 18: 10**18 - 1, "1" * 19: None, "+1": None, "": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_function(spark, function, cases):
    assert evaluate(spark, function, list(cases)) == list(cases.values())


@pytest.mark.parametrize(
    "moment",
    [datetime(2026, 3, 8, 2, 30), datetime(2026, 1, 5, 0, 0, 0, 120000), datetime.min],
)
def test_timestamps_are_formatted_without_time_zone_conversion(spark, moment):
    assert (
        spark.range(1)
        .select(values.format_iso_timestamp(values.local_time(moment)))
        .first()[0]
        == moment.isoformat()
    )


@pytest.mark.parametrize("room", [1000, 100], ids=["broadcast list", "joined list"])
@pytest.mark.parametrize(
    "caseless, terms",
    [(False, ["the", None, None, "run", "run"]), (True, [None] * 4 + ["run"])],
)
def test_stop_words_are_matched_before_lowercasing_unless_case_insensitive(
    spark, room, caseless, terms
):
    with session_settings(spark, {BROADCAST_BYTES.name: room}):
        analyzer = Analyzer.from_lines(
            create_df(spark, "line string", [(" the \r",), ("\r",), ("Run\r",)]),
            caseless,
        )
    tokens_df = create_df(
        spark,
        "id int, tokens array<string>",
        [(1, "The the Run run running".split()), (2, None)],
    )
    assert (analyzer.stop_table is None) == (room == 1000)
    assert_same_rows(analyzer.with_terms(tokens_df), [(1, terms), (2, None)])
