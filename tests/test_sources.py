import io
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from lectern.session import session_settings
from lectern.sources.keyed import KeyedTable
from lectern.sources.locations import Location
from lectern.sources.outputs import (
    to_delimited_line,
    print_rows,
    publish_lines,
    publish_table,
)
from lectern.sources.scratch import materialize, materialized
from lectern.sources.text_files import (
    read_delimited,
    read_documents,
    read_numbered_lines,
)
from lectern.sources.versioned import VersionedFolder
from tests.support import assert_same_rows, create_df, read_output_lines, write_files

SCHEMA = "key string, value int"


def test_read_documents_preserves_file_names_and_contents(spark, tmp_path):
    files = {"1.txt": "one\r\ntwo\n", "a b+c%20é.txt": "ünï", "no+bytes é.txt": ""}
    write_files(tmp_path, files | {"marked.txt": "\N{BYTE ORDER MARK}text"})
    assert_same_rows(
        read_documents(spark, str(tmp_path)), [*files.items(), ("marked.txt", "text")]
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = ["" if n % 9 == 0 else f"line {n}" for n in range(1, 1001)]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "short.csv").write_text("only\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        numbered_df = read_numbered_lines(spark, str(tmp_path)).drop("modified_at")
    assert_same_rows(
        numbered_df,
        [
            ("short.csv", 1, "only"),
            *[("long.csv", n, line) for n, line in enumerate(lines, 1)],
        ],
    )


@pytest.mark.parametrize(
    "pattern, names",
    [
        ("", ["a é/x.in", "b/x.in"]),
        ("*/x.in", ["a é/x.in", "b/x.in"]),
        ("b/x.in", ["x.in"]),
    ],
)
def test_source_names_are_relative_to_input_path(spark, tmp_path, pattern, names):
    for subdir in ("a é", "b"):
        write_files(tmp_path / subdir, {"x.in": "line"})
    assert_same_rows(
        read_numbered_lines(spark, f"{tmp_path}/{pattern}").select("source"), zip(names)
    )


def test_delimited_text_round_trips_without_quoting(spark, tmp_path):
    df = create_df(spark, "name string, rate double", [(' "a" ', 1 / 3), (None, None)])
    publish_lines(
        df.coalesce(1), to_delimited_line(df.columns, ","), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out") == [' "a" ,0.3333333333333333', ","]
    assert_same_rows(read_delimited(spark, str(tmp_path / "out"), df.schema, ","), df)
    output = io.StringIO()
    print_rows(df, output)
    assert output.getvalue() == '( "a" ,0.3333333333333333)\n(,)\n'


def test_publish_is_atomic_and_never_overwrites(spark, tmp_path):
    with pytest.raises(PySparkException):
        publish_table(
            spark.range(8).selectExpr("1 / (id - 7) AS failing"), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()
    publish_table(spark.range(3), str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        publish_table(spark.range(5), str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_intermediate_tables_use_session_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            with materialized(spark.range(3)) as temp_df:
                assert temp_df.count() == 3
            assert not list(tmp_path.rglob("*.parquet"))
            assert all(
                str(tmp_path) in name
                for name in materialize(spark.range(3)).inputFiles()
            )


@pytest.mark.parametrize(
    "racing", [False, True], ids=["one after the other", "both saw the version free"]
)
def test_second_concurrent_writer_fails_to_commit(spark, tmp_path, monkeypatch, racing):
    first = VersionedFolder(spark, str(tmp_path))
    second = VersionedFolder(spark, str(tmp_path))
    staged = second.stage(spark.range(9), lit("rows"))
    first.commit(append=first.stage(spark.range(2), lit("rows")))
    if racing:
        monkeypatch.setattr(Location, "exists", lambda _: monkeypatch.undo())
    with pytest.raises(FileExistsError):
        second.commit(append=staged)
    reopened = VersionedFolder(spark, str(tmp_path))
    assert (
        reopened.read(["rows"], "id bigint").count() == 2
        and len(reopened.unlisted_folders()) == 1
    )


def test_expire_removes_only_superseded_data_from_same_writer(spark, tmp_path):
    previous_writer = VersionedFolder(spark, str(tmp_path))
    previous_writer.commit(replace=previous_writer.stage(spark.range(1), lit("rows")))
    writer = VersionedFolder(spark, str(tmp_path))
    writer.commit(append=writer.stage(spark.range(7), lit("kept")))
    for num_rows in (2, 3, 4):
        writer.commit(replace=writer.stage(spark.range(num_rows), lit("rows")))
        writer.expire(keep_versions=2)
    assert sorted(
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("data-*")
    ) == [1, 3, 4, 7]


def test_keyed_table_is_created_once_and_inserts_only_new_keys(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], 5).create_if_absent(
        create_df(spark, SCHEMA, [("a", 1), (None, 2)])
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], 9).create_if_absent(
        create_df(spark, SCHEMA, [("z", 0)])
    )
    initial_files = set(table.read().inputFiles())
    table.insert_new(create_df(spark, SCHEMA, [("a", 7), (None, 8), ("b", 9)]))
    table.check_unique()
    assert table.buckets == 5 and initial_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), [("a", 1), (None, 2), ("b", 9)])


def test_point_lookup_reads_single_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, value bigint", ["key"], 6)
    table.replace(spark.range(100).selectExpr("id AS key", "-id AS value"))
    assert_same_rows(table.get(42), [(42, -42)])
    assert (
        len(table.read().inputFiles()) == 6
        and len({Path(name).parent for name in table.get(42).inputFiles()}) == 1
    )


def test_bucket_count_scales_with_data_and_small_upsert_rewrites_few_buckets(
    spark, tmp_path
):
    def upsert(start: int, end: int) -> set[str]:
        table.merge(
            spark.range(start, end),
            lambda existing_df, changes_df: existing_df.union(changes_df).distinct(),
        )
        return set(table.read().inputFiles())

    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    assert len(upsert(0, 100)) == 1
    bucket_files = upsert(0, 500_000)
    assert (
        len(bucket_files) == 64
        and len(bucket_files & upsert(499_998, 500_002)) >= 60
        and table.read().count() == 500_002
    )


def test_compaction_skips_much_larger_layers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"]).create_if_absent(
        spark.range(1000)
    )
    table.append(spark.range(100))
    large_layer_files = set(table.read().inputFiles())
    for _ in range(3):
        table.append(spark.range(2))
    table.compact(lambda df: df.distinct())
    assert (
        table.layers == 3
        and table.read().count() == 1102
        and large_layer_files < set(table.read().inputFiles())
    )
    table.append(spark.range(600))
    table.compact(lambda df: df.distinct())
    assert table.layers == 1 and table.read().count() == 1000


def test_detects_duplicate_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_df(spark, SCHEMA, [("a", 1), ("a", 2)]))
    with pytest.raises(ValueError, match="more than once"):
        table.check_unique()
