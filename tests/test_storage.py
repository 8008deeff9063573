"""Tests for scratch tables, output directories and tables overwritten by monthly partition."""

import math
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.builders import parse_timestamp
from tests.compare import assert_rows_equal
from tillsight.operators.literals import literal_table
from tillsight.storage.keyed import KeyedTable
from tillsight.storage.outputs import OutputDirectory
from tillsight.storage.scratch import ScratchTable, materialize_small, shared_folder
from tillsight.storage.versioned import VersionedTable

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))
DDL = "day date, note string"


@pytest.fixture
def diary(spark, tmp_path) -> VersionedTable:
    table = VersionedTable(spark, tmp_path / "diary", DDL, month_of="day")
    assert not table.exists()
    table.replace(
        literal_table(spark, [(day, "old") for day in (JANUARY, FEBRUARY, MARCH)], DDL)
    )
    return table


def test_scratch_table_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_table = ScratchTable(spark.range(2))
    with ScratchTable(spark.range(5), keep=col("id") > 2, total=F.sum("id")) as table:
        assert Path(table.path).parent == checkpoint_dir
        assert table.metrics == {"total": 10}
        assert_rows_equal(table.rows, [(3,), (4,)])
    assert not Path(table.path).exists()
    assert other_table.rows.count() == 2


@pytest.mark.parametrize("size", [0, 3, 4])
def test_only_small_tables_are_materialized_in_memory(spark, size):
    materialized_df = materialize_small(spark.range(size), most_rows=3)
    assert_rows_equal(materialized_df, zip(range(size)))
    assert bool(materialized_df.inputFiles()) == (size > 3)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_unsupported_output_format_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unsupported output format 'json'"):
        OutputDirectory(spark, tmp_path, "json")


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_output_round_trips_and_overwrites_existing_data(spark, tmp_path, file_format):
    strings = [
        "a,b",
        '"',
        '""x',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "  ",
        "\t",
    ]
    strings += ["null", None, "", "name", "\ufeffx", "a\x00b", "é🛒" * 50_000]
    numbers = [0.1, -0.0, 1e-300, 1e22, math.nan, math.inf, -math.inf]
    timestamps = [
        parse_timestamp("2023-03-12 02:30"),
        parse_timestamp("2023-01-01 00:00:00.000001"),
        parse_timestamp("1500-01-01"),
    ]
    expected = [(text, None, None) for text in strings]
    expected += [
        (None, number, timestamp) for number in numbers for timestamp in timestamps
    ]
    df = literal_table(
        spark, expected, "name string, number double, time timestamp_ntz"
    )
    output = OutputDirectory(spark, tmp_path, file_format)
    output.write("table", df)
    assert_rows_equal(output.publish("table", df), expected)


def test_partition_overwrite_preserves_other_months_and_existing_snapshots(
    spark, diary
):
    snapshot_df = diary.read()
    original_dirs = diary.folders()
    diary.replace(literal_table(spark, [(FEBRUARY, "new")], DDL), [FEBRUARY, MARCH])
    assert_rows_equal(diary.read(), [(JANUARY, "old"), (FEBRUARY, "new")])
    assert_rows_equal(diary.read([MARCH]), [])
    assert diary.folders()["2023-01-01"] == original_dirs["2023-01-01"]
    assert_rows_equal(snapshot_df.select("note"), [("old",)] * 3)


def test_failed_overwrite_leaves_table_unchanged(spark, diary):
    failing_df = diary.read().withColumn(
        "note", raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        diary.replace(failing_df, batch_id=4)
    with pytest.raises(ValueError, match="2023-03-01 lie outside"):
        diary.replace(
            literal_table(spark, [(MARCH, "stray")], DDL), [JANUARY], batch_id=4
        )
    assert_rows_equal(diary.read().select("note"), [("old",)] * 3)
    assert not diary.has_batch(4)


def test_table_persists_last_committed_batch_id(spark, diary):
    diary.replace(diary.read(), batch_id=4)
    diary.replace(diary.read())
    reopened = VersionedTable(spark, diary.location.path, DDL, month_of="day")
    assert reopened.has_batch(4) and not reopened.has_batch(5)


def test_writer_deletes_only_its_own_obsolete_versions(spark, diary):
    writer = VersionedTable(spark, diary.location.path, DDL, month_of="day")
    writer.replace(literal_table(spark, [(JANUARY, "kept")], DDL))
    for i in range(5):
        writer.replace(literal_table(spark, [(MARCH, str(i))], DDL), [MARCH])
    assert_rows_equal(writer.read(), [(JANUARY, "kept"), (MARCH, "4")])
    versions = [
        int(name[1:9]) for name in writer.location.child_names() if name.startswith("v")
    ]
    assert versions == [1, 2, 5, 6, 7]


def test_keyed_table_reads_are_consistent_across_compaction(spark, tmp_path):
    ddl = "day date, who string, note string"
    expected_by_key = {}
    table = KeyedTable(spark, tmp_path, ddl, ["day", "who"], "day", fold_every=3)
    updates = [
        ("a", [JANUARY, MARCH]),
        (None, [JANUARY]),
        ("a", [FEBRUARY]),
        ("a", [MARCH]),
    ]
    for i, (key, days) in enumerate([*updates, (None, [])]):
        expected_by_key[key] = [(day, key, str(i)) for day in days]
        updated_df = literal_table(spark, expected_by_key[key], ddl)
        table.update(literal_table(spark, [(key,)], "who string"), lambda _: updated_df)
        assert_rows_equal(
            table.read(), [row for rows in expected_by_key.values() for row in rows]
        )
    assert_rows_equal(table.read([JANUARY]), [])
    assert_rows_equal(table.pending_changes(), [(JANUARY, None, None, 4, True)])


def test_failed_update_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, DDL, ["day"])
    df = literal_table(spark, [(MARCH, "old")], DDL)
    table.update(df.select("day"), lambda _: df, batch_id=0)
    failing_df = df.withColumn("note", raise_error("made-up failure").cast("string"))
    with pytest.raises(Exception, match="made-up"):
        table.update(df.select("day"), lambda _: failing_df, batch_id=1)
    assert table.has_batch(0) and not table.has_batch(1)
    assert_rows_equal(table.read(), [(MARCH, "old")])
