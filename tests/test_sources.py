"""Tests for dataset readers. The malformed CSV lines are synthetic."""

import logging
import math
import re
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import array, col, expr, spark_partition_id

from tests.builders import (
    make_archive_rows,
    parse_timestamp,
    create_dataframe,
    merchant,
    payment,
    values,
    write_table,
)
from tests.compare import assert_rows_equal
from tests.csv_by_hand import parse_value, split_line
from tests.plans import configured
from tillsight.operators.literals import literal_table
from tillsight.sources.csv_fields import split_fields, parse_field
from tillsight.sources.datasets import (
    LINE_ARCHIVE,
    MERCHANTS,
    TRANSACTIONS,
    Dataset,
    MissingColumnsError,
    require_columns,
)
from tillsight.sources.deliveries import Delivery, RefusedDeliveryError
from tillsight.sources.readers import read_dataset, read_table
from tillsight.storage.files import Location
from tillsight.storage.outputs import OutputDirectory

SHOPS = Dataset("shops", {"id": "int", "name": "string"}, required=("id",))


def write_lines(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def test_unsupported_file_extension_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unsupported file format"):
        read_dataset(spark, write_lines(tmp_path / "shops.json", "{}"), SHOPS)


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_dataset_error_includes_file_name(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match=name):
        read_dataset(spark, str(tmp_path / name), SHOPS)


def test_missing_columns_error_includes_dataset_and_column_names(spark):
    df = create_dataframe(spark, TRANSACTIONS, [payment()])
    assert require_columns(df, TRANSACTIONS.required, "payments") is df
    with pytest.raises(
        MissingColumnsError, match="historical_transactions: city_id, state_id$"
    ):
        TRANSACTIONS.conform(df.drop("state_id", "city_id", "category"))


def test_parquet_with_matching_schema_is_read_unchanged(spark, tmp_path):
    rows = [payment(), payment("2023-03-12 02:30:00.000001", None, category="")]
    write_table(tmp_path / "payments.parquet", TRANSACTIONS, rows)
    actual = read_dataset(spark, str(tmp_path / "payments.parquet"), TRANSACTIONS)
    assert_rows_equal(actual, [values(TRANSACTIONS, row) for row in rows])


def test_parquet_with_schema_drift_is_conformed(spark, tmp_path):
    path = str(tmp_path / "merchants.parquet")
    drifted_schema = "extra string, city_id string, merchant_id long"
    literal_table(
        spark, [("x", "7", 11), ("y", "seven", 12)], drifted_schema
    ).write.parquet(path)
    actual = read_dataset(spark, path, MERCHANTS)
    assert actual.dtypes == list(MERCHANTS.types.items())
    expected = [merchant("11", None, city_id=7), merchant("12", None)]
    assert_rows_equal(actual, [values(MERCHANTS, row) for row in expected])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_csv_preserves_quoted_commas_and_unicode(spark, tmp_path, end):
    lines = [
        "\ufeffid,name",
        '1,"Tea, ""Cake"""',
        "2, Crème 🛒\\",
        "",
        "x,kept",
        '4,""',
        '5,"open',
    ]
    actual = read_dataset(
        spark, write_lines(tmp_path / "shops.csv", *lines, end=end), SHOPS
    )
    expected = [
        (1, 'Tea, "Cake"'),
        (2, " Crème 🛒\\"),
        (None, "kept"),
        (4, None),
        (None, None),
    ]
    assert_rows_equal(actual, expected)


def test_directory_read_skips_rejected_files(spark, tmp_path, caplog):
    input_dir = tmp_path / "shops.csv"
    write_lines(input_dir / "good.csv", "id,name", "1,a")
    write_lines(input_dir / "swapped.csv", "name,id", "2,b")
    write_lines(input_dir / "notes.txt", "id,name", "3,c")
    with caplog.at_level(logging.WARNING):
        assert_rows_equal(read_dataset(spark, str(input_dir), SHOPS), [(1, "a")])
    assert "swapped.csv: header_mismatch" in caplog.text
    assert "notes.txt: unsupported_format" in caplog.text


def test_validation_results_match_for_files_and_archive(spark, tmp_path):
    files = {
        "good.csv": ["id,name", "1,a", "", "2,id"],
        "swapped.csv": ["name,id", *["a,1"] * 3000],
        "headless.csv": ["1,a", *["name,id"] * 3000],
        "blank.csv": ["", "1,a"],
        "bare.txt": ["id,name"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    archive_rows = [
        row for name, lines in files.items() for row in make_archive_rows(name, lines)
    ]
    expected = [
        ("good.csv", "ok", "", 2),
        ("swapped.csv", "header_mismatch", "", 3000),
        ("headless.csv", "missing_columns", "id", 3000),
        ("blank.csv", "missing_columns", "id", 1),
        ("bare.txt", "unsupported_format", "", 0),
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        for delivery in (
            Delivery.from_files(spark, str(tmp_path), SHOPS),
            Delivery.from_archive(
                create_dataframe(spark, LINE_ARCHIVE, archive_rows), SHOPS
            ),
        ):
            validation_results = delivery.verdicts().collect()
            assert_rows_equal(
                [(Path(row.file_name).name, *row[2:]) for row in validation_results],
                expected,
            )


def test_csv_missing_required_column_raises(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="shops: id"):
        read_dataset(spark, write_lines(tmp_path / "shops.csv", "name", "a"), SHOPS)


def test_archive_with_only_rejected_files_returns_empty_dataset(
    spark, tmp_path, caplog
):
    write_table(
        tmp_path / "lines.parquet",
        LINE_ARCHIVE,
        make_archive_rows("bad.csv", ["name", "a"]),
    )
    assert_rows_equal(read_dataset(spark, str(tmp_path / "lines.parquet"), SHOPS), [])
    assert "bad.csv: missing_columns" in caplog.text


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    expected = [(shop_id, f"shop {shop_id}") for shop_id in range(3000)]
    path = write_lines(
        tmp_path / "shops.csv",
        "id,name",
        *(f"{shop_id},{name}" for shop_id, name in expected),
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = (
            read_dataset(spark, path, SHOPS).select("*", spark_partition_id()).collect()
        )
    assert_rows_equal([row[:2] for row in rows], expected)
    assert len({row[2] for row in rows}) > 5


def test_all_rejected_files_are_logged_and_listed_in_persistent_table(spark, caplog):
    rejected_files = [f"{i}.txt" for i in range(205)]
    archive_rows = make_archive_rows("good.csv", ["id,name", "1,a"])
    for name in rejected_files:
        archive_rows += make_archive_rows(name, ["id,name", "2,b"])
    delivery = Delivery.from_archive(
        create_dataframe(spark, LINE_ARCHIVE, archive_rows), SHOPS
    )
    assert_rows_equal(delivery.records(), [("good.csv", 1, "a")])
    assert all(
        f"file {name}: unsupported_format" in caplog.text for name in rejected_files
    )

    rejects_location = Location(spark, caplog.messages[-1].split(" listed in ")[1])
    assert_rows_equal(
        spark.read.parquet(rejects_location.path).select("file_name"),
        zip(rejected_files),
    )
    assert not rejects_location._file_system.cancelDeleteOnExit(
        rejects_location._hadoop_path
    )


def test_read_raises_when_all_files_are_rejected(spark, tmp_path):
    with pytest.raises(RefusedDeliveryError, match="starts with id,name"):
        read_dataset(
            spark, write_lines(tmp_path / "shops.csv", "name,id", "a,1"), SHOPS
        )


def test_external_csv_allows_extra_columns_and_alternate_value_formats(spark, tmp_path):
    dataset = Dataset(
        "readings", {"time": "timestamp_ntz", "size": "double"}, required=("time",)
    )
    lines = [
        '"time","size","origin"',
        "2023-03-12T02:30:00.250000,NaN,x",
        "2023-04-09,-Infinity,x",
    ]
    lines += [
        "2023-04-09 17:05:00.25,1e3",
        "2023-04-09T17:05:00Z,1.5d,x",
        "2023-02-30 10:00,,x",
    ]
    actual = read_dataset(
        spark, write_lines(tmp_path / "readings.csv", *lines), dataset
    )
    expected = [
        (parse_timestamp("2023-03-12 02:30:00.25"), math.nan),
        (parse_timestamp("2023-04-09"), -math.inf),
    ]
    expected += [
        (parse_timestamp("2023-04-09 17:05:00.25"), 1000.0),
        (parse_timestamp("2023-04-09 17:05"), None),
    ]
    assert_rows_equal(actual, [*expected, (None, None)])


def test_multiline_fields_are_parsed_and_unclosed_quotes_drop_no_rows(spark, tmp_path):
    input_dir = tmp_path / "shops.csv"
    write_lines(
        input_dir / "a b.csv",
        "id,name,more",
        '1,"two',
        "",
        'lines, ""q""",x',
        "2,plain,x",
    )
    write_lines(input_dir / "damaged.csv", "id,name", '3,"open', "4,kept", '5,"open')
    expected = [
        (1, 'two\n\nlines, "q"'),
        (2, "plain"),
        (None, None),
        (4, "kept"),
        (None, None),
    ]
    assert_rows_equal(read_dataset(spark, str(input_dir), SHOPS), expected)


@pytest.mark.parametrize(
    "category", [' a, "b" \\', "a\r\nb\r"], ids=["one line", "several"]
)
def test_csv_output_round_trips_through_read_dataset(spark, tmp_path, category):
    rows = [
        payment("2023-03-12 02:30:00.000001", math.inf, category=category),
        payment(None),
        {},
    ]
    OutputDirectory(spark, tmp_path).write(
        "quarantine", create_dataframe(spark, TRANSACTIONS, rows)
    )
    actual = read_dataset(spark, f"{tmp_path}/quarantine/*.csv", TRANSACTIONS)
    assert_rows_equal(actual, [values(TRANSACTIONS, row) for row in rows])


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_zoned_timestamps_are_converted_to_requested_time_zone(
    spark, tmp_path, session_zone
):
    path = str(tmp_path / "zoned.parquet")
    instant = expr("TIMESTAMP '2023-06-01 01:00:00.5Z'")
    create_dataframe(spark, TRANSACTIONS, [payment()]).withColumn(
        "purchase_date", instant
    ).write.parquet(path)
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        utc_row = read_dataset(spark, path, TRANSACTIONS).first()
        tokyo_row = read_dataset(spark, path, TRANSACTIONS, "Asia/Tokyo").first()
    assert utc_row.purchase_date == parse_timestamp("2023-06-01 01:00:00.5")
    assert tokyo_row.purchase_date == parse_timestamp("2023-06-01 10:00:00.5")


def test_conform_warns_for_each_missing_optional_column(spark, caplog):
    TRANSACTIONS.conform(
        create_dataframe(spark, TRANSACTIONS, []).drop("customer_id", "authorized_flag")
    )
    assert re.findall(r"has no column (\w+)", caplog.text) == [
        "customer_id",
        "authorized_flag",
    ]


def test_read_table_reads_csv_as_strings_or_with_explicit_schema(spark, tmp_path):
    path = write_lines(tmp_path / "shops.csv", "id,name", '1,"a, ""b"""')
    assert_rows_equal(read_table(spark, path), [("1", 'a, "b"')])
    assert_rows_equal(read_table(spark, path, SHOPS.ddl), [(1, 'a, "b"')])


def test_split_fields_matches_reference_parser(spark):
    rng = Random(1)
    lines = ["".join(rng.choices('aé ,,""\\', k=rng.randrange(9))) for _ in range(5000)]
    lines += ['"' + 'long ""text"", ' * 50_000 + '",end', '"x",' * 50_000]
    df = literal_table(spark, [(line,) for line in lines], "line string")
    for line, fields in df.select("line", split_fields(col("line"))).collect():
        assert (fields or []) == split_line(line), line


@pytest.mark.parametrize("kind", ["int", "double", "timestamp_ntz", "string"])
def test_parse_field_accepts_only_strict_formats(spark, kind):
    raw_values = [
        *(
            "",
            " 1",
            "1 ",
            "+7",
            "-0",
            "007",
            "2147483647",
            "2147483648",
            "-2147483648",
            "٣",
            "1_0",
        ),
        *(
            "1.",
            ".5",
            ".",
            "1e3",
            "1E-3",
            "1e",
            "1.5d",
            "NaN",
            "Infinity",
            "0x10",
            "1,5",
        ),
        *(
            "2023-04-09 17:05:00",
            "2023-03-12 02:30:00",
            "2024-02-29 00:00:00",
            "2023-04-09",
        ),
        *(
            "2023-02-29 00:00:00",
            "2023-04-09 24:00:00",
            "2023-04-09T17:05:00",
            "2023-4-9 1:02:03",
        ),
        *("2023-04-09 17:05:00.5", "0000-01-01 00:00:00", "2023-04-09 17:05:60"),
    ]
    df = literal_table(spark, [(text,) for text in raw_values], "text string")
    actual = df.select("text", parse_field(array("text"), 0, kind))
    assert_rows_equal(actual, [(text, parse_value(text, kind)) for text in raw_values])
