"""Test CLI arguments, environment variables, exit codes and output files."""

import re

import pytest

from tests.builders import (
    parse_timestamp,
    merchant,
    payment,
    write_data_directory,
    write_table,
)
from tests.compare import assert_rows_equal
from tillsight.catalog import QUERIES
from tillsight.cli import main
from tillsight.incremental.merchant_list import MerchantTable
from tillsight.incremental.sales import SalesTable
from tillsight.sources.datasets import FEED, TRANSACTIONS


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    rows = [payment(amount=5.0), payment(amount=50.0, installments=2)]
    name_update = merchant(
        "m1",
        "New",
        update_id=1,
        updated_at=parse_timestamp("2024-01-01"),
        is_deleted=False,
    )
    return write_data_directory(
        tmp_path,
        historical_transactions=rows,
        merchants=[merchant("m1", "Old")],
        merchant_updates=[name_update],
    )


def batch_command(data_dir: str, merchants: str = "merchants.parquet") -> list[str]:
    return [
        "batch",
        f"--transactions={data_dir}/historical_transactions.parquet",
        f"--merchants={data_dir}/{merchants}",
        f"--output={data_dir}/out",
    ]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        re.findall(r"^  (\w+): (.*)$", capsys.readouterr().out, re.MULTILINE)
    )
    assert descriptions.keys() == QUERIES.keys() and all(descriptions.values())


def test_batch_arguments_override_environment_variables(spark, data_dir, monkeypatch):
    monkeypatch.setenv("TILLSIGHT_FORMAT", "parquet")
    monkeypatch.setenv("TILLSIGHT_MIN_AMOUNT", "10")
    monkeypatch.setenv("TILLSIGHT_DEFAULT_RATE", "0.9")
    assert main([*batch_command(data_dir), "--default-rate=0.1"]) == 0
    margins = spark.read.parquet(f"{data_dir}/out/question_5_installment_analysis")
    assert_rows_equal(margins.select("installments", "profit_margin"), [(2, 0.2)])


def test_missing_input_logs_one_message_and_exits_with_code_2(data_dir, caplog):
    assert main(batch_command(data_dir, merchants="absent.csv")) == 2
    assert caplog.messages == [f"No dataset at {data_dir}/absent.csv"]


def test_existing_output_is_preserved_when_all_input_files_are_rejected(
    data_dir, tmp_path
):
    existing_file = tmp_path / "out" / "question_1" / "earlier.csv"
    inbox = tmp_path / "payments.csv"
    for directory in (existing_file.parent, inbox):
        directory.mkdir(parents=True)
    existing_file.write_text("kept")
    line = "c1,0,2023-05-10T12:00:00.5,Y,books,1,1,1,m1,10.0,1,1,x"
    (inbox / "wrong.csv").write_text(f"origin,{TRANSACTIONS.csv_header}\n{line}\n")
    command = [*batch_command(data_dir), f"--transactions={inbox}"]
    assert main(command) == 2
    assert list((tmp_path / "out").rglob("*")) == [existing_file.parent, existing_file]

    (inbox / "good.csv").write_text(f"{TRANSACTIONS.csv_header},origin\n{line}\n")
    assert main(command) == 0
    assert (
        "May 2023,1,Old,10.0,1" in next(existing_file.parent.glob("*.csv")).read_text()
    )
    assert (
        "wrong.csv: header_mismatch" in (tmp_path / "out" / "pipeline.log").read_text()
    )


def test_query_prints_or_writes_results(spark, data_dir, capsys):
    command = ["query", "city_category_lift", f"--data={data_dir}"]
    assert main(command) == 0
    assert "books" in capsys.readouterr().out
    assert main([*command, f"--output={data_dir}/out", "--format=parquet"]) == 0
    actual = spark.read.parquet(f"{data_dir}/out/city_category_lift")
    assert_rows_equal(actual, [(1, "books", 2, 1.0, 1.0, 1.0)])


def test_query_validates_parameters(spark, data_dir, caplog):
    command = [
        "query",
        "customer_value_scores",
        f"--data={data_dir}",
        f"--output={data_dir}/out",
    ]
    assert main([*command, "--set", "cutoff=2023-05-17"]) == 2
    assert "parameters: as_of" in caplog.text
    assert main([*command, "--set", "as_of=soon"]) == 2
    assert main([*command, "--set", "as_of=2023-05-17", "--format=parquet"]) == 0
    assert (
        spark.read.parquet(f"{data_dir}/out/customer_value_scores").first().recency_days
        == 7
    )


def test_follow_rejects_missing_inbox(spark, tmp_path):
    assert (
        main(
            [
                "follow",
                "denial_bursts",
                f"--inbox={tmp_path}/no",
                f"--output={tmp_path}",
            ]
        )
        == 2
    )


def test_follow_processes_inbox_files(data_dir, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    feed_rows = [
        payment(
            feed_id=1, received_at=parse_timestamp("2023-05-10 12:01"), category="kites"
        )
    ]
    write_table(tmp_path / "inbox" / "first.parquet", FEED, feed_rows)
    command = [
        "follow",
        "clean_sales",
        f"--inbox={tmp_path}/inbox",
        f"--output={tmp_path}/job",
    ]
    assert main(command) == 2
    assert main([*command, f"--merchants={data_dir}/merchants.parquet"]) == 0
    assert "kites" in capsys.readouterr().out


def test_incremental_commands_update_stored_tables(spark, data_dir):
    transactions_arg = f"--transactions={data_dir}/historical_transactions.parquet"
    assert (
        main(
            [
                "merge-sales",
                f"--table={data_dir}/sales",
                transactions_arg,
                "--max-amount=10",
            ]
        )
        == 0
    )
    assert_rows_equal(
        SalesTable(spark, f"{data_dir}/sales").read().select("purchase_amount"),
        [(5.0,)],
    )
    replay_command = ["replay", f"--table={data_dir}/sales", f"--quarantine={data_dir}"]
    assert main([*replay_command, "--min-amount=6"]) == 0
    assert (
        spark.read.csv(f"{data_dir}/quarantine_outlier_amounts", header=True).count()
        == 1
    )

    merchants_arg = f"--merchants={data_dir}/merchants.parquet"
    updates_arg = f"--updates={data_dir}/merchant_updates.parquet"
    assert (
        main(
            ["update-merchants", f"--table={data_dir}/list", merchants_arg, updates_arg]
        )
        == 0
    )
    stored_merchants = MerchantTable(spark, f"{data_dir}/list").read()
    assert_rows_equal(
        stored_merchants.select("merchant_name", "origin"), [("New", "updated")]
    )
