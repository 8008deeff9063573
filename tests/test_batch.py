"""End-to-end tests for the batch job, including error handling."""

import csv
import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.builders import merchant, payment, write_data_directory
from tests.compare import assert_rows_equal
from tests.plans import configured
from tillsight.plans import queries
from tillsight.plans.batch import BatchRun, BatchSettings
from tillsight.plans.results import standard_results
from tillsight.quality.rules import QualityRules
from tillsight.sources.datasets import MissingColumnsError

SPECIAL_CHARS_NAME = 'Tea, "Cake"\n& Co'
PAYMENTS = [
    payment("2022-10-15 13:00", 100.0),
    payment("2022-10-15 13:00", 100.0),
    payment("2022-10-16 19:00", 300.0, merchant_id="m2", category=None, installments=3),
    payment("2023-04-01 08:00", 8.0, city_id=2),
    payment("2023-04-01 09:00", 5.0, authorized_flag="N"),
    payment(None),
]


@pytest.fixture
def settings(tmp_path) -> BatchSettings:
    merchant_rows = [merchant("m1", SPECIAL_CHARS_NAME)]
    data_dir = write_data_directory(
        tmp_path, historical_transactions=PAYMENTS, merchants=merchant_rows
    )
    return BatchSettings(
        f"{data_dir}/historical_transactions.parquet",
        f"{data_dir}/merchants.parquet",
        f"{data_dir}/out",
    )


def read_csv_rows(directory: Path) -> list[list[str]]:
    """Read a directory's CSV files in filename order without Spark, skipping the headers."""
    rows = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def read_batch_output(output_dir: str) -> dict[str, object]:
    """Return the rows of each output table and the report text, keyed by name."""
    tables = {
        path.name: read_csv_rows(path)
        for path in Path(output_dir).iterdir()
        if path.is_dir()
    }
    return tables | {
        "REPORT.md": (Path(output_dir) / "REPORT.md").read_text(encoding="utf-8")
    }


def test_run_writes_results_quarantine_and_report(spark, settings):
    run = BatchRun(spark, settings).run()
    outputs = read_batch_output(settings.output_dir)
    assert set(run.statuses.values()) == {"written"}
    extra_outputs = {"quarantine_malformed", "quarantine_denied", "REPORT.md"}
    assert outputs.keys() == standard_results().keys() | extra_outputs
    assert outputs["question_1"] == [
        ["Apr 2023", "2", SPECIAL_CHARS_NAME, "8.0", "1"],
        ["Oct 2022", "1", "m2", "300.0", "1"],
        ["Oct 2022", "1", SPECIAL_CHARS_NAME, "100.0", "1"],
    ]
    assert outputs["question_2"] == [
        ["m2", "1", "300.0"],
        [SPECIAL_CHARS_NAME, "1", "54.0"],
    ]
    assert (
        "| **Clean rows for analysis** | **3** | **60.00%** |" in outputs["REPORT.md"]
    )
    assert "The best-selling category is Unknown category" in outputs["REPORT.md"]
    assert (
        "Plans bring 73.5% of all revenue. Defaults on them cost 34.35"
        in outputs["REPORT.md"]
    )


def test_invalid_settings_and_inputs_fail_before_any_write(spark, settings, tmp_path):
    missing_column_path = str(tmp_path / "lacking.parquet")
    spark.read.parquet(settings.transactions_path).drop("merchant_id").write.parquet(
        missing_column_path
    )
    invalid_cases = [
        ({"output_format": "xlsx"}, ValueError),
        ({"transactions_path": str(tmp_path / "payments.txt")}, ValueError),
        ({"merchants_path": str(tmp_path / "absent.csv")}, FileNotFoundError),
        ({"transactions_path": missing_column_path}, MissingColumnsError),
        ({"merchants_path": missing_column_path}, MissingColumnsError),
    ]
    for overrides, error in invalid_cases:
        with pytest.raises(error):
            BatchRun(spark, replace(settings, **overrides)).run()
    assert not Path(settings.output_dir).exists()


@pytest.mark.parametrize(
    ("rules", "emptied"),
    [
        (QualityRules(max_amount=200), {}),
        (QualityRules(min_amount=6), {"quarantine_denied": []}),
    ],
    ids=[
        "every folder is needed again",
        "a folder is emptied, as no run removes another's",
    ],
)
def test_rerun_after_partial_run_matches_fresh_run(
    spark, settings, tmp_path, rules, emptied
):
    updated_settings = replace(settings, rules=rules)
    BatchRun(spark, settings).write_tables("question_1")
    assert not (Path(settings.output_dir) / "question_2").exists()
    BatchRun(spark, updated_settings).run()
    BatchRun(spark, replace(updated_settings, output_dir=str(tmp_path / "fresh"))).run()
    assert (
        read_batch_output(settings.output_dir)
        == read_batch_output(tmp_path / "fresh") | emptied
    )
    assert (Path(settings.output_dir) / "pipeline.log").read_text().count(
        "Job started"
    ) == 1


def test_query_failures_are_isolated_and_stale_report_is_replaced(
    spark, settings, caplog
):
    report_file = Path(settings.output_dir) / "REPORT.md"
    report_file.parent.mkdir()
    report_file.write_text("# An earlier report")
    results = standard_results()
    task_failure = replace(
        results["question_3"],
        compute=lambda sales: sales.withColumn(
            "hour", raise_error("made up").cast("string")
        ),
    )
    aggregation_failure = replace(results["question_2"], dimensions=("no_such_column",))
    selected_results = {
        result.name: result
        for result in (results["question_1"], aggregation_failure, task_failure)
    }

    assert BatchRun(spark, settings, selected_results).run().statuses == {
        "question_1": "written",
        "question_2": "query_failed",
        "question_3": "query_failed",
        "report": "skipped",
    }
    assert "Could not compute question_3" in caplog.text
    records = map(
        json.loads, report_file.with_name("pipeline.log").read_text().splitlines()
    )
    errors = [record["message"] for record in records if record["level"] == "ERROR"]
    assert any("question_3" in error and "made up" in error for error in errors)
    assert "could not compute question_2, question_3" in report_file.read_text()


def test_report_write_failure_does_not_affect_results(spark, settings):
    (Path(settings.output_dir) / "REPORT.md").mkdir(parents=True)
    selected_results = {"question_3": standard_results()["question_3"]}
    statuses = BatchRun(spark, settings, selected_results).run().statuses
    assert statuses == {"question_3": "written", "report": "write_failed"}


def test_run_log_records_steps_when_logging_is_disabled(spark, settings):
    logging.disable()
    try:
        run = BatchRun(
            spark, settings, {"question_3": standard_results()["question_3"]}
        ).run()
    finally:
        logging.disable(logging.NOTSET)
    row_counts = run.run_log.read().select("subject", "level", "row_count").dropna()
    expected = [
        ("quarantine_malformed", "WARNING", 1),
        ("quarantine_denied", "INFO", 1),
    ]
    assert_rows_equal(row_counts, [*expected, ("sales", "INFO", 3)])


def test_fatal_error_is_written_to_custom_log_path(
    spark, settings, tmp_path, monkeypatch
):
    def fail(*args) -> None:
        raise OSError("made-up outage")

    monkeypatch.setattr("tillsight.plans.batch.Screening", fail)
    with pytest.raises(OSError):
        BatchRun(
            spark, replace(settings, log_path=str(tmp_path / "logs" / "run.log"))
        ).run()
    assert "made-up outage" in (tmp_path / "logs" / "run.log").read_text()
    assert not Path(settings.output_dir).exists()


def test_large_result_stays_sorted_across_part_files(spark, small_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        queries.avg_sale_by_merchant_state(spark, small_dir, tmp_path, "csv")
    result_dir = tmp_path / "question_2"
    assert len(list(result_dir.glob("*.csv"))) > 1
    sort_keys = [
        (-float(mean), name, int(state))
        for name, state, mean in read_csv_rows(result_dir)
    ]
    assert len(sort_keys) > 50 and sort_keys == sorted(sort_keys)
