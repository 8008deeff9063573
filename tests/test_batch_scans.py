"""Test how many times the batch job scans its sales data. All payments are synthetic."""

import pytest

from tests.builders import generate_payments, merchant, payment, write_data_directory
from tests.compare import assert_rows_equal
from tests.plans import collect_stage_metrics
from tillsight.plans.batch import BatchRun, BatchSettings
from tillsight.sources.readers import DataDirectory

SALES_COUNT = 5000


def batch_run(
    spark, data_dir, payments_table: str = "historical_transactions"
) -> BatchRun:
    data = DataDirectory(spark, data_dir)
    settings = BatchSettings(
        data.path(payments_table), data.path("merchants"), f"{data_dir}/out"
    )
    return BatchRun(spark, settings)


@pytest.mark.parametrize(
    "wanted",
    [("question_1",), ("question_5_cities", "question_5_hourly_patterns")],
    ids=["one result by merchant", "both market summaries"],
)
def test_payments_and_clean_sales_are_each_scanned_once(spark, tmp_path, wanted):
    data_dir = write_data_directory(tmp_path)
    generate_payments(spark, 0, SALES_COUNT, merchant_id="id").write.parquet(
        f"{data_dir}/many.parquet"
    )
    run = batch_run(spark, data_dir, "many")
    stages = collect_stage_metrics(spark, lambda: run.write_tables(*wanted))
    assert set(run.statuses.values()) == {"written"}
    assert (
        2 * SALES_COUNT
        <= sum(stage.inputRecords() for stage in stages)
        < 2.2 * SALES_COUNT
    )


def test_batch_matches_standalone_results_with_null_empty_and_duplicate_values(
    spark, tmp_path
):
    rows = [
        payment(),
        payment(),
        payment(amount=3.0, installments=None),
        payment(city_id=None),
        {},
    ]
    rows += [
        payment(amount=4.0, category=None),
        payment(category="", merchant_id="", city_id=2),
    ]
    merchant_rows = [
        merchant("m1", "Tea"),
        merchant("m1", "Cake"),
        merchant(None, "Nobody"),
    ]
    data_dir = write_data_directory(
        tmp_path, historical_transactions=rows, merchants=merchant_rows
    )
    run = batch_run(spark, data_dir)

    run.write_tables("question_1")
    expected = [("May 2023", 1, "Cake", 17.0, 3), ("May 2023", 2, "", 10.0, 1)]
    assert_rows_equal(run.written["question_1"], expected)
    run.write_tables(*run.results)
    for name, result in run.results.items():
        assert_rows_equal(
            run.written[name],
            result.compute_alone(DataDirectory(spark, data_dir)).collect(),
        )
