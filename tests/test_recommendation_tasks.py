"""Tests for distributing recommendation candidates across tasks."""

from tests.builders import generate_payments
from tests.compare import assert_rows_equal
from tests.plans import collect_stage_metrics
from tillsight.models import recommendations


def test_task_count_scales_with_candidates_without_changing_recommendations(
    spark, monkeypatch
):
    sales_df = generate_payments(
        spark,
        0,
        3000,
        customer_id="if(id % 3 = 0, 0, id % 400)",
        merchant_id="pmod(xxhash64(id), 900)",
        city_id="id % 7",
    )
    expected = recommendations.recommend(sales_df).collect()
    actual = []
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 1000, raising=False)
    monkeypatch.setattr(recommendations, "ROWS_PER_SHARD", 200, raising=False)
    recommendations_df = recommendations.recommend(sales_df)
    stages = collect_stage_metrics(
        spark, lambda: actual.extend(recommendations_df.collect())
    )
    largest_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert (
        30_000 < largest_stage.shuffleReadRecords() <= 1000 * largest_stage.numTasks()
    )
    assert_rows_equal(actual, expected)
