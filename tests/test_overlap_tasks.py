"""Tests for distributing merchant pairs across tasks. All visit data is synthetic."""

from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.plans import NO_BROADCAST, configured, collect_stage_metrics
from tillsight.analytics.networks import shared_customers
from tillsight.operators import overlap
from tillsight.operators.literals import literal_table

VISIT_DDL = "merchant_id string, customer_id string"


def test_pairs_are_not_shuffled_and_task_count_scales_with_pair_count(
    spark, monkeypatch
):
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", 10_000, raising=False)
    num_memberships, sets_per_member = 3000, 100
    df = spark.range(num_memberships).selectExpr(
        "id", f"id div {sets_per_member} AS member"
    )
    stages = collect_stage_metrics(spark, overlap.top_overlaps(df, 2).collect)
    assert max(stage.shuffleWriteRecords() for stage in stages) <= 4 * num_memberships
    assert max(stage.numTasks() for stage in stages) * 10_000 >= num_memberships * (
        sets_per_member - 1
    )


@pytest.mark.parametrize("pairs_per_task", [200, 1000], ids=["many large", "few large"])
def test_overlaps_are_exact_for_large_sets_and_frequent_members(
    spark, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(overlap, "PAIRS_PER_TASK", pairs_per_task, raising=False)
    rng = Random(4)
    sets = {
        set_id: {
            member for member in range(90) if rng.random() < 0.05 + 1 / (1 + set_id)
        }
        | {member for member in (-1, -2, -3) if rng.random() < 0.4}
        for set_id in range(100)
    }
    expected = []
    for set_id, members in sets.items():
        ranked = sorted(
            (-len(members & sets[other_id]), other_id)
            for other_id in sets
            if other_id != set_id
        )
        for rank, (_, other_id) in enumerate(ranked[:3], start=1):
            if shared_count := len(members & sets[other_id]):
                expected.append(
                    (
                        set_id,
                        other_id,
                        rank,
                        shared_count,
                        shared_count / len(members | sets[other_id]),
                    )
                )
    memberships = [
        (set_id, member) for set_id, members in sets.items() for member in members
    ]
    df = literal_table(spark, memberships, "id int, member int")
    with configured(spark, NO_BROADCAST):
        assert_rows_equal(overlap.top_overlaps(df, 3, narrow_width=20), expected)


def test_shared_customers_ignores_null_ids_and_duplicates_but_counts_empty_ids(spark):
    visits = [("a", "x"), ("a", "x"), ("b", "x"), ("a", ""), ("", ""), ("alone", "y")]
    visits += [("a", None), ("alone", None), (None, "x"), (None, None)]
    expected = [("a", "", 1, 1, 0.5), ("a", "b", 2, 1, 0.5)]
    expected += [("b", "a", 1, 1, 0.5), ("", "a", 1, 1, 0.5)]
    assert_rows_equal(
        shared_customers(literal_table(spark, visits, VISIT_DDL)), expected
    )


@pytest.mark.parametrize(
    "visits", [[], [("a", "x"), ("b", "y")]], ids=["none", "unshared"]
)
def test_result_is_empty_without_shared_customers(spark, visits):
    assert_rows_equal(shared_customers(literal_table(spark, visits, VISIT_DDL)), [])
