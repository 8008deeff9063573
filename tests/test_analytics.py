"""Test analytics on small, hand-verifiable datasets covering ties, edge cases and configuration."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tests.builders import parse_timestamp, create_dataframe, payment
from tests.compare import assert_rows_equal
from tillsight.analytics import (
    customers,
    installments,
    markets,
    merchants,
    payments,
    questions,
)
from tillsight.analytics.baskets import find_frequent_itemsets
from tillsight.analytics.tally import to_sales_aggregate, roll_up
from tillsight.audits import distortions, feed, thresholds
from tillsight.quality.sales import payment_attempts, sales_of_any_amount
from tillsight.sources.datasets import TRANSACTIONS


def create_sales_aggregate(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a sales aggregate with one sale per row, using the merchant ID as the merchant name."""
    return to_sales_aggregate(create_dataframe(spark, TRANSACTIONS, rows)).withColumn(
        "merchant", col("merchant_id")
    )


def test_revenue_totals_are_independent_of_partitioning(spark):
    sales = create_sales_aggregate(
        spark, [payment(amount=cents / 100) for cents in range(1, 2001)]
    )
    totals = {
        roll_up(sales.repartition(num_partitions)).first().revenue
        for num_partitions in (1, 3, 8)
    }
    assert totals == {20010.0}


def test_top_merchants_breaks_cent_level_ties_by_name(spark):
    rows = [payment(amount=0.1, merchant_id="b"), payment(amount=0.2, merchant_id="b")]
    rows += [payment(amount=0.3, merchant_id=name) for name in ("a", "Z")]
    rows += [payment("2022-05-31 23:59", 1.0, merchant_id="b")]
    expected = [("May 2023", 1, "Z", 0.3, 1), ("May 2023", 1, "a", 0.3, 1)]
    actual = questions.top_merchants(create_sales_aggregate(spark, rows), count=2)
    assert_rows_equal(actual, [*expected, ("May 2022", 1, "b", 1.0, 1)])


def test_peak_hours_use_wall_clock_time_during_dst_gap(spark):
    amounts = {"00:10": 5.0, "02:30": 9.0, "08:00": 5.0, "13:00": 5.0}
    rows = [payment(f"2023-03-12 {time}", amount) for time, amount in amounts.items()]
    actual = questions.peak_hours(create_sales_aggregate(spark, rows))
    assert_rows_equal(actual, [("books", hour) for hour in ("0000", "0200", "0800")])


def test_popular_merchants_counts_all_cities_and_reports_primary_city(spark):
    rows = [payment(merchant_id="chain", city_id=city) for city in (5, 5, -1, -1, 9)]
    rows += [payment(merchant_id=name) for name in "aabbc"]
    actual = questions.popular_merchants(
        create_sales_aggregate(spark, rows), count=2
    ).collect()
    assert actual == [("chain", -1, 5), ("a", 1, 2)]


def test_installment_plans_have_lower_margin_than_upfront_payments(spark):
    rows = [
        payment(amount=200.0, installments=count) for count in (None, -1, 0, 1, 2, 999)
    ]
    rows.append(payment(amount=0.0, installments=3))
    upfront = [
        (n, 200.0, 1, 200.0, False, 200.0, 150.0, 50.0, 0.25) for n in (None, -1, 0, 1)
    ]
    plans = [(n, 200.0, 1, 200.0, True, 177.1, 150.0, 27.1, 0.1355) for n in (2, 999)]
    zero_amount = (3, 0.0, 1, 0.0, True, 0.0, 0.0, 0.0, 0.0)
    assert_rows_equal(
        installments.margin_by_plan(create_sales_aggregate(spark, rows)),
        [*upfront, *plans, zero_amount],
    )


def test_credit_terms_are_configurable(spark):
    terms = installments.CreditTerms(
        gross_margin=0.4, default_rate=0.5, paid_on_default=0.2
    )
    sales = create_sales_aggregate(spark, [payment(amount=100.0, installments=2)])
    assert_rows_equal(
        installments.compounded_margin(sales, terms),
        [(2, 100.0, 0.75, -20.0, -0.2, 0.0)],
    )


@pytest.mark.parametrize("terms", [{"gross_margin": 0.0}, {"default_rate": 22.9}])
def test_invalid_credit_terms_are_rejected(terms):
    with pytest.raises(ValueError, match="shares from 0 to 1"):
        installments.CreditTerms(**terms)


def test_opening_hours_can_cross_midnight_and_cover_exact_target_share(spark):
    amounts = {"22:00": 40.0, "01:59": 40.0, "12:00": 20.0}
    rows = [payment(f"2023-05-10 {time}", amount) for time, amount in amounts.items()]
    assert_rows_equal(
        markets.opening_hours(create_sales_aggregate(spark, rows)),
        [(1, "books", 22, 2, 4, 80.0)],
    )


def test_revenue_spike_must_exceed_twice_baseline_in_active_city(spark):
    def build_city_payments(
        city_id: int, active_days: int, amount: float
    ) -> list[dict]:
        baseline = [
            payment(f"2023-02-{day:02d}", 20.0) for day in range(1, active_days + 1)
        ]
        return [
            row | {"city_id": city_id}
            for row in (*baseline, payment("2023-03-01", amount))
        ]

    rows = (
        build_city_payments(1, 14, 20.01)
        + build_city_payments(2, 14, 20.0)
        + build_city_payments(3, 13, 500.0)
    )
    actual = markets.detect_revenue_spikes(create_sales_aggregate(spark, rows))
    assert_rows_equal(actual, [(1, date(2023, 3, 1), 20.01, 1, 10.0, 2.001)])


def test_category_association_includes_pairs_without_sales(spark):
    rows = [payment(city_id=1, category="a")] * 3 + [
        payment(city_id=2, category="b")
    ] * 5
    assert_rows_equal(
        markets.category_association(create_sales_aggregate(spark, rows)),
        [(8, 2, 2, 8.0, 1.0)],
    )
    assert_rows_equal(
        markets.category_association(create_sales_aggregate(spark, rows[:3])),
        [(3, 1, 1, None, None)],
    )


def test_missing_month_ends_streak_and_yields_null_growth(spark):
    revenue_by_month = {
        date(2022, 12, 1): 10.0,
        date(2023, 1, 1): 20.0,
        date(2023, 12, 1): 40.0,
    }
    dec_2022, jan_2023, dec_2023 = revenue_by_month
    sales = create_sales_aggregate(
        spark,
        [payment(str(month), amount) for month, amount in revenue_by_month.items()],
    )
    streaks = merchants.find_top_merchant_streaks(sales).select(
        "first_month", "last_month", "revenue"
    )
    assert_rows_equal(streaks, [(dec_2022, jan_2023, 30.0), (dec_2023, dec_2023, 40.0)])
    growth = merchants.monthly_growth(sales).select(
        "month_start", "month_ratio", "year_ratio"
    )
    assert_rows_equal(
        growth, [(dec_2022, None, None), (jan_2023, 2.0, None), (dec_2023, None, 4.0)]
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    spends = [1.0, 2.0, 2.0, 2.0, 9.0]
    rows = [payment(amount=spend, customer_id=str(n)) for n, spend in enumerate(spends)]
    actual = customers.compute_rfm_scores(
        create_sales_aggregate(spark, rows), date(2024, 1, 1)
    )
    expected = [
        (spend, 1, score) for spend, score in zip(spends, [1, 2, 2, 2, 5], strict=True)
    ]
    assert_rows_equal(actual.select("spend", "recency_score", "spend_score"), expected)


def test_retry_must_be_strictly_after_denial_and_within_one_hour(spark):
    retries = {
        "same": "12:00",
        "last": "13:00",
        "over": "13:00:00.000001",
        None: "12:01",
    }
    rows = [
        payment(customer_id=customer_id, authorized_flag="N", city_id=2)
        for customer_id in retries
    ]
    rows += [
        payment(f"2023-05-10 {time}", customer_id=customer_id)
        for customer_id, time in retries.items()
    ]
    actual = payments.find_recovered_denials(
        payment_attempts(create_dataframe(spark, TRANSACTIONS, rows))
    )
    expected = [("same", None), ("last", 3600.0), ("over", None), (None, None)]
    assert_rows_equal(actual.select("customer_id", "wait_seconds"), expected)


def test_repeated_charges_can_span_multiple_days(spark):
    times = [
        parse_timestamp("2023-03-11") + timedelta(minutes=5 * step)
        for step in range(600)
    ]
    rows = [
        payment(str(time), 2.5)
        for time in (*times, times[-1] + timedelta(seconds=300.5))
    ]
    actual = payments.repeated_charges(create_dataframe(spark, TRANSACTIONS, rows))
    assert_rows_equal(actual, [("c1", "m1", 2.5, times[0], times[-1], 600, 1497.5)])


def test_quartiles_are_observed_amounts(spark):
    sales = create_sales_aggregate(
        spark, [payment(amount=amount) for amount in (1.0, 2.0, 3.0, 4.0, 10.01)]
    )
    assert_rows_equal(
        thresholds.quartile_fences(sales), [("books", 5, 2.0, 3.0, 4.0, 10.0, 1, 10.01)]
    )


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    spellings = ["café", "café", "cafe\u0301", " CAFE ", "cafes"]
    actual = distortions.spelling_variants(
        create_sales_aggregate(spark, [payment(category=s) for s in spellings])
    )
    assert_rows_equal(
        actual, [("cafe\u0301", "café", 1, 10.0), (" CAFE ", "café", 1, 10.0)]
    )


def test_date_only_sales_can_make_midnight_the_peak_hour(spark):
    amounts = {"00:00": 30.0, "00:00:00.5": 10.0, "12:00": 20.0}
    rows = [payment(f"2023-05-10 {time}", amount) for time, amount in amounts.items()]
    assert_rows_equal(
        distortions.date_only_sales(create_sales_aggregate(spark, rows)),
        [("books", 1, 30.0, 0.75, 1, 2)],
    )


def test_state_imputation_skips_duplicates_of_existing_sales(spark):
    rows = [
        payment(amount=1.0 + n, state_id=state) for n, state in enumerate((4, 4, 4, 2))
    ]
    rows += [payment(amount=amount, state_id=None) for amount in (1.0, 7.0, 7.0)]
    rows += [payment(amount=8.0, state_id=None, city_id=99)]
    actual = distortions.repair_states(create_dataframe(spark, TRANSACTIONS, rows))
    assert_rows_equal(
        actual.select("purchase_amount", "state_id", "confidence"), [(7.0, 4, 0.75)]
    )


def test_preview_bounds_includes_amounts_outside_current_bounds(spark):
    rows = [payment(amount=amount) for amount in (-3.0, 5.0, 2e6, 2e6, math.nan)]
    rows.append(payment(amount=7.0, authorized_flag="N"))
    actual = thresholds.preview_bounds(
        sales_of_any_amount(create_dataframe(spark, TRANSACTIONS, rows))
    )
    expected = [(0.0, 1, -3.0, 3, 2_000_005.0), (1e6, 2, 2.0, 2, 2e6)]
    expected.append((2e6, 3, 2_000_002.0, 1, 0.0))
    assert_rows_equal(actual.filter("bound IN (0, 1e6, 2e6)"), expected)


def test_drift_detects_injected_shift_and_returns_nulls_for_empty_input(spark):
    history = create_sales_aggregate(
        spark, [payment()] * 150 + [payment(category=None)] * 50
    )
    shifted = create_sales_aggregate(
        spark, [payment()] * 50 + [payment(category=None)] * 150
    )
    alerts = feed.measure_drift(history, shifted).filter("stability_index > 0.1")
    assert_rows_equal(
        alerts.select("attribute", "rising_value"), [("category", "null")]
    )
    empty_input_drift = feed.measure_drift(history, shifted.limit(0))
    assert_rows_equal(
        empty_input_drift.drop("attribute"), [(200, 0, None, None, None)] * 5
    )


def test_installments_are_recommended_only_where_customers_cannot_pay_upfront(spark):
    rows = [
        payment(amount=100.0, installments=2, category=category, customer_id=category)
        for category in "ab"
    ]
    rows.append(payment(amount=100.0, category="a", customer_id="a"))
    limits = installments.evaluate_installment_limits(
        create_sales_aggregate(spark, rows)
    ).drop("net_profit")
    expected = [("a", 1, 200.0, True), ("a", 2, 200.0, False)]
    expected += [("b", 1, 0.0, False), ("b", 2, 100.0, True)]
    assert_rows_equal(limits, expected)


def test_frequent_itemsets_minimum_support_is_inclusive(spark):
    baskets = {"a": [1, 2, 10, None], "b": [10, 2, 1, 1], "c": [2, 7], None: [7, 1]}
    rows = [
        payment(customer_id=customer, subsector_id=item)
        for customer in baskets
        for item in baskets[customer]
    ]
    actual = find_frequent_itemsets(
        create_sales_aggregate(spark, rows), min_baskets=2
    ).select("subsectors", "basket_count")
    assert_rows_equal(
        actual,
        [("2", 3), *((s, 2) for s in ("1", "10", "1,2", "1,10", "2,10", "1,2,10"))],
    )
