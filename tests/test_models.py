"""Test that models recover known patterns from synthetic payments without data leakage."""

from datetime import date, timedelta
from random import Random

import pytest

from tests.builders import (
    parse_timestamp,
    create_dataframe,
    payment,
    write_data_directory,
)
from tests.compare import assert_rows_equal
from tillsight.analytics.tally import to_sales_aggregate
from tillsight.models import queries
from tillsight.models.categories import CategoryModel
from tillsight.models.denials import DenialModel
from tillsight.models.forecast import forecast_city_sales
from tillsight.models.recommendations import recommend
from tillsight.models.segments import segment_merchants
from tillsight.models.uplift import estimate_volume_uplift
from tillsight.quality.sales import payment_attempts
from tillsight.sources.datasets import INSTALLMENT_TERMS, TRANSACTIONS


def day(offset: int) -> str:
    return str(parse_timestamp("2023-01-01 12:00") + timedelta(days=offset))


def test_denial_risk_reflects_customer_history_without_label_leakage(
    spark, tmp_path_factory
):
    rng = Random(1)
    denial_rates = {f"c{i}": 0.6 if i < 5 else 0.05 for i in range(20)}
    history = [
        payment(
            day(offset),
            customer_id=customer_id,
            authorized_flag="YN"[rng.random() < denial_rate],
        )
        for customer_id, denial_rate in denial_rates.items()
        for offset in range(60)
    ]

    def score_customers(flag: str) -> dict:
        customer_ids = ("c0", "c19", "unseen", None)
        holdout = [
            payment("2023-10-01", customer_id=customer_id, authorized_flag=flag)
            for customer_id in customer_ids
        ]
        temp_dir = tmp_path_factory.mktemp("denials")
        data_dir = write_data_directory(
            temp_dir, historical_transactions=history + holdout
        )
        predictions = queries.denial_risk_model(spark, data_dir)
        return dict(predictions.select("customer_id", "probability").collect())

    scores = score_customers("Y")
    assert scores["c0"] > 0.4 > scores["unseen"] > 0.1 > scores["c19"] > 0
    assert scores == pytest.approx(score_customers("N"))


def test_denial_probability_is_strictly_between_zero_and_one_without_denials(spark):
    attempts = payment_attempts(
        create_dataframe(spark, TRANSACTIONS, [payment(installments=None)])
    )
    for training_data in (attempts, attempts.limit(0)):
        assert (
            0 < DenialModel.fit(training_data).score(attempts).first().probability < 1
        )


def test_category_prediction_falls_back_from_merchant_to_industry_to_global_prior(
    spark,
):
    def build_sale(merchant_id: str, industry_id: int, category: str) -> dict:
        return payment(
            merchant_id=merchant_id,
            merchant_category_id=industry_id,
            subsector_id=industry_id,
            category=category,
        )

    train_rows = [build_sale("usual", 1, "fuel")] * 30 + [
        build_sale("odd", 1, "books")
    ] * 10
    train_rows += [build_sale("grocer", 2, "food")] * 40
    test_rows = [
        build_sale("odd", 1, "fuel"),
        build_sale("new", 1, "books"),
        build_sale("stranger", 9, "books"),
    ]
    model = CategoryModel.fit(create_dataframe(spark, TRANSACTIONS, train_rows))
    actual = model.predict(create_dataframe(spark, TRANSACTIONS, test_rows))
    expected = [("odd", "books"), ("new", "fuel"), ("stranger", "food")]
    assert_rows_equal(actual.select("merchant_id", "predicted_category"), expected)


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    cutoff = date(2023, 12, 4)
    train_dates = [cutoff - timedelta(days=days_ago) for days_ago in range(1, 141)]
    rows = [
        payment(str(sale_date))
        for sale_date in train_dates
        for _ in range(2 + 3 * sale_date.weekday())
    ]
    rows += [payment(str(cutoff))] * 500
    predictions = forecast_city_sales(
        to_sales_aggregate(create_dataframe(spark, TRANSACTIONS, rows)), cutoff, 7
    )
    forecast_rows = sorted(predictions.collect())
    assert [row.actual_sales for row in forecast_rows] == [500, 0, 0, 0, 0, 0, 0]
    assert [row.forecast for row in forecast_rows] == pytest.approx(
        [2, 5, 8, 11, 14, 17, 20], abs=0.1
    )


def test_forecast_reflects_seasonal_peak_from_two_years_ago(spark):
    cutoff = date(2023, 12, 4)
    rows = [
        payment(str(cutoff - timedelta(days=days_ago))) for days_ago in range(1, 820)
    ] * 2
    rows += [payment("2021-12-09")] * 40
    predictions = forecast_city_sales(
        to_sales_aggregate(create_dataframe(spark, TRANSACTIONS, rows)), cutoff, 14
    )
    forecast = dict(predictions.select("sale_date", "forecast").collect())
    assert forecast[date(2023, 12, 9)] > 4 * forecast[date(2023, 12, 16)]


def test_recommendations_cover_remaining_unvisited_merchants_and_prefer_local_ones(
    spark,
):
    def build_purchase(customer_id: str, merchant_index: int) -> dict:
        return payment(
            customer_id=customer_id,
            merchant_id=f"m{merchant_index:02d}",
            city_id=merchant_index // 50,
        )

    rows = [build_purchase("everywhere", i) for i in range(70)]
    rows += [build_purchase("nearly", i) for i in range(70) if i not in (7, 33, 69)]
    rows += [build_purchase("local", 50)]
    recommendations = {"everywhere": set(), "nearly": set(), "local": set()}
    for row in recommend(create_dataframe(spark, TRANSACTIONS, rows)).collect():
        recommendations[row.customer_id].add(int(row.merchant_id[1:]))
    assert recommendations["everywhere"] == set() and recommendations["nearly"] == {
        7,
        33,
        69,
    }
    assert len(recommendations["local"]) == 10 and recommendations["local"] <= set(
        range(51, 70)
    )


def test_segmentation_separates_distinct_merchant_types(spark):
    profiles = {
        "kiosk": ("09:00", 2.0, 1),
        "bar": ("21:00", 30.0, 1),
        "sofas": ("15:00", 900.0, 6),
    }
    rows = [
        payment(
            f"2023-05-10 {time}",
            amount + n / 10,
            merchant_id=f"{merchant_type} {n}",
            installments=installments,
        )
        for merchant_type, (time, amount, installments) in profiles.items()
        for n in range(8)
    ]
    actual = segment_merchants(
        create_dataframe(spark, TRANSACTIONS, rows), segments=3, starts=1
    ).collect()
    assignments = {(row.merchant_id.split()[0], row.segment) for row in actual}
    assert len(assignments) == len({segment for _, segment in assignments}) == 3


def test_uplift_recovers_treatment_effect_despite_trends_and_counts_all_merchants(
    spark,
):
    rng, sales, agreements = Random(2), [], []
    for subsector, effect, growth in ((1, 3.0, 0.9), (2, 1.0, 1.2), (None, 2.0, 1.0)):
        for i in range(60):
            merchant = {"merchant_id": f"{subsector}-{i}", "subsector_id": subsector}
            start_day = 30 * (i % 15) if i % 2 or subsector is None else None
            agreements.append(
                merchant
                | {
                    "accepts_from": (
                        None if start_day is None else parse_timestamp(day(start_day))
                    )
                }
            )
            for month in range(12):
                is_treated = start_day is not None and 30 * month >= start_day
                base_amount = (
                    (10 if start_day is None else 40)
                    * growth**month
                    * rng.uniform(0.9, 1.1)
                )
                sale = payment(
                    day(30 * month),
                    base_amount * effect**is_treated,
                    installments=1 + is_treated,
                )
                sales.append(sale | merchant)
    renewals = [
        row | {"accepts_from": parse_timestamp(day(999))}
        for row in agreements
        if row["accepts_from"]
    ]
    sales_aggregate = to_sales_aggregate(create_dataframe(spark, TRANSACTIONS, sales))
    estimate = estimate_volume_uplift(
        sales_aggregate,
        create_dataframe(spark, INSTALLMENT_TERMS, agreements + renewals),
    )
    actual = {
        "total" if row.level == "total" else row[1]: row for row in estimate.collect()
    }
    assert (actual[1].uplift, actual[2].uplift) == pytest.approx((2.0, 0.0), abs=0.05)
    assert [actual[key].verdict for key in (1, 2, None)] == [
        "pays",
        "does_not_pay",
        "too_few",
    ]
    assert actual[1].break_even_uplift == pytest.approx(0.25 / 0.1355 - 1)
    assert (
        actual[1].sales_uplift == pytest.approx(0, abs=1e-9)
        and actual[None].uplift is None
    )
    assert (actual[None][2:5], actual["total"][2:5]) == ((0, 60, 60), (60, 120, 76))
