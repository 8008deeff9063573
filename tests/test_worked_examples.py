"""Test catalog queries against hand-calculated results on a small synthetic dataset.

Of the six valid sales, two tie on most columns, and one has a null customer, category,
installment count and subsector.
"""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from tests.builders import (
    make_archive_rows,
    parse_timestamp,
    merchant,
    payment,
    write_data_directory,
)
from tests.compare import assert_rows_equal
from tillsight.catalog import QUERIES
from tillsight.sources.datasets import MERCHANTS

JUNE, NOVEMBER, DECEMBER = (date(2023, month, 1) for month in (6, 11, 12))
MORNING = "2023-11-06 09:00"
EVENING = "2023-11-06 18:00"
SUMMER = "2023-06-04 09:00"
NULL_FIELDS = dict.fromkeys(["customer_id", "category", "installments", "subsector_id"])

FIRST_PAYMENT = payment(MORNING, 30.0)
HISTORY = [
    FIRST_PAYMENT,
    payment(EVENING, 30.0, city_id=2, installments=3),
    payment(MORNING, 30.0, merchant_id="m2", customer_id="c2", state_id=2),
    payment(EVENING, 30.0, merchant_id="m2", customer_id="c2", city_id=2),
    payment(MORNING, 20.0, merchant_id="m3", **NULL_FIELDS),
    payment(SUMMER, 60.0, merchant_id="m4", subsector_id=2),
    FIRST_PAYMENT | {"authorized_flag": "N", "category": None},
    payment(EVENING, 5.0, authorized_flag=None),
    payment(None, -1.0),
]
MERCHANT_ROWS = [
    merchant("m1", "Chain", city_id=2),
    merchant("m1", None, city_id=1),
    merchant("m3", None),
]
MERCHANT_ROWS += [merchant("m2", "Chain", city_id=2), merchant(None, "Nobody")]
FEED_ROWS = [
    FIRST_PAYMENT,
    payment(EVENING),
    payment(EVENING),
    payment(SUMMER, **NULL_FIELDS),
    payment(None),
]

EXPECTED_RESULTS = {
    "revenue_rollup": [
        ("category", 1, 1, "books", 90.0, 2, 1),
        ("category", 1, 1, "Unknown category", 20.0, 1, 0),
        ("category", 1, 2, "books", 60.0, 2, 2),
        ("category", 2, 1, "books", 30.0, 1, 1),
        ("city", 1, 1, None, 110.0, 3, 1),
        ("city", 1, 2, None, 60.0, 2, 2),
        ("city", 2, 1, None, 30.0, 1, 1),
        ("state", 1, None, None, 170.0, 5, 2),
        ("state", 2, None, None, 30.0, 1, 1),
        ("total", None, None, None, 200.0, 6, 2),
    ],
    "city_market_concentration": [
        (JUNE, 1, 60.0, 1, 1.0, 1.0),
        (NOVEMBER, 1, 80.0, 2, 1.0, 0.625),
        (NOVEMBER, 2, 60.0, 1, 1.0, 1.0),
    ],
    "merchant_location_check": [
        ("m1", 1, 0.5, 2, "match"),
        ("m2", 1, 0.5, 2, "mismatch"),
        ("m3", 1, 1.0, 1, "unknown"),
        ("m4", 1, 1.0, 1, "unknown"),
    ],
    "merchant_name_collisions": [("Chain", 2, 4, 120.0, "m1", 0.5)],
    "unnamed_merchant_revenue": [
        ("m3", "no_name", 1, 20.0, parse_timestamp(MORNING)),
        ("m4", "not_listed", 1, 60.0, parse_timestamp(SUMMER)),
    ],
    "merchant_trailing_activity": [
        (merchant_id, months, revenue / months, sales_count / months, 1)
        for merchant_id, revenue, sales_count in (
            ("m1", 60, 2),
            ("m2", 60, 2),
            ("m3", 20, 1),
        )
        for months in (3, 6, 12)
    ],
    "new_merchant_advice_by_subsector": [
        (1, 120.0, 1, "books", 11, 9, 0.25, 0.221375),
        (2, 60.0, 1, "books", 6, 9, 0.0, 0.25),
        (None, 20.0, 1, "Unknown category", 11, 9, 0.0, 0.25),
    ],
    "merchant_installment_profit": [
        ("Chain", 90.0, 30.0, 3.435, 26.565, 0.221375, 16.26),
        ("m3", 20.0, 0.0, 0.0, 5.0, 0.25, 0.0),
        ("m4", 60.0, 0.0, 0.0, 15.0, 0.25, 0.0),
    ],
    "installment_receivables": [
        ("m1", NOVEMBER, 40.0, 0.0, 40.0, 20.0),
        ("m1", DECEMBER, 10.0, 1.145, 8.855, 10.0),
        ("m1", date(2024, 1, 1), 10.0, 2.29, 7.71, 0.0),
        ("m2", NOVEMBER, 60.0, 0.0, 60.0, 0.0),
        ("m3", NOVEMBER, 20.0, 0.0, 20.0, 0.0),
        ("m4", JUNE, 60.0, 0.0, 60.0, 0.0),
    ],
    "customer_cohort_retention": [
        (JUNE, 0, 1, 60.0, 1, 1.0),
        (JUNE, 5, 1, 60.0, 1, 1.0),
        (NOVEMBER, 0, 1, 60.0, 1, 1.0),
    ],
    "merchant_denial_rates": [
        ("m1", 3, 1, 1 / 3, 5.0, 7 / 3),
        ("m2", 2, 0, 0.0, 0.0, 0.0),
        ("m3", 1, 0, 0.0, 0.0, 0.0),
        ("m4", 1, 0, 0.0, 0.0, 0.0),
    ],
    "feed_delivery_audit": [(date(2023, 11, 7), 5, 1, 1, 1, 2, 1)],
    "quality_rule_overlap": [
        (False, False, False, False, 6),
        (False, False, False, True, 2),
        (True, False, True, False, 1),
    ],
    "transaction_column_profile": [
        ("customer_id", 9, 1, 2, 6),
        ("month_lag", 9, 0, 1, 9),
        ("purchase_date", 9, 1, 3, 4),
        ("authorized_flag", 9, 1, 2, 7),
        ("category", 9, 2, 1, 7),
        ("installments", 9, 1, 2, 7),
        ("merchant_category_id", 9, 0, 1, 9),
        ("subsector_id", 9, 1, 2, 7),
        ("merchant_id", 9, 0, 4, 5),
        ("purchase_amount", 9, 0, 5, 5),
        ("city_id", 9, 0, 2, 7),
        ("state_id", 9, 0, 2, 8),
    ],
    "duplicate_key_conflicts": [
        (
            "c1",
            "m1",
            parse_timestamp(MORNING),
            30.0,
            1,
            1,
            2,
            2,
            1,
            "authorized_flag,category",
        )
    ],
    "quality_by_month": [
        (None, 1, 0, 0, 0, 0, 0),
        (JUNE, 0, 0, 0, 0, 0, 1),
        (NOVEMBER, 0, 1, 0, 0, 1, 5),
    ],
    "city_state_conflicts": [(1, 2, 1, 30.0, 1, 0.25)],
    "weekday_hour_profile": [
        ("books", 1, 9, 60.0, 2, 1 / 3),
        ("books", 1, 18, 60.0, 2, 1 / 3),
        ("books", 7, 9, 60.0, 1, 1 / 3),
        ("Unknown category", 1, 9, 20.0, 1, 1.0),
    ],
    "feed_lateness_profile": [
        *((hours, 0, 0.0, 3, 50.0) for hours in (0.25, 1.0, 6.0)),
        (24.0, 1, 10.0, 2, 40.0),
        *((hours, 2, 40.0, 1, 10.0) for hours in (72.0, 168.0, 720.0, 2160.0)),
    ],
    "merchant_export_differences": [
        ("m2", "other_name", "Chain", "chain"),
        ("m3", "not_exported", None, None),
        ("m4", "not_listed", None, None),
    ],
    "merchant_name_history": [
        ("m1", "Chain", None, parse_timestamp(MORNING)),
        ("m1", "Second", parse_timestamp(MORNING), None),
        ("m2", "Chain", None, None),
        ("m3", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Future]:
    feed_metadata = {"received_at": parse_timestamp("2023-11-07 18:00")}
    update_metadata = {"updated_at": parse_timestamp(MORNING), "is_deleted": False}
    data_dir = write_data_directory(
        tmp_path_factory.mktemp("worked"),
        historical_transactions=HISTORY,
        merchants=MERCHANT_ROWS,
        transaction_feed=[
            row | feed_metadata | {"feed_id": n} for n, row in enumerate(FEED_ROWS)
        ],
        merchant_csv_lines=make_archive_rows(
            "a.csv", [MERCHANTS.csv_header, "Chain,m1", "chain,m2", ",m4"]
        ),
        merchant_updates=[
            merchant("m1", name, update_id=n, **update_metadata)
            for n, name in enumerate(["First", "Second"])
        ],
    )

    def run_query(name: str) -> list:
        return QUERIES[name](spark, data_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED_RESULTS[name])
