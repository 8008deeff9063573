"""Tests for quality rules, deduplication, enrichment and quarantine."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_dataframe, merchant, payment, values
from tests.compare import assert_rows_equal
from tillsight.quality import sales
from tillsight.quality.funnel import Screening, classify, count_dispositions
from tillsight.quality.merchants import (
    merchant_names,
    deduplicate_merchants,
    audit_duplicate_ids,
)
from tillsight.quality.rules import (
    STANDARD_RULES,
    QualityRules,
    is_approved,
    is_complete,
)
from tillsight.sources.datasets import MERCHANTS, TRANSACTIONS, MissingColumnsError
from tillsight.storage.outputs import OutputDirectory

payment_strategy = st.builds(
    payment,
    time=st.sampled_from(["2023-05-10 12:00", "2023-05-10 12:00", "1999-01-01", None]),
    amount=st.sampled_from([10.0, 10.0, 0.0, -0.0, math.nan, None]),
    customer_id=st.sampled_from(["c1", None]),
    authorized_flag=st.sampled_from(["Y", "N", None]),
    category=st.sampled_from(["books", "", None]),
    state_id=st.sampled_from([1, 2, None]),
)


def test_classify_assigns_first_matching_disposition(spark):
    cases = [
        (payment("2000-01-01"), "clean"),
        (payment("2029-12-31 23:59:59.999999"), "clean"),
        (payment(amount=1_000_000.0), "clean"),
        (payment(category=None, installments=None, merchant_id=""), "clean"),
        (payment("1999-12-31 23:59:59.999999"), "invalid_timestamp"),
        (payment("2030-01-01", -1.0, authorized_flag="N"), "invalid_timestamp"),
        (payment(amount=0.0, authorized_flag="N"), "outlier_amount"),
        (payment(amount=1_000_000.01), "outlier_amount"),
        (payment(amount=math.nan), "outlier_amount"),
        *(
            (payment(authorized_flag=flag), "denied")
            for flag in ("N", "y", "Y ", "", None)
        ),
        *(
            (payment("1970-01-01") | {column: None}, "malformed")
            for column in TRANSACTIONS.required
        ),
    ]
    rows = [row | {"customer_id": str(i)} for i, (row, _) in enumerate(cases)]
    actual = classify(create_dataframe(spark, TRANSACTIONS, rows)).select(
        "customer_id", "disposition"
    )
    assert_rows_equal(
        actual, [(str(i), disposition) for i, (_, disposition) in enumerate(cases)]
    )


def test_bounds_are_configurable(spark):
    rules = QualityRules(10, math.inf, date(2023, 1, 1), date(2024, 1, 1))
    rows = [payment(amount=10.0), payment(amount=2e6), payment("2022-12-31", 20.0)]
    actual = sales.distinct_sales(create_dataframe(spark, TRANSACTIONS, rows), rules)
    assert_rows_equal(actual.select("purchase_amount"), [(2e6,)])


@pytest.mark.parametrize("bounds", [(5, 5), (6, 5), (math.nan, 5)])
def test_empty_amount_range_raises(bounds):
    with pytest.raises(ValueError, match="accept nothing"):
        QualityRules(*bounds)


def test_split_preserves_rows_with_nulls(spark):
    df = create_dataframe(
        spark, TRANSACTIONS, [payment(), payment(None, None, authorized_flag=None)]
    )
    rules = STANDARD_RULES
    for rule in (
        is_complete(),
        is_approved(),
        rules.date_in_range(),
        rules.amount_in_range(),
    ):
        assert [split_df.count() for split_df in sales.split(df, rule)] == [1, 1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_prefers_approved_rows_then_smallest_values(spark, partitions):
    expected_row = payment(state_id=2, category="Zoo", month_lag=5)
    duplicates = [
        payment(state_id=1, authorized_flag="N"),
        payment(state_id=2, category=None),
        payment(state_id=2, category="apple"),
        expected_row,
        payment(state_id=3, category="A"),
    ]
    df = create_dataframe(spark, TRANSACTIONS, duplicates).repartition(partitions)
    assert_rows_equal(sales.deduplicate(df), [(*values(TRANSACTIONS, expected_row), 5)])
    assert_rows_equal(sales.distinct_sales(df), [values(TRANSACTIONS, expected_row)])
    for column in ("state_id", "category", "month_lag"):
        assert_rows_equal(
            sales.select_sales(df, column).select(column), [(expected_row[column],)]
        )


def test_deduplication_preserves_negative_zero(spark):
    (row,) = sales.deduplicate(
        create_dataframe(spark, TRANSACTIONS, [payment(amount=-0.0)] * 2)
    ).collect()
    assert math.copysign(1, row.purchase_amount) == -1


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(payment_strategy, min_size=20, max_size=60))
def test_screening_matches_count_dispositions_and_distinct_sales(spark, rows):
    raw_df = create_dataframe(spark, TRANSACTIONS, rows)
    with Screening(raw_df, sale_columns=TRANSACTIONS.columns) as screening:
        assert sum(screening.counts.values()) == len(rows)
        assert screening.counts == count_dispositions(raw_df).first().asDict()
        assert_rows_equal(screening.sales(), sales.distinct_sales(raw_df).collect())


def test_quarantine_skips_empty_outputs_and_clears_stale_rows(spark, tmp_path):
    output = OutputDirectory(spark, tmp_path, "csv")
    malformed = payment(city_id=None)
    denied = payment("2023-05-10 12:00:00.25", authorized_flag="N")

    first_run = Screening(
        create_dataframe(
            spark, TRANSACTIONS, [malformed, malformed, denied, denied, payment()]
        )
    )
    quarantined = first_run.quarantine(output)
    assert output.location.child_names() == [
        "quarantine_denied",
        "quarantine_malformed",
    ]
    assert_rows_equal(
        quarantined["quarantine_malformed"], [values(TRANSACTIONS, malformed)] * 2
    )
    assert_rows_equal(quarantined["quarantine_denied"], [values(TRANSACTIONS, denied)])

    second_run = Screening(create_dataframe(spark, TRANSACTIONS, [denied]))
    assert list(second_run.quarantine(output)) == ["quarantine_denied"]
    assert output.read("quarantine_malformed", TRANSACTIONS.ddl).isEmpty()


def test_malformed_rows_are_quarantined_unchanged(spark):
    rows = [payment(None, amount) for amount in (0.0, -0.0, -0.0, math.nan)]
    rows += [payment(None, category=category) for category in ("", None, "a")]
    rows += [payment(None, authorized_flag="N"), payment(state_id=None)] * 3
    with Screening(
        create_dataframe(spark, TRANSACTIONS, [*rows, payment()]).coalesce(1)
    ) as screening:
        actual = screening.rejects("malformed").collect()
        assert (screening.counts["clean"], screening.counts["duplicate"]) == (1, 0)
    expected = [repr(values(TRANSACTIONS, row)) for row in rows]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(expected)


def test_enrichment_preserves_row_count(spark):
    merchants = [merchant("m1", name) for name in ("beta", "Zeta", None, "Zeta")]
    merchants += [merchant("m2", None), merchant("m3", ""), merchant(None, "Nobody")]
    rows = [
        payment(merchant_id=merchant_id, category=None)
        for merchant_id in ("m1", "m1", "m2", "m4", None)
    ]
    rows.append(payment(merchant_id="m3", category=""))
    names_df = merchant_names(create_dataframe(spark, MERCHANTS, merchants))
    actual = sales.enrich(create_dataframe(spark, TRANSACTIONS, rows), names_df).select(
        "merchant", "category"
    )
    unknown_category_rows = [
        (name, "Unknown category") for name in ("Zeta", "Zeta", "m2", "m4", None)
    ]
    assert_rows_equal(actual, [*unknown_category_rows, ("", "")])


def test_merchant_deduplication_keeps_one_intact_record_per_id(spark):
    expected = [
        merchant("m1", "A", city_id=9),
        merchant("m2", None),
        merchant(None, "B"),
    ]
    duplicates = [
        merchant("m1", "B", city_id=1),
        merchant("m1", None),
        merchant(None, None),
    ]
    deduplicated_df = deduplicate_merchants(
        create_dataframe(spark, MERCHANTS, duplicates + expected + expected)
    )
    for actual in (deduplicated_df, deduplicate_merchants(deduplicated_df)):
        assert_rows_equal(actual, [values(MERCHANTS, row) for row in expected])


def test_audit_warns_only_on_duplicate_ids(spark, caplog):
    merchants = [merchant("m1", "A"), merchant("m2", "B")]
    assert_rows_equal(
        audit_duplicate_ids(create_dataframe(spark, MERCHANTS, merchants)),
        [(2, 2, 0, 0, 0)],
    )
    assert not caplog.records
    merchants += [merchant("m1", "a"), merchant("m1", "A"), merchant("m2", None)]
    assert_rows_equal(
        audit_duplicate_ids(create_dataframe(spark, MERCHANTS, merchants)),
        [(5, 2, 3, 2, 1)],
    )
    assert "5 rows for 2 ids, so 3 are surplus" in caplog.text


def test_build_analysis_dataset_validates_inputs_and_warns_when_empty(spark, caplog):
    denied_df = create_dataframe(spark, TRANSACTIONS, [payment(authorized_flag="N")])
    merchants_df = create_dataframe(spark, MERCHANTS, [])
    with pytest.raises(MissingColumnsError, match="merchants: merchant_id"):
        sales.build_analysis_dataset(denied_df, merchants_df.drop("merchant_id"))
    assert sales.build_analysis_dataset(denied_df, merchants_df).isEmpty()
    assert "No payment passed" in caplog.text
