"""Tests for report text and number formatting."""

from tillsight.analytics.installments import CreditTerms
from tillsight.operators.literals import literal_table
from tillsight.plans import report
from tillsight.plans.results import standard_results
from tillsight.quality.rules import DISPOSITIONS, QualityRules

ZERO_DISPOSITION_COUNTS = dict.fromkeys(DISPOSITIONS, 0)


def test_cells_are_formatted_by_type(spark):
    rows = [
        (1234, 1234.5, True, "a|b"),
        (2, 2.674999999, False, "%s"),
        (None, None, None, None),
    ]
    rows.append((9999, 0.0, True, "beyond the limit"))
    df = literal_table(spark, rows, "n int, x double, b boolean, s string")
    assert report.render_markdown_table(df.orderBy("n"), limit=3) == [
        "| n | x | b | s |",
        "| --- | --- | --- | --- |",
        "|  |  |  |  |",
        "| 2 | 2.68 | 0 | %s |",
        "| 1,234 | 1,234.50 | 1 | a|b |",
    ]
    assert report.render_markdown_table(df.limit(0)) == ["_No data available._"]


def test_percentages_round_half_up_and_ignore_duplicates():
    counts = ZERO_DISPOSITION_COUNTS | {
        "malformed": 1005,
        "duplicate": 50_000,
        "clean": 98_995,
    }
    lines = report.render_quality_summary(
        report.build_quality_summary(counts)
    ).splitlines()
    assert lines[0] == "| Stage | Rows Removed | % of Input |"
    assert lines[2] == "| Malformed (null in required columns) | 1,005 | 1.01% |"
    assert lines[-1] == "| **Clean rows for analysis** | **98,995** | **99.00%** |"


def test_empty_input_shows_zero_percent_and_configured_bounds():
    outliers = report.build_quality_summary(
        ZERO_DISPOSITION_COUNTS, QualityRules(0.5, 5000)
    )[2]
    assert outliers.line == "| Outlier amounts (<=0.5 or >5,000) | 0 | 0.00% |"
    assert outliers.percent is None


def test_findings_include_rows_beyond_display_limit(spark):
    hourly_totals = [(hour, 100.0 * hour, hour) for hour in range(24)]
    df = literal_table(
        spark, hourly_totals, "hour int, total_revenue double, total_transactions long"
    )
    text = report.section(standard_results()["question_5_hourly_patterns"], df)
    assert (
        "| 19 | 1,900.00 | 19 |\n\nTrade peaks in the hour from 23:00, with 2,300.00"
        in text
    )


def test_installment_advice_depends_on_credit_terms():
    def render_advice(**terms: float) -> str:
        return " ".join(report.render_installment_advice(CreditTerms(**terms)))

    assert "at least 84.5% more revenue" in render_advice()
    assert "at least 25.0% more revenue" in render_advice(default_rate=0.1)
    assert "Do not accept installments" in render_advice(default_rate=0.5)
