"""Markdown report rendering. Spark formats the rows; only the displayed lines are collected."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillsight.analytics.installments import CreditTerms
from tillsight.functions.markdown import format_header, format_row, format_line
from tillsight.functions.money import money_desc, money_sum
from tillsight.plans.results import ResultSpec
from tillsight.quality.rules import STANDARD_RULES, QualityRules

REPORT_FILE = "REPORT.md"

# Keep these strings stable: report readers and downstream scripts search for them.
EMPTY_TABLE = "_No data available._"
SUMMARY_TITLES = ("Stage", "Rows Removed", "% of Input")
STAGE_LABELS = {
    "malformed": "Malformed (null in required columns)",
    "invalid_timestamp": "Invalid timestamps (outside {first_year}-{end_year})",
    "outlier_amount": "Outlier amounts (<={min_amount} or >{max_amount})",
    "denied": "Denied transactions (authorized_flag != Y)",
}
TOTAL_LABELS = ("Total removed", "Clean rows for analysis")

# The headings and introduction above each result's table.
SECTIONS = {
    "question_1": (
        "## Question 1: Who leads each city, month by month?",
        "The five merchants with the highest sales total in every month and city.",
    ),
    "question_2": (
        "## Question 2: Where are the tickets largest?",
        "The average sale of each merchant in each state, from the top.",
    ),
    "question_3": (
        "## Question 3: When does each category sell?",
        "The three hours of the day in which a category takes the most money.",
    ),
    "question_4_popular_merchants": (
        "## Question 4: Where do the popular merchants trade?",
        "### The busiest merchants",
        "Merchants by number of sales, each with the city in which it sells most often.",
    ),
    "question_4_category_correlation": (
        "### What each city buys",
        "The three categories sold most often in a city.",
    ),
    "question_5_cities": (
        "## Question 5: What should a new merchant do?",
        "### Where to open",
        "The ten cities with the highest revenue.",
    ),
    "question_5_categories": (
        "### What to sell",
        "The ten categories with the highest revenue.",
    ),
    "question_5_monthly_patterns": (
        "### Which seasons to plan for",
        "Revenue by calendar month, all years together.",
    ),
    "question_5_hourly_patterns": (
        "### When to be open",
        "Revenue by hour of the day.",
    ),
    "question_5_installment_analysis": (
        "### Whether to accept installments",
        "Profit by number of installments. A sale with at most one installment counts as cash.",
    ),
}

# Templates for the key finding for new merchants, filled in from a table's highest-revenue row.
TOP_ROW_FINDINGS = {
    "question_5_cities": "City {city_id} is the largest market",
    "question_5_categories": "The best-selling category is {category}",
    "question_5_monthly_patterns": "The season peaks in month {month_num}",
    "question_5_hourly_patterns": "Trade peaks in the hour from {hour:02d}:00",
}

SUMMARY_DDL = "line_no int, stage string, row_count bigint, percent double, line string"


class SummaryLine(NamedTuple):
    """A rendered line of the data quality summary and its underlying metrics."""

    line_no: int
    stage: str
    row_count: int
    percent: float | None
    line: str


def _format_amount(amount: float) -> str:
    """Format an amount bound for a label, abbreviating whole millions (e.g. ``1M``)."""
    if amount and amount % 1_000_000 == 0:
        return f"{amount / 1_000_000:.0f}M"
    return f"{amount:,.15g}"


def _format_percent(count: int, total: int) -> str:
    """Format a percentage with half-up rounding, which float formatting does not provide."""
    basis_points = (20_000 * count + total) // (2 * total) if total else 0
    return f"{basis_points / 100:.2f}%"


def build_quality_summary(
    counts: Mapping[str, int], rules: QualityRules = STANDARD_RULES
) -> list[SummaryLine]:
    """Build the six lines of the data quality summary from the row counts per disposition.

    Percentages are relative to the deduplicated row count; dropped duplicates are not counted.
    """
    bounds = {
        "first_year": rules.first_day.year,
        "end_year": rules.end_day.year,
        "min_amount": _format_amount(rules.min_amount),
        "max_amount": _format_amount(rules.max_amount),
    }
    stage_counts = {
        label.format(**bounds): counts[name] for name, label in STAGE_LABELS.items()
    }
    totals = dict(
        zip(TOTAL_LABELS, (sum(stage_counts.values()), counts["clean"]), strict=True)
    )
    total_rows = sum(totals.values())

    lines = []
    for line_no, (stage, count) in enumerate((stage_counts | totals).items(), start=1):
        cell_template = "**{}**" if stage in totals else "{}"
        cells = map(
            cell_template.format,
            (stage, f"{count:,}", _format_percent(count, total_rows)),
        )
        percent = 100 * count / total_rows if total_rows else None
        lines.append(SummaryLine(line_no, stage, count, percent, format_line(cells)))
    return lines


def render_quality_summary(summary: Iterable[SummaryLine]) -> str:
    """Render the output of ``build_quality_summary`` as a Markdown table."""
    return "\n".join(
        [*format_header(SUMMARY_TITLES), *(entry.line for entry in summary)]
    )


def render_markdown_table(sorted_df: DataFrame, limit: int = 20) -> list[str]:
    """Render the first ``limit`` rows of a sorted DataFrame as Markdown table lines."""
    body = [
        line for (line,) in sorted_df.select(format_row(sorted_df.schema)).take(limit)
    ]
    return [*format_header(sorted_df.columns), *body] if body else [EMPTY_TABLE]


def render_result_excerpt(result: ResultSpec, rows: DataFrame) -> list[str]:
    """Sort a result and render its first ``report_rows`` rows as Markdown table lines."""
    return render_markdown_table(result.in_order(rows), result.report_rows)


def section(result: ResultSpec, rows: DataFrame) -> str:
    """Render the report section for a result: headings, introduction, table and findings."""
    blocks = [
        *SECTIONS.get(result.name, [f"## {result.name}"]),
        "\n".join(render_result_excerpt(result, rows)),
    ]
    if result.name in TOP_ROW_FINDINGS:
        blocks += _render_top_row_finding(rows, TOP_ROW_FINDINGS[result.name])
    elif result.name == "question_5_installment_analysis":
        blocks += _render_installment_finding(rows)
    return "\n\n".join(blocks)


def _render_top_row_finding(df: DataFrame, template: str) -> list[str]:
    top_row = df.orderBy(money_desc("total_revenue"), df.columns[0]).first()
    if top_row is None:
        return []
    revenue_text = (
        f"{top_row.total_revenue:,.2f} from {top_row.total_transactions:,} sales"
    )
    return [f"{template.format(**top_row.asDict())}, with {revenue_text}."]


def _render_installment_finding(margins_df: DataFrame) -> list[str]:
    revenue, plan_revenue, collected, profit = margins_df.agg(
        money_sum("total_revenue"),
        money_sum("total_revenue", where=margins_df["is_installment"]),
        money_sum("revenue_collected"),
        money_sum("net_profit"),
    ).first()
    if not revenue:
        return []
    return [
        f"Plans bring {plan_revenue / revenue:.1%} of all revenue. Defaults on them cost "
        f"{revenue - collected:,.2f}, which leaves an overall margin of {profit / revenue:.2%}."
    ]


def render_installment_advice(terms: CreditTerms) -> list[str]:
    """Render the closing installment recommendation, deriving all figures from ``terms``."""
    cash_margin = terms.margin(0.0)
    plan_margin = terms.margin(1.0)
    annual_default_rate = terms.compounded_default(12)
    if plan_margin > 0:
        recommendation = (
            f"Accept installments only where they bring at least {cash_margin / plan_margin - 1:.1%} more "
            "revenue than the same customers would have spent in cash."
        )
    else:
        recommendation = (
            "Do not accept installments: no amount of extra volume makes them pay."
        )
    return [
        f"The figures assume a gross margin of {terms.gross_margin:.0%}, that "
        f"{terms.default_rate:.1%} of plans default whatever their length, that a defaulter has "
        f"paid {terms.paid_on_default:.0%} by then, and that cash sales never default. "
        f"A plan then earns {plan_margin:.2%} and a cash sale {cash_margin:.2%}.",
        f"**Advice.** {recommendation}",
        "That flat rate flatters long plans. If the risk recurred with every installment, "
        f"{annual_default_rate:.1%} of twelve-month plans would default, leaving a margin of "
        f"{terms.gross_margin - terms.loss_rate(annual_default_rate):.2%}.",
    ]


def render_report(
    summary: Iterable[SummaryLine], sections: Iterable[str], terms: CreditTerms
) -> str:
    """Render the full report, with the sections in the given order."""
    blocks = [
        "# Merchant Sales Report",
        "## Data Quality Summary",
        "Rows set aside before the analysis. Repeated copies of a payment are not counted.",
        render_quality_summary(summary),
        *sections,
        *render_installment_advice(terms),
    ]
    return "\n\n".join(blocks) + "\n"
