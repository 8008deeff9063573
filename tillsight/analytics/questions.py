"""Standard reports by merchant, location, category and time, built from sales aggregates.

Sales are always aggregated before ranking, and every ranking has a deterministic tiebreaker, so
results do not depend on how the data is partitioned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillsight.analytics.tally import average_ticket, roll_up
from tillsight.functions.clock import hour_label, month_label
from tillsight.functions.money import money_desc
from tillsight.operators.ranking import argmax, top_per_group

MONTH_CITY_KEY = ("month_start", "city_id")


def rank_merchants(totals: DataFrame, count: int = 5) -> DataFrame:
    """Return the top merchants and their ``position``, given one row per month, city and merchant."""
    return top_per_group(
        totals, MONTH_CITY_KEY, [money_desc("revenue"), "merchant"], count
    )


def get_monthly_top_merchants(tally: DataFrame, count: int = 5) -> DataFrame:
    """Return the top merchants by revenue per month and city, with their ``position``."""
    return rank_merchants(roll_up(tally, *MONTH_CITY_KEY, "merchant"), count)


def format_ranking(ranked: DataFrame, *rank_cols: str) -> DataFrame:
    """Format the monthly ranking for display, with ``rank_cols`` after the merchant column."""
    return ranked.select(
        month_label("month_start").alias("month"),
        "city_id",
        "merchant",
        *rank_cols,
        col("revenue").alias("purchase_total"),
        col("sales_count").alias("no_of_sales"),
    )


def top_merchants(tally: DataFrame, count: int = 5) -> DataFrame:
    """Return the top merchants by revenue per month and city, formatted for display."""
    return format_ranking(get_monthly_top_merchants(tally, count))


def average_sale(tally: DataFrame) -> DataFrame:
    """Compute the average sale amount per merchant and state."""
    return roll_up(tally, "merchant", "state_id").select(
        "merchant", "state_id", average_ticket().alias("average_amount")
    )


def peak_hours(tally: DataFrame, count: int = 3) -> DataFrame:
    """Return the top hours of the day by revenue for each category."""
    hourly_totals = roll_up(tally, "category", "hour")
    top_hours = top_per_group(
        hourly_totals, ["category"], [money_desc("revenue"), "hour"], count
    )
    return top_hours.select("category", hour_label("hour").alias("hour"))


def popular_merchants(tally: DataFrame, count: int = 20) -> DataFrame:
    """Return the top merchants by sales count, each with its most frequent city."""
    merchants = (
        roll_up(tally, "merchant", "city_id")
        .groupBy("merchant")
        .agg(
            argmax("city_id", col("sales_count")).alias("city_id"),
            F.sum("sales_count").alias("total_transactions"),
        )
    )
    return merchants.orderBy(desc("total_transactions"), "merchant").limit(count)


def top_categories(tally: DataFrame, count: int = 3) -> DataFrame:
    """Return the top categories by sales count in each city."""
    totals = roll_up(tally, "city_id", "category")
    ranked = top_per_group(
        totals, ["city_id"], [desc("sales_count"), "category"], count
    )
    return ranked.select(
        "city_id", "category", col("sales_count").alias("category_count")
    )


def revenue_profile(
    tally: DataFrame, dimension: str, mean: str | None = None
) -> DataFrame:
    """Sum revenue and sales by ``dimension``; ``mean`` names an optional average ticket column."""
    return roll_up(tally, dimension).select(
        dimension,
        col("revenue").alias("total_revenue"),
        col("sales_count").alias("total_transactions"),
        *([average_ticket().alias(mean)] if mean else []),
    )


def best_cities(tally: DataFrame, count: int = 10) -> DataFrame:
    """Return the top cities by revenue, with their sales count and average ticket."""
    cities = revenue_profile(tally, "city_id", mean="avg_ticket")
    return cities.orderBy(money_desc("total_revenue"), "city_id").limit(count)


def best_categories(tally: DataFrame, count: int = 10) -> DataFrame:
    """Return the top categories by revenue."""
    categories = revenue_profile(tally, "category")
    return categories.orderBy(money_desc("total_revenue"), "category").limit(count)
