"""Merchant name, location, growth and ranking analytics from pre-aggregated sales (``tally``).

Sales are aggregated per merchant before any window or join to limit skew: even the largest chain
contributes at most one row per month or city.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from tillsight.analytics.questions import get_monthly_top_merchants
from tillsight.analytics.tally import aggregate_by_merchant, roll_up
from tillsight.functions.clock import month_index
from tillsight.functions.money import money_sum
from tillsight.operators.ranking import argmax
from tillsight.quality.merchants import merchant_names


def unnamed_revenue(tally: DataFrame, merchants: DataFrame) -> DataFrame:
    """Summarize sales for merchant IDs that have no name or are missing from ``merchants``."""
    merchant_totals = tally.groupBy("merchant_id").agg(
        F.sum("sales_count").alias("sales_count"),
        money_sum("revenue").alias("revenue"),
        F.max("purchase_date").alias("last_sale_at"),
    )
    name_lookup = merchant_names(merchants).withColumn("reason", lit("no_name"))
    return (
        merchant_totals.join(name_lookup, "merchant_id", "left")
        .filter(col("merchant_name").isNull())
        .fillna("not_listed", subset="reason")
        .select("merchant_id", "reason", "sales_count", "revenue", "last_sale_at")
    )


def name_collisions(tally: DataFrame, merchants: DataFrame) -> DataFrame:
    """Find names shared by multiple merchant IDs with sales, and the top ID by sales count for each."""
    grouped_by_name = aggregate_by_merchant(tally, merchant_names(merchants)).groupBy(
        "merchant"
    )
    return grouped_by_name.agg(
        F.count("*").alias("id_count"),
        F.sum("sales_count").alias("sales_count"),
        money_sum("revenue").alias("revenue"),
        argmax("merchant_id", col("sales_count")).alias("main_merchant_id"),
        (F.max("sales_count") / F.sum("sales_count")).alias("main_share"),
    ).filter(col("id_count") > 1)


def check_merchant_locations(tally: DataFrame, merchants: DataFrame) -> DataFrame:
    """Check whether each merchant ID's top city by sales count matches any of its merchant records."""
    city_sales = roll_up(tally, "merchant_id", "city_id").drop("revenue")
    registered_cities = merchants.select(
        "merchant_id", "city_id", lit(True).alias("on_record")
    ).dropna()
    locations = (
        city_sales.unionByName(registered_cities, allowMissingColumns=True)
        .groupBy("merchant_id", "city_id")
        .agg(F.sum("sales_count").alias("sales"), F.count("on_record").alias("records"))
    )
    sales = col("sales")
    primary_city = F.min(when(sales > 0, struct(-sales, "city_id", "records")))
    status = (
        when(primary_city["records"] > 0, "match")
        .when(F.sum("records") > 0, "mismatch")
        .otherwise("unknown")
    )
    return (
        locations.groupBy("merchant_id")
        .agg(
            primary_city["city_id"].alias("primary_city_id"),
            (F.max(sales) / F.sum(sales)).alias("primary_share"),
            F.count(sales).alias("city_count"),
            status.alias("status"),
        )
        .filter(col("city_count") > 0)
    )


def find_top_merchant_streaks(tally: DataFrame, count: int = 5) -> DataFrame:
    """Find streaks of consecutive months in which a merchant ranks in a city's top ``count``."""
    # Gaps and islands: month index minus row number is constant within a streak, so it identifies it.
    window = Window.partitionBy("city_id", "merchant").orderBy("month_start")
    return (
        get_monthly_top_merchants(tally, count)
        .withColumn("run", month_index("month_start") - row_number().over(window))
        .groupBy("city_id", "merchant", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.min("position").alias("best_rank"),
            money_sum("revenue").alias("revenue"),
        )
        .drop("run")
    )


def monthly_growth(tally: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios and cumulative revenue per merchant ID."""
    window = Window.partitionBy("merchant_id").orderBy("month")

    def compute_growth_ratio(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            window.rangeBetween(-lag_months, -lag_months)
        )
        return try_divide("revenue", prior_revenue)

    return (
        roll_up(tally, "merchant_id", "month_start")
        .withColumn("month", month_index("month_start"))
        .select(
            "merchant_id",
            "month_start",
            "revenue",
            compute_growth_ratio(1).alias("month_ratio"),
            compute_growth_ratio(12).alias("year_ratio"),
            F.sum("revenue").over(window).alias("running_revenue"),
        )
    )


def trailing_activity(
    tally: DataFrame,
    merchants: DataFrame,
    as_of: date,
    lookback_months: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Compute trailing monthly averages for each ID in ``merchants``, using full months before ``as_of``."""
    end_date = lit(as_of.replace(day=1))

    def is_in_lookback(months: int) -> Column:
        return col("month_start") >= add_months(end_date, -months)

    def summarize_activity(months: int) -> Column:
        sales_count = F.sum(
            when(is_in_lookback(months), col("sales_count")).otherwise(0)
        )
        return struct(
            lit(months).alias("lag_months"),
            (money_sum("revenue", where=is_in_lookback(months)) / months).alias(
                "avg_monthly_revenue"
            ),
            (sales_count / months).alias("avg_monthly_sales"),
            count_if(is_in_lookback(months)).cast("int").alias("active_months"),
        )

    # Filter on purchase_date rather than the derived month to allow predicate pushdown.
    start_ts, end_ts = (
        day.cast("timestamp_ntz")
        for day in (add_months(end_date, -max(lookback_months)), end_date)
    )
    recent_sales = tally.filter(
        (col("purchase_date") >= start_ts) & (col("purchase_date") < end_ts)
    )
    merchant_ids = merchants.select("merchant_id").dropna().distinct()
    return (
        merchant_ids.join(
            roll_up(recent_sales, "merchant_id", "month_start"), "merchant_id", "left"
        )
        .groupBy("merchant_id")
        .agg(array(*map(summarize_activity, lookback_months)).alias("periods"))
        .select("merchant_id", inline("periods"))
    )
