"""Audits of state, category and timestamp errors that distort the results.

The quality funnel accepts these values as is. These audits measure the revenue affected by values
that are likely wrong or could be imputed, so that a team can prioritize fixes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    desc,
    first,
    isnull,
    rank,
    struct,
    trim,
    try_divide,
    when,
)

from tillsight.analytics.tally import roll_up
from tillsight.functions.money import money_desc, money_sum
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import argmax
from tillsight.quality.rules import (
    BUSINESS_KEY,
    STANDARD_RULES,
    QualityRules,
    is_approved,
    is_complete,
)
from tillsight.storage.scratch import materialize


def state_conflicts(sales_agg: DataFrame) -> DataFrame:
    """Summarize sales whose state is not their city's most frequent one, per city and state."""
    city_window = Window.partitionBy("city_id")
    modal_state = first("state_id").over(
        city_window.orderBy(desc("sales_count"), "state_id")
    )
    city_share = col("sales_count") / F.sum("sales_count").over(city_window)
    return (
        roll_up(sales_agg, "city_id", "state_id")
        .select("city_id", "state_id", "sales_count", "revenue")
        .withColumns({"usual_state_id": modal_state, "city_share": city_share})
        .filter(col("state_id") != col("usual_state_id"))
    )


def spelling_variants(sales_agg: DataFrame) -> DataFrame:
    """Find categories that match a more frequent one, ignoring case, accents and space padding.

    Each variant is aggregated separately, so its sales are missing from ``usual_category``.
    """
    normalized = collate(trim("category"), "UNICODE_CI_AI")
    variant_window = Window.partitionBy(normalized).orderBy(
        desc("sales_count"), "category"
    )
    return (
        roll_up(sales_agg, "category")
        .withColumn("usual_category", first("category").over(variant_window))
        .filter(col("category") != col("usual_category"))
        .select("category", "usual_category", "sales_count", "revenue")
    )


def date_only_sales(sales_agg: DataFrame) -> DataFrame:
    """Measure how sales timestamped exactly at midnight inflate the 00:00 hour per category.

    Nearly all of them come from terminals that send a date without a time. ``hour_rank`` is that
    hour's rank by revenue, and ``corrected_rank`` is its rank with those sales excluded.
    """
    is_date_only = col("purchase_date") == col("sale_date").cast("timestamp_ntz")
    hourly_totals = sales_agg.groupBy("category", "hour").agg(
        F.sum(when(is_date_only, col("sales_count"))).alias("date_only_count"),
        money_sum("revenue", where=is_date_only).alias("date_only_revenue"),
        money_sum("revenue").alias("booked"),
        money_sum("revenue", where=~is_date_only).alias("timed"),
    )

    def rank_by(revenue_col: str) -> Column:
        return rank().over(
            Window.partitionBy("category").orderBy(money_desc(revenue_col))
        )

    return hourly_totals.select(
        "category",
        "date_only_count",
        "date_only_revenue",
        try_divide("date_only_revenue", "booked").alias("hour_share"),
        rank_by("booked").alias("hour_rank"),
        rank_by("timed").alias("corrected_rank"),
    ).filter(col("date_only_count") > 0)


def repair_states(
    transactions: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Impute the city's most frequent state for sales quarantined only for a missing state.

    Payments with a complete, approved duplicate already count as sales and are excluded.
    ``confidence`` is the share of the city's sales recorded under the imputed state.
    """
    is_candidate = is_complete(["merchant_id", "city_id"]) & is_approved()
    payments = (
        transactions.filter(
            is_candidate & rules.date_in_range() & rules.amount_in_range()
        )
        .groupBy(*BUSINESS_KEY)
        .agg(F.min("state_id").alias("state_id"))
    )
    # In a single pass, count sales per city and state and keep one row per payment with no state.
    missing_state_key = when(isnull("state_id"), struct(*BUSINESS_KEY)).alias("payment")
    location_counts = materialize(
        payments.groupBy("city_id", "state_id", missing_state_key).count()
    )

    by_city = location_counts.dropna(subset="state_id").groupBy("city_id")
    modal_states = by_city.agg(
        argmax("state_id", col("count")).alias("state_id"),
        (F.max("count") / F.sum("count")).alias("confidence"),
    )
    missing_state_payments = location_counts.filter(isnull("state_id")).select(
        "payment.*"
    )
    imputed = lookup(missing_state_payments, modal_states, "city_id", "inner")
    return imputed.select(*BUSINESS_KEY, "state_id", "confidence")
