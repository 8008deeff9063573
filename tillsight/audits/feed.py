"""Audits of the feed for late-arriving records and drift from the historical data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    ifnull,
    least,
    length,
    lit,
    log,
    when,
)

from tillsight.audits.thresholds import preview_bounds
from tillsight.functions.clock import seconds_between
from tillsight.operators.ranking import argmax
from tillsight.quality.rules import BUSINESS_KEY, STANDARD_RULES, QualityRules

# Lateness thresholds from 15 minutes to 90 days.
CANDIDATE_DELAY_HOURS = (0.25, 1, 6, 24, 3 * 24, 7 * 24, 30 * 24, 90 * 24)

# Additive smoothing, so that a value missing from one dataset still has a nonzero share.
SMOOTHING = 0.5


def measure_lateness(
    feed: DataFrame,
    delay_hours: Sequence[float] = CANDIDATE_DELAY_HOURS,
    rules: QualityRules = STANDARD_RULES,
) -> DataFrame:
    """Summarize on-time and late sales per lateness threshold, based on first arrival time."""
    delays = (
        feed.filter(rules.is_sale())
        .groupBy(*BUSINESS_KEY)
        .agg(F.min("received_at").alias("received_at"))
        .withColumn("delay", seconds_between("purchase_date", "received_at") / 3600)
    )
    return preview_bounds(delays, "delay", delay_hours).toDF(
        "waiting_hours", "timely_sales", "timely_revenue", "late_sales", "late_revenue"
    )


def measure_drift(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Measure distribution drift per attribute between two row-level sales aggregates.

    ``stability_index`` is the population stability index (PSI): by convention, below 0.1 is stable
    and above 0.25 is significant drift. ``rising_value`` is the value whose share grew most. Both
    are null if either dataset has no sales.
    """
    attributes = {
        "category": col("category"),
        "state_id": col("state_id"),
        "installments": col("installments"),
        "hour": col("hour"),
        "amount_digits": length(floor("purchase_amount")),
    }
    string_cols = [
        ifnull(expr.cast("string"), lit("null")) for expr in attributes.values()
    ]
    sales = history.select(lit(False), *string_cols).union(
        feed.select(lit(True), *string_cols)
    )

    def smoothed_share(condition: Column) -> Column:
        smoothed_count = count_if(condition) + SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("attribute")
        )

    is_feed = col("is_new")
    share_delta = col("after") - col("before")
    both_have_sales = least(F.sum("history_sales"), F.sum("feed_sales")) > 0
    metrics = {
        "stability_index": F.sum(share_delta * log(col("after") / col("before"))),
        "rising_value": argmax("value", share_delta),
        "share_gained": F.max(share_delta),
    }
    return (
        sales.toDF("is_new", *attributes)
        .unpivot("is_new", list(attributes), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(
            count_if(~is_feed).alias("history_sales"),
            count_if(is_feed).alias("feed_sales"),
            smoothed_share(~is_feed).alias("before"),
            smoothed_share(is_feed).alias("after"),
        )
        .groupBy("attribute")
        .agg(
            F.sum("history_sales").alias("history_sales"),
            F.sum("feed_sales").alias("feed_sales"),
            *(
                when(both_have_sales, metric).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
