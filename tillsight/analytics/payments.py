"""Analysis of denied payments, retries and duplicate charges."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, try_divide

from tillsight.functions.clock import HOUR, seconds_between
from tillsight.functions.money import money_sum
from tillsight.operators.timeline import with_next_match, find_event_runs
from tillsight.quality.rules import BUSINESS_KEY
from tillsight.storage.scratch import ScratchTable

PURCHASE_KEY = ("customer_id", "merchant_id", "purchase_amount")


def denial_rates(attempts: DataFrame) -> DataFrame:
    """Compute each merchant ID's denial rate, denied amount and ratio to the overall denial rate."""
    is_denied = col("is_denied")
    merchant_stats = ScratchTable(
        attempts.groupBy("merchant_id").agg(
            count("*").alias("attempts"),
            count_if(is_denied).alias("denied_count"),
            (count_if(is_denied) / count("*")).alias("denial_rate"),
            money_sum("purchase_amount", where=is_denied).alias("denied_amount"),
        ),
        overall_rate=try_divide(F.sum("denied_count"), F.sum("attempts")),
    )
    overall_rate = lit(merchant_stats.metrics["overall_rate"]).cast("double")
    return merchant_stats.rows.withColumn(
        "rate_ratio", try_divide("denial_rate", overall_rate)
    )


def find_recovered_denials(
    attempts: DataFrame, retry_window: timedelta = HOUR
) -> DataFrame:
    """Return each denied attempt with the time of its next approved retry, if any.

    A retry has the same customer, merchant and amount and occurs within ``retry_window``.
    """
    is_approved = ~col("is_denied")
    candidates = attempts.filter(col("is_denied") | isnotnull("customer_id"))
    return with_next_match(
        candidates, PURCHASE_KEY, "purchase_date", is_approved, retry_window
    ).select(
        *BUSINESS_KEY,
        col("matched_at").alias("recovered_at"),
        seconds_between("purchase_date", "matched_at").alias("wait_seconds"),
    )


def repeated_charges(
    sales: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find runs of sales with the same customer, merchant and amount, with gaps of at most ``max_gap``."""
    return find_event_runs(
        sales.dropna(subset="customer_id"), PURCHASE_KEY, "purchase_date", max_gap
    ).select(
        *PURCHASE_KEY,
        "first_at",
        "last_at",
        col("events").alias("charges"),
        ((col("events") - 1) * col("purchase_amount")).alias("excess_amount"),
    )
