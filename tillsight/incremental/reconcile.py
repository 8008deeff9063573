"""Reconcile feed deliveries against historical transactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from tillsight.functions.clock import interval, month_start
from tillsight.operators.joins import lookup
from tillsight.quality.rules import SORT_KEY, is_complete

ALLOWED_DELAY = timedelta(hours=24)


def is_late(max_delay: timedelta = ALLOWED_DELAY) -> Column:
    """Flag rows received more than ``max_delay`` after purchase. False if either time is null."""
    return (col("received_at") - interval(max_delay) > col("purchase_date")).eqNullSafe(
        True
    )


def audit_deliveries(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Count malformed, already known, resent, new and late rows per received date.

    A payment missing from ``history`` counts as new on its first receipt and as resent after that.
    Both sides are aggregated to one row per payment (and day) before the join, and only the months
    of history that appear in the feed are shuffled.
    """
    payment_key = struct(*SORT_KEY)
    receipts_df = feed.groupBy(
        when(is_complete(), payment_key).alias("payment"),
        col("received_at").cast("date").alias("received_date"),
    ).agg(count("*").alias("rows"), bool_and(is_late()).alias("late"))

    # Months have low cardinality, so they are safe to broadcast.
    months_df = broadcast(
        feed.select(month_start("purchase_date").alias("month")).distinct()
    )
    history_keys_df = (
        history.filter(is_complete())
        .join(months_df, month_start("purchase_date") == col("month"), "left_semi")
        .select(payment_key.alias("payment"), lit(True).alias("in_history"))
    )
    payment_status_df = (
        receipts_df.unionByName(history_keys_df, allowMissingColumns=True)
        .groupBy("payment")
        .agg(
            F.min("received_date").alias("first_date"),
            (count("in_history") > 0).alias("known"),
        )
        .dropna()
    )

    row_count = col("rows")
    is_known = col("known")
    is_new = ~is_known & (col("received_date") == col("first_date"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        lookup(receipts_df, payment_status_df, "payment")
        .groupBy("received_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_where(isnull("payment")).alias("malformed_rows"),
            count_rows_where(is_known).alias("in_history_rows"),
            (count_rows_where(~is_known) - count_if(is_new)).alias("resent_rows"),
            count_if(is_new).alias("new_rows"),
            count_if(is_new & col("late")).alias("late_rows"),
        )
    )
