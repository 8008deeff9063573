"""Approximate aggregations using mergeable sketches of a few KB per group, at any sales volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

# 2^13 registers give a distinct count with a standard error of about 1.2%.
HLL_PRECISION = 13


def _customer_sketch() -> Column:
    """Build an HLL sketch of customer IDs, hashed first because the sketch ignores empty strings."""
    customer_hash = when(isnotnull("customer_id"), xxhash64("customer_id"))
    return hll_sketch_agg(customer_hash, HLL_PRECISION).alias("sketch")


def estimate_distinct_customers(tally: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and month, and per city overall (null ``month_start``).

    Duplicates do not affect the result, so the input needs no deduplication and only sketches
    are shuffled.
    """
    group_cols = ["city_id", "month_start"]
    monthly_sketches = tally.groupBy(*group_cols).agg(_customer_sketch())
    grouped = monthly_sketches.groupingSets([group_cols, ["city_id"]], *group_cols)
    return grouped.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate")
    )


def estimate_rolling_active_customers(
    tally: DataFrame, window_days: int = 28
) -> DataFrame:
    """Estimate active customers per state over the ``window_days`` ending on each date with sales."""
    daily_sketches = tally.groupBy("state_id", "sale_date").agg(
        F.sum("sales_count").alias("sales_count"), _customer_sketch()
    )
    state_window = Window.partitionBy("state_id").orderBy(unix_date("sale_date"))
    merged_sketch = hll_union_agg("sketch").over(
        state_window.rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumn(
        "active_estimate", hll_sketch_estimate(merged_sketch)
    ).drop("sketch")


def estimate_ticket_quantiles(
    sales: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Return observed amounts within ``rank_error`` of p50, p90 and p99 per state and category."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "purchase_amount", list(probabilities.values()), round(1 / rank_error)
    )
    return sales.groupBy("state_id", "category").agg(
        count("*").alias("sales_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def find_heavy_hitter_merchants(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return merchant IDs estimated to account for at least ``min_share`` of a city's sales.

    A frequent-items sketch with ``20 / min_share`` counters never underestimates, so filtering at
    ``min_share`` gives no false negatives. It overestimates by less than ``min_share / 5``, so no
    merchant with a true share below ``min_share / 2`` is returned.
    """
    max_items_tracked = round(20 / min_share)
    k = round(2 / min_share)
    top_merchants = call_function(
        "approx_top_k", col("merchant_id"), lit(k), lit(max_items_tracked)
    )
    return (
        sales.groupBy("city_id")
        .agg(top_merchants.alias("leaders"), count("*").alias("city_sales"))
        .select(
            "city_id",
            inline("leaders").alias("merchant_id", "sales_estimate"),
            "city_sales",
        )
        .filter(col("sales_estimate") / col("city_sales") >= min_share)
    )
