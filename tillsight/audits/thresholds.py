"""Outlier thresholds for amounts: preview fixed bounds or estimate them per category.

Both estimation methods use a histogram of amounts. Its size depends on the number of distinct
prices rather than the number of sales, and the sales themselves are scanned only once.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from tillsight.functions.money import money_sum
from tillsight.operators.cumulative import exact_quantiles, histogram
from tillsight.operators.joins import lookup
from tillsight.storage.scratch import ScratchTable, materialize

# Zero, then a 1-2-5 series up to the point where a double loses cent precision.
CANDIDATE_BOUNDS = (
    0.0,
    *(step * 10.0**power for power in range(14) for step in (1, 2, 5)),
)

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}

# Prevents floating-point error from clipping sales in a category whose amounts are all equal.
LOG_TOLERANCE = 1e-9


def preview_bounds(
    sales: DataFrame,
    measure: str = "purchase_amount",
    bounds: Sequence[float] = CANDIDATE_BOUNDS,
) -> DataFrame:
    """Sum the sales and revenue up to and above each candidate ``bound`` on ``measure``.

    A lower bound would reject the former, and an upper bound the latter. Sales are first aggregated
    into buckets between the bounds, so all candidates are evaluated in one pass. Invalid amounts,
    such as NaN or infinity, count as sales but add no revenue.
    """
    is_valid_amount = F.abs("purchase_amount") <= CANDIDATE_BOUNDS[-1]
    bucket_index = expr(" + ".join(f"int({measure} > {bound!r}D)" for bound in bounds))
    buckets = sales.groupBy(bucket_index).agg(
        F.max(measure).alias("largest"),
        F.count("*").alias("sales"),
        money_sum("purchase_amount", where=is_valid_amount).alias("revenue"),
    )
    exploded = buckets.withColumn(
        "bound", explode(lit([float(bound) for bound in bounds]))
    )
    is_above = col("largest") > col("bound")
    agg_exprs = []
    for side, condition in (("up_to", ~is_above), ("above", is_above)):
        agg_exprs += [
            F.sum(when(condition, col("sales")).otherwise(0)).alias(f"sales_{side}"),
            money_sum("revenue", where=condition).alias(f"revenue_{side}"),
        ]
    return exploded.groupBy("bound").agg(*agg_exprs)


def quartile_fences(sales: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Compute exact quartiles and outlier totals above ``Q3 + iqr_multiplier * IQR`` per category."""
    amounts = materialize(histogram(sales, ["category"], "purchase_amount"))
    upper_fence = F.round(col("q3") + iqr_multiplier * (col("q3") - col("q1")), 2)
    quartiles = exact_quantiles(amounts, ["category"], "purchase_amount", QUARTILES)

    amount = col("purchase_amount")
    frequency = col("frequency")
    is_outlier = amount > col("upper_fence")
    return (
        lookup(amounts, quartiles.withColumn("upper_fence", upper_fence), "category")
        .groupBy("category", *QUARTILES, "upper_fence")
        .agg(
            F.sum(frequency).alias("sales_count"),
            F.sum(when(is_outlier, frequency).otherwise(0)).alias("outlier_count"),
            money_sum(amount * frequency, where=is_outlier).alias("outlier_revenue"),
        )
        .select(
            "category",
            "sales_count",
            *QUARTILES,
            "upper_fence",
            "outlier_count",
            "outlier_revenue",
        )
    )


def compute_sigma_clipped_bounds(
    sales: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute bounds per category by sigma clipping the log amounts until convergence.

    Each iteration drops sales more than ``num_stddevs`` standard deviations from the mean of those
    remaining. The retained amounts always form one interval, so the state is one row per category.
    """
    log_histogram = materialize(
        histogram(sales, ["category"], "purchase_amount").select(
            "category", log("purchase_amount").alias("log_amount"), "frequency"
        )
    )
    count = F.sum("frequency")
    initial_intervals = log_histogram.groupBy("category").agg(
        count.alias("sales_count"),
        (F.sum(col("log_amount") * col("frequency")) / count).alias("mean"),
        F.min("log_amount").alias("low"),
        F.max("log_amount").alias("high"),
    )

    def clip(intervals: DataFrame) -> ScratchTable:
        clipped = _clip_once(log_histogram, intervals, num_stddevs)
        return ScratchTable(clipped, unsettled=count_if("discards"))

    state = clip(initial_intervals)
    while state.metrics["unsettled"]:
        previous, state = state, clip(state.rows)
        previous.discard()

    return state.rows.select(
        "category",
        "kept_count",
        (col("sales_count") - col("kept_count")).alias("discarded_count"),
        exp(col("mean") - col("radius")).alias("lower_bound"),
        exp(col("mean") + col("radius")).alias("upper_bound"),
    )


def _clip_once(
    log_histogram: DataFrame, state: DataFrame, num_stddevs: float
) -> DataFrame:
    """Recompute the statistics within each category's current interval and narrow its bounds."""
    value = col("log_amount")
    weight = col("frequency")
    inliers = lookup(log_histogram, state, "category").filter(
        value.between(col("low"), col("high"))
    )

    # Center the moments on the previous mean to avoid catastrophic cancellation.
    offset = value - col("mean")
    mean_shift = F.sum(offset * weight) / F.sum(weight)
    variance = F.sum(offset * offset * weight) / F.sum(weight) - mean_shift * mean_shift
    stddev = when(F.min(value) < F.max(value), sqrt(greatest(variance, lit(0.0))))
    stats = inliers.groupBy("category", "sales_count").agg(
        F.sum(weight).alias("kept_count"),
        (F.min("mean") + mean_shift).alias("mean"),
        (num_stddevs * stddev.otherwise(0.0)).alias("radius"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    max_deviation = col("radius") + LOG_TOLERANCE
    low = col("mean") - max_deviation
    high = col("mean") + max_deviation
    return stats.withColumns(
        {
            "discards": (col("least") < low) | (col("greatest") > high),
            "low": greatest("least", low),
            "high": least("greatest", high),
        }
    )
