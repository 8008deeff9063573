"""Estimate whether a merchant's revenue uplift from accepting installments covers default losses.

Directly comparing merchants with and without installments would mostly measure selection bias.
Instead, each merchant's revenue is compared before and after sign-up, with the merchants in its
subsector that never sign up as the control group. If p is the share of control revenue earned
before the sign-up date, the multiplicative effect of signing up on revenue is::

    sum(revenue after * p) / sum(revenue before * (1 - p))

This is a difference-in-differences estimator with Mantel-Haenszel pooling. No sales or merchants
need to be filtered out: a sign-up outside the observed sales period automatically has zero weight.
It assumes parallel trends: without signing up, a merchant would have grown as its subsector did.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    grouping,
    isnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.analytics.installments import (
    STANDARD_TERMS,
    CreditTerms,
    is_installment_plan,
)
from tillsight.functions.money import money_sum
from tillsight.operators.joins import lookup
from tillsight.operators.ranking import argmax
from tillsight.storage.scratch import materialize

# Number of merchant folds for the leave-one-fold-out jackknife confidence interval.
FOLDS = 10
# Student's t critical value for 95% confidence with FOLDS - 1 degrees of freedom.
T_95 = 2.262
# Minimum number of merchants in each of the treatment and control groups for a verdict.
MIN_SAMPLE_SIZE = 10

MEASURES = ("revenue", "sales_count")


def estimate_volume_uplift(
    sales_agg: DataFrame, agreements: DataFrame, terms: CreditTerms = STANDARD_TERMS
) -> DataFrame:
    """Estimate revenue ``uplift`` with a 95% confidence interval and compare it to break-even.

    Returns one row per subsector and an overall row with ``level`` "total". Each merchant with
    sales is assigned to the subsector with most of its sales and counted as cash-only or signed up.
    ``uncompared_merchants`` counts signed-up merchants whose control group lacks sales on one or
    both sides of the sign-up date. ``sales_uplift`` is the same estimate for the sales count.
    ``break_even_uplift`` is the uplift needed to offset defaults on ``plan_share``, the share of
    post-sign-up revenue paid in installments.

    ``verdict`` is ``pays`` or ``does_not_pay`` if the interval is entirely above or below
    break-even, ``inconclusive`` otherwise, and ``too_few`` if there are not enough merchants.
    """
    estimates = _jackknife_estimates(_aggregate_daily_sales(sales_agg, agreements))
    is_full_sample = col("left_out") == FOLDS
    replicates = when(~is_full_sample, log("revenue_ratio"))
    std_err = when(
        count(replicates) == FOLDS, stddev_pop(replicates) * math.sqrt(FOLDS - 1)
    )
    metric_columns = estimates.drop("left_out", "subsector_id", "level").columns
    pooled = estimates.groupBy("level", "subsector_id").agg(
        *(
            F.max(when(is_full_sample, col(name))).alias(name)
            for name in metric_columns
        ),
        exp(T_95 * std_err).alias("leeway"),
    )

    ratio = col("revenue_ratio")
    margin = terms.margin(col("plan_share"))
    ci_lower = ratio / col("leeway")
    ci_upper = ratio * col("leeway")
    break_even_ratio = when(margin > 0, terms.gross_margin / margin).when(
        margin <= 0, math.inf
    )
    treated_count = col("signed_up_merchants") - col("uncompared_merchants")
    verdict = (
        when(least(treated_count, "cash_only_merchants") < MIN_SAMPLE_SIZE, "too_few")
        .when(ci_lower > break_even_ratio, "pays")
        .when(ci_upper < break_even_ratio, "does_not_pay")
        .otherwise("inconclusive")
    )
    return pooled.select(
        "level",
        "subsector_id",
        "cash_only_merchants",
        "signed_up_merchants",
        "uncompared_merchants",
        (col("sales_count_ratio") - 1).alias("sales_uplift"),
        (ratio - 1).alias("uplift"),
        (ci_lower - 1).alias("uplift_low"),
        (ci_upper - 1).alias("uplift_high"),
        "plan_share",
        (break_even_ratio - 1).alias("break_even_uplift"),
        verdict.alias("verdict"),
    )


def _aggregate_daily_sales(sales_agg: DataFrame, agreements: DataFrame) -> DataFrame:
    """Sum control sales by sale date and treated sales by sign-up date, per subsector and fold."""
    sales = materialize(
        sales_agg.select(
            "merchant_id", "subsector_id", "sale_date", "installments", *MEASURES
        )
    )
    signup_dates = agreements.groupBy("merchant_id").agg(
        F.min("accepts_from").cast("date").alias("signed_on")
    )
    merchants = materialize(
        sales.groupBy("merchant_id", "subsector_id")
        .agg(F.sum("sales_count").alias("sales"))
        .groupBy("merchant_id")
        .agg(argmax("subsector_id", col("sales")).alias("subsector_id"))
        .join(signup_dates, "merchant_id", "left")
        .withColumn("fold", pmod(xxhash64("merchant_id"), lit(FOLDS)))
    )
    is_control = isnull("signed_on")
    is_after = col("sale_date") >= col("signed_on")
    group_conditions = {"peers": is_control, "before": ~is_after, "after": is_after}
    daily_sales = (
        lookup(sales.drop("subsector_id"), merchants, "merchant_id")
        .groupBy(
            "subsector_id", "fold", coalesce("signed_on", "sale_date").alias("day")
        )
        .agg(
            money_sum("revenue", where=is_after & is_installment_plan()).alias(
                "plan_revenue"
            ),
            *(
                money_sum(measure, where=condition).alias(f"{measure}_{group}")
                for measure in MEASURES
                for group, condition in group_conditions.items()
            ),
        )
    )
    group_sizes = merchants.groupBy(
        "subsector_id", "fold", col("signed_on").alias("day")
    ).agg(
        count_if(is_control).alias("cash_only"),
        count_if(~is_control).alias("signed_up"),
    )
    return daily_sales.unionByName(group_sizes, allowMissingColumns=True)


def _jackknife_estimates(daily_sales: DataFrame) -> DataFrame:
    """Compute subsector and overall ratios with each fold ``left_out`` and on the full sample."""
    sums = [zeroifnull(F.sum(name)).alias(name) for name in daily_sales.columns[3:]]
    subsector_window = Window.partitionBy("left_out", "subsector_id")

    def control_share_before(measure: str) -> Column:
        control = F.sum(f"{measure}_peers")
        prior_window = subsector_window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1
        )
        full_window = prior_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return try_divide(
            zeroifnull(control.over(prior_window)), control.over(full_window)
        )

    def pooled_ratio(measure: str) -> Column:
        before, after, share = (
            col(f"{measure}_{part}") for part in ("before", "after", "share")
        )
        return try_divide(
            F.sum(when(is_comparable, after * share)),
            F.sum(when(is_comparable, before * (1 - share))),
        )

    is_comparable = (col("sales_count_share") > 0) & (col("sales_count_share") < 1)
    uncompared_count = when(is_comparable, 0).otherwise(col("signed_up"))
    return (
        daily_sales.withColumn("left_out", explode(sequence(lit(0), lit(FOLDS))))
        .filter(col("fold") != col("left_out"))
        .groupBy("left_out", "subsector_id", "day")
        .agg(*sums)
        .withColumns(
            {f"{measure}_share": control_share_before(measure) for measure in MEASURES}
        )
        .groupingSets(
            [["left_out", "subsector_id"], ["left_out"]], "left_out", "subsector_id"
        )
        .agg(
            when(grouping("subsector_id") == 1, "total")
            .otherwise("subsector")
            .alias("level"),
            F.sum("cash_only").alias("cash_only_merchants"),
            F.sum("signed_up").alias("signed_up_merchants"),
            F.sum(uncompared_count).alias("uncompared_merchants"),
            try_divide(F.sum("plan_revenue"), F.sum("revenue_after")).alias(
                "plan_share"
            ),
            *(pooled_ratio(measure).alias(f"{measure}_ratio") for measure in MEASURES),
        )
    )
