"""Category mix, seasonality and market concentration from pre-aggregated sales (``tally``).

Window functions run only on aggregated rows, so their input size is bounded by the number of
locations, categories and time periods rather than by sales volume.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    least,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    weekday,
    when,
)

from tillsight.analytics.questions import MONTH_CITY_KEY
from tillsight.analytics.tally import roll_up
from tillsight.functions.money import money_sum, to_cents
from tillsight.operators.ranking import top_per_group

HOURS_PER_DAY = 24


def _contingency_table(tally: DataFrame) -> DataFrame:
    """Count sales per city and category, with city, category and grand totals."""
    counts = roll_up(tally, "city_id", "category").drop("revenue")
    total_sales = F.sum("sales_count")
    return counts.withColumns(
        {
            "city_sales": total_sales.over(Window.partitionBy("city_id")),
            "category_sales": total_sales.over(Window.partitionBy("category")),
            "market_sales": counts.agg(total_sales).scalar(),
        }
    )


def category_lift(tally: DataFrame) -> DataFrame:
    """Compute lift as a category's share of city sales divided by its share of all sales."""
    city_share = col("sales_count") / col("city_sales")
    market_share = col("category_sales") / col("market_sales")
    return _contingency_table(tally).select(
        "city_id",
        "category",
        "sales_count",
        city_share.alias("city_share"),
        market_share.alias("market_share"),
        (city_share / market_share).alias("lift"),
    )


def category_association(tally: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square for city and category, with Cramer's V as the effect size.

    A pair with no sales contributes exactly its expected count. These pairs are not materialized:
    their combined contribution per city is derived from the totals of its missing categories.
    """
    market_sales = col("market_sales")
    city_weight = col("city_sales") / market_sales
    expected = city_weight * col("category_sales")
    observed_pairs_term = F.sum((col("sales_count") - expected) ** 2 / expected)
    missing_pairs_term = city_weight * (market_sales - F.sum("category_sales"))
    first_city = F.min("city_id").over(Window.partitionBy("category"))
    city_stats = (
        _contingency_table(tally)
        .withColumn("first_city", first_city)
        .groupBy("city_id", "city_sales", "market_sales")
        .agg(
            (observed_pairs_term + missing_pairs_term).alias("chi_square"),
            count_if(col("first_city") == col("city_id")).alias("new_categories"),
        )
    )
    totals = city_stats.agg(
        F.sum("city_sales").alias("sales_count"),
        count("*").alias("city_count"),
        F.sum("new_categories").alias("category_count"),
        F.sum("chi_square").alias("chi_square"),
    ).fillna(0)
    min_dof = least("city_count", "category_count") - 1
    chi_square = when(min_dof > 0, col("chi_square"))
    cramers_v = sqrt(
        try_divide(chi_square, col("sales_count") * min_dof.cast("double"))
    )
    return totals.withColumns({"chi_square": chi_square, "cramers_v": cramers_v})


def compute_revenue_rollup(tally: DataFrame) -> DataFrame:
    """Roll up revenue, sales and exact distinct customers by state, city and category."""
    rollup_cols = ("state_id", "city_id", "category")
    level = (
        when(grouping("state_id") == 1, "total")
        .when(grouping("city_id") == 1, "state")
        .when(grouping("category") == 1, "city")
        .otherwise("category")
    )
    customer_totals = roll_up(tally, *rollup_cols, "customer_id")
    rollup_totals = customer_totals.rollup(*rollup_cols).agg(
        level.alias("level"),
        money_sum("revenue").alias("revenue"),
        F.sum("sales_count").alias("sales_count"),
        count_distinct("customer_id").alias("customer_count"),
    )
    return rollup_totals.filter(col("sales_count") > 0).select(
        "level", *rollup_cols, "revenue", "sales_count", "customer_count"
    )


def compute_market_concentration(tally: DataFrame) -> DataFrame:
    """Compute the top five merchants' revenue share and the Herfindahl index per month and city."""
    merchant_revenue = roll_up(tally, *MONTH_CITY_KEY, "merchant").drop("sales_count")
    revenue = col("revenue")
    market_totals = merchant_revenue.groupBy(*MONTH_CITY_KEY).agg(
        money_sum(revenue).alias("revenue"),
        count("*").alias("merchant_count"),
        F.sum(revenue * revenue).alias("squares"),
    )
    top5_revenue = (
        top_per_group(merchant_revenue, MONTH_CITY_KEY, [revenue.desc()], 5)
        .groupBy(*MONTH_CITY_KEY)
        .agg(money_sum(revenue).alias("leading_revenue"))
    )
    return market_totals.join(top5_revenue, list(MONTH_CITY_KEY)).select(
        *MONTH_CITY_KEY,
        revenue,
        "merchant_count",
        try_divide("leading_revenue", revenue).alias("top5_share"),
        try_divide("squares", revenue * revenue).alias("concentration"),
    )


def opening_hours(tally: DataFrame, coverage: Fraction = Fraction(4, 5)) -> DataFrame:
    """Find the shortest daily interval with at least ``coverage`` of revenue per city and category.

    Ties are broken by highest revenue, then earliest opening hour.
    """
    cumulative = col("running")
    scaled_target = col("cents") * coverage.numerator

    def find_min_duration(open_hour: Column) -> Column:
        below_target = F.filter(
            F.slice(cumulative, open_hour + 2, HOURS_PER_DAY),
            lambda closing_total: (closing_total - cumulative[open_hour])
            * coverage.denominator
            < scaled_target,
        )
        return size(below_target) + 1

    def build_sort_key(duration: Column, open_hour: Column) -> Column:
        missed_cents = col("cents") - (
            cumulative[open_hour + duration] - cumulative[open_hour]
        )
        return struct(
            duration.alias("length"),
            missed_cents.alias("forgone"),
            open_hour.alias("opening"),
        )

    durations = transform(sequence(lit(0), lit(HOURS_PER_DAY - 1)), find_min_duration)
    candidates = transform(durations, build_sort_key)
    best = col("best")
    return (
        _cumulative_hourly_cents(tally)
        .withColumn("best", array_min(candidates))
        .select(
            "city_id",
            "category",
            best["opening"].alias("open_hour"),
            ((best["opening"] + best["length"]) % HOURS_PER_DAY).alias("close_hour"),
            best["length"].alias("hours_open"),
            ((col("cents") - best["forgone"]) / 100).alias("covered_revenue"),
        )
    )


def _cumulative_hourly_cents(tally: DataFrame) -> DataFrame:
    """Compute total ``cents`` and the cumulative sum before each hour, per city and category.

    The ``running`` array covers two days so that intervals can cross midnight.
    """
    prefix_sums = [
        expr(f"sum(if(hour < {hour}, cents, 0))") for hour in range(HOURS_PER_DAY)
    ]
    next_day_sums = transform("running", lambda prefix_sum: prefix_sum + col("cents"))
    return (
        roll_up(tally, "city_id", "category", "hour")
        .withColumn("cents", to_cents("revenue"))
        .groupBy("city_id", "category")
        .agg(array(*prefix_sums).alias("running"), F.sum("cents").alias("cents"))
        .withColumn("running", concat("running", next_day_sums))
    )


def detect_revenue_spikes(
    tally: DataFrame, window_days: int = 28, min_active_days: int = 14, factor: int = 2
) -> DataFrame:
    """Return days when a city's revenue exceeds ``factor`` times its trailing daily average.

    The average covers the preceding ``window_days``, counting days without sales as zero. Windows
    with fewer than ``min_active_days`` of sales have no usable baseline and are excluded.
    """
    window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-window_days, -1)
    )
    cents = col("cents")
    recent_cents = col("recent_cents")
    return (
        roll_up(tally, "city_id", "sale_date")
        .withColumn("cents", to_cents("revenue"))
        .withColumns(
            {
                "recent_cents": F.sum(cents).over(window),
                "active_days": count("*").over(window),
            }
        )
        .filter(
            (col("active_days") >= min_active_days)
            & (cents * window_days > recent_cents * factor)
        )
        .select(
            "city_id",
            "sale_date",
            (cents / 100).alias("revenue"),
            "sales_count",
            (recent_cents / (100 * window_days)).alias("baseline"),
            try_divide(cents * window_days, recent_cents).alias("ratio"),
        )
    )


def compute_weekly_seasonality(tally: DataFrame) -> DataFrame:
    """Compute each category's revenue and revenue share by weekday (Monday = 1) and hour."""
    with_weekday = tally.withColumn("weekday", weekday("sale_date") + 1)
    category_revenue = F.sum("revenue").over(Window.partitionBy("category"))
    hourly_totals = roll_up(with_weekday, "category", "weekday", "hour")
    return hourly_totals.withColumn(
        "week_share", try_divide("revenue", category_revenue)
    )
