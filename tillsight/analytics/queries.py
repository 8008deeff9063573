"""Named analytical queries. Each takes a Spark session and a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillsight.analytics import (
    baskets,
    customers,
    estimates,
    installments,
    markets,
    merchants,
    networks,
    payments,
)
from tillsight.analytics.questions import MONTH_CITY_KEY
from tillsight.analytics.tally import (
    to_sales_aggregate,
    aggregate_by_merchant,
    aggregate_sales,
)
from tillsight.quality.merchants import merchant_names
from tillsight.quality.rules import STANDARD_RULES
from tillsight.quality.sales import payment_attempts
from tillsight.sources.readers import DataDirectory

# Default ``as_of`` date: the first day after the historical data ends.
REPORTING_DATE = date(2024, 1, 1)


def _load_sales_aggregate(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    return aggregate_sales(DataDirectory(spark, data_dir).transactions, *dimensions)


def _load_merchant_aggregate(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    data = DataDirectory(spark, data_dir)
    sales_agg = aggregate_sales(data.transactions, *dimensions)
    return aggregate_by_merchant(sales_agg, merchant_names(data.merchants), *dimensions)


def _load_sales_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales for duplicate-insensitive queries, skipping the costly deduplication shuffle."""
    return DataDirectory(spark, data_dir).transactions.filter(STANDARD_RULES.is_sale())


def city_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each category in each city relative to the overall market."""
    return markets.category_lift(_load_sales_aggregate(spark, data_dir, "category"))


def city_category_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between city and category with chi-square and its effect size."""
    return markets.category_association(
        _load_sales_aggregate(spark, data_dir, "category")
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, sales and customers with subtotals by category, city, state and market."""
    return markets.compute_revenue_rollup(
        _load_sales_aggregate(spark, data_dir, "state_id", "category")
    )


def city_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration per city and month to find opportunities for new merchants."""
    return markets.compute_market_concentration(
        _load_merchant_aggregate(spark, data_dir, *MONTH_CITY_KEY)
    )


def opening_hours_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest opening hours that cover 80% of revenue per city and category."""
    return markets.opening_hours(_load_sales_aggregate(spark, data_dir, "category"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down category revenue by weekday and hour, for planning closing days and shifts."""
    return markets.compute_weekly_seasonality(
        _load_sales_aggregate(spark, data_dir, "category")
    )


def daily_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a city's revenue exceeded twice its mean over the previous four weeks."""
    return markets.detect_revenue_spikes(_load_sales_aggregate(spark, data_dir))


def unnamed_merchant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List merchants whose missing name falls back to their ID, with the affected revenue."""
    data = DataDirectory(spark, data_dir)
    return merchants.unnamed_revenue(aggregate_sales(data.transactions), data.merchants)


def merchant_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where grouping by name merges multiple merchant IDs."""
    data = DataDirectory(spark, data_dir)
    return merchants.name_collisions(aggregate_sales(data.transactions), data.merchants)


def merchant_location_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's primary city by sales with its city on record."""
    data = DataDirectory(spark, data_dir)
    return merchants.check_merchant_locations(
        aggregate_sales(data.transactions), data.merchants
    )


def top_merchant_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the consecutive months each merchant ranked in a city's top five."""
    return merchants.find_top_merchant_streaks(
        _load_merchant_aggregate(spark, data_dir, *MONTH_CITY_KEY)
    )


def merchant_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per merchant."""
    return merchants.monthly_growth(_load_sales_aggregate(spark, data_dir))


def merchant_trailing_activity(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Summarize the trailing 3, 6 and 12 months per listed merchant, even those with no sales."""
    data = DataDirectory(spark, data_dir)
    return merchants.trailing_activity(
        aggregate_sales(data.transactions), data.merchants, as_of
    )


def new_merchant_advice_by_subsector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend where, what and when a new merchant should sell per subsector, with the margin."""
    return installments.recommend_by_subsector(
        _load_sales_aggregate(spark, data_dir, "category", "subsector_id")
    )


def installment_margin_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit by plan length, compounding the default risk with each installment."""
    return installments.compounded_margin(_load_sales_aggregate(spark, data_dir))


def installment_limit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the longest installment plan worth offering in each category."""
    return installments.evaluate_installment_limits(
        _load_sales_aggregate(spark, data_dir, "category")
    )


def installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's collection schedule, default losses and outstanding balance."""
    return installments.receivables(_load_sales_aggregate(spark, data_dir))


def merchant_installment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's default losses and the cash revenue needed to replace its plans."""
    return installments.profit_by_merchant(
        _load_merchant_aggregate(spark, data_dir, "installments")
    )


def customer_value_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(_load_sales_aggregate(spark, data_dir), as_of)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention and spend for each month after the first purchase."""
    return customers.cohort_retention(_load_sales_aggregate(spark, data_dir))


def frequent_subsector_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of subsectors in customers' monthly purchases."""
    return baskets.find_frequent_itemsets(
        _load_sales_aggregate(spark, data_dir, "subsector_id")
    )


def merchant_denial_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the denial rate and denied amount per merchant, compared with the overall rate."""
    return payments.denial_rates(
        payment_attempts(DataDirectory(spark, data_dir).transactions)
    )


def denied_sale_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each denied payment was lost or recovered by an approved retry."""
    return payments.find_recovered_denials(
        payment_attempts(DataDirectory(spark, data_dir).transactions)
    )


def near_duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges that deduplication misses because timestamps differ slightly."""
    return payments.repeated_charges(_load_sales_aggregate(spark, data_dir))


def merchant_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchant IDs into businesses by shared owners and names."""
    return networks.identity_clusters(DataDirectory(spark, data_dir).merchants)


def merchant_shared_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each merchant's top five competitors or partners by customer overlap."""
    return networks.shared_customers(_load_sales_with_duplicates(spark, data_dir))


def merchant_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchants by inbound customer traffic from other merchants."""
    return networks.flow_rank(_load_sales_with_duplicates(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct customer counts per city."""
    return estimates.estimate_distinct_customers(
        to_sales_aggregate(_load_sales_with_duplicates(spark, data_dir))
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active customers per state and day over a trailing 28-day window."""
    return estimates.estimate_rolling_active_customers(
        _load_sales_aggregate(spark, data_dir, "state_id")
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the sale amount per state and category."""
    return estimates.estimate_ticket_quantiles(
        _load_sales_aggregate(spark, data_dir, "state_id", "category")
    )


def approx_popular_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that account for at least 1% of a city's sales."""
    return estimates.find_heavy_hitter_merchants(_load_sales_aggregate(spark, data_dir))
