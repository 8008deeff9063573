"""Named queries that audit the payments. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.analytics.tally import aggregate_sales
from tillsight.audits import distortions, feed, raw_rows, thresholds
from tillsight.quality.sales import sales_of_any_amount, select_sales
from tillsight.sources.readers import DataDirectory


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataDirectory(spark, data_dir).transactions


def quality_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each quality rule rejects, alone and in combination with other rules."""
    return raw_rows.rule_overlap(_load_transactions(spark, data_dir))


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and skew in each column of the raw payments."""
    return raw_rows.column_profile(_load_transactions(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments with conflicting duplicates, where it matters which record is kept."""
    return raw_rows.key_conflicts(_load_transactions(spark, data_dir))


def amount_bound_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the sales and revenue each candidate amount would reject as a lower or upper bound."""
    return thresholds.preview_bounds(
        sales_of_any_amount(_load_transactions(spark, data_dir))
    )


def amount_fences_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper IQR fence on amounts per category and summarize the outliers above it."""
    return thresholds.quartile_fences(
        select_sales(_load_transactions(spark, data_dir), "category")
    )


def iterative_amount_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount bounds per category by sigma clipping until no outliers remain."""
    return thresholds.compute_sigma_clipped_bounds(
        select_sales(_load_transactions(spark, data_dir), "category")
    )


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales whose state is not their city's most frequent one."""
    return distortions.state_conflicts(
        aggregate_sales(_load_transactions(spark, data_dir), "state_id")
    )


def repair_missing_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the state from the city for sales quarantined only for a missing state."""
    return distortions.repair_states(_load_transactions(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a category in the results, with the revenue of each."""
    return distortions.spelling_variants(
        aggregate_sales(_load_transactions(spark, data_dir), "category")
    )


def date_only_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much sales with date-only timestamps inflate the midnight hour."""
    return distortions.date_only_sales(
        aggregate_sales(_load_transactions(spark, data_dir), "category")
    )


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving sales per lateness threshold, to help decide when to close a period."""
    return feed.measure_lateness(DataDirectory(spark, data_dir).feed)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between feed and historical sales to detect upstream changes."""
    data = DataDirectory(spark, data_dir)
    dimensions = ("state_id", "category")
    return feed.measure_drift(
        aggregate_sales(data.transactions, *dimensions),
        aggregate_sales(data.feed, *dimensions),
    )
