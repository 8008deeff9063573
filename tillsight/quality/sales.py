"""Deduplicate, filter and enrich raw payment rows.

Deduplication always runs map-side before the shuffle, so even a heavily duplicated row costs only
one shuffled row per task.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    count,
    expr,
    lit,
    struct,
)

from tillsight.operators.ranking import first_per_key
from tillsight.quality.merchants import store_merchant_names, with_merchant_name
from tillsight.quality.rules import (
    BUSINESS_KEY,
    DETAILS,
    SORT_KEY,
    STANDARD_RULES,
    UNKNOWN_CATEGORY,
    QualityRules,
    is_approved,
    is_complete,
)
from tillsight.sources.datasets import MERCHANTS, TRANSACTIONS
from tillsight.storage.run_log import log_event


def split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows, treating a null ``condition`` as non-matching."""
    return df.filter(condition), df.filter(~coalesce(condition, lit(False)))


def deduplicate(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return one unchanged row per business key, with the group's row count as ``copies``.

    Approved rows take precedence, so a denied duplicate never masks a sale. Columns in
    ``extra_keys`` are added to the deduplication key.
    """
    tiebreakers = (*DETAILS, "authorized_flag")
    nulls_last_exprs = [
        expr(sql) for name in tiebreakers for sql in (f"{name} IS NULL", name)
    ]
    # Grouping normalizes -0.0 to 0.0, so take the amount from the selected row as well.
    ranking_struct = struct(~is_approved(), *nulls_last_exprs, "purchase_amount")
    deduped_df = transactions.groupBy(*SORT_KEY, *extra_keys).agg(
        F.min(ranking_struct).alias("best"), count("*").alias("copies")
    )
    struct_fields = {*tiebreakers, "purchase_amount"}
    columns = [
        f"best.{name}" if name in struct_fields else name
        for name in TRANSACTIONS.columns
    ]
    return deduped_df.selectExpr(*columns, "copies")


def distinct_sales(
    transactions: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return one unchanged row for each valid, approved payment."""
    order_by = [asc_nulls_last(name) for name in DETAILS]
    return first_per_key(transactions.filter(rules.is_sale()), SORT_KEY, order_by)


def select_sales(
    transactions: DataFrame, *detail_cols: str, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return the business key and requested ``DETAILS`` of each sale, filling null categories.

    Values match ``distinct_sales``, but only the columns that can affect them are read and
    shuffled. Rows are sorted only if the required tiebreakers include a string column.
    """
    tiebreakers = DETAILS[
        : max((DETAILS.index(name) + 1 for name in detail_cols), default=0)
    ]
    approved_df = transactions.filter(rules.is_sale()).select(
        *BUSINESS_KEY, *tiebreakers
    )
    if not tiebreakers:
        return approved_df.distinct()
    if tiebreakers == ("state_id",):
        return approved_df.groupBy(*BUSINESS_KEY).agg(
            F.min("state_id").alias("state_id")
        )
    sales_df = first_per_key(
        approved_df, SORT_KEY, [asc_nulls_last(name) for name in tiebreakers]
    )
    sales_df = sales_df.select(*BUSINESS_KEY, *detail_cols)
    return fill_missing_category(sales_df) if "category" in detail_cols else sales_df


def sales_of_any_amount(
    transactions: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return the distinct business keys of sales, without applying the amount bounds."""
    passes_other_rules = is_complete() & rules.date_in_range() & is_approved()
    return transactions.filter(passes_other_rules).select(*BUSINESS_KEY).distinct()


def payment_attempts(
    transactions: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Return each valid payment's business key, with ``is_denied`` true if no row was approved."""
    valid_df = transactions.filter(rules.is_valid())
    return valid_df.groupBy(*BUSINESS_KEY).agg(
        (~bool_or(is_approved())).alias("is_denied")
    )


def fill_missing_category(df: DataFrame) -> DataFrame:
    """Replace null categories with ``UNKNOWN_CATEGORY``. Empty strings are left unchanged."""
    return df.fillna(UNKNOWN_CATEGORY, subset="category")


def enrich(transactions: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add a ``merchant`` column and fill null categories, preserving the row count."""
    return with_merchant_name(fill_missing_category(transactions), names_df)


def warn_of_no_sales() -> None:
    message = "No payment passed the quality rules; every result will be empty"
    log_event(logging.WARNING, message, "clean", "sales", 0)


def build_analysis_dataset(
    transactions: DataFrame, merchants: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Validate both inputs, log data quality warnings, and return deduplicated, enriched sales."""
    transactions = TRANSACTIONS.conform(transactions)
    merchants = MERCHANTS.conform(merchants)
    lookup = store_merchant_names(merchants)
    if transactions.filter(rules.is_sale()).isEmpty():
        warn_of_no_sales()
    return enrich(distinct_sales(transactions, rules), lookup.rows)
