"""Audits of raw payments, to run before accepting a delivery or changing a quality rule."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tillsight.operators.literals import literal_table
from tillsight.quality.rules import (
    BUSINESS_KEY,
    SORT_KEY,
    STANDARD_RULES,
    QualityRules,
    is_approved,
    is_complete,
)
from tillsight.sources.datasets import TRANSACTIONS


def rule_overlap(
    transactions: DataFrame, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Count rows for each combination of rule violations.

    The quality funnel stops at a row's first violation; here each rule is evaluated independently.
    A null date or amount counts as malformed, not out of range.
    """
    return transactions.groupBy(
        (~is_complete()).alias("is_malformed"),
        rules.date_in_range().eqNullSafe(False).alias("is_invalid_timestamp"),
        rules.amount_in_range().eqNullSafe(False).alias("is_outlier_amount"),
        (~is_approved()).alias("is_denied"),
    ).agg(count("*").alias("row_count"))


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count and top value frequency of each column.

    All columns are profiled in one scan. Each value is unpivoted into a struct field of its own
    data type, which is cheaper than casting to string and keeps -0.0 equal to 0.0.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    column_structs = [
        struct(
            lit(column_index).alias("column"),
            isnull(field.name).alias("is_null"),
            *(
                (
                    col(field.name)
                    if dtype == field.dataType
                    else lit(None).cast(dtype)
                ).alias(f"slot_{type_index}")
                for type_index, dtype in enumerate(data_types)
            ),
        )
        for column_index, field in enumerate(df.schema)
    ]
    unpivoted = df.select(inline(array(*column_structs)))
    frequency = col("count")
    is_null = col("is_null")
    profile = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("column")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(is_null, frequency)).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.max(when(~is_null, frequency)).alias("top_value_rows"),
        )
    )
    column_names = literal_table(
        df.sparkSession, list(enumerate(df.columns)), "column int, column_name string"
    )
    return column_names.join(profile, "column", "left").drop("column").fillna(0)


def key_conflicts(transactions: DataFrame) -> DataFrame:
    """Find conflicting duplicates and the columns whose values depend on which record is kept."""
    non_key_cols = sorted(set(TRANSACTIONS.columns) - set(BUSINESS_KEY))

    def has_conflict(name: str) -> Column:
        partly_null = count(name).between(1, count("*") - 1)
        return partly_null | (F.min(name) != F.max(name))

    versions = transactions.filter(is_complete()).groupBy(*TRANSACTIONS.columns).count()
    differing_cols = concat_ws(
        ",", *(when(has_conflict(name), name) for name in non_key_cols)
    )
    payments = versions.groupBy(*SORT_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        F.sum(when(is_approved(), col("count")).otherwise(0)).alias("approved_copies"),
        differing_cols.alias("differing_columns"),
    )
    return payments.filter(col("versions") > 1).select(
        *BUSINESS_KEY, "copies", "versions", "approved_copies", "differing_columns"
    )
