"""Merchant lookup table. The source has duplicate ids, so a direct join would fan out sales."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    when,
)

from tillsight.operators.joins import hash_lookup
from tillsight.operators.ranking import first_per_key
from tillsight.storage.run_log import log_event
from tillsight.storage.scratch import ScratchTable

# Duplicate id metrics, as aggregate expressions over a table with one row per merchant id.
ID_AUDIT_METRICS = {
    "total_rows": "coalesce(sum(records), 0)",
    "unique_ids": "count(*)",
    "duplicate_rows": "coalesce(sum(records - 1), 0)",
    "repeated_ids": "count_if(records > 1)",
    "conflicting_ids": "count_if(names_differ)",
}


def deduplicate_merchants(merchants: DataFrame) -> DataFrame:
    """Keep the record whose name sorts first for each id, breaking ties on the other columns."""
    tiebreakers = [
        name
        for name in merchants.columns
        if name not in ("merchant_id", "merchant_name")
    ]
    order_by = [asc_nulls_last(name) for name in ("merchant_name", *tiebreakers)]
    return first_per_key(merchants, ["merchant_id"], order_by)


def merchant_names(merchants: DataFrame) -> DataFrame:
    """Return the minimum name per merchant id, which is null only if all its names are null."""
    return merchants.groupBy("merchant_id").agg(
        F.min("merchant_name").alias("merchant_name")
    )


def with_merchant_name(df: DataFrame, names_df: DataFrame) -> DataFrame:
    """Add a ``merchant`` column from a ``merchant_names`` lookup, falling back to the id."""
    joined_df = hash_lookup(
        df, names_df.select("merchant_id", "merchant_name"), "merchant_id"
    )
    return joined_df.select(
        *df.columns, coalesce("merchant_name", "merchant_id").alias("merchant")
    )


def store_merchant_names(merchants: DataFrame) -> ScratchTable:
    """Materialize the ``merchant_names`` lookup for reuse, and warn if any id is duplicated.

    The returned table's ``metrics`` hold the values of ``ID_AUDIT_METRICS``.
    """
    per_id_df = merchants.groupBy("merchant_id").agg(
        F.min("merchant_name").alias("merchant_name"),
        count("*").alias("records"),
        (F.min("merchant_name") != F.max("merchant_name")).alias("names_differ"),
    )
    lookup = ScratchTable(
        per_id_df, **{metric: expr(sql) for metric, sql in ID_AUDIT_METRICS.items()}
    )
    if duplicate_count := lookup.metrics["duplicate_rows"]:
        message = (
            "Merchant ids repeat: {total_rows} rows for {unique_ids} ids, so {duplicate_rows} are "
            "surplus; {repeated_ids} ids repeat, {conflicting_ids} of them under different names"
        ).format(**lookup.metrics)
        log_event(
            logging.WARNING, message, "repeated_ids", "merchants", duplicate_count
        )
    return lookup


def audit_duplicate_ids(merchants: DataFrame) -> DataFrame:
    """Return ``ID_AUDIT_METRICS`` as one row. Eagerly logs a warning if any id is duplicated."""
    per_id_df = store_merchant_names(merchants).rows
    return per_id_df.selectExpr(
        *(f"{sql} AS {metric}" for metric, sql in ID_AUDIT_METRICS.items())
    )


def find_name_mismatches(listed_df: DataFrame, exported_df: DataFrame) -> DataFrame:
    """Return ids that are missing from either merchant dataset or whose names differ."""

    def prepare_join_side(merchants: DataFrame, side: str) -> DataFrame:
        names_df = merchant_names(merchants.dropna(subset="merchant_id"))
        return names_df.toDF("merchant_id", f"{side}_name").withColumn(
            f"is_{side}", lit(True)
        )

    mismatch_type = (
        when(isnull("is_exported"), "not_exported")
        .when(isnull("is_listed"), "not_listed")
        .when(~col("listed_name").eqNullSafe(col("exported_name")), "other_name")
    )
    return (
        prepare_join_side(listed_df, "listed")
        .join(prepare_join_side(exported_df, "exported"), "merchant_id", "full")
        .select(
            "merchant_id",
            mismatch_type.alias("difference"),
            "listed_name",
            "exported_name",
        )
        .dropna(subset="difference")
    )
