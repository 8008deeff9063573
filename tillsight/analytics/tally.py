"""Sales aggregates: tables of ``revenue`` and ``sales_count`` by any set of dimensions.

Both measures are additive, so an aggregate can be rolled up to a coarser grain. Analyses accept any
aggregate with the dimensions they need, whether row-level sales or a shared pre-aggregated table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, grouping, hour, lit, month, when

from tillsight.functions.clock import month_start
from tillsight.functions.money import money_mean, money_sum
from tillsight.quality.merchants import with_merchant_name
from tillsight.quality.rules import DETAILS, STANDARD_RULES, QualityRules
from tillsight.quality.sales import select_sales


def roll_up(sales_agg: DataFrame, *group_cols: str) -> DataFrame:
    """Sum revenue and sales count by ``group_cols``."""
    return sales_agg.groupBy(*group_cols).agg(*_totals())


def roll_up_grouping_sets(
    sales_agg: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate multiple grouping sets in one scan. Extract each with ``select_grouping_set``."""
    dimensions = sorted(set().union(*grouping_sets))
    active_dimensions = (when(grouping(name) == 0, name) for name in dimensions)
    grouped_by = concat_ws(",", *active_dimensions).alias("grouped_by")
    return sales_agg.groupingSets(grouping_sets, *dimensions).agg(
        grouped_by, *_totals()
    )


def select_grouping_set(rollups: DataFrame, *group_cols: str) -> DataFrame:
    """Select the aggregate for ``group_cols`` from the output of ``roll_up_grouping_sets``."""
    rows = rollups.filter(col("grouped_by") == ",".join(sorted(group_cols)))
    return rows.select(*group_cols, "revenue", "sales_count")


def _totals() -> tuple[Column, Column]:
    return money_sum("revenue").alias("revenue"), F.sum("sales_count").alias(
        "sales_count"
    )


def to_sales_aggregate(sales: DataFrame) -> DataFrame:
    """Add the aggregate measures and calendar dimensions, keeping one row per sale."""
    return sales.withColumns(
        {
            "sale_date": col("purchase_date").cast("date"),
            "month_start": month_start("purchase_date"),
            "month_num": month("purchase_date"),
            "hour": hour("purchase_date"),
            "revenue": col("purchase_amount"),
            "sales_count": lit(1),
        }
    )


def aggregate_by_merchant(
    sales_agg: DataFrame, merchant_names: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate by ``merchant_id`` and ``group_cols``, then add the ``merchant`` name.

    Names are joined after aggregation, when even the largest merchant has only one row per group.
    """
    return with_merchant_name(
        roll_up(sales_agg, "merchant_id", *group_cols), merchant_names
    )


def aggregate_sales(
    transactions: DataFrame, *dimensions: str, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Convert raw transactions to a row-level sales aggregate with at least ``dimensions``."""
    detail_cols = [name for name in dimensions if name in DETAILS]
    return to_sales_aggregate(select_sales(transactions, *detail_cols, rules=rules))


def average_ticket() -> Column:
    """Return an expression for the average sale amount of an aggregate row."""
    return money_mean(col("revenue"), col("sales_count"))
