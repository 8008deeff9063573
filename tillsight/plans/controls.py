"""Control totals: summary metrics per output, used for reconciliation between runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tillsight.operators.literals import literal_table

# Result columns that hold sales counts and monetary amounts, respectively.
COUNT_COLUMNS = ("no_of_sales", "total_transactions", "category_count")
AMOUNT_COLUMNS = ("purchase_total", "average_amount", "total_revenue")

TOTALS_DDL = (
    "output_name string, row_count bigint, sales_count bigint, amount_total double"
)


def _first_available_column(df: DataFrame, candidates: Sequence[str]) -> Column:
    return expr(next((name for name in df.columns if name in candidates), "NULL"))


def control_totals(spark: SparkSession, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and sum sales and amounts per output. A sum is null if it has no input values."""
    defaults = literal_table(
        spark, [(name, 0, None, None) for name in outputs], TOTALS_DDL
    )
    metric_dfs = (
        df.select(
            lit(name),
            lit(1),
            _first_available_column(df, COUNT_COLUMNS),
            _first_available_column(df, AMOUNT_COLUMNS),
        )
        for name, df in outputs.items()
    )
    sums = [F.sum(metric).alias(metric) for metric in defaults.columns[1:]]
    return (
        reduce(DataFrame.union, metric_dfs, defaults).groupBy("output_name").agg(*sums)
    )
