"""Running counts and exact quantiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log1p, signum, when

BANDS_PER_LOG_UNIT = 256


def magnitude_band(value: Column) -> Column:
    """Bucket ``value`` into order-preserving logarithmic bands, each about 0.4% wide.

    The range of a double limits the number of bands to a few hundred thousand for any input.
    """
    return floor(signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT)


def with_running_weight(
    df: DataFrame,
    by: Sequence[str],
    band: Column,
    order: Sequence[Column | str],
    weight: str,
) -> DataFrame:
    """Add ``weight_before`` (the exclusive running sum) and ``total_weight`` within each group.

    Rows are ordered by ``band`` and then ``order``. Each band is summed in its own window
    partition, and only the band totals are accumulated across a group.
    """

    def sum_preceding(partition_by: Sequence[str], *order_by: Column | str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(weight).over(window) - col(weight)

    banded = df.withColumn("_band", band)
    offsets = (
        banded.groupBy(*by, "_band")
        .agg(F.sum(weight).alias(weight))
        .select(
            *by,
            "_band",
            sum_preceding(by, "_band").alias("_offset"),
            F.sum(weight).over(Window.partitionBy(*by)).alias("total_weight"),
        )
    )
    return (
        banded.join(offsets, [*by, "_band"])
        .withColumn(
            "weight_before", col("_offset") + sum_preceding([*by, "_band"], *order)
        )
        .drop("_band", "_offset")
    )


def histogram(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Return the ``frequency`` of each distinct value in each group."""
    return df.groupBy(*by, value).agg(count("*").alias("frequency"))


def exact_quantiles(
    counts: DataFrame, by: Sequence[str], value: str, levels: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact quantiles per group from a ``histogram``, with one column per level.

    The quantile at level p is the value at rank ceil(p * n). Keys and values must not be null.
    """
    ranked = with_running_weight(
        counts, by, magnitude_band(col(value)), [value], "frequency"
    )
    running_count = col("weight_before") + col("frequency")

    def quantile(level: Fraction) -> Column:
        reaches_rank = (
            running_count * level.denominator >= col("total_weight") * level.numerator
        )
        return F.min(when(reaches_rank, col(value)))

    return ranked.groupBy(*by).agg(
        *(quantile(p).alias(name) for name, p in levels.items())
    )
