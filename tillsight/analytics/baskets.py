"""Market basket analysis of the subsectors each customer buys from in a month."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    collect_set,
    count_if,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from tillsight.operators.joins import lookup
from tillsight.storage.scratch import ScratchTable


def find_frequent_itemsets(
    tally: DataFrame, min_support: Fraction = Fraction(1, 200), min_baskets: int = 10
) -> DataFrame:
    """Return subsector itemsets of any size that meet both ``min_support`` and ``min_baskets``.

    A basket holds the distinct subsectors for one customer and month, so its size is bounded by
    the number of subsectors regardless of purchase volume.

    Itemsets grow by one subsector per level. Each row holds a prefix itemset, a suffix of higher
    subsector IDs, and the number of baskets with that prefix and suffix. Each level is therefore a
    plain distributed aggregation that merges baskets with identical suffixes.
    """
    baskets = (
        tally.dropna(subset=["customer_id", "subsector_id"])
        .groupBy("customer_id", "month_start")
        .agg(sort_array(collect_set("subsector_id")).alias("rest"))
        .select(
            array().cast("array<int>").alias("items"), "rest", lit(1).alias("baskets")
        )
    )
    level = _merge_itemset_counts(baskets)
    total_baskets = level.metrics["total"] or 0
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    frequent_itemsets = []
    while not frequent_itemsets or frequent_itemsets[-1].metrics["extensible"]:
        if frequent_itemsets:
            with level:
                level = _merge_itemset_counts(
                    lookup(
                        _extend_itemsets(level.rows),
                        frequent_itemsets[-1].rows,
                        "items",
                        "left_semi",
                    )
                )
        candidate_counts = (
            _extend_itemsets(level.rows)
            .groupBy("items")
            .agg(
                F.sum("baskets").alias("basket_count"),
                F.sum(when(size("rest") > 0, col("baskets"))).alias("continued"),
            )
        )
        is_frequent = col("basket_count") >= min_count
        is_extensible = col("continued") >= min_count
        frequent_itemsets.append(
            ScratchTable(
                candidate_counts, keep=is_frequent, extensible=count_if(is_extensible)
            )
        )
    level.discard()

    return reduce(DataFrame.union, (table.rows for table in frequent_itemsets)).select(
        array_join(col("items").cast("array<string>"), ",").alias("subsectors"),
        size("items").alias("set_size"),
        "basket_count",
        (col("basket_count") / max(total_baskets, 1)).alias("support"),
    )


def _merge_itemset_counts(itemsets: DataFrame) -> ScratchTable:
    extensible_groups = itemsets.filter(size("rest") > 0).groupBy("items", "rest")
    return ScratchTable(
        extensible_groups.agg(F.sum("baskets").alias("baskets")), total=F.sum("baskets")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one item, producing one row per subsector in its suffix."""
    return itemsets.select("*", posexplode("rest").alias("place", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        "baskets",
    )
