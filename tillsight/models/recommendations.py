"""Recommend unvisited merchants, ranked by their popularity where the customer shops.

Merchants are ranked by customer count in one list per city and one market-wide list. A merchant's
score is its share of a list's visits, weighted by the number of merchants the customer has visited
in that list, taking the maximum across lists. To avoid a customer-merchant cross join, candidates
come from the first page of each of the customer's lists, plus the page after any exhausted one. The
market-wide list contains every merchant, so candidates remain as long as any merchant is unvisited.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tillsight.operators.cumulative import with_running_weight
from tillsight.operators.joins import hash_lookup, lookup
from tillsight.operators.ranking import top_per_group
from tillsight.session import shuffle_partitions
from tillsight.storage.scratch import ScratchTable, materialize

WHOLE_MARKET = "market"
# Pseudo-count added to each list's total visits so merchants in small cities are not overrated.
PRIOR_VISITS = 20
# Number of shards used to rank equally popular merchants in parallel.
TIE_SHARDS = 1024
# Target number of candidate and visited rows per task, and per shard of a single customer.
ROWS_PER_TASK = 400_000
ROWS_PER_SHARD = 10_000


def recommend(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unvisited merchant ids per customer, fewer only if fewer exist.

    Duplicates do not affect the result, so ``sales`` need not be deduplicated.
    """
    lists = explode(array(col("city_id").cast("string"), lit(WHOLE_MARKET))).alias(
        "list"
    )
    visits = materialize(
        sales.select("customer_id", "merchant_id", lists).dropna().distinct()
    )
    page_size = count + (count + 1) // 2
    entries = materialize(_paginate_merchant_lists(visits, page_size))
    all_pages = entries.groupBy("list", "page").agg(
        collect_list(struct("merchant_id", "share")).alias("entries")
    )
    pages = materialize(_select_candidate_pages(visits, entries, page_size - count))
    scored = (
        hash_lookup(pages, all_pages, ["list", "page"], "inner")
        .select("customer_id", "weight", inline("entries"))
        .select(
            "customer_id", "merchant_id", (col("weight") * col("share")).alias("score")
        )
    )
    visited = visits.filter(col("list") == WHOLE_MARKET).drop("list")
    unvisited = (
        _repartition_pairs(
            scored.unionByName(visited, allowMissingColumns=True), pages, page_size
        )
        .groupBy("customer_id", "shard", "merchant_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("was_tried"))
        .filter(~col("was_tried"))
    )
    order = [desc("score"), "merchant_id"]
    top_per_shard = top_per_group(unvisited, ["customer_id", "shard"], order, count)
    top_per_customer = top_per_group(top_per_shard, ["customer_id"], order, count)
    return top_per_customer.select("customer_id", "position", "merchant_id")


def _repartition_pairs(
    pairs: DataFrame, candidate_pages: DataFrame, page_size: int
) -> DataFrame:
    """Repartition pairs by customer and ``shard``, scaling partitions to the estimated row count.

    Spark would size the partitions from ``candidate_pages``, but each page explodes into many
    pairs. Only customers with very many pairs are split into multiple shards, by merchant hash.
    """
    # A customer's maximum weight is the market-wide one: the total number of merchants visited.
    pair_count = F.count("*") * page_size + F.max("weight")
    customer_sizes = candidate_pages.groupBy("customer_id").agg(
        pair_count.alias("size"), ceil(pair_count / ROWS_PER_SHARD).alias("shards")
    )
    hot_customers = ScratchTable(
        customer_sizes, keep=col("shards") > 1, pairs=F.sum("size")
    )
    num_tasks = math.ceil((hot_customers.metrics["pairs"] or 0) / ROWS_PER_TASK)
    shard = zeroifnull(pmod(xxhash64("merchant_id"), "shards"))
    return (
        hash_lookup(pairs, hot_customers.rows, "customer_id")
        .select(*pairs.columns, shard.alias("shard"))
        .repartition(
            max(num_tasks, shuffle_partitions(pairs.sparkSession)),
            "customer_id",
            "shard",
        )
    )


def _paginate_merchant_lists(visits: DataFrame, page_size: int) -> DataFrame:
    """Return each merchant's ``page`` in each list and its ``share`` of that list's visits."""
    popularity = visits.groupBy("list", "merchant_id").agg(
        F.count("*").alias("customers")
    )
    totals = popularity.groupBy("list").agg(F.sum("customers").alias("visits"))
    band = struct(-col("customers"), pmod(xxhash64("merchant_id"), TIE_SHARDS))
    unit_weighted = popularity.withColumn("one", lit(1))
    ranked = with_running_weight(unit_weighted, ["list"], band, ["merchant_id"], "one")
    return hash_lookup(ranked, totals, "list").select(
        "list",
        "merchant_id",
        floor(col("weight_before") / page_size).alias("page"),
        (col("customers") / (col("visits") + PRIOR_VISITS)).alias("share"),
    )


def _select_candidate_pages(
    visits: DataFrame, entries: DataFrame, max_visited: int
) -> DataFrame:
    """Select the first page of each of a customer's lists, plus the page after any exhausted one.

    A page is exhausted if the customer has visited more than ``max_visited`` of its merchants.
    """
    list_weights = visits.groupBy("customer_id", "list").agg(
        F.count("*").alias("weight")
    )
    next_pages = (
        hash_lookup(visits, entries, ["list", "merchant_id"])
        .groupBy("customer_id", "list", (col("page") + 1).alias("page"))
        .count()
        .filter(col("count") > max_visited)
        .drop("count")
    )
    next_pages = lookup(next_pages, list_weights, ["customer_id", "list"])
    return list_weights.withColumn("page", lit(0)).unionByName(next_pages)
