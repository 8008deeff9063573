"""Scalability tests for column pruning, shuffle counts and data skew."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.plans import NO_BROADCAST, configured, physical_plan, shuffle_sizes
from tillsight.analytics import customers, markets, payments, questions
from tillsight.analytics.tally import aggregate_sales
from tillsight.audits.raw_rows import key_conflicts
from tillsight.operators.joins import lookup
from tillsight.operators.timeline import as_of_join, consecutive_pairs
from tillsight.quality import funnel, sales
from tillsight.sources.readers import DataDirectory


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory) -> DataFrame:
    """Generate payments split evenly among duplicates of one row, a hot customer-merchant pair and uniform keys."""
    path = str(tmp_path_factory.mktemp("skewed") / "payments.parquet")
    seed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS moment", "if(id % 3 = 2, abs(xxhash64(id)), 0) AS n"
    )
    seed_df.selectExpr(
        "concat('c', n % 2000) AS customer_id",
        "0 AS month_lag",
        "TIMESTAMP_NTZ '2023-01-01' + moment * INTERVAL 90 SECONDS AS purchase_date",
        "if(moment % 7 = 1, 'N', 'Y') AS authorized_flag",
        "concat('k', n % 11) AS category",
        "int(n % 3) AS installments",
        "1 AS merchant_category_id",
        "1 AS subsector_id",
        "concat('m', n % 997) AS merchant_id",
        "double(1 + n % 503) AS purchase_amount",
        "int(n % 41) AS city_id",
        "1 AS state_id",
    ).write.parquet(path)
    return spark.read.parquet(path)


def max_partition_share(rows: DataFrame) -> float:
    """Return the size of the largest shuffle partition as a fraction of the plan's largest shuffle."""
    with configured(rows.sparkSession, {"spark.sql.shuffle.partitions": "32"}):
        sizes = shuffle_sizes(rows)
    return max(map(max, sizes)) / max(map(sum, sizes))


def price_in_force(rows: DataFrame) -> DataFrame:
    prices_df = rows.selectExpr(
        "merchant_id", "purchase_date AS since", "purchase_amount AS price"
    )
    events_df = sales.select_sales(rows)
    return as_of_join(
        events_df, prices_df, ["merchant_id"], "purchase_date", "since", "price"
    )


PLANS = {
    "classify": funnel.classify,
    "distinct_sales": sales.distinct_sales,
    "key_conflicts": key_conflicts,
    "peak_hours": lambda df: questions.peak_hours(aggregate_sales(df, "category")),
    "rollup": lambda df: markets.compute_revenue_rollup(
        aggregate_sales(df, "state_id", "category")
    ),
    "cohort_retention": lambda df: customers.cohort_retention(aggregate_sales(df)),
    "recoveries": lambda df: payments.find_recovered_denials(
        sales.payment_attempts(df)
    ),
    "repeated_charges": lambda df: payments.repeated_charges(sales.select_sales(df)),
    "moves": lambda df: consecutive_pairs(
        df, ["customer_id"], "purchase_date", "merchant_id"
    ),
    "as_of_join": price_in_force,
}


@pytest.mark.parametrize("name", PLANS)
def test_hot_keys_do_not_cause_partition_skew(skewed, name):
    assert max_partition_share(PLANS[name](skewed)) < 0.1


def test_max_partition_share_detects_skew(skewed):
    assert max_partition_share(skewed.repartition("customer_id")) > 0.1


def test_lookup_broadcasts_small_tables_and_otherwise_uses_skew_join(spark, skewed):
    def get_final_plan() -> str:
        names_df = skewed.groupBy("merchant_id").agg(F.min("category").alias("name"))
        joined_df = lookup(skewed, names_df, "merchant_id")
        shuffle_sizes(joined_df)
        return physical_plan(joined_df).split("== Initial Plan ==")[0]

    assert "BroadcastHashJoin" in get_final_plan()
    skew_join_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.shuffle.partitions": "64",
    }
    with configured(spark, NO_BROADCAST | skew_join_conf):
        assert "SortMergeJoin(skew=true)" in get_final_plan()


def test_query_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    aggregated_sales = aggregate_sales(DataDirectory(spark, small_dir).transactions)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = physical_plan(questions.revenue_profile(aggregated_sales, "hour"))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert not re.search("category|subsector_id|month_lag", read_schema)
    (pushed_filters,) = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    for predicate in (
        "(purchase_amount,1000000.0)",
        "(purchase_date,2030",
        "(authorized_flag,Y)",
    ):
        assert predicate in pushed_filters
    assert plan.count("Exchange") == 2


def test_classify_uses_one_scan_and_one_shuffle(skewed):
    plan = physical_plan(funnel.classify(skewed))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_enrich_uses_hash_join_with_merchant_build_side_and_no_sort(
    spark, skewed, adaptive
):
    names_df = spark.range(900).selectExpr(
        "concat('m', id) AS merchant_id", "'shop' AS merchant_name"
    )
    assert "BroadcastHashJoin" in physical_plan(sales.enrich(skewed, names_df))
    with configured(spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": adaptive}):
        enriched_df = sales.enrich(skewed, names_df)
        plan = physical_plan(enriched_df)
        assert (
            "ShuffledHashJoin" in plan
            and "BuildLeft" not in plan
            and "Sort " not in plan
        )
        has_expected_name = (
            "merchant = if(int(substr(merchant_id, 2)) < 900, 'shop', merchant_id)"
        )
        assert (
            enriched_df.filter(has_expected_name).count()
            == enriched_df.count()
            == 90_000
        )
