"""Skew-tolerant many-to-one joins that make no assumptions about the size of either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillsight.session import broadcast_threshold, shuffle_partitions

# Salt only the top keys to bound the broadcast size. Any other key has at most 0.1% of the rows.
SALTED_KEYS = 1000


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    There is no broadcast hint because lookup tables grow with the data; Spark broadcasts the table
    automatically if it is under the session's threshold. Otherwise, hot keys are split across tasks
    by adaptive query execution (AQE), or by salting if AQE skew join handling is disabled.
    """
    return _skew_safe_join(rows, table, on, how, hashed=False)


def hash_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run ``lookup`` as a hash join against a much smaller ``table``, without sorting ``rows``.

    Each task builds a hash table from its partition of ``table`` and streams ``rows``, so memory
    use does not depend on the number of rows for a hot key. The hash table cannot spill to disk.
    """
    return _skew_safe_join(rows, table, on, how, hashed=True)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``table`` is within the broadcast threshold."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= broadcast_threshold(table.sparkSession)


def _skew_safe_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str, hashed: bool
) -> DataFrame:
    key = [on] if isinstance(on, str) else list(on)
    add_route = (
        _route_by_hash
        if _is_aqe_skew_join_enabled(rows.sparkSession)
        else _route_by_salt
    )
    rows, table = add_route(rows, table, key)
    # Skip the hint for small tables because it would override an automatic broadcast join.
    if hashed and not fits_broadcast(table):
        table = table.hint("shuffle_hash")
    return rows.join(table, [*key, "_route"], how).drop("_route")


def _is_aqe_skew_join_enabled(spark: SparkSession) -> bool:
    config_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return all(
        spark.conf.get(config_key).lower() == "true" for config_key in config_keys
    )


def _route_by_hash(
    rows: DataFrame, table: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a hash of the join key to both sides to force dedicated shuffles for the join.

    AQE skips skew join optimization if one side is already partitioned by the key (for example,
    after an aggregation) or if a downstream operator relies on that partitioning. The extra join
    column prevents both cases.
    """
    key_hash = F.hash(*key)
    return rows.withColumn("_route", key_hash), table.withColumn("_route", key_hash)


def _route_by_salt(
    rows: DataFrame, table: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys in proportion to their row counts and replicate their lookup rows per salt."""
    num_partitions = shuffle_partitions(rows.sparkSession)
    key_counts = rows.groupBy(*key).agg(count("*").alias("_size"))
    share = col("_size") / key_counts.agg(F.sum("_size")).scalar()
    hot_keys = key_counts.orderBy(desc("_size"), *key).limit(SALTED_KEYS)
    hot_keys = broadcast(
        hot_keys.select(*key, ceil(4 * num_partitions * share).alias("_routes"))
    )

    num_salts = coalesce("_routes", lit(1))
    salt = pmod(xxhash64(*rows.columns, spark_partition_id()), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        rows.join(hot_keys, key, "left").withColumn("_route", salt).drop("_routes"),
        table.join(hot_keys, key, "left")
        .withColumn("_route", all_salts)
        .drop("_routes"),
    )
