"""Exact deduplication that avoids shuffling duplicates of the most frequent texts.

A Misra-Gries sketch finds candidate heavy hitters. These digests are counted exactly and the id to
keep for each is broadcast, so every task can filter out their duplicates locally. The remaining
rows have no large groups and are shuffled by digest as usual.

Texts are compared by SHA-256 digest, without normalization. The row with the largest ``doc_id`` in
each duplicate group is kept. Null and empty texts are equal, null ids rank last, and if the
retained row is itself duplicated, exactly one copy is kept. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sha2,
    spark_partition_id,
)

from tillsight.llm.frames import unique_column_name, text_or_empty
from tillsight.operators.ranking import top_per_group
from tillsight.session import shuffle_partitions
from tillsight.storage.scratch import ScratchTable, materialize

# Sketch counters per shuffle partition, with the total clamped to these limits. Any digest the
# sketch misses is then rarer than one task's share of the rows. The maximum bounds both broadcasts.
COUNTERS_PER_PARTITION = 8
FEWEST_COUNTERS, MOST_COUNTERS = 1024, 200_000
# Number of per-task sketches combined in each intermediate merge, before the final merge.
MERGE_FAN_IN = 512


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row."""
    digests_df = materialize(docs.select("doc_id", _digest().alias("digest")))
    joined_df = digests_df.join(
        broadcast(find_heavy_hitters(digests_df)), "digest", "left"
    )
    is_hot_duplicate = col("group_size").isNotNull() & ~col("doc_id").eqNullSafe(
        col("keep_id")
    )

    rank_window = Window.partitionBy("digest").orderBy(desc("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = joined_df.filter(~is_hot_duplicate).withColumns(
        {
            "keep_id": F.max("doc_id").over(group_window),
            "group_size": coalesce("group_size", count("*").over(group_window)),
            "kept": row_number().over(rank_window) == 1,
        }
    )
    hot_duplicates_df = joined_df.filter(is_hot_duplicate).withColumn(
        "kept", lit(False)
    )
    return ranked_df.unionByName(hot_duplicates_df).select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text, preserving all columns."""
    with ScratchTable(
        docs.select("doc_id", _digest().alias("digest"))
    ) as digests_table:
        heavy_hitters_df = find_heavy_hitters(digests_table.rows)
    digest_col = unique_column_name(docs, "digest")
    rank_col = unique_column_name(docs, "position")
    df = docs.withColumn(digest_col, _digest())
    is_hot_duplicate = (df[digest_col] == heavy_hitters_df["digest"]) & ~df[
        "doc_id"
    ].eqNullSafe(heavy_hitters_df["keep_id"])
    remaining_df = df.join(broadcast(heavy_hitters_df), is_hot_duplicate, "left_anti")
    order = [desc("doc_id")]
    return top_per_group(remaining_df, [digest_col], order, 1, rank_col).drop(
        digest_col, rank_col
    )


def find_heavy_hitters(digests_df: DataFrame) -> DataFrame:
    """Return frequent ``digest`` values with their exact ``keep_id`` and ``group_size``."""
    candidates_df = broadcast(_misra_gries(digests_df))
    return materialize(
        digests_df.join(candidates_df, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
    )


def _misra_gries(digests_df: DataFrame) -> DataFrame:
    """Return candidate heavy-hitter digests from a Misra-Gries sketch.

    Spark's ``approx_top_k`` aggregates implement the mergeable variant from Anderson et al.,
    "A High-Performance Algorithm for Identifying Frequent Items in Data Streams" (IMC 2017): a
    fixed number of counters, all decremented when a new digest arrives and none is free. Each task
    builds a sketch of its own rows, and only the sketches are shuffled.
    """
    target_counters = COUNTERS_PER_PARTITION * shuffle_partitions(
        digests_df.sparkSession
    )
    num_counters = min(max(target_counters, FEWEST_COUNTERS), MOST_COUNTERS)
    sketches_df = digests_df.groupBy(
        floor(spark_partition_id() / MERGE_FAN_IN).alias("tasks")
    ).agg(expr(f"approx_top_k_accumulate(digest, {num_counters})").alias("summary"))
    merged_df = sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary")
    )
    candidates = expr(f"approx_top_k_estimate(summary, {num_counters})")["item"]
    return merged_df.select(explode(candidates).alias("digest"))


def _digest() -> Column:
    return sha2(text_or_empty(), 256)
