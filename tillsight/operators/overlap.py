"""Exact top-k set overlap: for each set, find the sets that share the most members with it.

A self-join on member is quadratic in the number of sets a member belongs to, and one member in a
million sets would yield half a trillion pairs. Sets are therefore paired only on *narrow*
(low-frequency) members. *Wide* (high-frequency) members are counted on a reduced problem:

* Sets with the same wide members, however many, form an equivalence class called a *kind*, and
  only kinds are compared. Sets of one kind are interchangeable in a pair with no shared narrow
  member, and ties go to the smaller id, so a kind is represented by its ``count + 1`` lowest ids.
* Each kind stores its most frequent members, in order, as its *head*. Members in the heads of both
  kinds are counted by intersecting the two short arrays. Kinds with a common head prefix are also
  interchangeable, so the candidates for each member are limited to the ``count + 1`` lowest kind
  ids per head prefix ending in that member.

Even the pairs from narrow members far outnumber the input rows, so they are generated, counted and
ranked within their set's partition, and the partition count scales with the number of pairs.

Nothing is capped or sampled, and the result matches a brute-force count. The cost remains quadratic
in the number of distinct kinds that one wide member belongs to.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.operators.joins import lookup
from tillsight.operators.ranking import top_per_group
from tillsight.session import shuffle_partitions
from tillsight.storage.scratch import ScratchTable, materialize

# A member is wide if it belongs to more than this many sets.
NARROW_WIDTH = 128
# Maximum wide members in a kind's head. The rest are still counted, through kind pairs.
HEAD_LENGTH = 64
# Maximum salt blocks, and therefore tasks, per member.
MAX_BLOCKS = 10_000
# Approximate upper bound on the pairs that one task counts and ranks.
PAIRS_PER_TASK = 300_000
# A set is large if its pairs exceed this fraction of a task's workload.
LARGE_SHARE = 1 / 3


def top_overlaps(
    memberships: DataFrame,
    count: int,
    narrow_width: int = NARROW_WIDTH,
    head_length: int = HEAD_LENGTH,
) -> DataFrame:
    """Find each set's top ``count`` overlaps from distinct, non-null (``id``, ``member``) rows.

    Returns ``id``, ``other``, ``position``, the number of ``shared`` members and the ``jaccard``
    similarity. ``narrow_width`` and ``head_length`` affect only performance.
    """
    with ScratchTable(memberships.selectExpr("id AS name", "member")) as staged:
        widths = staged.rows.groupBy("member").agg(F.count("*").alias("width"))
        with_widths = lookup(staged.rows, widths, "member")
        with_widths = with_widths.withColumn("is_wide", col("width") > narrow_width)
        sets = _assign_set_ids(with_widths)
        shared_members = lookup(
            with_widths.filter(col("width") > 1), sets, "name"
        ).drop("name", "size")
        indexed = ScratchTable(shared_members, pairs=_pair_count())

    kind_members = indexed.rows.filter(col("is_wide") & (col("id") == col("kind")))
    heads, kind_pairs = _compare_kinds(kind_members, count, narrow_width, head_length)
    pairs = _narrow_pairs(
        indexed.rows.filter(~col("is_wide")), count, indexed.metrics["pairs"]
    )
    narrow_candidates = _with_wide_members(pairs, heads, kind_pairs)
    candidates = (
        _top_pairs_by_overlap(_symmetrize_pairs(narrow_candidates), count)
        .drop("position")
        .union(_closest_by_wide_members(sets, heads, kind_pairs, count))
        .groupBy("id", "other")
        .agg(F.max("shared").alias("shared"))
    )

    top_pairs = _top_pairs_by_overlap(candidates, count)
    for side in ("id", "other"):
        named = lookup(
            top_pairs, sets.selectExpr(f"id AS {side}", "name", "size"), side
        )
        top_pairs = named.withColumn(side, col("name")).withColumnRenamed(
            "size", f"{side}_size"
        )
        top_pairs = top_pairs.drop("name")
    jaccard = col("shared") / (col("id_size") + col("other_size") - col("shared"))
    return top_pairs.select(
        "id", "other", "position", "shared", jaccard.alias("jaccard")
    )


def _pair_count() -> Column:
    """Return an aggregate that counts the ordered set pairs generated by narrow members."""
    return zeroifnull(F.sum(when(~col("is_wide"), col("width") - 1)))


def _assign_set_ids(memberships: DataFrame) -> DataFrame:
    """Compute each set's ``size``, ``pairs``, ``kind`` and a numeric ``id`` ordered by ``name``.

    The pair table is by far the largest, and numeric ids are much cheaper to shuffle and rank.
    ``kind`` is the smallest id with the same 128-bit digest of wide members, or null if the set has
    no wide members.
    """
    is_wide = col("is_wide")
    digest_parts = (
        bit_xor(when(is_wide, xxhash64(lit(seed), "member"))) for seed in (0, 1)
    )
    sets = materialize(
        memberships.groupBy("name")
        .agg(
            F.count("*").alias("size"),
            _pair_count().alias("pairs"),
            when(bool_or(is_wide), array(*digest_parts)).alias("digest"),
        )
        .orderBy("name")
        .withColumn("id", monotonically_increasing_id())
    )
    kinds = sets.groupBy("digest").agg(F.min("id").alias("kind"))
    return lookup(sets, kinds, "digest").drop("digest")


def _narrow_pairs(memberships: DataFrame, count: int, total_pairs: int) -> DataFrame:
    """Return distinct candidate set pairs, with their shared narrow member count in ``counted``.

    Each membership row is shuffled by set id along with the short list of its member's sets. To
    avoid skew, large sets stay partitioned by member and only their partial counts are shuffled.
    """
    num_partitions = max(
        math.ceil(total_pairs / PAIRS_PER_TASK),
        shuffle_partitions(memberships.sparkSession),
    )
    flagged = memberships.withColumn(
        "is_large", col("pairs") > LARGE_SHARE * total_pairs / num_partitions
    )
    member_sets = collect_list(struct("id", "kind")).over(Window.partitionBy("member"))
    candidate_lists = flagged.withColumn("sets", member_sets).select(
        "id",
        "kind",
        "is_large",
        col("sets.id").alias("others"),
        when(isnotnull("kind"), col("sets.kind")).alias("other_kinds"),
    )
    small_set_pairs = _top_candidates_per_kind(
        candidate_lists.filter(~col("is_large")).repartition(num_partitions, "id"),
        count,
    )
    large_set_pairs = _top_candidates_per_kind(
        candidate_lists.filter("is_large"), count
    )

    # Kinds are only needed when both sets have one, and their order is irrelevant.
    kind = when(isnotnull("other_kind"), col("kind"))
    canonical_pairs = small_set_pairs.union(large_set_pairs).select(
        least("id", "other").alias("id"),
        greatest("id", "other").alias("other"),
        least(kind, "other_kind").alias("kind"),
        greatest(kind, "other_kind").alias("other_kind"),
        "counted",
    )
    return canonical_pairs.distinct()


def _top_candidates_per_kind(candidate_lists: DataFrame, count: int) -> DataFrame:
    """For each set, keep the ``count`` most frequently co-occurring sets of each kind.

    Wide members add the same overlap to every set of a kind, so pruned sets cannot outrank these.
    """
    exploded = candidate_lists.select("*", posexplode("others").alias("place", "other"))
    pairs = (
        exploded.filter(col("id") != col("other"))
        .groupBy("id", "other", "kind", get("other_kinds", "place").alias("other_kind"))
        .agg(F.count("*").alias("counted"))
    )
    return top_per_group(pairs, ["id", "other_kind"], [desc("counted"), "other"], count)


def _compare_kinds(
    wide: DataFrame, count: int, narrow_width: int, head_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return each kind's ``head``, and kind pairs with overlap ``beyond`` the head intersection."""
    top_members = top_per_group(wide, ["id"], [desc("width"), "member"], head_length)
    sorted_members = sort_array(collect_list(struct("position", "member")))["member"]
    heads = materialize(top_members.groupBy("id").agg(sorted_members.alias("head")))

    head_position = array_position("head", col("member"))
    memberships = lookup(wide, heads, "id").select(
        "id",
        "member",
        least(ceil(col("width") / narrow_width), lit(MAX_BLOCKS)).alias("blocks"),
        when(head_position > 0, F.slice("head", 1, head_position.cast("int"))).alias(
            "prefix"
        ),
    )
    self_pairs = memberships.groupBy("id", col("id").alias("other"))
    pairs = _candidate_pairs(memberships, count).union(
        self_pairs.agg(count_if(isnull("prefix")))
    )
    return heads, materialize(pairs.toDF("low", "high", "beyond"))


def _candidate_pairs(memberships: DataFrame, count: int) -> DataFrame:
    """Return distinct candidate kind pairs, counting shared members that are not in both heads."""
    in_head = col("prefix").isNotNull()
    representatives = top_per_group(
        memberships.filter(in_head), ["prefix"], ["id"], count + 1
    )
    candidates = memberships.filter(~in_head).unionByName(
        representatives.drop("position")
    )

    # Salt the join: hash each member's kinds into blocks and replicate the candidates to each.
    num_blocks = col("blocks")
    salted_kinds = memberships.select(
        "id",
        "member",
        pmod(xxhash64("id"), num_blocks).alias("block"),
        in_head.alias("in_head"),
    )
    candidates = candidates.select(
        col("id").alias("other"),
        "member",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        in_head.alias("stands_in"),
    )
    # Prevent a broadcast join, because Spark's size estimate ignores the replicated rows.
    joined = salted_kinds.join(candidates.hint("merge"), ["member", "block"])

    # A member outside both heads produces the pair in both directions; count it only once.
    is_reverse_only = col("in_head") & (col("id") > col("other"))
    return (
        joined.filter((col("id") < col("other")) | is_reverse_only)
        .groupBy(
            least("id", "other").alias("id"), greatest("id", "other").alias("other")
        )
        .agg(count_if(~col("stands_in")))
    )


def _with_wide_members(
    pairs: DataFrame, heads: DataFrame, kind_pairs: DataFrame
) -> DataFrame:
    """Add each pair's wide member overlap to ``counted`` to get its total ``shared`` count."""
    kind = col("kind")
    other_kind = col("other_kind")
    has_both_kinds = kind.isNotNull() & other_kind.isNotNull()
    keyed = pairs.withColumns(
        {
            "low": when(has_both_kinds, least(kind, other_kind)),
            "high": greatest(kind, other_kind),
        }
    )
    keyed = lookup(keyed, kind_pairs, ["low", "high"])
    for side in ("low", "high"):
        keyed = lookup(keyed, heads.toDF(side, f"{side}_head"), side)
    head_overlap = array_size(array_intersect("low_head", "high_head"))
    shared = col("counted") + zeroifnull("beyond") + zeroifnull(head_overlap)
    return keyed.select("id", "other", shared.alias("shared"))


def _closest_by_wide_members(
    sets: DataFrame, heads: DataFrame, kind_pairs: DataFrame, count: int
) -> DataFrame:
    """Return each set's top candidates by wide member overlap alone."""
    set_pairs = kind_pairs.selectExpr(
        "low AS id", "high AS other", "0 AS counted"
    ).withColumns({"kind": col("id"), "other_kind": col("other")})
    top_kinds = _top_pairs_by_overlap(
        _symmetrize_pairs(_with_wide_members(set_pairs, heads, kind_pairs)), count + 1
    )
    set_kinds = sets.select("kind", "id").dropna()
    representatives = top_per_group(set_kinds, ["kind"], ["id"], count + 1)
    candidate_sets = top_kinds.join(
        representatives.selectExpr("kind AS other", "id AS set"), "other"
    )
    top_candidates = _top_pairs_by_overlap(
        candidate_sets.selectExpr("id", "set AS other", "shared"), count + 1
    )
    candidates_by_kind = top_candidates.groupBy(col("id").alias("kind")).agg(
        collect_list(struct("other", "shared")).alias("proposed")
    )
    exploded = lookup(set_kinds, candidates_by_kind, "kind", "inner").select(
        "id", inline("proposed")
    )
    return exploded.filter(col("id") != col("other"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = "array(struct(id, other), if(id = other, NULL, struct(other AS id, id AS other)))"
    return pairs.selectExpr(f"inline({directions})", "shared").dropna(subset="id")


def _top_pairs_by_overlap(pairs: DataFrame, count: int) -> DataFrame:
    return top_per_group(pairs, ["id"], [desc("shared"), "other"], count)
