"""Time-series operators per key: lag/lead, event runs, sessionization and as-of joins.

A window partitioned only by key would sort a hot key, such as a busy card or chain, in one task.
These operators also partition by time bucket (``_cell``). Events are compared within a bucket, and
only a row or two per bucket is sorted across the whole key, so that sort is bounded by the time
range regardless of data volume.

``cell_width`` is the bucket width and affects only performance. The default gives a month as many
buckets as there are shuffle partitions, so larger clusters split hot keys more finely.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from tillsight.functions.clock import interval, time_bucket
from tillsight.operators.joins import lookup
from tillsight.session import shuffle_partitions
from tillsight.storage.scratch import materialize

MINUTE = timedelta(minutes=1)
MONTH = timedelta(days=30)
# Keys with up to this many events are cheap to sort in a single task.
HOT_KEY_THRESHOLD = 10_000


def _default_cell_width(
    events: DataFrame, search_range: timedelta = MINUTE
) -> timedelta:
    """Choose a bucket width well above ``search_range``, so few lookups cross a bucket boundary."""
    width = max(
        MONTH / shuffle_partitions(events.sparkSession), 4 * search_range, MINUTE
    )
    return width // MINUTE * MINUTE


def _preceding_cells_window(key: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy("_cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_neighbour(
    events: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    later: bool = False,
    cell_width: timedelta | None = None,
) -> DataFrame:
    """Add ``neighbour``: the ``value`` of the key's previous event, or of the next if ``later``.

    Events are ordered by time and then value. One event per key may have a null time, meaning it
    precedes all others; only that event may have a null value.
    """
    bucket_window = Window.partitionBy("_cell", *key).orderBy(time, value)
    previous_value = lag(value).over(bucket_window)
    next_value = lead(value).over(bucket_window)
    neighbour = next_value if later else previous_value
    # Move each bucket's first and last events to the null bucket, where a second pass links them.
    interior_bucket = when(
        previous_value.isNotNull() & next_value.isNotNull(), col("_cell")
    )
    return (
        events.withColumn(
            "_cell", time_bucket(time, cell_width or _default_cell_width(events))
        )
        .withColumns({"neighbour": neighbour, "_cell": interior_bucket})
        .withColumn("neighbour", coalesce("neighbour", neighbour))
        .drop("_cell")
    )


def consecutive_pairs(
    events: DataFrame,
    key: Sequence[str],
    time: str,
    value: str,
    cell_width: timedelta | None = None,
) -> DataFrame:
    """Pair each key's consecutive values, in (time, value) order, as ``source`` and ``target``.

    Events are deduplicated on key, time and value. Times and values must not be null. Unless
    ``cell_width`` is given, only hot keys are bucketed, and the rest need a single shuffle.
    """
    events = events.select(*key, time, value)
    if cell_width:
        lagged = with_neighbour(
            events.distinct(), key, time, value, cell_width=cell_width
        )
    else:
        hot_events, cold_events = _split_hot_keys(events, key)
        event = struct(time, value)
        previous = lag(event).over(Window.partitionBy(*key).orderBy(time, value))
        lagged = with_neighbour(hot_events.distinct(), key, time, value).unionByName(
            cold_events.withColumn(
                "neighbour", when(previous != event, previous[value])
            )
        )
    pairs = lagged.select(
        *key, col("neighbour").alias("source"), col(value).alias("target")
    )
    return pairs.dropna(subset="source")


def _split_hot_keys(events: DataFrame, key: Sequence[str]) -> list[DataFrame]:
    """Split events into keys above ``HOT_KEY_THRESHOLD`` and the rest. No key is in both."""
    hashed = events.withColumn("_hash", xxhash64(*key))
    hot_keys = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > HOT_KEY_THRESHOLD)
    )
    return [
        lookup(hashed, hot_keys, "_hash", how).drop("_hash")
        for how in ("left_semi", "left_anti")
    ]


def with_next_match(
    events: DataFrame,
    key: Sequence[str],
    time: str,
    is_match: Column,
    max_delay: timedelta,
    cell_width: timedelta | None = None,
) -> DataFrame:
    """Return non-matching events with ``matched_at``, the key's next strictly later match time.

    ``matched_at`` is null if no match occurs within ``max_delay``. Matches within ``max_delay`` of
    their bucket's start are replicated to the previous bucket, so only one shuffle is needed.
    """
    width = cell_width or _default_cell_width(events, max_delay)
    bucket = time_bucket(time, width)
    lookback_bucket = time_bucket(col(time) - interval(max_delay), width)
    buckets = F.sequence(when(is_match, lookback_bucket).otherwise(bucket), bucket)
    lookahead_window = (
        Window.partitionBy("_cell", *key)
        .orderBy(desc(time), is_match)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_at = col("matched_at")
    return (
        events.withColumn("_cell", explode(buckets))
        .withColumn(
            "matched_at", F.min(when(is_match, col(time))).over(lookahead_window)
        )
        .filter(~is_match)
        .withColumn(
            "matched_at",
            when(matched_at <= col(time) + interval(max_delay), matched_at),
        )
        .drop("_cell")
    )


def find_event_runs(
    events: DataFrame,
    key: Sequence[str],
    time: str,
    gap: timedelta,
    cell_width: timedelta | None = None,
) -> DataFrame:
    """Find maximal runs of two or more events per key, each at most ``gap`` after the previous.

    Returns one row per run with the key, ``first_at``, ``last_at`` and the number of ``events``.
    Runs are found per bucket, and only those near a boundary are merged across buckets.
    """
    width = cell_width or _default_cell_width(events, gap)
    lower_bound = col("first_at") - interval(gap)
    upper_bound = col("last_at") + interval(gap)
    near_boundary = time_bucket(lower_bound, width) != time_bucket(upper_bound, width)
    bucket_window = Window.partitionBy("_cell", *key).orderBy("first_at")
    previous_within_gap = (
        lag("last_at").over(bucket_window) >= lower_bound
    ).eqNullSafe(True)
    next_within_gap = lead("first_at").over(bucket_window) <= upper_bound

    def merge_runs(partial_runs: DataFrame) -> DataFrame:
        return (
            partial_runs.withColumn("_follows", previous_within_gap)
            .withColumn("_run", count_if(~col("_follows")).over(bucket_window))
            .groupBy("_cell", *key, "_run")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("events").alias("events"),
            )
        )

    single_event_runs = events.select(
        *key,
        time_bucket(time, width).alias("_cell"),
        col(time).alias("first_at"),
        col(time).alias("last_at"),
        lit(1).alias("events"),
    )
    # Most events are isolated, so filter them out before aggregating.
    candidates = single_event_runs.withColumn(
        "_linked", previous_within_gap | next_within_gap | near_boundary
    ).filter("_linked")
    partial_runs = merge_runs(candidates).withColumn(
        "_cell", when(~near_boundary, col("_cell"))
    )
    return merge_runs(partial_runs).filter(col("events") > 1).drop("_cell", "_run")


def with_session(
    spans: DataFrame, key: Sequence[str], start: str, end: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` and ``session_end``, merging spans that are at most ``gap`` apart.

    A span may be a single instant or an existing session. Keys must not be null. Buckets are
    ``gap`` wide, so spans starting in the same bucket share a session and are simply aggregated.
    """
    bucketed = spans.withColumn("_cell", time_bucket(start, gap))
    session_expiry = F.max("_last").over(_preceding_cells_window(key)) + interval(gap)
    new_session_start = when(
        coalesce(col("_first") > session_expiry, lit(True)), col("_first")
    )
    session_start = F.max("_opening").over(Window.partitionBy(*key).orderBy("_cell"))
    session_end = F.max("_last").over(Window.partitionBy(*key, "session_start"))
    bucket_sessions = (
        bucketed.groupBy(*key, "_cell")
        .agg(F.min(start).alias("_first"), F.max(end).alias("_last"))
        .withColumn("_opening", new_session_start)
        .withColumn("session_start", session_start)
        .select(*key, "_cell", "session_start", session_end.alias("session_end"))
    )
    return lookup(bucketed, bucket_sessions, [*key, "_cell"]).drop("_cell")


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    time: str,
    valid_from: str,
    sequence: str,
    cell_width: timedelta | None = None,
) -> DataFrame:
    """Join each event to the version of its key that was effective at ``time``.

    Selects the version with the greatest (``valid_from``, ``sequence``) at or before the event; its
    columns are null if there is none. The version is resolved once per key and timestamp, avoiding
    a many-to-many join, so both inputs may be skewed on the same key.
    """
    attribute_cols = [
        name for name in versions.columns if name not in (*key, valid_from, sequence)
    ]
    changes = versions.select(
        *key,
        col(valid_from).alias(time),
        struct(valid_from, sequence, *attribute_cols).alias("_version"),
    )
    timestamps = (
        changes.unionByName(events.select(*key, time), allowMissingColumns=True)
        .groupBy(time, *key)
        .agg(F.max("_version").alias("_version"))
        .withColumn(
            "_cell", time_bucket(time, cell_width or _default_cell_width(events))
        )
        .repartition("_cell", *key)
    )
    prior_versions = (
        timestamps.groupBy("_cell", *key)
        .agg(F.max("_version").alias("_closing"))
        .select(
            "_cell",
            *key,
            F.max("_closing").over(_preceding_cells_window(key)).alias("_carried"),
        )
    )
    latest_in_bucket = F.max("_version").over(
        Window.partitionBy("_cell", *key).orderBy(time)
    )
    effective_versions = timestamps.join(prior_versions, ["_cell", *key]).select(
        *key, time, coalesce(latest_in_bucket, "_carried").alias("_version")
    )
    return lookup(events, effective_versions, [*key, time]).select(
        *events.columns, "_version.*"
    )
