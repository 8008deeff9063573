"""Merge-on-read tables with one row per key, designed to keep small updates cheap.

An update writes only the changed rows, plus tombstones for deleted keys. Reads merge these pending
changes with the base table, and periodic compaction rewrites the affected month partitions.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc, isnull, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tillsight.functions.clock import month_start, collect_distinct_months
from tillsight.operators.joins import fits_broadcast, lookup
from tillsight.operators.ranking import first_per_key
from tillsight.storage.files import ManagedFolder
from tillsight.storage.scratch import ScratchTable
from tillsight.storage.versioned import VersionedTable

COMPACTION_INTERVAL = 32
# Commit marker, written last. Change directories without it are ignored.
COMPLETE_MARKER = "_complete"


class KeyedTable:
    """A single-writer table. ``month_of``, if given, must be one of the ``key`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        month_of: str | None = None,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self.base = VersionedTable(spark, path, ddl, month_of)
        self.columns = StructType.fromDDL(ddl).names
        self.key = list(key)
        self.fold_every = fold_every
        self._changes = self.base.location / "changes"
        self._own_folders: list[ManagedFolder] = []
        self._folded_folders: list[ManagedFolder] = []

    def exists(self) -> bool:
        return self.base.exists()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch has already been committed."""
        return self._last_batch() >= batch_id

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to ``months``. The next update does not affect it."""
        if not self._pending():
            return self.base.read(months)
        changes_df = self.pending_changes(months)
        if self.base.month_of is None:
            return self._overlay(self.base.read(months), changes_df)
        # Partitions with no pending changes are scanned directly, without a merge.
        changed_months = collect_distinct_months(changes_df, self.base.month_of)
        selected_months = (
            map(date.fromisoformat, self.base.folders()) if months is None else months
        )
        unchanged_df = self.base.read(set(selected_months).difference(changed_months))
        return unchanged_df.union(
            self._overlay(self.base.read(changed_months), changes_df)
        )

    def matching(
        self, keys_df: DataFrame, months: Collection[date] | None = None
    ) -> DataFrame:
        """Return the rows that match a row of ``keys_df`` on all of its columns."""
        return self._in_scope(self._versions(months), keys_df)

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        months: Collection[date] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Atomically replace the rows matching ``keys_df`` with the output of ``transform``.

        Micro-batches that have already been committed are skipped.
        """
        if batch_id is None:
            batch_id = self._last_batch() + 1
        elif self.has_batch(batch_id):
            return
        if not self.exists():
            self.base.replace(
                transform(self.matching(keys_df, months)), batch_id=batch_id
            )
            return
        with self._set_aside(keys_df, months) as current_df:
            self._append(self._difference(current_df, transform(current_df)), batch_id)
        if len(self._pending()) >= self.fold_every:
            self.fold()

    def pending_changes(self, months: Collection[date] | None = None) -> DataFrame:
        """Return the changes since the last compaction, with ``batch_id`` and ``is_removed``."""
        ddl = f"{self.base.ddl}, batch_id bigint, is_removed boolean"
        changes_df = self.base.spark.read.schema(ddl).parquet(*self._pending().values())
        if months is None:
            return changes_df
        return changes_df.filter(month_start(self.base.month_of).isin(*months))

    def fold(self) -> None:
        """Compact pending changes into their month partitions so that reads need no merge."""
        if not self._pending():
            return
        date_column = self.base.month_of
        months = date_column and collect_distinct_months(
            self.pending_changes(), date_column
        )
        self.base.replace(self.read(months), months, self._last_batch())
        # Keep the newly compacted directories until the next compaction, for in-flight readers.
        for change_dir in self._folded_folders:
            change_dir.discard()
        self._folded_folders, self._own_folders = self._own_folders, []

    def _pending(self) -> dict[int, str]:
        """Return the paths of committed but uncompacted change batches, keyed by batch ID."""
        last_compacted_id = self.base.last_batch()
        pending_paths = {}
        for name in self._changes.child_names():
            batch_id = int(name.partition("-")[0])
            change_dir = self._changes / name
            if batch_id > last_compacted_id and (change_dir / COMPLETE_MARKER).exists():
                pending_paths[batch_id] = change_dir.path
        return pending_paths

    def _last_batch(self) -> int:
        return max(self._pending(), default=self.base.last_batch())

    def _versions(self, months: Collection[date] | None) -> DataFrame:
        """Return the union of the base rows and all pending changes."""
        base_df = self.base.read(months)
        if not self._pending():
            return base_df
        return base_df.unionByName(
            self.pending_changes(months), allowMissingColumns=True
        )

    def _in_scope(self, versions_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        matched_df = _null_safe_semi_join(versions_df, keys_df.distinct())
        return self._latest(matched_df) if self._pending() else matched_df

    @contextmanager
    def _set_aside(
        self, keys: DataFrame, months: Collection[date] | None
    ) -> Iterator[DataFrame]:
        """Yield the rows matching ``keys`` for reuse within a ``with`` block.

        Large tables are prefiltered with a semi join on key hashes. Only rows whose hash appears on
        both sides are then compared on the actual keys, which avoids shuffling the rest.
        """
        versions_df = self._versions(months)
        if fits_broadcast(versions_df):
            yield self._in_scope(versions_df, keys)
            return
        cast_keys = (
            col(c).try_cast(versions_df.schema[c].dataType) for c in keys.columns
        )
        key_hash = xxhash64(*cast_keys).alias("_hash")
        key_hashes_df = keys.select(key_hash).distinct()
        common_hashes_df = lookup(
            versions_df.select(key_hash), key_hashes_df, "_hash", "left_semi"
        )
        with ScratchTable(common_hashes_df.distinct()) as hashes:
            candidates_df, candidate_keys_df = (
                lookup(
                    df.select("*", key_hash), hashes.rows, "_hash", "left_semi"
                ).drop("_hash")
                for df in (versions_df, keys)
            )
            matched_table = ScratchTable(
                self._in_scope(candidates_df, candidate_keys_df)
            )
        with matched_table:
            yield matched_table.rows

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge pending changes into the base rows.

        The full key cannot be skewed, so this uses a plain join, which adds no extra column.
        """
        join_condition = [
            base_df[name].eqNullSafe(changes_df[name]) for name in self.key
        ]
        return base_df.join(changes_df, join_condition, "left_anti").union(
            self._latest(changes_df)
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(versions_df, self.key, [desc("batch_id")])
        return latest_df.filter("is_removed IS NOT TRUE").select(*self.columns)

    def _difference(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        values = struct(*(name for name in self.columns if name not in self.key))
        old_df, new_df = (
            df.select(struct(*self.key).alias("key"), values.alias(side))
            for side, df in (("old", before_df), ("new", after_df))
        )
        diff_df = old_df.join(new_df, "key", "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        return diff_df.select("key.*", "new.*", isnull("new").alias("is_removed"))

    def _append(self, changes_df: DataFrame, batch_id: int) -> None:
        change_dir = ManagedFolder(self._changes, f"{batch_id:08d}", False)
        metrics = Observation()
        batch_df = changes_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        batch_df.observe(metrics, count("*").alias("rows")).write.parquet(
            change_dir.location.path, mode="append"
        )
        if metrics.get["rows"]:
            (change_dir.location / COMPLETE_MARKER).write_text("")
            self._own_folders.append(change_dir)
        else:
            change_dir.discard()


def _null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on all columns of ``keys_df``, treating nulls as equal."""
    key = struct(*keys_df.columns).alias("_key")
    return lookup(df.select("*", key), keys_df.select(key), "_key", "left_semi").drop(
        "_key"
    )
