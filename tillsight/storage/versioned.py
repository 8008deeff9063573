"""Versioned Parquet tables with atomic replacement of monthly partitions.

Overwriting a partition in place deletes it before its replacement is committed, so a job that fails
in between loses the rows it needs to retry. Instead, new partitions are written alongside the old
ones, and a manifest, committed last, maps each month to its current directory.

A writer deletes its own versions once they expire, which limits storage growth in long-running
streams. Files from earlier runs are never removed.
"""

import json
import logging
from collections import deque
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.functions.clock import month_start
from tillsight.operators.literals import literal_table
from tillsight.storage.files import Location, ManagedFolder

log = logging.getLogger(__name__)

MONTH_COLUMN = "stored_month"
WHOLE_TABLE = "all"

# Retain recent versions for readers that started just before a commit.
RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class Manifest:
    """Metadata for a table version: its partition directories and last committed micro-batch ID."""

    version: int = 0
    batch_id: int = -1
    folders: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A single-writer table, optionally partitioned by the month of the ``month_of`` column."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, month_of: str | None = None
    ):
        self.spark = spark
        self.location = Location(spark, str(path))
        self.ddl = ddl
        self.month_of = month_of
        self._listings = self.location / "_versions"
        self._last_seen = Manifest()
        self._readable: deque[Manifest] = deque(maxlen=RETAINED_VERSIONS)
        self._own_folders: list[ManagedFolder] = []

    def _listing_file(self, version: int) -> Location:
        return self._listings / f"{version:08d}.json"

    def _current(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so search from the cached one."""
        version = self._last_seen.version
        while self._listing_file(version + 1).exists():
            version += 1
        if version > self._last_seen.version:
            self._last_seen = Manifest(
                **json.loads(self._listing_file(version).read_text())
            )
        return self._last_seen

    def exists(self) -> bool:
        return self._current().version > 0

    def last_batch(self) -> int:
        return self._current().batch_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has already been committed to the table."""
        return self.last_batch() >= batch_id

    def folders(self) -> dict[str, str]:
        """Return each partition's current directory. Others are superseded and safe to archive."""
        return {
            key: (self.location / name).path
            for key, name in self._current().folders.items()
        }

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given months, unaffected by the next commit."""
        partitions = self.folders()
        selected_keys = (
            partitions if months is None else {month.isoformat() for month in months}
        )
        paths = [path for key, path in partitions.items() if key in selected_keys]
        if not paths:
            return literal_table(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(*paths)

    def replace(
        self,
        rows: DataFrame,
        months: Collection[date] | None = None,
        batch_id: int | None = None,
        gather_months: bool = True,
    ) -> None:
        """Atomically replace the given monthly partitions, or the whole table, with ``rows``.

        If ``gather_months`` is false, the shuffle is skipped and each task writes a file per month.
        """
        current = self._current()
        version = current.version + 1
        folder = ManagedFolder(self.location, f"v{version:08d}", temporary=False)
        self._own_folders.append(folder)
        rows = rows.selectExpr(*StructType.fromDDL(self.ddl).names)
        written = self._write(rows, folder, gather_months)

        unchanged = {}
        if months is not None:
            replaced = {month.isoformat() for month in months}
            if unexpected_months := ", ".join(sorted(written.keys() - replaced)):
                raise ValueError(
                    f"Rows of {unexpected_months} lie outside the months being replaced"
                )
            unchanged = {
                key: path
                for key, path in current.folders.items()
                if key not in replaced
            }
        last_batch_id = current.batch_id if batch_id is None else batch_id
        self._commit(Manifest(version, last_batch_id, unchanged | written), folder)
        self._discard_outdated()

    def _write(
        self, rows: DataFrame, folder: ManagedFolder, gather_months: bool
    ) -> dict[str, str]:
        if self.month_of is None:
            rows.write.parquet(folder.location.path, mode="append")
            return {WHOLE_TABLE: folder.name}

        output_df = rows.withColumn(MONTH_COLUMN, month_start(self.month_of))
        if gather_months:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            output_df = output_df.hint("rebalance", MONTH_COLUMN)
        output_df.write.partitionBy(MONTH_COLUMN).parquet(
            folder.location.path, mode="append"
        )
        prefix = f"{MONTH_COLUMN}="
        partition_dirs = [
            name for name in folder.location.child_names() if name.startswith(prefix)
        ]
        return {
            name.removeprefix(prefix): f"{folder.name}/{name}"
            for name in partition_dirs
        }

    def _commit(self, manifest: Manifest, folder: ManagedFolder) -> None:
        """Stage the manifest, then move it into place so readers never see a partial file."""
        staging_file = folder.location / "_listing.json"
        staging_file.write_text(json.dumps(asdict(manifest), indent=1, sort_keys=True))
        self._listings.make_folder()
        staging_file.move_to(self._listing_file(manifest.version))
        self._readable.append(manifest)
        log.info("Stored version %d of %s", manifest.version, self.location.path)

    def _discard_outdated(self) -> None:
        paths = (
            path for manifest in self._readable for path in manifest.folders.values()
        )
        referenced_dirs = {path.partition("/")[0] for path in paths}
        for folder in [
            owned for owned in self._own_folders if owned.name not in referenced_dirs
        ]:
            folder.discard()
            self._own_folders.remove(folder)
