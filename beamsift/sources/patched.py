"""A versioned, merge-on-read event table for frequent, scattered upserts.

Each version stores only its changed rows, as a patch on top of the previous version's files.
Readers take each event from its latest patch, so a change never rewrites the rest of the table.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, lit, max_by, struct

from beamsift.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    compute_key_ranges,
)
from beamsift.schema import EVENT_ID
from beamsift.sources import files, ranged
from beamsift.sources.ranged import (
    PendingChange,
    DataFile,
    Manifest,
    RangePartitionedTable,
)
from beamsift.sources.versions import VersionStore
from beamsift.sources.workspace import materialize

# Column holding the version that wrote a patch row; null in base files.
_PATCH = "patch_no"

# Minimum rows per task when parallelizing a patch across cores.
_MIN_TASK_ROWS = 2**15


class PatchedTable(RangePartitionedTable):
    """A ``RangePartitionedTable`` with row-level upserts. Deletes are not supported."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, origin: str | None = None
    ):
        super().__init__(spark, location, f"{schema}, {_PATCH} int", origin)
        self._folds = VersionStore(spark, files.join(location, "folded"))

    def manifest(self, version: int) -> Manifest:
        """Return a version's manifest, with the patches of retired versions compacted into one."""
        data_files, notes = super().manifest(version)
        for compaction_no in reversed(self._folds.complete()):
            compaction = Manifest.read(self._spark, self._folds.path(compaction_no))
            if (end_version := compaction.notes["through"]) < version:
                uncompacted = [
                    file for file in data_files if not 0 < file.patch <= end_version
                ]
                return Manifest(uncompacted + compaction.files, notes)
        return Manifest(data_files, notes)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        return super().read(version).drop(_PATCH)

    @contextmanager
    def change(self, ids: DataFrame) -> Iterator[PendingChange]:
        """Yield a pending change for the events matching ``ids``, then commit it as a patch."""
        key_ranges = compute_key_ranges(ids, EVENT_ID, ranged.MAX_CHANGED_RANGES)
        n_ids = sum(key_range.n_rows for key_range in key_ranges)
        latest_version = self.latest()
        data_files = self.manifest(latest_version).files
        candidate_df = super()._scan(
            [file for file in data_files if ranged.overlaps(file, key_ranges)]
        )
        if n_ids <= BROADCAST_ROWS:
            ids = broadcast(ids)
        else:
            # New events need no lookup, and filtering them out shuffles only the id column.
            existing_ids = candidate_df.select(EVENT_ID).join(
                ids.distinct(), EVENT_ID, "semi"
            )
            ids = broadcast_if_small(materialize(existing_ids))
        touched_df = _get_latest_records(candidate_df.join(ids, EVENT_ID, "semi")).drop(
            _PATCH
        )
        with self._versions.new() as folder:
            metadata_columns = {_PATCH: lit(latest_version + 1)}
            change = PendingChange(
                folder, touched_df, None, self._partitions(n_ids), metadata_columns
            )
            yield change
            self._commit(change, latest_version + 1, data_files)

    def retire(self, keep: int) -> list[str]:
        """Compact expiring patches to one row per event, then run ``RangePartitionedTable.retire``."""
        expiring = [
            version for version in self.numbers() if not self._is_retired(version)
        ][:-keep]
        if keep > 0 and expiring:
            self._fold(expiring[-1])
        return super().retire(keep)

    def _fold(self, end_version: int) -> None:
        patch_files = [file for file in self.manifest(end_version).files if file.patch]
        latest_df = _get_latest_records(super()._scan(patch_files))
        n_partitions = self._partitions(sum(file.n_rows for file in patch_files))
        with self._folds.new() as folder:
            compaction = PendingChange(
                folder, latest_df, None, n_partitions, notes={"through": end_version}
            )
            compaction.replace(latest_df.repartitionByRange(n_partitions, EVENT_ID))
            self._commit(compaction, end_version, [])

    def _partitions(self, n_rows: int) -> int:
        parallelism = min(
            n_rows // _MIN_TASK_ROWS, self._spark.sparkContext.defaultParallelism
        )
        return max(math.ceil(n_rows / ranged.FILE_ROWS), parallelism, 1)

    def _commit(
        self, change: PendingChange, version: int, existing_files: list[DataFile]
    ) -> None:
        new_files = [file._replace(patch=version) for file in change.written]
        Manifest(existing_files + new_files, change.notes).write(
            self._spark, change.folder
        )
        self._made_here.update(file.path for file in new_files)

    def _scan(self, data_files: Sequence[DataFile]) -> DataFrame:
        base_df = super()._scan([file for file in data_files if not file.patch])
        patch_df = super()._scan([file for file in data_files if file.patch])
        patched_ids = broadcast_if_small(patch_df.select(EVENT_ID))
        return base_df.join(patched_ids, EVENT_ID, "anti").unionByName(
            _get_latest_records(patch_df)
        )


def _get_latest_records(df: DataFrame) -> DataFrame:
    """Return the row with the highest patch number for each event."""
    latest_record = max_by(struct("*"), coalesce(_PATCH, lit(0)))
    return df.groupBy(EVENT_ID).agg(latest_record.alias("newest")).select("newest.*")
