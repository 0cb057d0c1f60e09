"""Incremental updates to the labelled archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beamsift.operators.updates import (
    fingerprint,
    rejected_updates,
    relabel,
    upsert_events,
)
from beamsift.schema import EVENT_ID, LABEL
from beamsift.sources import files
from beamsift.sources.ranged import RangePartitionedTable
from beamsift.sources.tables import SCHEMAS


class Archive:
    """The event archive, stored as a ``RangePartitionedTable`` under ``location``.

    A change reads, shuffles and rewrites only the files whose id ranges it affects, and an
    interrupted write leaves the previous version readable. Until the first change, the archive is
    the Parquet table at ``origin``, which is never modified and must not be moved.
    """

    def __init__(self, spark: SparkSession, location: str, origin: str | None = None):
        self._table = RangePartitionedTable(
            spark, location, SCHEMAS["collisions"], origin
        )

    def events(self, version: int | None = None) -> DataFrame:
        """Read the current archive, or an earlier version that has not expired."""
        return self._table.read(version)

    def merge_feed(self, feed: DataFrame) -> DataFrame:
        """Upsert the feed's events. Returns the new archive with each row's ``outcome``."""
        with self._table.change(feed) as change:
            merged = change.replace(
                upsert_events(change.touched, feed, change.partitions)
            )
        return merged.unionByName(change.untouched.withColumn("outcome", lit("kept")))

    def apply_labels(
        self, updates: DataFrame, **metadata
    ) -> tuple[DataFrame, DataFrame]:
        """Apply the latest valid label to each event.

        Returns the new archive with per-row change details, and the rejected updates with their
        ``rejection`` reason. Both are stored in the same version, along with any ``metadata``.
        """
        with self._table.change(updates) as change:
            change.notes |= metadata
            updated = relabel(change.touched, updates)
            partitioned = updated.repartitionByRange(change.partitions, EVENT_ID)
            relabelled = change.replace(partitioned.sortWithinPartitions(EVENT_ID))
            # Every archived event with a valid update was relabelled, so only look up those rows.
            rejected = rejected_updates(relabelled.filter("n_updates > 0"), updates)
            rejected_path = files.join(change.folder, "rejected_updates")
            rejected.write.parquet(rejected_path)
        unchanged = change.untouched.withColumns(
            {"old_label": col(LABEL), "n_updates": lit(0)}
        )
        return (
            relabelled.unionByName(unchanged, allowMissingColumns=True),
            updates.sparkSession.read.schema(rejected.schema).parquet(rejected_path),
        )

    def refresh(self, feed: DataFrame, updates: DataFrame) -> DataFrame:
        """Run ``merge_feed`` and ``apply_labels``, unless these inputs built the current version."""
        fingerprints = [fingerprint(feed), fingerprint(updates)]
        latest_version = self._table.latest()
        if (
            not latest_version
            or self._table.manifest(latest_version).notes.get("inputs") != fingerprints
        ):
            self.merge_feed(feed)
            self.apply_labels(updates, inputs=fingerprints)
        return self.events()

    def retire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions. See ``RangePartitionedTable.retire``."""
        return self._table.retire(keep)
