"""Daily snapshots of the archive, so that past training sets can be reproduced."""

from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from beamsift.functions.scores import class_counts, is_background, is_signal
from beamsift.operators.updates import WAITING, apply_changes
from beamsift.schema import EVENT_ID, LABEL
from beamsift.sources.patched import PatchedTable
from beamsift.sources.tables import SCHEMAS, create_small_dataframe

_TOTAL_COLUMNS = ("n_events", "n_signal", "n_background")
_CHANGE_COLUMNS = ("n_inserted", "n_remeasured", "n_relabelled")


class ArchiveHistory:
    """Daily versions of the archive in a ``PatchedTable``; version 0 is the table at ``origin``.

    Days are added in order, and each version stores only the affected events. A label that arrives
    before its event is stored as a hidden pending row, so earlier input is never reprocessed.
    """

    def __init__(self, spark: SparkSession, location: str, origin: str):
        self._spark = spark
        schema = f"{SCHEMAS['collisions']}, {WAITING} boolean"
        self._table = PatchedTable(spark, location, schema, origin)

    def add_days(self, feed: DataFrame, updates: DataFrame) -> None:
        """Call ``add_day`` for each UTC date on which an event was sent or an update issued."""
        sent_dates = feed.select(col("sent_at").cast("date"))
        dates = sent_dates.union(
            updates.select(col("issued_at").cast("date"))
        ).distinct()
        for (day,) in sorted(dates.collect()):
            self.add_day(day, feed, updates)

    def add_day(self, day: date, feed: DataFrame, updates: DataFrame) -> None:
        """Upsert a day's events and labels as a new version, unless it or a later day exists."""
        previous_metadata = self._notes(self._table.latest())
        if (
            previous_metadata["as_of"] is not None
            and day.isoformat() <= previous_metadata["as_of"]
        ):
            return
        feed = _filter_by_day(day, feed, "sent_at")
        updates = _filter_by_day(day, updates, "issued_at")
        with self._table.change(
            feed.select(EVENT_ID).union(updates.select(EVENT_ID))
        ) as change:
            merged_df = apply_changes(change.touched, feed, updates, change.partitions)
            change.replace(merged_df, **_count_deltas())
            totals = {
                name: previous_metadata[name] + change.notes[name]
                for name in _TOTAL_COLUMNS
            }
            change.notes |= totals | {"as_of": day.isoformat()}

    def events(self, as_of: date | None = None) -> DataFrame:
        """Return the archive snapshot at the end of ``as_of``, defaulting to the latest day."""
        versions = [
            version
            for version in self._table.numbers()
            if as_of is None or self._notes(version)["as_of"] <= as_of.isoformat()
        ]
        snapshot_df = self._table.read(max(versions, default=0))
        return snapshot_df.filter(~col(WAITING).eqNullSafe(True)).drop(WAITING)

    def summary(self) -> DataFrame:
        """Return each version's date, class counts and change counts since the previous version."""
        rows = []
        for version, metadata in enumerate(
            map(self._notes, [0, *self._table.numbers()])
        ):
            as_of = metadata["as_of"] and date.fromisoformat(metadata["as_of"])
            rows.append(
                (
                    version,
                    as_of,
                    *(metadata[name] for name in _TOTAL_COLUMNS + _CHANGE_COLUMNS),
                )
            )
        count_fields = ", ".join(
            f"{name} long" for name in _TOTAL_COLUMNS + _CHANGE_COLUMNS
        )
        return create_small_dataframe(
            self._spark, rows, f"version_no long, as_of date, {count_fields}"
        )

    def retire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` daily versions; see ``PatchedTable.retire``."""
        return self._table.retire(keep)

    def _notes(self, version: int) -> dict:
        if version:
            return self._table.manifest(version).notes
        totals = (
            self._table.read(0)
            .agg(count("*").alias("n_events"), *class_counts())
            .first()
        )
        return totals.asDict() | dict.fromkeys(_CHANGE_COLUMNS, 0) | {"as_of": None}


def _filter_by_day(day: date, df: DataFrame, time_col: str) -> DataFrame:
    """Filter to one day with a range predicate that can be pushed down to the scan."""
    start, end = (
        datetime.combine(day + timedelta(offset), time()) for offset in (0, 1)
    )
    return df.filter(
        f"{time_col} >= TIMESTAMP_NTZ '{start}' AND {time_col} < TIMESTAMP_NTZ '{end}'"
    )


def _count_deltas() -> dict[str, Column]:
    """Build aggregates over ``apply_changes`` output: each total's delta and the change counts."""
    exists_now = ~col(WAITING)
    existed_before = col("known")

    def class_delta(in_class: Callable[..., Column]) -> Column:
        return count_if(exists_now & in_class()) - count_if(
            existed_before & in_class("old_label")
        )

    return {
        "n_events": count_if(exists_now & ~existed_before),
        "n_signal": class_delta(is_signal),
        "n_background": class_delta(is_background),
        "n_inserted": count_if(exists_now & ~existed_before),
        "n_remeasured": count_if(existed_before & col("remeasured")),
        "n_relabelled": count_if(
            existed_before & ~col(LABEL).eqNullSafe(col("old_label"))
        ),
    }
