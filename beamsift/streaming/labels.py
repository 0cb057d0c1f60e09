"""Stream-stream join of feed events with their label updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval

from beamsift.functions.scores import is_valid_label
from beamsift.operators.joins import salted_lookup
from beamsift.schema import EVENT_ID, LABEL
from beamsift.sources import files
from beamsift.streaming.ledger import EventStateStore, cached
from beamsift.streaming.sinks import StreamJob, append_batch

_EVENT_FIELDS = (EVENT_ID, "run_id", "recorded_at")
_UPDATE_FIELDS = ("update_id", EVENT_ID, "issued_at", LABEL)


def match_labels(
    feed: DataFrame, updates: DataFrame, location: str, within_hours: int = 48
) -> StreamJob:
    """Append each label update issued up to ``within_hours`` after its feed event was recorded.

    Either side may arrive first or arbitrarily late, so each has a state store. A match is written
    by the batch in which its second side arrives: new updates are joined with all events, and
    previous updates with new events.
    """
    recorded_at = col("recorded_at")
    issued_at = col("issued_at")
    max_delay = make_dt_interval(hours=lit(within_hours))
    event_store = EventStateStore(files.join(location, "events"))
    update_store = EventStateStore(files.join(location, "updates"), "update_id")

    def filter_by_delay(joined_df: DataFrame) -> DataFrame:
        wait_seconds = (issued_at - recorded_at).cast("long").alias("wait_seconds")
        matches = joined_df.filter(
            issued_at.between(recorded_at, recorded_at + max_delay)
        )
        return matches.select("update_id", EVENT_ID, "run_id", LABEL, wait_seconds)

    def join_labels(labels: DataFrame, events: DataFrame) -> DataFrame:
        return filter_by_delay(
            salted_lookup(labels, events, [EVENT_ID], spread_by="update_id")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = batch_df.filter(recorded_at.isNotNull()).select(*_EVENT_FIELDS)
        batch_updates = batch_df.filter(issued_at.isNotNull()).select(*_UPDATE_FIELDS)
        with (
            event_store.first_deliveries(
                batch_events, batch_id, *_EVENT_FIELDS
            ) as new_events,
            update_store.first_deliveries(
                batch_updates, batch_id, *_UPDATE_FIELDS
            ) as new_updates,
            cached(
                event_store.matching(new_events, batch_id, new_updates)
            ) as old_events,
            cached(
                update_store.matching(new_updates, batch_id, new_events)
            ) as old_updates,
        ):
            matches = join_labels(
                new_updates, new_events.unionByName(old_events)
            ).union(join_labels(old_updates, new_events))
            append_batch(matches, batch_id, location)

    combined_stream = feed.select(*_EVENT_FIELDS).unionByName(
        updates.filter(is_valid_label()).select(*_UPDATE_FIELDS),
        allowMissingColumns=True,
    )
    return StreamJob.per_batch(
        combined_stream, write_batch, location, filter_by_delay(combined_stream).schema
    )
