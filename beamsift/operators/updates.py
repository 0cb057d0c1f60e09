"""Merging new measurements and label corrections into the archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when, xxhash64

from beamsift.functions.scores import is_valid_label
from beamsift.functions.values import combine_column_exprs
from beamsift.operators.joins import (
    broadcast_if_small,
    salted_lookup,
    full_outer_join_by_key,
)
from beamsift.schema import EVENT_ID, LABEL, MEASUREMENTS
from beamsift.sources.workspace import materialize

WAITING = "waiting"


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed by event id, assuming that redelivered rows are identical."""
    return feed.dropDuplicates([EVENT_ID])


def count_and_fingerprint(df: DataFrame) -> tuple[int, str]:
    """Compute the row count and ``fingerprint`` in a single pass."""
    row_hash = xxhash64(*df.columns).cast("decimal(20)")
    n_rows, hash_sum = df.agg(count("*"), F.sum(row_hash)).first()
    return n_rows, f"{n_rows}:{hash_sum}"


def fingerprint(df: DataFrame) -> str:
    """Return a content checksum that is independent of row order and file layout."""
    return count_and_fingerprint(df)[1]


def upsert_events(archive: DataFrame, feed: DataFrame, n_partitions: int) -> DataFrame:
    """Upsert the feed into the archive and add each row's ``outcome``, range-partitioned by id.

    An event in both is ``'updated'``: columns in the feed are overwritten, even with nulls, and
    the others, such as the label, are preserved. The rest are ``'inserted'`` or ``'kept'``.
    """
    existing, incoming = col("old"), col("fed")
    outcome = (
        when(incoming.isNull(), "kept")
        .when(existing.isNull(), "inserted")
        .otherwise("updated")
    )
    joined = full_outer_join_by_key(
        EVENT_ID, n_partitions, old=archive, fed=deduplicate_events(feed)
    )
    return joined.select(
        EVENT_ID, outcome.alias("outcome"), *_upsert_columns(archive, feed).values()
    )


def _upsert_columns(archive: DataFrame, feed: DataFrame) -> dict[str, Column]:
    """Select each non-key archive column from the ``fed`` struct if present, else from ``old``."""
    upsert_template = "if(fed IS NULL, old.{0}, fed.{0}) AS {0}"
    return {
        name: expr(
            upsert_template.format(name)
            if name in feed.columns
            else f"old.{name} AS {name}"
        )
        for name in archive.columns
        if name != EVENT_ID
    }


def _is_valid_update() -> Column:
    return col(LABEL).isNull() | is_valid_label()


def get_latest_labels(updates: DataFrame) -> DataFrame:
    """Return each event's latest valid update and its number of valid updates, ``n_updates``.

    An update is valid if it sets the label to 0 or 1, or clears it with null. Ties on
    ``issued_at`` are broken by the highest ``update_id``. Both steps aggregate on the map side,
    so an event with many updates does not become a hot key.
    """
    valid_updates = updates.filter(_is_valid_update()).select(
        "update_id", EVENT_ID, "issued_at", LABEL
    )
    per_event = (
        valid_updates.dropDuplicates(["update_id"])
        .groupBy(EVENT_ID)
        .agg(
            F.max(struct("issued_at", "update_id", LABEL)).alias("newest"),
            count("*").alias("n_updates"),
        )
    )
    return per_event.select(
        EVENT_ID, f"newest.{LABEL}", "newest.update_id", "n_updates"
    )


def relabel(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest labels to the archive and add ``old_label``, ``update_id`` and ``n_updates``.

    The archive is not shuffled as long as the latest labels are small enough to broadcast.
    """
    latest_labels = broadcast_if_small(materialize(get_latest_labels(updates)))
    joined = archive.withColumnRenamed(LABEL, "old_label").join(
        latest_labels, EVENT_ID, "left"
    )
    label = when(col("update_id").isNull(), col("old_label")).otherwise(col(LABEL))
    relabelled = joined.withColumn(LABEL, label).fillna(0, ["n_updates"])
    return relabelled.select(*archive.columns, "old_label", "update_id", "n_updates")


def apply_changes(
    archive: DataFrame, feed: DataFrame, updates: DataFrame, n_partitions: int
) -> DataFrame:
    """Apply the equivalent of ``upsert_events`` followed by ``relabel`` in one shuffle.

    The updates must be newer than all previously applied ones. A label whose event has not
    arrived is retained as a row flagged ``WAITING``. Each row also gets ``known`` (the event was
    already archived), ``old_label`` and ``remeasured`` (the feed changed a measurement).
    """
    join_inputs = {
        "old": archive,
        "fed": deduplicate_events(feed),
        "update": get_latest_labels(updates),
    }
    is_known_sql = f"old IS NOT NULL AND old.{WAITING} IS NOT TRUE"
    columns = _upsert_columns(archive, feed) | {
        LABEL: expr(f"if(update IS NULL, old.{LABEL}, update.{LABEL})"),
        WAITING: expr(f"fed IS NULL AND NOT ({is_known_sql})"),
        "known": expr(is_known_sql),
        "old_label": col(f"old.{LABEL}"),
        "remeasured": combine_column_exprs(
            MEASUREMENTS, "fed IS NOT NULL AND NOT old.{0} <=> fed.{0}", "OR"
        ),
    }
    joined = full_outer_join_by_key(EVENT_ID, n_partitions, **join_inputs)
    return joined.select(
        EVENT_ID, *(column.alias(name) for name, column in columns.items())
    )


def rejected_updates(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the distinct updates that ``relabel`` ignores, with the reason in ``rejection``."""
    known_events = archive.select(EVENT_ID, lit(True).alias("known"))
    joined = salted_lookup(
        updates.dropDuplicates(["update_id"]),
        known_events,
        [EVENT_ID],
        "update_id",
        "left",
    )
    reason = when(~_is_valid_update(), "invalid_label").when(
        col("known").isNull(), "unknown_event"
    )
    return joined.select(*updates.columns, reason.alias("rejection")).dropna(
        subset="rejection"
    )
