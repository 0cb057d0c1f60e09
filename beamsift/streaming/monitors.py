"""Streaming aggregations that monitor feed quality and model performance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    hour,
    lit,
    make_dt_interval,
    try_divide,
)

from beamsift.functions.values import any_missing, any_sentinel, valid_measurement_or
from beamsift.operators.predictions import filter_labelled_scores
from beamsift.operators.roc import auc_from_bins, count_by_score
from beamsift.schema import EVENT_ID, LABEL, MEASUREMENTS, MET, MODEL_NAME, SCORE
from beamsift.sources import files
from beamsift.streaming.ledger import EventStateStore
from beamsift.streaming.sinks import DailyRollup, StreamJob

_QUALITY_FLAGS = ("late", "sentinel", "incomplete")


def hourly_quality(
    feed: DataFrame, location: str, late_after_minutes: int = 60
) -> StreamJob:
    """Build a job that aggregates quality metrics for deduplicated events by UTC hour.

    Metrics are the total, late, sentinel and incomplete event counts and the mean missing energy.
    Events are bucketed by ``recorded_at``, falling back to ``sent_at`` when it is null.
    """
    event_time = coalesce("recorded_at", "sent_at")
    # Build the hour start manually because ``date_trunc`` depends on the session time zone.
    day_start = event_time.cast("date").cast("timestamp_ntz")
    delay = col("sent_at") - col("recorded_at")
    events = feed.select(
        EVENT_ID,
        event_time.cast("date").alias("day"),
        (day_start + make_dt_interval(hours=hour(event_time))).alias("hour_start"),
        (delay > make_dt_interval(mins=lit(late_after_minutes))).alias("late"),
        any_sentinel(MEASUREMENTS).alias("sentinel"),
        any_missing(MEASUREMENTS).alias("incomplete"),
        valid_measurement_or(MET).alias("met"),
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("day", "hour_start").agg(
            count("*").alias("n_events"),
            *(count_if(flag).alias(f"n_{flag}") for flag in _QUALITY_FLAGS),
            count("met").alias("n_met"),
            F.sum("met").alias("sum_met"),
        )

    def merge_partials(partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("day", "hour_start").agg(
            *(
                F.sum(f"n_{name}").alias(f"n_{name}")
                for name in ("events", *_QUALITY_FLAGS)
            ),
            try_divide(F.sum("sum_met"), F.sum("n_met")).alias("mean_met"),
        )

    state_store = EventStateStore(files.join(location, "seen"))
    rollup = DailyRollup(
        aggregate_batch, merge_partials, "day", ["hour_start"], location
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.first_deliveries(batch_df, batch_id) as new_events:
            rollup.add(new_events, batch_id)

    return StreamJob.per_batch(events, write_batch, location, rollup.schema_for(events))


def daily_auc(predictions: DataFrame, location: str, num_bins: int = 1024) -> StreamJob:
    """Build a job that maintains each model's AUC by UTC scoring date.

    Daily state holds class counts in ``num_bins`` equal-width score bins, regardless of row count.
    The counts are exact, but scores less than ``1 / num_bins`` apart may be treated as ties.
    """
    group_cols = [MODEL_NAME, "scored_on"]
    binned_df = filter_labelled_scores(predictions).select(
        MODEL_NAME,
        col("scored_at").cast("date").alias("scored_on"),
        LABEL,
        floor(col(SCORE) * num_bins).alias(SCORE),
    )
    rollup = DailyRollup(
        summarise=lambda batch_df: count_by_score(batch_df, group_cols),
        combine=lambda partials_df: auc_from_bins(partials_df, group_cols),
        day="scored_on",
        keys=[MODEL_NAME, SCORE],
        location=location,
    )
    return StreamJob.per_batch(
        binned_df, rollup.add, location, rollup.schema_for(binned_df)
    )
