"""Feature preparation and scoring for an event feed with at-least-once delivery."""

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamsift.models.scoring import predict
from beamsift.models.store import load_model, save_model
from beamsift.operators.cleaning import scorable_events
from beamsift.operators.features import with_feature_vector
from beamsift.schema import EVENT_ID, SCALED_VECTOR
from beamsift.sources import files
from beamsift.sources.versions import VersionStore
from beamsift.streaming.ledger import EventStateStore
from beamsift.streaming.sinks import StreamJob, Transform, append_batch

ModelSource = Callable[[], PipelineModel]


def _load_or_snapshot_model(
    spark: SparkSession, get_model: ModelSource, location: str
) -> PipelineModel:
    """Load the stream's model snapshot, which is saved on first start and reused on restart."""
    model_path = files.join(location, "model")
    if VersionStore(spark, model_path).latest() is None:
        save_model(spark, get_model(), model_path)
    return load_model(spark, model_path)


def _append_new_events(
    feed: DataFrame, transform: Transform, location: str
) -> StreamJob:
    """Deduplicate scorable events, add feature vectors, apply ``transform`` and append the rows."""
    state_store = EventStateStore(files.join(location, "seen"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with state_store.first_deliveries(batch_df, batch_id) as new_events:
            append_batch(transform(with_feature_vector(new_events)), batch_id, location)

    stream = scorable_events(feed)
    return StreamJob.per_batch(
        stream, write_batch, location, transform(with_feature_vector(stream)).schema
    )


def prepare_stream(
    feed: DataFrame, get_scaler: ModelSource, location: str
) -> StreamJob:
    """Append each new scorable event's scaled features. ``get_scaler`` is called at most once."""
    scaler = _load_or_snapshot_model(feed.sparkSession, get_scaler, location)

    def scale(features_df: DataFrame) -> DataFrame:
        scaled_features = vector_to_array(col(SCALED_VECTOR)).alias(SCALED_VECTOR)
        return scaler.transform(features_df).select(
            EVENT_ID, "sent_at", scaled_features
        )

    return _append_new_events(feed, scale, location)


def score_stream(feed: DataFrame, get_model: ModelSource, location: str) -> StreamJob:
    """Append each new scorable event's score. ``get_model`` is called at most once."""
    model = _load_or_snapshot_model(feed.sparkSession, get_model, location)

    def score(features_df: DataFrame) -> DataFrame:
        return predict(features_df, model, EVENT_ID, "run_id", "sent_at")

    return _append_new_events(feed, score, location)
