"""Train and save a model, and use it to score new events."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from beamsift.functions.values import any_infinite, any_sentinel
from beamsift.models.datasets import standard_split
from beamsift.models.scoring import fit_model, predict
from beamsift.models.store import load_model, save_model
from beamsift.operators.cleaning import is_scorable, fill_zero
from beamsift.operators.features import with_feature_vector
from beamsift.operators.updates import deduplicate_events
from beamsift.schema import EVENT_ID, MEASUREMENTS
from beamsift.sources.versions import VersionStore


def train_model(
    events: DataFrame, estimator: Estimator, key: str = EVENT_ID
) -> PipelineModel:
    """Fit a pipeline on the training split of raw events, with the scaler as its first stage."""
    split = standard_split(events, key)
    return split.with_scaling(fit_model(split.train, estimator))


def train_and_store(
    events: DataFrame, estimator: Estimator, location: str, key: str = EVENT_ID
) -> None:
    """Run ``train_model`` and save the model as a new version at ``location``."""
    save_model(events.sparkSession, train_model(events, estimator, key), location)


def score_feed(
    feed: DataFrame, model_location: str, location: str, version: int | None = None
) -> DataFrame:
    """Deduplicate unlabelled events, score them with a saved model and return the written rows.

    The output is a new version at ``location``, partitioned by ``status``. ``'scored'`` events
    have a score and a prediction; ``'rejected'`` events have the ``reason`` they cannot be scored.
    """
    spark = feed.sparkSession
    model = load_model(spark, model_location, version)
    events = fill_zero(
        deduplicate_events(feed.select(EVENT_ID, *MEASUREMENTS)), MEASUREMENTS
    )

    scored_df = predict(
        with_feature_vector(events.filter(is_scorable())), model, EVENT_ID
    )
    reason = (
        when(any_sentinel(MEASUREMENTS), "sentinel")
        .when(any_infinite(MEASUREMENTS), "infinite")
        .otherwise("negative_magnitude")
    )
    rejected_df = events.filter(~is_scorable()).select(EVENT_ID, reason.alias("reason"))
    status = when(col("reason").isNull(), "scored").otherwise("rejected")
    output_df = scored_df.unionByName(rejected_df, allowMissingColumns=True).withColumn(
        "status", status
    )

    with VersionStore(spark, location).new() as version_dir:
        output_df.write.partitionBy("status").parquet(version_dir)
    return spark.read.schema(output_df.schema).parquet(version_dir)
