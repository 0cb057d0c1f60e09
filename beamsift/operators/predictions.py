"""Conversion of stored model outputs into scores for the evaluation operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, first

from beamsift.functions.scores import (
    is_valid_label,
    is_probability,
    predicted_class,
    signal_element,
)
from beamsift.schema import EVENT_ID, LABEL, MODEL_NAME, SCORE

COPIES = "n_copies"


def with_scores(predictions: DataFrame) -> DataFrame:
    """Add the signal class's ``score`` and ``raw_score``, and the predicted class."""
    score = signal_element("probability")
    return predictions.withColumns(
        {
            SCORE: score,
            "raw_score": signal_element("raw_prediction"),
            "prediction": predicted_class(score),
        }
    )


def filter_valid_scores(predictions: DataFrame) -> DataFrame:
    """Return the predictions whose score is a valid probability."""
    return with_scores(predictions).filter(is_probability(col(SCORE)))


def filter_labelled_scores(predictions: DataFrame) -> DataFrame:
    """Return the predictions that can be evaluated: a valid score and a label of 0 or 1."""
    return filter_valid_scores(predictions).filter(is_valid_label())


def merge_duplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate to one row per event and model, with its label, score and ``n_copies``.

    Rows with the same event and model are assumed identical. Map-side aggregation leaves each event
    at most one row per model, which prevents hot keys in joins and windows on ``event_id``.
    """
    return scores.groupBy(EVENT_ID, MODEL_NAME).agg(
        first(LABEL).alias(LABEL), first(SCORE).alias(SCORE), count("*").alias(COPIES)
    )


def distinct_scores(predictions: DataFrame) -> DataFrame:
    """Return the valid scores, deduplicated by event and model."""
    return merge_duplicate_scores(filter_valid_scores(predictions))
