"""Publish evaluation metrics for stored predictions."""

from pyspark.sql import DataFrame

from beamsift.operators.comparison import tag_models
from beamsift.operators.predictions import filter_labelled_scores
from beamsift.operators.roc import roc_auc
from beamsift.sources.results import read_results, write_results


def publish_auc_results(
    predictions: DataFrame, catalog: DataFrame, location: str
) -> DataFrame:
    """Overwrite the results file at ``location`` with each model's AUC and team; read it back."""
    write_results(
        tag_models(roc_auc(filter_labelled_scores(predictions)), catalog), location
    )
    return read_results(predictions.sparkSession, location)
