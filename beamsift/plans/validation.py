"""Validate that saved models keep their ranking on newly labelled events."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import product

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beamsift.functions.scores import is_valid_label
from beamsift.models.concurrency import map_concurrently
from beamsift.models.datasets import labelled_vectors, standard_split
from beamsift.models.scoring import fit_model, with_scores
from beamsift.models.store import load_model, save_model
from beamsift.operators import sampling
from beamsift.operators.comparison import rank_models
from beamsift.operators.roc import roc_auc
from beamsift.operators.updates import deduplicate_events, get_latest_labels
from beamsift.schema import EVENT_ID, LABEL, MODEL_NAME, SCORE
from beamsift.sources import files
from beamsift.sources.results import write_results
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import materialize

SCORE_KINDS = ("raw", "probability")

_AUC_SCHEMA = (
    "set_name string, model_name string, n_signal long, n_background long, "
    "auc_raw double, auc_probability double"
)


def store_models(
    events: DataFrame, estimators: Mapping[str, Estimator], location: str
) -> None:
    """Fit estimators on the training split of raw events; save each by name with its scaler."""
    spark = events.sparkSession
    split = standard_split(events)

    def fit_and_save(name: str) -> None:
        model = split.with_scaling(fit_model(split.train, estimators[name]))
        save_model(spark, model, files.join(location, name))

    map_concurrently(spark, fit_and_save, estimators)


def load_models(
    spark: SparkSession, location: str, names: Iterable[str] | None = None
) -> dict[str, PipelineModel]:
    """Load the named models from ``location``, or all of them by default."""
    names = sorted(files.list_names(spark, location) if names is None else names)
    models = map_concurrently(
        spark, lambda name: load_model(spark, files.join(location, name)), names
    )
    return dict(zip(names, models, strict=True))


def build_validation_sets(
    archive: DataFrame, feed: DataFrame, updates: DataFrame
) -> dict[str, DataFrame]:
    """Return the archive's ``test`` split and new ``feed`` events whose latest label is valid."""
    labels = get_latest_labels(updates).filter(is_valid_label()).select(EVENT_ID, LABEL)
    labelled_df = (
        deduplicate_events(feed).join(labels, EVENT_ID).join(archive, EVENT_ID, "anti")
    )
    return {"test": sampling.split(archive)[1], "feed": labelled_df}


def validate_models(
    models: Mapping[str, PipelineModel],
    datasets: Mapping[str, DataFrame],
    location: str,
    rank_by: str = "raw",
    baseline: str = "gbt_baseline",
) -> DataFrame:
    """Compute each model's AUC by raw score and by probability on each dataset of raw events.

    ``rank_by`` selects which of ``SCORE_KINDS`` determines the rank and the gap to the baseline.
    Each dataset's ranking overwrites the results file of the same name under ``location``.
    All models and datasets are scored in a single pass.
    """
    if rank_by not in SCORE_KINDS:
        raise ValueError(f"rank_by must be one of {SCORE_KINDS}, not {rank_by!r}")
    tagged_dfs = (
        labelled_vectors(datasets[name]).withColumn("set_name", lit(name))
        for name in datasets
    )
    wide_df = reduce(DataFrame.unionByName, tagged_dfs)
    score_cols = {
        pair: f"score_{i}" for i, pair in enumerate(product(models, SCORE_KINDS))
    }
    for name, model in models.items():
        is_raw_by_col = {score_cols[name, kind]: kind == "raw" for kind in SCORE_KINDS}
        wide_df = with_scores(wide_df, model, is_raw_by_col)
    wide_df = materialize(wide_df.select("set_name", LABEL, *score_cols.values()))
    scores = wide_df.unpivot(["set_name", LABEL], None, "column", SCORE)
    metrics = {
        row[:2]: row[2:] for row in roc_auc(scores, ["set_name", "column"]).collect()
    }

    def rank_and_publish(set_name: str) -> DataFrame:
        rows = []
        for name in models:
            raw_metrics, probability_metrics = (
                metrics.get((set_name, score_cols[name, kind]), (0, 0, None))
                for kind in SCORE_KINDS
            )
            rows.append((set_name, name, *raw_metrics, probability_metrics[-1]))
        auc_df = create_small_dataframe(wide_df.sparkSession, rows, _AUC_SCHEMA)
        ranked_df = rank_models(
            auc_df.withColumn("auc", col(f"auc_{rank_by}")), baseline
        )
        results_df = ranked_df.select(
            MODEL_NAME, "auc", col("gap_to_baseline").alias("gap")
        )
        write_results(results_df, files.join(location, set_name))
        return ranked_df.drop("auc")

    return reduce(DataFrame.unionByName, map(rank_and_publish, datasets))
