"""End-to-end workflows from raw input to saved models and results."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.models import presets
from beamsift.plans.comparison import SUITES, compare_files
from beamsift.plans.resumable import ResumableComparison
from beamsift.plans.scoring import score_feed, train_and_store
from beamsift.schema import EVENT_ID, SCORE
from beamsift.sources import files
from beamsift.sources.tables import read_table, table_path
from beamsift.sources.workspace import scratch_location


def _run_comparison(
    spark: SparkSession, data_dir: str, output: str | None, suite: str
) -> DataFrame:
    location = output or scratch_location(spark, "comparison")
    lines_path = table_path(data_dir, "collision_lines")
    ranking = compare_files(
        spark, lines_path, location, SUITES[suite], line_format="table"
    )
    return ranking.drop("gap_to_baseline")


def compare_all_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and rank six classifiers from raw CSV, saving ROC points and feature importances."""
    return _run_comparison(spark, data_dir, output, "all")


def compare_advanced_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the neural network, weighted GBT and tuned GBT from raw CSV."""
    return _run_comparison(spark, data_dir, output, "advanced").drop("auc_rank")


def compare_ensemble_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate the baseline GBT, random forest and stacking ensemble from raw CSV."""
    return _run_comparison(spark, data_dir, output, "ensembles").drop("auc_rank")


def resume_model_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare three models in two runs: stop after fitting two, then resume to fit the third."""
    location = output or scratch_location(spark, "resumable")
    events = read_table(spark, data_dir, "collisions")
    estimators = presets.standard_estimators(
        "gbt_baseline", "random_forest", "stacking_ensemble"
    )
    ResumableComparison(spark, location).attempt(events, estimators, max_models=2)
    return ResumableComparison(spark, location).attempt(events, estimators)


def score_new_collisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the baseline on the archive, save it, then score the feed with the reloaded model."""
    location = output or scratch_location(spark, "scoring")
    model_location = files.join(location, "model")
    archive = read_table(spark, data_dir, "collisions")
    train_and_store(archive, presets.boosted_trees(), model_location)
    feed = read_table(spark, data_dir, "collision_feed")
    scores = score_feed(feed, model_location, files.join(location, "scores"))
    return scores.select(EVENT_ID, "status", SCORE, "prediction")
