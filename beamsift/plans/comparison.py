"""The main job: fit a suite of classifiers on one split, rank them and write the reports."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamsift.models import presets
from beamsift.models.concurrency import map_concurrently
from beamsift.models.datasets import standard_split
from beamsift.models.inspection import IMPORTANCE_SCHEMA, top_features
from beamsift.models.scoring import fit_models, score_all
from beamsift.operators.cleaning import STANDARD_POLICY, apply_cleaning_policy
from beamsift.operators.comparison import rank_models
from beamsift.operators.quality import stage_counts
from beamsift.operators.roc import roc_auc, roc_curve
from beamsift.operators.sampling import cap_rows
from beamsift.schema import EVENT_COLUMNS, EVENT_ID, LABEL, LINE_ID, MODEL_NAME
from beamsift.sources import files
from beamsift.sources.event_files import is_blank, parse_lines, read_lines
from beamsift.sources.results import write_results
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Suite:
    """The models to compare, keyed by name, and the reports to produce in addition to AUC."""

    models: Mapping[str, Callable[[], Estimator]]
    tags: Mapping[str, str] = field(default_factory=dict)
    roc_points: bool = False
    importances_of: str | None = None
    baseline: str | None = None


_ENSEMBLES = {
    "GBT_Baseline": presets.boosted_trees,
    "Random_Forest": presets.forest,
    "Stacking_Ensemble": presets.stack,
}
_ADVANCED = {
    "Neural_Network": presets.network,
    "GBT_Physics_Informed": presets.weighted_trees,
    "GBT_Bayesian_Opt": presets.tuned_trees,
}

# The standard suites, with the model names under which each one's results are published.
SUITES = {
    "all": Suite(
        _ENSEMBLES | _ADVANCED,
        tags=dict.fromkeys(_ENSEMBLES, "ensembles")
        | dict.fromkeys(_ADVANCED, "advanced"),
        roc_points=True,
        importances_of="GBT_Baseline",
        baseline="GBT_Baseline",
    ),
    "ensembles": Suite(_ENSEMBLES, baseline="GBT_Baseline"),
    "advanced": Suite(
        {
            "Neural_Network": presets.network,
            "GBT_Physics_Informed_Loss": presets.weighted_trees,
            "GBT_Bayesian_Optimized": presets.tuned_trees,
        }
    ),
}


def _write_summary(table: DataFrame, path: str) -> None:
    """Write a small table as a single CSV file."""
    table.coalesce(1).write.csv(path, mode="overwrite", header=True)


def _write_points(table: DataFrame, path: str) -> None:
    table.write.parquet(path, mode="overwrite")


_WRITERS = {
    "row_counts": _write_summary,
    "feature_importances": _write_summary,
    "roc_points": _write_points,
    "results": write_results,
}

# Schemas of the reports that only some suites produce.
_OPTIONAL_REPORT_SCHEMAS = {
    "feature_importances": IMPORTANCE_SCHEMA,
    "roc_points": "model_name string, threshold double, tp long, fp long, tpr double, fpr double",
}


def _replace_reports(
    spark: SparkSession, reports: dict[str, DataFrame], location: str
) -> None:
    """Overwrite all reports concurrently. Stale reports from an earlier suite are left empty."""
    existing = _OPTIONAL_REPORT_SCHEMAS.keys() & files.list_names(spark, location)
    tables = {
        name: create_small_dataframe(spark, [], _OPTIONAL_REPORT_SCHEMAS[name])
        for name in existing
    } | reports
    paths = {
        name: files.ensure_safe_to_overwrite(spark, files.join(location, name))
        for name in tables
    }
    map_concurrently(
        spark, lambda name: _WRITERS[name](tables[name], paths[name]), tables
    )


def compare_models(
    events: DataFrame,
    suite: Suite,
    location: str,
    key: str = EVENT_ID,
    raw: bool = False,
) -> DataFrame:
    """Compare the suite's models on typed, uncleaned events; return one ranked row per model.

    Scaling and models are fitted only on the training set of a shared split. Events are ranked by
    signal probability or, with ``raw``, by raw score. If the suite has a baseline, each row
    includes ``gap_to_baseline``. Once every model is evaluated, the job overwrites the reports
    under ``location``: ``row_counts`` and ``results`` (CSV) and, if the suite enables them,
    ``roc_points`` (Parquet) and ``feature_importances`` (CSV).
    """
    spark = events.sparkSession
    counts = stage_counts(events, key)
    stages = {stage.stage: stage for stage in counts.collect()}
    for stage in stages.values():
        log.info("%s: %d rows, %d columns", stage.stage, stage.n_rows, stage.n_columns)
    n_train = stages["train"].n_rows
    n_test = stages["test"].n_rows
    split = standard_split(events, key, n_train=n_train)
    models = fit_models(
        split.train, {name: factory() for name, factory in suite.models.items()}
    )

    scores = materialize(score_all(split.test, models, LABEL, raw=raw))
    aucs = dict(roc_auc(scores).select(MODEL_NAME, "auc").collect())
    rows = [
        (name, suite.tags.get(name), n_train, n_test, aucs.get(name)) for name in models
    ]
    schema = (
        "model_name string, tag string, train_rows long, test_rows long, auc double"
    )
    results = rank_models(create_small_dataframe(spark, rows, schema), suite.baseline)
    if not suite.tags:
        results = results.drop("tag")

    row_counts = create_small_dataframe(spark, stages.values(), counts.schema.toDDL())
    reports = {"row_counts": row_counts, "results": results}
    if suite.roc_points:
        reports["roc_points"] = roc_curve(scores)
    if suite.importances_of:
        reports["feature_importances"] = top_features(
            spark, models[suite.importances_of]
        )
    _replace_reports(spark, reports, location)
    return results


def compare_files(
    spark: SparkSession,
    source: str,
    location: str,
    suite: Suite = SUITES["all"],
    line_format: str = "csv",
    max_rows: int | None = None,
    policy: str = STANDARD_POLICY,
    raw: bool = False,
) -> DataFrame:
    """Run ``compare_models`` on headerless CSV at ``source``, parsing it only once.

    All lines are used unless ``max_rows`` limits them to a deterministic subset. ``policy`` sets
    how missing values are handled; with ``'impute'`` the row counts start from the labelled lines.
    Files are identified by their path relative to ``source``, so moving it does not change the
    split.
    """
    lines = read_lines(
        spark, source, line_format, root=files.get_base_folder(spark, source)
    )
    if max_rows is not None:
        lines = cap_rows(lines.filter(~is_blank(col("line_text"))), max_rows, LINE_ID)
    events = materialize(parse_lines(lines).select(LINE_ID, *EVENT_COLUMNS))
    return compare_models(
        apply_cleaning_policy(events, policy, LINE_ID), suite, location, LINE_ID, raw
    )
