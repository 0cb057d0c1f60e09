"""Model comparison: rankings, AUC by event category, and prediction data quality checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc_nulls_last,
    isnan,
    lit,
    nullif,
    row_number,
    when,
)

from beamsift.functions.scores import is_valid_label, is_probability
from beamsift.operators.predictions import COPIES, merge_duplicate_scores, with_scores
from beamsift.operators.roc import roc_auc
from beamsift.schema import EVENT_ID, LABEL, MODEL_NAME, SCORE


def rank_models(results: DataFrame, baseline: str | None = None) -> DataFrame:
    """Add ``auc_rank`` to a table of one row per model, and ``gap_to_baseline`` given a baseline.

    Models are ranked by descending AUC with nulls last. Ties are broken by model name.
    """
    rank_window = Window.orderBy(desc_nulls_last("auc"), MODEL_NAME)
    columns = {"auc_rank": row_number().over(rank_window).cast("long")}
    if baseline is not None:
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        baseline_auc = F.max(when(col(MODEL_NAME) == baseline, col("auc"))).over(
            full_window
        )
        columns["gap_to_baseline"] = col("auc") - baseline_auc
    return results.withColumns(columns)


def tag_models(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``tag``, the owning team from the catalog; null if empty or the model is not listed."""
    tags = catalog.select(MODEL_NAME, nullif("team_tag", lit("")).alias("tag"))
    return results.join(tags, MODEL_NAME, "left")


def auc_by_category(
    scores: DataFrame,
    events: DataFrame,
    category_col: str,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Compute each model's AUC for each value of ``category_col`` in ``events``.

    Scores with no matching event are dropped, or put in the null category with ``keep_unmatched``.
    """
    categories = events.select(EVENT_ID, category_col)
    joined = merge_duplicate_scores(scores).join(
        categories, EVENT_ID, "left" if keep_unmatched else "inner"
    )
    return roc_auc(joined, [MODEL_NAME, category_col], copies=COPIES)


def auc_by_score_kind(scores: DataFrame) -> DataFrame:
    """Compute each model's AUC from probabilities and from raw scores, over rows that have both."""
    complete = scores.filter(col("raw_score").isNotNull() & ~isnan("raw_score"))
    unpivoted = complete.unpivot(
        [MODEL_NAME, LABEL], [SCORE, "raw_score"], "kind", "value"
    )
    aucs = roc_auc(unpivoted.withColumnRenamed("value", SCORE), [MODEL_NAME, "kind"])
    return aucs.groupBy(MODEL_NAME).agg(
        F.max(col("n_signal") + col("n_background")).alias("n_rows"),
        F.max(when(col("kind") == SCORE, col("auc"))).alias("auc_probability"),
        F.max(when(col("kind") == "raw_score", col("auc"))).alias("auc_raw"),
    )


def audit_predictions(
    predictions: DataFrame, events: DataFrame, catalog: DataFrame, baseline: str
) -> DataFrame:
    """Report, per model, the data quality issues that would bias a comparison.

    Counts duplicate rows, invalid scores, events missing from the archive, labels that conflict
    with the archive, and events that the baseline scored but the model did not. Models that appear
    only in the catalog are treated as having zero rows.
    """
    archive = events.select(
        EVENT_ID, col(LABEL).alias("archive_label"), lit(True).alias("in_archive")
    )
    is_baseline = col(MODEL_NAME) == baseline
    joined = (
        merge_duplicate_scores(with_scores(predictions))
        .join(archive, EVENT_ID, "left")
        .withColumn(
            "baseline_has_it", bool_or(is_baseline).over(Window.partitionBy(EVENT_ID))
        )
    )
    has_conflict = (
        is_valid_label()
        & is_valid_label("archive_label")
        & (col(LABEL) != col("archive_label"))
    )
    counts = {
        "n_rows": F.sum(COPIES),
        "n_events": F.count("*"),
        "n_bad_score": F.count("*") - count_if(is_probability(col(SCORE))),
        "n_outside_archive": count_if(col("in_archive").isNull()),
        "n_label_conflict": count_if(has_conflict),
    }
    model_counts = joined.groupBy(MODEL_NAME).agg(
        *(count.alias(name) for name, count in counts.items()),
        count_if("baseline_has_it").alias("n_shared"),
    )
    catalog_models = catalog.select(MODEL_NAME, lit(True).alias("in_catalog"))
    report = (
        model_counts.join(catalog_models, MODEL_NAME, "full").fillna(0).fillna(False)
    )
    # The baseline shares every event with itself, so the maximum n_shared is its event count.
    n_missing = F.max("n_shared").over(Window.partitionBy()) - col("n_shared")
    return report.select(
        MODEL_NAME, "in_catalog", *counts, n_missing.alias("n_missing")
    )
