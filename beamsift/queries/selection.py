"""Event selection queries based on stored model scores."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.operators import selection
from beamsift.operators.predictions import (
    distinct_scores,
    filter_labelled_scores,
    filter_valid_scores,
)
from beamsift.queries import sql
from beamsift.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, purity and efficiency at threshold 0.5."""
    return selection.confusion_matrix(
        filter_labelled_scores(read_table(spark, data_dir, "predictions"))
    )


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name,
        count(*) FILTER (score > 0.5 AND label = 1) AS tp,
        count(*) FILTER (score > 0.5 AND label = 0) AS fp,
        count(*) FILTER (score <= 0.5 AND label = 1) AS fn,
        count(*) FILTER (score <= 0.5 AND label = 0) AS tn,
        (tp + tn) / count(*) AS accuracy,
        tp / nullif(tp + fp, 0) AS purity, tp / nullif(tp + fn, 0) AS efficiency
    FROM {sql.SCORED} GROUP BY model_name"""


def working_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's thresholds for false positive rates of at most 10%, 1% and 0.1%."""
    return selection.working_points(
        filter_labelled_scores(read_table(spark, data_dir, "predictions"))
    )


WORKING_POINTS_SQL = f"""
    WITH cuts AS {sql.CUTS},
    wanted AS (
        SELECT DISTINCT model_name, unnest([10, 100, 1000])::BIGINT AS rejection
        FROM cuts WHERE signal_total > 0 AND background_total > 0)
    SELECT w.model_name, rejection, threshold, coalesce(c.tp, 0) AS tp, coalesce(c.fp, 0) AS fp,
        coalesce(c.tp / signal_total, 0) AS tpr, coalesce(c.fp / background_total, 0) AS fpr
    FROM wanted w
    LEFT JOIN cuts c ON c.model_name = w.model_name AND c.fp * rejection <= background_total
    QUALIFY row_number() OVER (PARTITION BY w.model_name, rejection ORDER BY threshold) = 1"""


def best_selection_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximises signal significance for each model."""
    scores = filter_labelled_scores(read_table(spark, data_dir, "predictions"))
    return selection.most_significant_cut(scores)


BEST_SELECTION_CUT_SQL = f"""
    SELECT model_name, threshold, tp AS n_signal, fp AS n_background,
        tp / sqrt(tp + fp) AS significance
    FROM {sql.CUTS}
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY tp * tp / (tp + fp) DESC, threshold DESC) = 1"""


def selected_mass_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin m_bb before and after each model's selection to show the peak and any mass sculpting."""
    scores = distinct_scores(read_table(spark, data_dir, "predictions"))
    return selection.mass_spectrum(scores, read_table(spark, data_dir, "collisions"))


SELECTED_MASS_SPECTRUM_SQL = f"""
    SELECT model_name, least(greatest(floor(16 * f25), 0), 48)::BIGINT AS bin_no,
        count(*) FILTER (c.label = 1) AS n_signal, count(*) FILTER (c.label = 0) AS n_background,
        count(*) FILTER (c.label = 1 AND score > 0.5) AS signal_selected,
        count(*) FILTER (c.label = 0 AND score > 0.5) AS background_selected
    FROM {sql.DISTINCT_SCORES} JOIN collisions c USING (event_id)
    WHERE c.label IN (0, 1) AND {sql.is_measured("f25")}
    GROUP BY model_name, bin_no"""


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 100 highest-scoring events with their run ID, m_bb and m_wwbb."""
    scores = filter_valid_scores(read_table(spark, data_dir, "predictions"))
    return selection.top_candidates(scores, read_table(spark, data_dir, "collisions"))


TOP_CANDIDATES_SQL = f"""
    SELECT model_name,
        row_number() OVER (PARTITION BY model_name ORDER BY score DESC, event_id) AS candidate_rank,
        event_id, score, run_id, f25 AS m_bb, f27 AS m_wwbb
    FROM {sql.DISTINCT_SCORES} LEFT JOIN collisions USING (event_id)
    QUALIFY candidate_rank <= 100"""
