"""Evaluation of stored predictions: ROC curves, AUC, log loss and uncertainty estimates."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.functions.scores import is_valid_label
from beamsift.functions.splits import is_train
from beamsift.operators import calibration, comparison, isotonic, roc, uncertainty
from beamsift.operators.cleaning import clean
from beamsift.operators.features import with_physics_features
from beamsift.operators.predictions import (
    distinct_scores,
    filter_labelled_scores,
    with_scores,
)
from beamsift.operators.sampling import with_split
from beamsift.queries import sql
from beamsift.schema import EVENT_ID, MODEL_NAME, SCORE
from beamsift.sources.tables import read_table
from beamsift.sources.versions import store_table
from beamsift.sources.workspace import scratch_location, materialize_as_parquet


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled_scores(read_table(spark, data_dir, "predictions"))


def positive_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal probability, raw score and predicted class of each stored prediction."""
    scores = with_scores(read_table(spark, data_dir, "predictions"))
    return scores.select(EVENT_ID, MODEL_NAME, SCORE, "raw_score", "prediction")


POSITIVE_SCORE_SQL = """
    SELECT event_id, model_name, probability[2] AS score, raw_prediction[2] AS raw_score,
        CASE WHEN NOT isnan(score) THEN (score > 0.5)::DOUBLE END AS prediction
    FROM predictions"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each model's ROC curve."""
    return roc.roc_auc(_read_labelled_scores(spark, data_dir))


ROC_AUC_SQL = f"SELECT * FROM {sql.auc(sql.SCORED, 'model_name')}"


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.001 in one scan, for very large prediction tables."""
    return roc.approximate_auc(_read_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve: TPR and FPR at every distinct score."""
    return roc.roc_curve(_read_labelled_scores(spark, data_dir))


ROC_CURVE_SQL = f"""
    WITH cuts AS {sql.CUTS}
    SELECT model_name, threshold, tp, fp,
        tp / nullif(signal_total, 0) AS tpr, fp / nullif(background_total, 0) AS fpr
    FROM (
        SELECT * FROM cuts
        UNION SELECT model_name, NULL, 0, 0, signal_total, background_total FROM cuts)"""


def roc_curve_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve at 101 points, for plotting at any test set size."""
    return roc.approximate_roc_grid(_read_labelled_scores(spark, data_dir))


def auc_raw_vs_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC by probability and by raw score, to find models for which the two differ."""
    return comparison.auc_by_score_kind(_read_labelled_scores(spark, data_dir))


AUC_RAW_VS_PROBABILITY_SQL = f"""
    WITH complete AS (SELECT *, raw_prediction[2] AS raw FROM {sql.SCORED} WHERE NOT isnan(raw))
    SELECT model_name, p.n_signal + p.n_background AS n_rows,
        p.auc AS auc_probability, r.auc AS auc_raw
    FROM {sql.auc("complete", "model_name")} p
    JOIN {sql.auc("complete", "model_name", "raw")} r USING (model_name)"""


def auc_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC per data-taking run; events without a known run form one group."""
    events = read_table(spark, data_dir, "collisions")
    scores = _read_labelled_scores(spark, data_dir)
    return comparison.auc_by_category(scores, events, "run_id", keep_unmatched=True)


AUC_BY_RUN_SQL = f"""
    WITH placed AS (SELECT s.*, run_id FROM {sql.SCORED} s LEFT JOIN collisions USING (event_id))
    SELECT * FROM {sql.auc("placed", "model_name, run_id")}"""


def auc_by_bjet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC on cleaned events, grouped by b-tagged jet count (zero to four)."""
    events = with_physics_features(clean(read_table(spark, data_dir, "collisions")))
    return comparison.auc_by_category(
        _read_labelled_scores(spark, data_dir), events, "n_bjets"
    )


AUC_BY_BJET_COUNT_SQL = f"""
    WITH placed AS (SELECT s.*, n_bjets FROM {sql.SCORED} s JOIN {sql.CLEANED} USING (event_id))
    SELECT * FROM {sql.auc("placed", "model_name, n_bjets")}"""


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's AUC with a standard error and 95% CI from 200 bootstrap resamples."""
    return uncertainty.bootstrap_auc(_read_labelled_scores(spark, data_dir))


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss, both unweighted and with a signal weight of 2."""
    return calibration.mean_log_loss(_read_labelled_scores(spark, data_dir))


WEIGHTED_LOG_LOSS_SQL = f"""
    SELECT model_name, count(*) AS n_rows, avg(loss) AS log_loss,
        sum((1 + label) * loss) / sum(1 + label) AS weighted_loss
    FROM (
        SELECT *, -ln(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15)) AS loss
        FROM {sql.SCORED})
    GROUP BY model_name"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's calibration table: class counts, mean score and signal share per bin."""
    return calibration.calibration_table(_read_labelled_scores(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""
    SELECT model_name, least(floor(16 * score), 15)::BIGINT AS bin_no,
        count(*) FILTER (label = 1) AS n_signal, count(*) FILTER (label = 0) AS n_background,
        avg(score) AS mean_score, n_signal / count(*) AS signal_share
    FROM {sql.SCORED} GROUP BY model_name, bin_no"""


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate scores with isotonic regression fitted on the training split; save the mappings."""
    scores = materialize_as_parquet(
        distinct_scores(read_table(spark, data_dir, "predictions"))
    )
    mappings = isotonic.fit_mappings(scores.filter(is_train() & is_valid_label()))
    mappings = store_table(mappings, output or scratch_location(spark, "calibration"))
    uncalibrated_df = with_split(scores).select(
        EVENT_ID, MODEL_NAME, "split_name", SCORE
    )
    return isotonic.apply_mappings(uncalibrated_df, mappings)
