"""Queries that compare models using their stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.operators.comparison import audit_predictions, rank_models
from beamsift.operators.correlation import score_agreement
from beamsift.operators.predictions import (
    distinct_scores,
    filter_labelled_scores,
    filter_valid_scores,
)
from beamsift.operators.roc import roc_auc
from beamsift.operators.uncertainty import paired_auc_test
from beamsift.plans.publishing import publish_auc_results
from beamsift.queries import sql
from beamsift.schema import MODEL_NAME
from beamsift.sources.tables import BASELINE_MODEL, read_table
from beamsift.sources.workspace import scratch_location


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by AUC and report each model's difference from the baseline."""
    model_aucs = roc_auc(
        filter_labelled_scores(read_table(spark, data_dir, "predictions"))
    )
    return rank_models(model_aucs.select(MODEL_NAME, "auc"), BASELINE_MODEL)


LEADERBOARD_SQL = f"""
    WITH areas AS {sql.auc(sql.SCORED, "model_name")}
    SELECT model_name, auc,
        row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) AS auc_rank,
        auc - (SELECT auc FROM areas WHERE model_name = 'boost_base') AS gap_to_baseline
    FROM areas"""


def publish_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each model's AUC and team tag to CSV in overwrite mode and read the result back."""
    return publish_auc_results(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "model_catalog"),
        output or scratch_location(spark, "results"),
    )


PUBLISH_RESULTS_SQL = f"""
    SELECT model_name, auc, nullif(team_tag, '') AS tag
    FROM {sql.auc(sql.SCORED, "model_name")} LEFT JOIN model_catalog USING (model_name)"""


def auc_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's AUC to the baseline with a paired significance test on shared events."""
    scores = distinct_scores(read_table(spark, data_dir, "predictions"))
    return paired_auc_test(scores, BASELINE_MODEL)


_OTHER_CLASS_BELOW = """(
    rank() OVER (PARTITION BY model_name ORDER BY {c})
    - rank() OVER (PARTITION BY model_name, label ORDER BY {c})
    + count(*) OVER (PARTITION BY model_name, {c}) / 2
    - count(*) OVER (PARTITION BY model_name, label, {c}) / 2) AS {c}_beats"""

AUC_GAP_SIGNIFICANCE_SQL = f"""
    WITH scores AS {sql.DISTINCT_SCORES},
    paired AS (
        SELECT m.model_name, label, m.score AS own, b.score AS base
        FROM scores m JOIN scores b USING (event_id, label)
        WHERE b.model_name = 'boost_base' AND m.model_name <> 'boost_base' AND label IN (0, 1)),
    placed AS (
        SELECT model_name, label, {sql.format_per_column(_OTHER_CLASS_BELOW, ["own", "base"])} FROM paired)
    SELECT model_name,
        count(*) FILTER (label = 1) AS n_signal, count(*) FILTER (label = 0) AS n_background,
        avg(own_beats) FILTER (label = 1) / n_background AS auc,
        avg(base_beats) FILTER (label = 1) / n_background AS baseline_auc,
        sqrt(var_samp(own_beats - base_beats) FILTER (label = 1) / n_background ** 2 / n_signal
            + var_samp(own_beats - base_beats) FILTER (label = 0) / n_signal ** 2 / n_background)
            AS std_error,
        (auc - baseline_auc) / nullif(std_error, 0) AS z_score
    FROM placed GROUP BY model_name HAVING n_signal > 1 AND n_background > 1"""


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement on shared events to help pick diverse ensemble members."""
    return score_agreement(
        filter_valid_scores(read_table(spark, data_dir, "predictions"))
    )


MODEL_AGREEMENT_SQL = f"""
    WITH scores AS {sql.DISTINCT_SCORES}
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_events,
        {sql.correlation("a.score", "b.score")} AS correlation,
        avg(((a.score > 0.5) <> (b.score > 0.5))::DOUBLE) AS disagreement
    FROM scores a JOIN scores b ON a.event_id = b.event_id AND a.model_name < b.model_name
    GROUP BY ALL"""


def prediction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit predictions for event coverage, duplicates, invalid scores and label conflicts."""
    return audit_predictions(
        read_table(spark, data_dir, "predictions"),
        read_table(spark, data_dir, "collisions"),
        read_table(spark, data_dir, "model_catalog"),
        BASELINE_MODEL,
    )


PREDICTION_AUDIT_SQL = """
    WITH models AS (SELECT model_name FROM predictions UNION SELECT model_name FROM model_catalog)
    SELECT m.model_name, m.model_name IN (SELECT model_name FROM model_catalog) AS in_catalog,
        count(p.event_id) AS n_rows, count(DISTINCT p.event_id) AS n_events,
        count(DISTINCT p.event_id) FILTER ((probability[2] BETWEEN 0 AND 1) IS NOT TRUE)
            AS n_bad_score,
        count(DISTINCT p.event_id) FILTER (c.event_id IS NULL) AS n_outside_archive,
        count(DISTINCT p.event_id)
            FILTER (p.label = 0 AND c.label = 1 OR p.label = 1 AND c.label = 0) AS n_label_conflict,
        (SELECT count(*) FROM (
            SELECT event_id FROM predictions WHERE model_name = 'boost_base'
            EXCEPT SELECT event_id FROM predictions o WHERE o.model_name = m.model_name))
            AS n_missing
    FROM models m LEFT JOIN predictions p ON p.model_name = m.model_name
    LEFT JOIN collisions c ON c.event_id = p.event_id
    GROUP BY m.model_name"""
