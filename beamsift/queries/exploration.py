"""Exploratory analysis of events: data quality, distributions, class separation and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when

from beamsift.functions.scores import is_signal
from beamsift.operators import profiling
from beamsift.operators.cleaning import usable_events
from beamsift.operators.correlation import correlation_matrix
from beamsift.operators.features import with_physics_features
from beamsift.operators.quality import run_quality
from beamsift.operators.updates import deduplicate_events
from beamsift.operators.yields import signal_yields
from beamsift.queries import sql
from beamsift.schema import EVENT_COLUMNS, FEATURES, MEASUREMENTS
from beamsift.sources.tables import read_table


def _read_usable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "collisions").select(*EVENT_COLUMNS)
    return with_physics_features(usable_events(events))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile numeric archive columns: mean, standard deviation, range and missing-value counts."""
    return profiling.column_profile(read_table(spark, data_dir, "collisions"))


COLUMN_PROFILE_SQL = f"""
    SELECT feature AS column_name, count(event_id) - count(v) AS n_null,
        count(*) FILTER (isnan(v)) AS n_nan, count(*) FILTER (isinf(v)) AS n_infinite,
        count(*) FILTER (v = -999) AS n_sentinel, count(p) AS n_present,
        avg(p) AS mean_value, {sql.std("p")} AS std_value, min(p) AS min_value, max(p) AS max_value
    FROM {sql.names(EVENT_COLUMNS)} LEFT JOIN (
        SELECT *, CASE WHEN {sql.is_measured("v")} THEN v END AS p
        FROM {sql.unpivot("collisions", EVENT_COLUMNS, "event_id")}) USING (feature)
    GROUP BY feature"""


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that standard cleaning drops or silently alters, per data-taking run."""
    runs = read_table(spark, data_dir, "production_runs")
    return run_quality(read_table(spark, data_dir, "collisions"), runs)


RUN_QUALITY_REPORT_SQL = f"""
    SELECT run_id, campaign, count(event_id) AS n_events,
        count(*) FILTER (NOT kept) AS n_dropped,
        count(*) FILTER (kept AND {sql.has_missing()}) AS n_filled,
        count(*) FILTER (kept AND {sql.has_missing(["label"])}) AS n_unlabelled,
        count(*) FILTER (kept AND label = 1) / nullif(count(*) FILTER (kept), 0) AS signal_share
    FROM (SELECT *, NOT {sql.has_sentinel()} AS kept FROM collisions)
    FULL JOIN production_runs USING (run_id)
    GROUP BY run_id, campaign"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal and background histograms with shared bins for all 28 measurements."""
    return profiling.class_histograms(read_table(spark, data_dir, "collisions"))


FEATURE_HISTOGRAMS_SQL = f"""
    SELECT *, n_signal / nullif(sum(n_signal) OVER per_feature, 0) AS signal_fraction,
        n_background / nullif(sum(n_background) OVER per_feature, 0) AS background_fraction
    FROM (
        SELECT feature, least(greatest(floor(8 * v), -40), 80)::BIGINT AS bin_no,
            count(*) FILTER (label = 1) AS n_signal, count(*) FILTER (label = 0) AS n_background
        FROM {sql.unpivot("collisions", MEASUREMENTS, "label")}
        WHERE label IN (0, 1) AND {sql.is_measured("v")}
        GROUP BY feature, bin_no)
    WINDOW per_feature AS (PARTITION BY feature)"""


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 equal-frequency bins per measurement, as the tree models do."""
    return profiling.quantile_edges(read_table(spark, data_dir, "collisions"))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each raw or derived feature separates signal from background on its own."""
    return profiling.class_separation(_read_usable_events(spark, data_dir))


FEATURE_SEPARATION_SQL = f"""
    WITH cells AS {sql.unpivot(sql.USABLE, FEATURES, "label")},
    means AS (
        SELECT feature, avg(v) FILTER (label = 1) AS signal_mean,
            avg(v) FILTER (label = 0) AS background_mean
        FROM cells GROUP BY feature)
    SELECT feature, signal_mean, background_mean, auc, greatest(auc, 1 - auc) AS separation
    FROM {sql.names(FEATURES)} LEFT JOIN means USING (feature)
    LEFT JOIN {sql.auc("cells", "feature", "v")} USING (feature)"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations within each class, to find redundant features."""
    event_class = when(is_signal(), "signal").otherwise("background")
    events = _read_usable_events(spark, data_dir).withColumn("event_class", event_class)
    return correlation_matrix(events, FEATURES, by="event_class")


FEATURE_CORRELATIONS_SQL = f"""
    WITH cells AS {sql.unpivot(sql.USABLE, FEATURES, "event_id, label")}
    SELECT CASE WHEN a.label = 1 THEN 'signal' ELSE 'background' END AS event_class,
        a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_events,
        {sql.correlation("a.v", "b.v")} AS correlation
    FROM cells a JOIN cells b ON a.event_id = b.event_id AND a.n < b.n
    GROUP BY ALL"""


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data drift between the feed and the archive used to fit the scaler and models."""
    feed = deduplicate_events(read_table(spark, data_dir, "collision_feed"))
    return profiling.compute_drift(read_table(spark, data_dir, "collisions"), feed)


FEED_DRIFT_SQL = f"""
    WITH cells AS (
        SELECT feature, v, v AS old, NULL AS new
        FROM {sql.unpivot("collisions", MEASUREMENTS, "event_id")} WHERE {sql.is_measured("v")}
        UNION ALL SELECT feature, v, NULL, v
        FROM {sql.unpivot(sql.FEED, MEASUREMENTS, "event_id")} WHERE {sql.is_measured("v")}),
    gaps AS (
        SELECT *, count(old) OVER up_to / nullif(count(old) OVER whole, 0)
            - count(new) OVER up_to / nullif(count(new) OVER whole, 0) AS gap
        FROM cells
        WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY v))
    SELECT feature, count(old) AS n_archive, count(new) AS n_feed,
        (avg(new) - avg(old)) / nullif({sql.std("old")}, 0) AS mean_shift,
        max(abs(gap)) AS ks_distance
    FROM {sql.names(MEASUREMENTS)} LEFT JOIN gaps USING (feature)
    GROUP BY feature"""


def estimate_signal_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the unlabelled feed's signal yield from its m_bb spectrum, overall and per run."""
    feed = deduplicate_events(read_table(spark, data_dir, "collision_feed"))
    return signal_yields(read_table(spark, data_dir, "collisions"), feed)
