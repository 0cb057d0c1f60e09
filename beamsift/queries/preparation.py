"""Preprocessing queries that transform the raw archive into model input."""

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beamsift.functions.scores import class_weight
from beamsift.functions.splits import is_train
from beamsift.models.datasets import labelled_vectors
from beamsift.models.meta_features import scaled_stored_scores
from beamsift.operators import cleaning, sampling
from beamsift.operators.features import with_physics_features
from beamsift.operators.predictions import filter_valid_scores
from beamsift.operators.profiling import scaling_report
from beamsift.operators.quality import stage_counts
from beamsift.plans.training_set import store_training_set
from beamsift.queries import sql
from beamsift.schema import (
    DERIVED,
    EVENT_COLUMNS,
    EVENT_ID,
    FEATURES,
    LABEL,
    MEASUREMENTS,
    VECTOR,
)
from beamsift.sources.tables import BASELINE_MODEL, read_table
from beamsift.sources.workspace import scratch_location

TRIAL_CAP = 500


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collisions").drop("run_id", "recorded_at")


def _read_usable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_physics_features(cleaning.usable_events(_read_events(spark, data_dir)))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls and NaNs in the archive with 0, including in the label column."""
    return cleaning.fill_constant(_read_events(spark, data_dir))


FILL_CONSTANT_SQL = (
    f"SELECT event_id, {sql.VALUE_COLUMNS} FROM {sql.fill_zeros('collisions')}"
)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the missing-measurement sentinel (-999) in the archive with null."""
    return cleaning.nullify_sentinel(_read_events(spark, data_dir))


SENTINEL_TO_NULL_SQL = f"SELECT event_id, {sql.format_per_column('nullif({c}, -999) AS {c}')} FROM collisions"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with a null or NaN in any numeric column."""
    return cleaning.drop_incomplete(_read_events(spark, data_dir))


DROP_INCOMPLETE_SQL = f"SELECT event_id, {sql.VALUE_COLUMNS} FROM collisions WHERE NOT {sql.has_missing()}"


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard cleaning: fill missing values with 0, then drop events with the sentinel."""
    return cleaning.clean(_read_events(spark, data_dir))


CLEAN_EVENTS_SQL = f"SELECT event_id, {sql.VALUE_COLUMNS} FROM {sql.CLEANED}"


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean of the valid measurements in each numeric column."""
    return cleaning.column_means(_read_events(spark, data_dir))


_PRESENT = sql.is_measured("{c}")

COLUMN_MEANS_SQL = f"SELECT {sql.format_per_column(f'avg({{c}}) FILTER {_PRESENT} AS {{c}}')} FROM collisions"


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled events with missing measurements imputed from training set means."""
    imputed = sampling.with_split(cleaning.impute(_read_events(spark, data_dir)))
    return imputed.select(EVENT_ID, "split_name", *EVENT_COLUMNS, "n_missing")


_IMPUTED = (
    f"CASE WHEN {_PRESENT} THEN {{c}} "
    f"ELSE avg({{c}}) FILTER ({_PRESENT} AND split_name = 'train') OVER () END AS {{c}}"
)

IMPUTE_MEAN_SQL = f"""
    SELECT event_id, split_name, label, {sql.format_per_column(_IMPUTED, MEASUREMENTS)},
        {sql.format_per_column(f"({_PRESENT} IS NOT TRUE)::BIGINT", MEASUREMENTS, " + ")} AS n_missing
    FROM (SELECT *, {sql.SPLIT_NAME} FROM collisions WHERE {sql.is_measured("label")})"""


def row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic subsets of the raw archive at the default and trial row limits."""
    events = _read_events(spark, data_dir)
    subsets = (
        sampling.cap_rows(events, max_rows).select(
            lit(max_rows).cast("long").alias("cap"), "*"
        )
        for max_rows in (sampling.DEFAULT_MAX_ROWS, TRIAL_CAP)
    )
    return reduce(DataFrame.unionByName, subsets)


ROW_CAP_SQL = " UNION ALL ".join(
    f"""(SELECT {max_rows}::BIGINT AS cap, event_id, {sql.VALUE_COLUMNS}
        FROM collisions ORDER BY event_id LIMIT {max_rows})"""
    for max_rows in (500_000, 500)
)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events remaining after each preprocessing stage, including the train/test split."""
    return stage_counts(_read_events(spark, data_dir))


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_signal,
        {n_columns}::BIGINT AS n_columns FROM {source}"""
    for stage, n_columns, source in [
        ("loaded", 29, "collisions"),
        ("cleaned", 29, sql.CLEANED),
        ("usable", 33, sql.USABLE),
        ("train", 33, f"{sql.USABLE} WHERE split_name = 'train'"),
        ("test", 33, f"{sql.USABLE} WHERE split_name = 'test'"),
    ]
)


def physics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lepton energy, hadronic sum, transverse mass and b-jet count per cleaned event."""
    return with_physics_features(clean_events(spark, data_dir)).select(
        EVENT_ID, LABEL, *DERIVED
    )


PHYSICS_FEATURES_SQL = f"SELECT event_id, label, {sql.format_per_column('{c}', DERIVED)} FROM {sql.CLEANED}"


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to a deterministic 80/20 train/test split based only on event ID."""
    return sampling.with_split(_read_events(spark, data_dir).select(EVENT_ID, LABEL))


TRAIN_TEST_SPLIT_SQL = f"SELECT event_id, label, {sql.SPLIT_NAME} FROM collisions"


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable training event's sample weight: 2 for signal and 1 for background."""
    train = cleaning.usable_events(_read_events(spark, data_dir).filter(is_train()))
    return train.select(EVENT_ID, LABEL, class_weight().alias("physics_weights"))


CLASS_WEIGHTS_SQL = f"""
    SELECT event_id, label, 1 + label AS physics_weights
    FROM {sql.USABLE} WHERE split_name = 'train'"""


def assemble_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each usable event's 28 measurements and four derived features into an array."""
    vectors = labelled_vectors(_read_events(spark, data_dir))
    return vectors.withColumn(VECTOR, vector_to_array(col(VECTOR)))


ASSEMBLE_VECTOR_SQL = f"""
    SELECT event_id, label, [{sql.format_per_column("{c}::DOUBLE", FEATURES)}] AS features FROM {sql.USABLE}"""


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature means and standard deviations for the training set and the scaled test set."""
    return scaling_report(_read_usable_events(spark, data_dir), is_train())


SCALER_STATISTICS_SQL = f"""
    WITH cells AS {sql.unpivot(sql.USABLE, FEATURES, "split_name")},
    train AS (
        SELECT feature, avg(v) AS train_mean, {sql.std("v")} AS train_std
        FROM cells WHERE split_name = 'train' GROUP BY feature),
    test AS (
        SELECT feature, avg(z) AS test_scaled_mean, {sql.std("z")} AS test_scaled_std
        FROM (
            SELECT feature, coalesce((v - train_mean) / nullif(train_std, 0), 0) AS z
            FROM cells LEFT JOIN train USING (feature) WHERE split_name = 'test')
        GROUP BY feature)
    SELECT feature, n::BIGINT - 1 AS feature_index, train_mean, train_std,
        test_scaled_mean, test_scaled_std
    FROM {sql.names(FEATURES)} LEFT JOIN train USING (feature) LEFT JOIN test USING (feature)"""


def prepare_training_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the cleaned, split and standardised archive with its scaler and return the rows."""
    location = output or scratch_location(spark, "training-set")
    return store_training_set(_read_events(spark, data_dir), location)


PREPARE_TRAINING_SET_SQL = sql.scaled_vectors(sql.USABLE, "event_id, split_name, label")


def scale_meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale three base models' stored scores to unit variance as per-event meta-features."""
    columns = {
        "forest_base": "rf_scaled",
        BASELINE_MODEL: "gbt_scaled",
        "linear_base": "lr_scaled",
    }
    scores = filter_valid_scores(read_table(spark, data_dir, "predictions"))
    return scaled_stored_scores(scores, columns, label_from=BASELINE_MODEL)


_UNIT_SCALED = (
    f"coalesce({{c}} / nullif((SELECT {sql.std('{c}')} FROM wide "
    "WHERE split_name = 'train'), 0), 0) AS {c}_scaled"
)

SCALE_META_FEATURES_SQL = f"""
    WITH scores AS {sql.DISTINCT_SCORES},
    wide AS (
        SELECT event_id, {sql.SPLIT_NAME}, b.label, f.score AS rf, b.score AS gbt, l.score AS lr
        FROM scores f JOIN scores b USING (event_id) JOIN scores l USING (event_id)
        WHERE f.model_name = 'forest_base' AND b.model_name = 'boost_base'
            AND l.model_name = 'linear_base')
    SELECT event_id, split_name, label, {sql.format_per_column(_UNIT_SCALED, ["rf", "gbt", "lr"])} FROM wide"""
