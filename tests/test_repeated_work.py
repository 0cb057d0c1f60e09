"""Tests that expensive steps, such as key hashing and scoring, run once per synthetic event."""

import pytest
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, exp, lit, udf

from beamsift.functions import splits
from beamsift.models import datasets, presets, studies
from beamsift.models.scoring import auc_on
from beamsift.plans import promotion, validation
from beamsift.queries import experiments
from beamsift.schema import VECTOR
from beamsift.sources.tables import read_table
from tests.support import in_train


def with_evaluation_counter(column, return_type: str, accumulator):
    """Wrap a column in an identity UDF that increments an accumulator on each evaluation."""
    return udf(lambda value: accumulator.add(1) or value, return_type, useArrow=False)(
        column
    )


class CountingModel(Transformer):
    """Stub model that scores each row by its first feature and counts the rows scored."""

    def __init__(self, spark):
        super().__init__()
        self.scored = spark.sparkContext.accumulator(0)

    def fit(self, dataset):
        return self

    def _transform(self, dataset):
        margin = with_evaluation_counter(
            vector_to_array(col(VECTOR))[0], "double", self.scored
        )
        raw_df = dataset.withColumn(
            "rawPrediction", array_to_vector(array(lit(0.0), margin))
        )
        probability = 1 / (1 + exp(-vector_to_array(col("rawPrediction"))[1]))
        return raw_df.withColumn(
            "probability", array_to_vector(array(lit(0.0), probability))
        )


@pytest.fixture
def events(spark, separable_tables):
    return read_table(spark, separable_tables, "collisions")


@pytest.fixture
def hashed(spark, monkeypatch):
    """Accumulators counting the keys hashed for split assignment and for fold assignment."""
    accumulators = {
        purpose: spark.sparkContext.accumulator(0) for purpose in ("split", "fold")
    }
    original_hash = splits._seeded_hash

    def tracked_hash(key, purpose, seed):
        return with_evaluation_counter(
            original_hash(key, purpose, seed), "string", accumulators[purpose]
        )

    monkeypatch.setattr(splits, "_seeded_hash", tracked_hash)
    return accumulators


def test_validation_computes_raw_and_probability_scores_in_one_pass(
    spark, events, tmp_path
):
    model = CountingModel(spark)
    ranking = validation.validate_models(
        {"gbt_baseline": model}, {"all": events}, str(tmp_path)
    )
    row = ranking.first()
    assert model.scored.value == datasets.labelled_vectors(events).count()
    assert row.auc_raw == pytest.approx(row.auc_probability)


def test_fold_assignment_hashes_each_key_once(
    spark, events, separable_tables, small_models, hashed
):
    folds = experiments.cross_validated_auc(spark, separable_tables).collect()
    n_events = sum(fold.test_rows for fold in folds)
    assert hashed["fold"].value == n_events
    assert studies.cross_validate(datasets.build_examples(events)).collect() == folds
    assert hashed["fold"].value == 2 * n_events


def test_partitioning_training_rows_hashes_each_key_once(events, hashed):
    n_examples = datasets.build_examples(events).count()
    assert hashed["split"].value == n_examples
    datasets.standard_split(events)
    assert hashed["split"].value == n_examples + events.count()


def test_partition_count_uses_actual_train_row_count(events, monkeypatch):
    monkeypatch.setattr(
        datasets, "training_partitions", lambda spark, n_rows: n_rows // 10
    )
    train_df = events.filter(
        col("event_id").isin([*filter(in_train, range(1, 200))][:50])
    )
    for df in (
        datasets.build_examples(train_df),
        datasets.standard_split(train_df).train,
    ):
        assert (df.count(), df.rdd.getNumPartitions()) == (50, 5)


def test_training_set_is_counted_and_fingerprinted_in_one_pass(
    events, archive_rows, hashed
):
    metadata = promotion._build_model_metadata(events, presets.boosted_trees())
    assert metadata.train_rows == sum(in_train(row["event_id"]) for row in archive_rows)
    assert hashed["split"].value == len(archive_rows)


def test_auc_scores_each_event_once(spark, events):
    labelled_df = datasets.labelled_vectors(events)
    model = CountingModel(spark)
    assert 0 <= auc_on(labelled_df, model) <= 1
    assert model.scored.value == labelled_df.count()


def test_signal_weight_sweep_reuses_scores_across_metrics(spark, events):
    split = datasets.standard_split(events)
    model = CountingModel(spark)
    row = studies.sweep_signal_weight(split, lambda weight: model, [2]).first()
    assert model.scored.value == row.test_rows == split.test.count()


def test_each_cleaning_policy_splits_events_once(spark, events, hashed):
    studies.compare_cleaning_policies(events, lambda: CountingModel(spark))
    # One pass for each of the two policies, one for the train means, one for the shared test set.
    assert hashed["split"].value == 4 * events.count()


def test_learning_curve_calls_transform_once_per_model(spark, events):
    examples_df = datasets.build_examples(events)
    model = CountingModel(spark)
    transform_calls = []
    split_dfs = [
        examples_df.filter(col(datasets.SPLIT_HASH) < "8"),
        examples_df.filter(~datasets.in_hash_fraction()),
    ]
    expected = (
        "8",
        *(df.count() for df in split_dfs),
        *(auc_on(df, model) for df in split_dfs),
    )
    model.transform = lambda df: transform_calls.append(df) or model._transform(df)
    empty_result, half_result = studies.compute_learning_curve(
        examples_df, lambda: model, ["0", "8"]
    ).collect()
    assert half_result == expected and empty_result == (
        "0",
        0,
        half_result.test_rows,
        None,
        None,
    )
    assert len(transform_calls) == 1
