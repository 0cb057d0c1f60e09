"""Tests for type casting and the two missing-value policies."""

from math import inf, nan

import pytest

from beamsift.functions.values import any_infinite, any_sentinel
from beamsift.operators import cleaning
from beamsift.schema import event_schema
from beamsift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, event, make_dataframe, in_train

COLUMNS = ["label", "f0", "f1"]


@pytest.fixture
def gappy(spark):
    rows = [
        (1, 1, 1, 10),
        (2, 0, None, 20),
        (3, 1, -999, 30),
        (4, None, 3, nan),
        (5, 0, 5, -999),
    ]
    return create_small_dataframe(
        spark, rows, "event_id long, label double, f0 double, f1 double"
    )


def test_standard_cleaning_fills_missing_values_then_drops_sentinel_rows(gappy):
    cleaned = cleaning.clean(gappy, COLUMNS)
    assert_rows_equal(cleaned, [(1, 1, 1, 10), (2, 0, 0, 20), (4, 0, 3, 0)])
    assert_rows_equal(cleaning.clean(cleaned, COLUMNS), cleaned)


def test_standard_cleaning_matches_sequential_steps(gappy):
    filled = cleaning.fill_constant(gappy, COLUMNS)
    expected = cleaning.drop_incomplete(
        cleaning.nullify_sentinel(filled, COLUMNS), COLUMNS
    )
    assert_rows_equal(cleaning.clean(gappy, COLUMNS), expected)


def test_imputation_uses_mean_of_valid_measurements(gappy):
    imputed = cleaning.impute_mean(gappy.filter("label IS NOT NULL"), ["f0", "f1"])
    assert_rows_equal(
        imputed,
        [(1, 1, 1, 10, 0), (2, 0, 3, 20, 1), (3, 1, 3, 30, 1), (5, 0, 5, 20, 1)],
    )


def test_imputed_mean_excludes_test_and_unlabelled_rows(spark):
    train_ids = [event_id for event_id in range(50) if in_train(event_id)]
    test_ids = [event_id for event_id in range(50) if not in_train(event_id)]
    rows = [
        event(train_ids[0], f0=2.0),
        event(train_ids[1], f0=4.0),
        event(train_ids[2], label=None, f0=500.0),
        event(test_ids[0], f0=900.0),
        event(test_ids[1], f0=inf),
    ]
    imputed = cleaning.apply_cleaning_policy(
        make_dataframe(spark, "collisions", rows), "impute"
    )
    expected = [
        (train_ids[0], 2),
        (train_ids[1], 4),
        (test_ids[0], 900),
        (test_ids[1], 3),
    ]
    assert_rows_equal(imputed.select("event_id", "f0"), expected)


def test_unknown_policy_raises(gappy):
    with pytest.raises(ValueError, match="policy"):
        cleaning.apply_cleaning_policy(gappy, "guess")


def test_labels_are_validated_for_training_but_not_scoring(spark):
    rows = [
        event(1),
        event(2, label=None, f0=nan),
        event(3, label=2.0),
        event(4, f3=-0.1),
        event(5, f27=-inf),
        event(6, f9=-999.0),
        event(7, f9=-999.5),
    ]
    events = make_dataframe(spark, "collisions", rows)
    assert_rows_equal(
        cleaning.usable_events(events).select("event_id"), [(1,), (2,), (7,)]
    )
    assert_rows_equal(
        cleaning.scorable_events(events).select("event_id"), [(1,), (2,), (3,), (7,)]
    )


def test_conform_to_schema_casts_by_name_and_nulls_invalid_or_missing_values(spark):
    raw = create_small_dataframe(
        spark, [("2.5", 1, 7), ("x", 0, 8)], "f0 string, label int, event_id long"
    )
    typed = cleaning.conform_to_schema(raw, event_schema(2))
    assert typed.dtypes == [
        ("event_id", "bigint"),
        *((name, "double") for name in COLUMNS),
    ]
    assert_rows_equal(typed, [(7, 1, 2.5, None), (8, 0, None, None)])


def test_sentinel_and_infinity_checks_are_null_safe(spark):
    rows = [(None, -999), (-inf, None), (None, None), (nan, 1), (inf, -999)]
    df = create_small_dataframe(spark, rows, "a double, b double")
    flags = df.select(any_sentinel(df.columns), any_infinite(df.columns)).collect()
    assert flags == [
        (True, False),
        (False, True),
        (False, False),
        (False, False),
        (True, True),
    ]


def test_sentinel_and_infinity_checks_appear_once_in_query_plan(spark, capsys):
    cleaning.usable_events(
        create_small_dataframe(spark, [[1.0] * 29], event_schema().toDDL())
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("-999.0") == plan.count("Infinity") == 1
