"""Check derived features and feature scaling against hand-computed values."""

from math import nan, pi, sqrt

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from beamsift.operators.features import (
    as_vector,
    fit_scaler,
    with_feature_vector,
    with_physics_features,
)
from beamsift.schema import JET_PTS, MEASUREMENTS, SCALED_VECTOR, VECTOR
from beamsift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, event, make_dataframe

JETS = {"f5": 1, "f9": 2, "f13": 3, "f17": 4, "f21": 5}


@pytest.mark.parametrize(
    ("values", "feature", "expected"),
    [
        ({"f0": 0}, "lepton_energy", 0.105),
        ({"f0": 2}, "lepton_energy", sqrt(4.011025)),
        ({"f0": None}, "lepton_energy", None),
        (JETS, "ht", 15),
        ({"f0": 2, "f2": pi, "f4": 0}, "mt_lep_met", sqrt(8)),
        ({"f0": 2, "f2": 0, "f4": 0}, "mt_lep_met", 0),
        ({"f0": -2, "f2": pi, "f4": 0}, "mt_lep_met", nan),
        ({"f8": 0, "f12": 0.5, "f16": 0.51, "f20": 2}, "n_bjets", 2),
    ],
)
def test_derived_feature(spark, values, feature, expected):
    derived = with_physics_features(
        make_dataframe(spark, "collisions", [event(1, **values)])
    )
    assert_rows_equal(derived.select(feature), [(expected,)])


def test_ht_can_be_restricted_to_jet_pt_columns(spark):
    derived = with_physics_features(
        make_dataframe(spark, "collisions", [event(1, **JETS)]), JET_PTS
    )
    assert derived.first().ht == 10


def test_feature_vector_orders_measurements_before_derived_features(spark):
    values = {name: float(index) for index, name in enumerate(MEASUREMENTS)}
    row = with_feature_vector(
        make_dataframe(spark, "collisions", [event(1, **values)])
    ).first()
    assert row[VECTOR].toArray().tolist() == pytest.approx(
        [*range(28), 0.105, 65, 0, 4]
    )


@pytest.mark.parametrize(
    ("n_train", "center", "expected"),
    [
        (3, True, [-1, 0, 1, 48]),
        (3, False, [1, 2, 3, 50]),
        (1, True, [0, 0, 0, 0]),
        (0, True, [0, 0, 0, 0]),
    ],
)
def test_scaler_fits_on_training_rows_and_zeroes_constant_features(
    spark, n_train, center, expected
):
    df = create_small_dataframe(
        spark, [(x, 5.0) for x in (1.0, 2.0, 3.0, 50.0)], "x double, same double"
    )
    vectors = df.withColumn(VECTOR, as_vector(["x", "same"]))
    scaler = fit_scaler(vectors.filter(col("x") <= n_train), width=2, center=center)
    scaled = scaler.transform(vectors).select(vector_to_array(col(SCALED_VECTOR)))
    assert_rows_equal(scaled, [([value, 0],) for value in expected])
