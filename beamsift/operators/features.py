"""Derived physics features, feature vector assembly and scaling."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, lit, transform

from beamsift.functions import kinematics
from beamsift.schema import (
    FEATURES,
    JET_BTAGS,
    JET_PTS,
    LEPTON_PHI,
    LEPTON_PT,
    M_JJ,
    MET,
    MET_PHI,
    SCALED_VECTOR,
    VECTOR,
)

# By convention the hadronic sum adds the dijet mass to the four jet momenta.
HT_TERMS = (*JET_PTS, M_JJ)

# Dividing by this keeps the square of any double finite. A power of two makes the division exact.
_OVERFLOW_SCALE = 2.0**600


def with_physics_features(
    events: DataFrame, ht_terms: Sequence[str] = HT_TERMS
) -> DataFrame:
    """Add ``lepton_energy``, ``ht``, ``mt_lep_met`` and ``n_bjets`` to cleaned events.

    Pass ``ht_terms=JET_PTS`` for the textbook hadronic sum over the jets alone.
    """
    pt, phi, met, met_phi = map(col, (LEPTON_PT, LEPTON_PHI, MET, MET_PHI))
    return events.withColumns(
        {
            "lepton_energy": kinematics.lepton_energy(pt),
            "ht": kinematics.scalar_sum(map(col, ht_terms)),
            "mt_lep_met": kinematics.transverse_mass(pt, phi, met, met_phi),
            "n_bjets": kinematics.count_above(map(col, JET_BTAGS)),
        }
    )


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble the numeric columns, in order, into a dense MLlib vector."""
    return array_to_vector(array(*columns))


def with_feature_vector(events: DataFrame) -> DataFrame:
    """Add derived features to cleaned events and assemble all 32 features into ``features``."""
    return with_physics_features(events).withColumn(VECTOR, as_vector(FEATURES))


def fit_scaler(
    train_df: DataFrame, width: int = len(FEATURES), center: bool = True
) -> StandardScalerModel:
    """Fit a scaler from ``features`` to ``scaled_features`` on the training rows.

    Each feature is optionally centred, then divided by its sample standard deviation. Constant
    features scale to 0, as do all features when there are fewer than two rows.
    """
    if train_df.isEmpty():
        zero_vector = array_to_vector(array_repeat(lit(0.0), width))
        train_df = train_df.sparkSession.range(1).select(zero_vector.alias(VECTOR))
    scaler = StandardScaler(inputCol=VECTOR, outputCol=SCALED_VECTOR, withMean=center)
    model = scaler.fit(train_df)
    return (
        model
        if np.isfinite(model.std).all()
        else _fix_variance_overflow(scaler, model, train_df)
    )


def _fix_variance_overflow(
    scaler: StandardScaler, model: StandardScalerModel, train_df: DataFrame
) -> StandardScalerModel:
    """Refit on downscaled values to fix the features whose variance overflows a double."""
    overflowed = ~np.isfinite(model.std)
    downscaled = transform(
        vector_to_array(col(VECTOR)), lambda value: value / _OVERFLOW_SCALE
    )
    refit_model = scaler.fit(train_df.select(array_to_vector(downscaled).alias(VECTOR)))
    std, mean = (
        Vectors.dense(
            np.where(overflowed, refitted.toArray() * _OVERFLOW_SCALE, original)
        )
        for refitted, original in (
            (refit_model.std, model.std),
            (refit_model.mean, model.mean),
        )
    )
    java_class = "org.apache.spark.ml.feature.StandardScalerModel"
    corrected_model = StandardScalerModel(
        model._new_java_obj(java_class, model.uid, std, mean)
    )
    return scaler._copyValues(corrected_model)
