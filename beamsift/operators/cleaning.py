"""Type casting, cleaning and imputation of event tables, without shuffling event rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, struct
from pyspark.sql.types import StructType

from beamsift.functions.scores import is_valid_label
from beamsift.functions.splits import is_train
from beamsift.functions.values import (
    any_infinite,
    any_missing,
    any_sentinel,
    count_invalid_measurements,
    expand_struct,
    is_valid_measurement,
    valid_measurement_or,
)
from beamsift.schema import (
    EVENT_COLUMNS,
    EVENT_ID,
    LABEL,
    LEPTON_PT,
    MEASUREMENTS,
    MET,
    SENTINEL,
    event_schema,
)

STANDARD_POLICY = "zero_then_drop"
POLICIES = (STANDARD_POLICY, "impute")


def conform_to_schema(
    df: DataFrame,
    schema: StructType | None = None,
    keep_cols: Sequence[str] = (EVENT_ID,),
) -> DataFrame:
    """Select ``keep_cols``, then cast the schema's columns; missing or uncastable become null."""
    cast_cols = [
        (col(field.name) if field.name in df.columns else lit(None))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in schema or event_schema()
    ]
    return df.select(*keep_cols, *cast_cols)


def fill_constant(
    df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, value: float = 0.0
) -> DataFrame:
    """Replace null and NaN with a constant."""
    return df.fillna(value, list(columns))


def nullify_sentinel(
    df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, sentinel: float = SENTINEL
) -> DataFrame:
    """Replace values exactly equal to the sentinel with null."""
    return df.replace(sentinel, None, list(columns))


def drop_incomplete(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Drop rows in which any of the columns is null or NaN."""
    return df.filter(~any_missing(columns))


def _projection_barrier(df: DataFrame) -> DataFrame:
    return df.select(expand_struct(struct("*")))


def fill_zero(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Fill null and NaN with zero, behind a barrier so later filters do not recompute the fill."""
    return _projection_barrier(fill_constant(df, columns))


def clean(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Apply standard cleaning: fill null and NaN with 0, then drop rows containing the sentinel.

    A missing label therefore becomes background. Use ``impute`` to avoid this.
    """
    return fill_zero(df, columns).filter(~any_sentinel(columns))


def is_physical() -> Column:
    """Check that features can be derived: all measurements finite and no magnitude negative."""
    return ~any_infinite(MEASUREMENTS) & (col(LEPTON_PT) >= 0) & (col(MET) >= 0)


def is_scorable() -> Column:
    """Check that an event can be scored, assuming its missing values are already filled."""
    return ~any_sentinel(MEASUREMENTS) & is_physical()


def scorable_events(events: DataFrame) -> DataFrame:
    """Return the cleaned events that a model can score. No label is required."""
    return fill_zero(events, MEASUREMENTS).filter(is_scorable())


def usable_events(events: DataFrame) -> DataFrame:
    """Return the cleaned events usable for training: scorable and labelled signal or background."""
    return fill_zero(events).filter(is_valid_label() & is_scorable())


def column_means(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Return one row with the mean of each column's valid measurements, or null if it has none."""
    return df.agg(*(avg(valid_measurement_or(name)).alias(name) for name in columns))


def impute_mean(
    df: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Replace null, NaN, infinities and the sentinel with the column means of ``fit_on``.

    ``fit_on`` defaults to ``df``. If it has no valid value for a column, that column's invalid
    values become null. The added column ``n_missing`` counts each row's invalid values.
    """
    means = column_means(df if fit_on is None else fit_on, columns).first()
    imputed = {
        name: valid_measurement_or(name, otherwise=means[name]) for name in columns
    }
    return _projection_barrier(
        df.withColumns(imputed | {"n_missing": count_invalid_measurements(columns)})
    )


def impute(events: DataFrame, key: str = EVENT_ID) -> DataFrame:
    """Drop unlabelled events and impute invalid measurements with the training set means."""
    labelled = events.filter(is_valid_measurement(LABEL))
    return impute_mean(labelled, fit_on=labelled.filter(is_train(key)))


def apply_cleaning_policy(
    events: DataFrame, policy: str, key: str = EVENT_ID
) -> DataFrame:
    """Prepare raw events for ``usable_events`` under one of the missing-value ``POLICIES``.

    After imputation, the standard cleaning has nothing left to fill or drop.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    return events if policy == STANDARD_POLICY else impute(events, key)
