"""Probability calibration metrics for model scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from beamsift.functions.scores import (
    SIGNAL_WEIGHT,
    class_counts,
    class_weight,
    log_loss,
)
from beamsift.functions.values import bin_number
from beamsift.operators.roc import BY_MODEL
from beamsift.schema import LABEL, SCORE


def calibration_table(
    scored_df: DataFrame, by: Sequence[str] = BY_MODEL, n_bins: int = 16
) -> DataFrame:
    """Compute the class counts, mean score and observed signal fraction per non-empty score bin."""
    bin_no = bin_number(col(SCORE), n_bins, 0, n_bins - 1).alias("bin_no")
    return scored_df.groupBy(*by, bin_no).agg(
        *class_counts(),
        avg(SCORE).alias("mean_score"),
        avg(LABEL).alias("signal_share")
    )


def mean_log_loss(
    scored_df: DataFrame,
    by: Sequence[str] = BY_MODEL,
    signal_weight: float = SIGNAL_WEIGHT,
) -> DataFrame:
    """Compute the unweighted and signal-weighted mean log loss per group."""
    loss = log_loss(col(SCORE))
    weight = class_weight(signal_weight)
    return scored_df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg(loss).alias("log_loss"),
        try_divide(F.sum(weight * loss), F.sum(weight)).alias("weighted_loss"),
    )
