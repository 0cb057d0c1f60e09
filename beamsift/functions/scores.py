"""Column expressions for labels and binary classifier outputs."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, get, greatest, isnan, lit, ln, when

from beamsift.schema import BACKGROUND, LABEL, SIGNAL

DECISION_CUT = 0.5
SIGNAL_WEIGHT = 2.0

# Probabilities are clipped to this minimum to keep the log loss finite.
_MIN_PROBABILITY = 1e-15


def is_signal(label: str = LABEL) -> Column:
    """Return whether the label is signal."""
    return col(label) == SIGNAL


def is_background(label: str = LABEL) -> Column:
    """Return whether the label is background."""
    return col(label) == BACKGROUND


def is_valid_label(label: str = LABEL) -> Column:
    """Return whether the label is either signal or background."""
    return col(label).isin(BACKGROUND, SIGNAL)


def class_counts(label: str = LABEL) -> list[Column]:
    """Return the aggregate expressions ``n_signal`` and ``n_background``."""
    return [
        count_if(is_signal(label)).alias("n_signal"),
        count_if(is_background(label)).alias("n_background"),
    ]


def signal_element(class_scores: Column | str) -> Column:
    """Return the signal element of a ``[background, signal]`` array, or null if it is missing."""
    return get(class_scores, 1)


def is_probability(score: Column) -> Column:
    """Return whether the score is in [0, 1]. False for NaN, null for null."""
    return score.between(0.0, 1.0)


def predicted_class(score: Column, cut: float = DECISION_CUT) -> Column:
    """Return 1.0 if the score exceeds the threshold ``cut``, else 0.0; null for null or NaN."""
    return when(~isnan(score), (score > cut).cast("double"))


def class_weight(
    signal: float = SIGNAL_WEIGHT, background: float = 1.0, label: str = LABEL
) -> Column:
    """Return the row's sample weight. All non-signal rows get the background weight."""
    return when(is_signal(label), float(signal)).otherwise(float(background))


def log_loss(score: Column, label: str = LABEL) -> Column:
    """Return the negative natural log of the predicted probability of the true class."""
    true_class_prob = when(is_signal(label), score).otherwise(1.0 - score)
    return -ln(greatest(true_class_prob, lit(_MIN_PROBABILITY)))
