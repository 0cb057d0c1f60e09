"""Pairwise Pearson correlations, computed without exploding to one row per event and pair.

Each task reduces large blocks of its rows to centred moments with NumPy. Spark then merges these
partial aggregates, one per block and pair of variables.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    signum,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
)

from beamsift.functions.scores import DECISION_CUT
from beamsift.operators.kernels import column_pair_moments, model_pair_moments
from beamsift.schema import EVENT_ID, MODEL_NAME, SCORE

# Number of partitions whose partial aggregates are merged by one task.
_FAN_IN = 256

_SIDES = ("a", "b")
_MOMENTS_SCHEMA = "n_events long, products double, " + ", ".join(
    f"{moment}_{side} double"
    for side in _SIDES
    for moment in ("mean", "squares", "low", "high")
)


def _merge_moments(
    moments: DataFrame, keys: Sequence[str], count_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each pair's moments in a two-level tree so no task aggregates every partition."""
    sharded = moments.withColumn("shard", floor(spark_partition_id() / _FAN_IN))
    return _pool_moments(
        _pool_moments(sharded, [*keys, "shard"], count_cols), keys, count_cols
    )


def _pool_moments(
    moments: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Combine partial moments by recentring them on the pooled mean (Chan et al., 1979)."""
    window = Window.partitionBy(*keys)
    n = col("n_events")
    with_pooled_means = moments.withColumns(
        {
            f"centre_{side}": F.sum(n * col(f"mean_{side}")).over(window)
            / F.sum(n).over(window)
            for side in _SIDES
        }
    )
    offset = {side: col(f"mean_{side}") - col(f"centre_{side}") for side in _SIDES}
    aggs = {name: F.sum(name) for name in ("n_events", *count_cols)}
    aggs["products"] = F.sum(col("products") + n * offset["a"] * offset["b"])
    for side in _SIDES:
        aggs[f"mean_{side}"] = F.max(f"centre_{side}")
        aggs[f"squares_{side}"] = F.sum(col(f"squares_{side}") + n * offset[side] ** 2)
        aggs[f"low_{side}"] = F.min(f"low_{side}")
        aggs[f"high_{side}"] = F.max(f"high_{side}")
    return with_pooled_means.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def _pearson() -> Column:
    has_variance = (col("low_a") < col("high_a")) & (col("low_b") < col("high_b"))
    corr = try_divide("products", sqrt("squares_a") * sqrt("squares_b"))
    clamped = when(F.abs(corr).between(1, 2), signum(corr)).otherwise(corr)
    return when(has_variance, clamped).alias("correlation")


def correlation_matrix(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Correlate each pair of columns, grouped by the string column ``by``.

    The columns must have no missing values. ``feature_a`` precedes ``feature_b`` in ``columns``.
    The correlation is null if either column is constant.
    """
    keys = [by, "feature_a", "feature_b"]
    moments = df.select(by, *columns).mapInArrow(
        partial(column_pair_moments, columns=list(columns), by=by),
        f"`{by}` string, feature_a string, feature_b string, {_MOMENTS_SCHEMA}",
    )
    return _merge_moments(moments, keys).select(*keys, "n_events", _pearson())


def score_agreement(scores: DataFrame, cut: float = DECISION_CUT) -> DataFrame:
    """Measure the agreement between each pair of models on the events that both scored.

    Returns their score correlation and the fraction of events that only one scores above ``cut``.
    Rows are deduplicated on the map side, so an event's list holds at most one entry per model.
    """
    keys = ["model_a", "model_b"]
    per_event = scores.groupBy(EVENT_ID).agg(
        collect_set(struct(MODEL_NAME, SCORE)).alias("list")
    )
    moments = per_event.select("list").mapInArrow(
        partial(model_pair_moments, cut=cut),
        f"model_a string, model_b string, n_split long, {_MOMENTS_SCHEMA}",
    )
    disagreement = (col("n_split") / col("n_events")).alias("disagreement")
    return _merge_moments(moments, keys, ["n_split"]).select(
        *keys, "n_events", _pearson(), disagreement
    )
