"""Exact isotonic calibration of each model's scores, for any number of rows per model.

The pool adjacent violators algorithm gives the same result in any merge order. Each slice of a
model's scores is therefore pooled independently, and only the resulting blocks are merged. Blocks
have distinct rational signal fractions, so a slice of n rows yields at most about n^(2/3) blocks.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    struct,
    try_divide,
)

from beamsift.operators.kernels import pool_adjacent_violators
from beamsift.operators.ordering import SLICE, assign_slices, assign_slices_by_value
from beamsift.operators.roc import BY_MODEL, count_by_score
from beamsift.schema import EVENT_ID, MODEL_NAME, SCORE
from beamsift.sources.workspace import materialize

CALIBRATED = "calibrated_score"

_BLOCKS = f"{MODEL_NAME} string, {SLICE} long, low double, high double, n_signal long, n_rows long"

# Number of slices pooled together before the final merge over the whole model.
_FAN_IN = 256


def fit_mappings(scores: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model, as ``(model_name, score, calibrated_score)`` knots."""
    score_counts = assign_slices_by_value(count_by_score(scores), BY_MODEL, SCORE)
    blocks = score_counts.select(
        MODEL_NAME,
        SLICE,
        col(SCORE).alias("low"),
        col(SCORE).alias("high"),
        "n_signal",
        (col("n_signal") + col("n_background")).alias("n_rows"),
    )

    def pool_blocks(group: pd.DataFrame) -> pd.DataFrame:
        return pool_adjacent_violators(group.sort_values("low"))

    for slice_id in (col(SLICE), floor(col(SLICE) / _FAN_IN), lit(0).cast("long")):
        grouped = blocks.withColumn(SLICE, slice_id).groupBy(MODEL_NAME, SLICE)
        blocks = grouped.applyInPandas(pool_blocks, _BLOCKS)
    return blocks.select(
        MODEL_NAME,
        explode(array_distinct(array("low", "high"))).alias(SCORE),
        (col("n_signal") / col("n_rows")).alias(CALIBRATED),
    )


def apply_mappings(
    scores: DataFrame, mappings: DataFrame, key: str = EVENT_ID
) -> DataFrame:
    """Add ``calibrated_score`` to rows unique by ``key`` and model; null for models without knots.

    The mapping is linear between knots and constant outside their range. Knots are unioned and
    sorted with the scores, and each slice gets a copy of the nearest knots outside it. This avoids
    both a broadcast and loading a whole model's rows into one task.
    """
    knot = col("knot")
    knots = mappings.select(MODEL_NAME, SCORE, struct(SCORE, CALIBRATED).alias("knot"))
    combined = scores.unionByName(knots, allowMissingColumns=True)
    sliced = materialize(assign_slices(combined, BY_MODEL, [SCORE, key]))

    per_slice = sliced.groupBy(MODEL_NAME, SLICE)
    slice_bounds = per_slice.agg(F.min(knot).alias("first"), F.max(knot).alias("last"))
    preceding_window = Window.partitionBy(MODEL_NAME).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nearest_knots = array(
        F.max("last").over(preceding_window.orderBy(SLICE)),
        F.min("first").over(preceding_window.orderBy(desc(SLICE))),
    )
    neighbours = slice_bounds.withColumn("knots", nearest_knots).select(
        MODEL_NAME, SLICE, explode(array_compact("knots")).alias("knot")
    )
    padded = sliced.unionByName(
        neighbours.withColumn(SCORE, knot[SCORE]), allowMissingColumns=True
    )

    slice_window = Window.partitionBy(MODEL_NAME, SLICE)
    lower = F.max(knot).over(slice_window.orderBy(SCORE))
    upper = F.min(knot).over(slice_window.orderBy(desc(SCORE)))
    with_bounds = padded.withColumns({"lower": lower, "upper": upper})
    left_knot = coalesce("lower", "upper")
    right_knot = coalesce("upper", "lower")
    fraction = try_divide(
        col(SCORE) - left_knot[SCORE], right_knot[SCORE] - left_knot[SCORE]
    )
    delta = right_knot[CALIBRATED] - left_knot[CALIBRATED]
    interpolated = left_knot[CALIBRATED] + coalesce(fraction, lit(0.0)) * delta
    return with_bounds.where(knot.isNull()).select(
        *scores.columns, interpolated.alias(CALIBRATED)
    )
