"""Quantile sketches that approximate large distributions, merged in two levels."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    floor,
    percentile_approx,
    spark_partition_id,
)

from beamsift.sources.workspace import materialize

WEIGHT = "weight"

# Number of partitions whose quantile sketches are merged by one task.
_FAN_IN = 256


def quantile_points(
    df: DataFrame, by: Sequence[str], value_col: str, rank_error: float
) -> tuple[DataFrame, int]:
    """Approximate each group's distribution to within ``rank_error`` using weighted quantiles.

    Each shard of consecutive partitions is reduced to evenly spaced quantiles, so input rows are
    not shuffled and each task merges a bounded number of sketches. Half the quantile spacing uses
    90% of the error budget, and the sketch the rest. Also returns the total ``WEIGHT`` that
    represents one input row.
    """
    n_quantiles = math.ceil(1 / (1.8 * rank_error))
    midpoints = expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sharded = df.withColumn("shard", floor(spark_partition_id() / _FAN_IN))
    sketches = sharded.groupBy(*by, "shard").agg(
        count("*").alias(WEIGHT),
        percentile_approx(value_col, midpoints, math.ceil(10 / rank_error)).alias(
            "quantiles"
        ),
    )
    # Sketch merging is nondeterministic across task retries, so materialize before the next shuffle.
    return (
        materialize(sketches).select(
            *by, WEIGHT, explode("quantiles").alias(value_col)
        ),
        n_quantiles,
    )
