"""Running totals over groups of any size.

A window partitioned by model would sort all of that model's scores in one task. This module splits
the sort order into slices of bounded size, regardless of skew in the values or the groups. Each
window then spans either one slice of a group or one row per slice.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first, lit, pmod, xxhash64

from beamsift.sources.workspace import materialize

SLICE = "_slice"
SLICE_ROWS = 2**17
_MAX_EDGES = 2**16
_OPENING = "_opening"

SortOrder = Sequence[Column | str]


def assign_slices_by_value(
    counts: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``SLICE``, non-decreasing in ``value_col``, to rows that are unique by group and value.

    One row in ``SLICE_ROWS`` is sampled by hash and its value used as a slice boundary. Slices are
    therefore deterministic and about that size, regardless of skew or ties. Spark pushes the
    sampling filter below the aggregation that produces ``counts``, so it costs a scan but shuffles
    no rows.
    """
    row_hash = xxhash64(*by, value_col)
    sampled = counts.filter(pmod(row_hash, lit(SLICE_ROWS)) == 0).select(
        value_col, row_hash.alias("draw")
    )
    edges = {float(edge) + 0.0 for edge, _ in sampled.orderBy("draw").take(_MAX_EDGES)}
    splits = sorted(edges | {-math.inf, 0.0, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol=value_col, outputCol=SLICE).transform(
        counts
    )
    return bucketed.withColumn(SLICE, col(SLICE).cast("long"))


def assign_slices(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add ``SLICE``, non-decreasing in ``order``, with at most ``SLICE_ROWS`` rows per slice.

    ``order`` must be unique within each group, which also keeps slices stable across task retries.
    Boundaries differ between evaluations, so materialize the result before reusing it.
    """
    # Spark's sort prefix uses only the first sort key, so put the highest-cardinality key first.
    sort_keys = [*order, *by]
    ordered = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return ordered.withColumn(
        SLICE, expr(f"monotonically_increasing_id() DIV {SLICE_ROWS}")
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    running: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running and overall totals per group. ``order`` must be unique within each group.

    Both mappings map an output column to the column it sums: ``running`` up to and including the
    current row, ``totals`` over the whole group. Any order is supported, at the cost of a global
    sort and a checkpoint. Ordering by one numeric column is cheaper with
    ``assign_slices_by_value``.
    """
    return with_sliced_running_totals(
        materialize(assign_slices(df, by, order)), by, order, running, totals
    )


def with_sliced_running_totals(
    sliced: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    running: Mapping[str, str],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like ``with_running_totals``, for rows with a stable ``SLICE`` non-decreasing in ``order``.

    An opening row holding the sums from the other slices is prepended to each slice. This avoids
    a join and also handles null group keys.
    """
    totals = totals or {}
    sum_cols = dict.fromkeys([*running.values(), *totals.values()])
    subtotals = sliced.groupBy(SLICE, *by).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    group_window = Window.partitionBy(*by).orderBy(SLICE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opening_rows = subtotals.select(
        SLICE,
        *by,
        lit(True).alias(_OPENING),
        *(
            F.sum(column).over(preceding_window).alias(column)
            for column in running.values()
        ),
        *(
            F.sum(column).over(full_window).alias(name)
            for name, column in totals.items()
        ),
    )

    running_window = (
        Window.partitionBy(SLICE, *by)
        .orderBy(desc(_OPENING), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.sum(column).over(running_window) for name, column in running.items()
    }
    sums |= {name: first(name).over(running_window) for name in totals}
    combined = sliced.withColumn(_OPENING, lit(False)).unionByName(
        opening_rows, allowMissingColumns=True
    )
    return combined.withColumns(sums).filter(~col(_OPENING)).drop(SLICE, _OPENING)
