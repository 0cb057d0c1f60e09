"""Exact ROC curves and AUCs for groups of any size.

*Scored* rows have a ``label`` of 0 or 1 and a ``score`` that is neither null nor NaN. They are
first aggregated to *score counts*, one row per group and distinct score, so ties are combined
before any shuffle. Order-dependent steps run on the balanced slices from ``ordering``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from beamsift.functions.scores import is_background, is_signal
from beamsift.functions.statistics import exact_product
from beamsift.operators.ordering import (
    SLICE,
    assign_slices_by_value,
    with_running_totals,
    with_sliced_running_totals,
)
from beamsift.operators.sketches import WEIGHT, quantile_points
from beamsift.schema import LABEL, MODEL_NAME, SCORE

BY_MODEL = (MODEL_NAME,)


def count_by_score(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, copies: str | None = None
) -> DataFrame:
    """Return ``n_signal`` and ``n_background`` per group and distinct score.

    ``copies`` names a frequency weight column: the number of rows each input row represents.
    """
    weight = col(copies) if copies else lit(1)
    return scored.groupBy(*by, SCORE).agg(
        F.sum(when(is_signal(), weight).otherwise(0)).alias("n_signal"),
        F.sum(when(is_background(), weight).otherwise(0)).alias("n_background"),
    )


def _merge_ranges(
    ranges: DataFrame, by: Sequence[str], order_col: str, range_points: Column
) -> DataFrame:
    """Merge each group's adjacent score ranges into one.

    ``points`` is twice the Mann-Whitney U statistic: a signal-background pair adds 2 if the
    signal scores higher and 1 for a tie. Each range contributes ``range_points`` for its internal
    pairs, plus the points from pairing its signal with all background in lower ranges.
    """
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = ranges.withColumn(
        "below", coalesce(F.sum("n_background").over(preceding), lit(0))
    )
    return cumulative.groupBy(*by).agg(
        F.sum(range_points + exact_product(2 * col("n_signal"), col("below"))).alias(
            "points"
        ),
        F.sum("n_signal").alias("n_signal"),
        F.sum("n_background").alias("n_background"),
    )


def _pair_count() -> Column:
    return exact_product(col("n_signal"), col("n_background"))


def _select_auc(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    auc = try_divide(col("points").cast("double"), 2 * _pair_count().cast("double"))
    return groups.select(*by, "n_signal", "n_background", auc.alias("auc"))


def auc_from_counts(score_counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute ``roc_auc`` from the output of ``count_by_score``."""
    slices = _merge_ranges(
        assign_slices_by_value(score_counts, by, SCORE),
        [SLICE, *by],
        SCORE,
        _pair_count(),
    )
    return _select_auc(_merge_ranges(slices, by, SLICE, col("points")), by)


def auc_from_bins(bin_counts: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Compute ``roc_auc`` from counts whose ``score`` is a bin number.

    A bin may have several rows. The fixed number of bins bounds the group size, so no slicing
    is needed.
    """
    bins = bin_counts.groupBy(*by, SCORE).agg(
        F.sum("n_signal").alias("n_signal"), F.sum("n_background").alias("n_background")
    )
    return _select_auc(_merge_ranges(bins, by, SCORE, _pair_count()), by)


def roc_auc(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, copies: str | None = None
) -> DataFrame:
    """Return ``n_signal``, ``n_background`` and the exact ``auc`` per group.

    The AUC is the fraction of signal-background pairs in which the signal scores higher, with
    ties counting half. It is null for single-class groups. Pairs are counted without a cross join.
    """
    return auc_from_counts(count_by_score(scored, by, copies), by)


def approximate_auc(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, max_error: float = 0.001
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error`` without shuffling the input rows.

    Each class is replaced by its ``quantile_points``, whose CDF error is at most
    0.45 ``max_error``. The AUC error is at most the sum for the two classes. Counts stay exact.
    """
    quantiles, weight_per_row = quantile_points(
        scored, [*by, LABEL], SCORE, 0.45 * max_error
    )
    return roc_auc(quantiles, by, copies=WEIGHT).withColumns(
        {
            name: expr(f"{name} DIV {weight_per_row}")
            for name in ("n_signal", "n_background")
        }
    )


def score_cuts(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, copies: str | None = None
) -> DataFrame:
    """Evaluate every distinct score in a group as a selection threshold.

    Each row has the class counts at that score. ``tp`` and ``fp`` count the signal and background
    scoring at least as high, and ``signal_total`` and ``background_total`` are the group totals.
    """
    sliced_counts = assign_slices_by_value(
        count_by_score(scored, by, copies), by, SCORE
    )
    return with_sliced_running_totals(
        sliced_counts.withColumn(SLICE, -col(SLICE)),
        by,
        order=[desc(SCORE)],
        running={"tp": "n_signal", "fp": "n_background"},
        totals={"signal_total": "n_signal", "background_total": "n_background"},
    )


def with_placements(scored: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Add each row's ``points`` against the other class: 2 per lower score and 1 per tie.

    ``key`` must be unique within a group. It spreads heavily tied scores over many slices, and
    rows need no join to their score counts. The input is read twice.

    Running totals are ordered by score, with background before signal in a tie. A tied pair would
    therefore give the signal 2 points and the background 0. Where the classes tie, a correction
    row before the tied rows offsets this, and another after them reverses the offset.
    """
    n_signal = col("n_signal")
    n_background = col("n_background")

    def build_increments(
        tie_order: Column, signal_delta: Column, background_delta: Column
    ) -> list[Column]:
        return [
            tie_order.alias("turn"),
            signal_delta.cast("long").alias("to_signal"),
            background_delta.cast("long").alias("to_background"),
        ]

    label = col(LABEL)
    increments = scored.select("*", *build_increments(label, 2 - 2 * label, 2 * label))
    corrections = array(
        struct(*build_increments(lit(-1.0), -n_background, n_signal)),
        struct(*build_increments(lit(2.0), n_background, -n_signal)),
    )
    ties = count_by_score(scored, by).filter((n_signal > 0) & (n_background > 0))
    cumulative = with_running_totals(
        increments.unionByName(
            ties.select(*by, SCORE, inline(corrections)), allowMissingColumns=True
        ),
        by,
        order=[SCORE, "turn", key],
        running={"as_signal": "to_signal", "as_background": "to_background"},
    )
    points = when(is_signal(), col("as_signal")).otherwise(col("as_background"))
    return cumulative.filter(label.isNotNull()).select(
        *scored.columns, points.alias("points")
    )


def roc_rates() -> list[Column]:
    """Return ``tpr`` and ``fpr`` at a threshold. A rate is null if its class has no rows."""
    return [
        try_divide("tp", "signal_total").alias("tpr"),
        try_divide("fp", "background_total").alias("fpr"),
    ]


def counts_above_cut() -> tuple[Column, Column]:
    """Return the counts of signal and background rows scoring strictly above a threshold."""
    return col("tp") - col("n_signal"), col("fp") - col("n_background")


def roc_curve(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Return one ROC point per group and distinct score, plus the origin (null ``threshold``)."""
    tp_above, fp_above = counts_above_cut()
    zero = lit(0).cast("long")
    point = struct(col(SCORE).alias("threshold"), "tp", "fp")
    origin = struct(lit(None).alias("threshold"), zero.alias("tp"), zero.alias("fp"))
    points = when(tp_above + fp_above == 0, array(origin, point)).otherwise(
        array(point)
    )
    curve = score_cuts(scored, by).select(
        *by, "signal_total", "background_total", inline(points)
    )
    return curve.select(*by, "threshold", "tp", "fp", *roc_rates())


def approximate_roc_grid(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    steps: int = 100,
    max_error: float = 0.001,
) -> DataFrame:
    """Approximate ``roc_grid`` to within ``max_error`` of the exact curve along either axis.

    The curve is built from each class's ``quantile_points``, so input rows are not shuffled.
    """
    quantiles, _ = quantile_points(scored, [*by, LABEL], SCORE, max_error)
    return roc_grid(quantiles, by, steps, copies=WEIGHT)


def roc_grid(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    steps: int = 100,
    copies: str | None = None,
) -> DataFrame:
    """Evaluate the exact ROC curve at ``steps + 1`` evenly spaced false positive rates.

    Each linear segment is interpolated at the grid points it spans. Where the curve is vertical,
    the highest true positive rate is used. Single-class groups are excluded.
    """
    tp_above, fp_above = counts_above_cut()
    background_total = col("background_total")
    segments = score_cuts(scored, by, copies).filter(
        "signal_total > 0 AND n_background > 0"
    )

    def ceil_to_grid_index(fp: Column) -> Column:
        return call_function("div", fp * steps + background_total - 1, background_total)

    # Segments are half-open, [start, end); the last one also includes the final grid point.
    first = ceil_to_grid_index(fp_above)
    last = when(col("fp") == background_total, steps).otherwise(
        ceil_to_grid_index(col("fp")) - 1
    )
    grid_indices = explode(when(first <= last, sequence(first, last)))

    grid_no = col("grid_no")
    fraction = (grid_no * background_total - fp_above * steps) / (
        col("n_background") * steps
    )
    tpr = (tp_above + fraction * col("n_signal")) / col("signal_total")
    return segments.withColumn("grid_no", grid_indices).select(
        *by,
        grid_no,
        (grid_no / steps).alias("fpr"),
        when(grid_no == steps, 1.0).otherwise(tpr).alias("tpr"),
    )
