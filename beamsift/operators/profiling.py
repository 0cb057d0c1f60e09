"""Per-column statistics: profiles, histograms, quantiles, class separation and drift.

Columns are unpivoted into (position, value) rows in the scan stage, so one small map-side
aggregation covers all of them. Positions are mapped to names only in the small final result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnan,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    when,
)

from beamsift.functions.scores import class_counts, is_valid_label
from beamsift.functions.statistics import sample_std
from beamsift.functions.values import (
    any_infinite,
    any_sentinel,
    bin_number,
    is_valid_measurement,
    valid_measurement_or,
)
from beamsift.operators.ordering import (
    assign_slices_by_value,
    with_sliced_running_totals,
)
from beamsift.operators.roc import auc_from_counts, count_by_score
from beamsift.operators.sketches import WEIGHT, quantile_points
from beamsift.schema import EVENT_COLUMNS, FEATURES, LABEL, MEASUREMENTS, SCORE
from beamsift.sources.tables import create_small_dataframe

_POSITION = "position"
_VALUE = "value"


def _melt(df: DataFrame, columns: Sequence[str], *keep_cols: str) -> DataFrame:
    return df.select(*keep_cols, posexplode(array(*columns)).alias(_POSITION, _VALUE))


def _melt_measured_values(
    df: DataFrame, columns: Sequence[str], *keep_cols: str
) -> DataFrame:
    return _melt(df, columns, *keep_cols).filter(is_valid_measurement(_VALUE))


def _feature_name(columns: Sequence[str]) -> Column:
    return get(lit(list(columns)), _POSITION).alias("feature")


def _reindex_by_feature(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``feature`` names to the summary, with a row of nulls for each column missing from it."""
    names = create_small_dataframe(
        summary.sparkSession, enumerate(columns), "position int, feature string"
    )
    return names.join(summary, _POSITION, "left")


def column_profile(df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Count each column's invalid values by type and compute statistics over its valid values."""
    value = col(_VALUE)
    melted = _melt(df, columns).withColumn("present", valid_measurement_or(_VALUE))
    counts = {
        "n_null": count_if(value.isNull()),
        "n_nan": count_if(isnan(value)),
        "n_infinite": count_if(any_infinite([_VALUE])),
        "n_sentinel": count_if(any_sentinel([_VALUE])),
        "n_present": F.count("present"),
    }
    summary = melted.groupBy(_POSITION).agg(
        *(count.alias(name) for name, count in counts.items()),
        avg("present").alias("mean_value"),
        sample_std(col("present")).alias("std_value"),
        F.min("present").alias("min_value"),
        F.max("present").alias("max_value"),
    )
    profile = _reindex_by_feature(summary, columns).fillna(0, list(counts))
    return profile.drop(_POSITION).withColumnRenamed("feature", "column_name")


def class_histograms(
    events: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    bins_per_unit: int = 8,
    first_bin: int = -40,
    last_bin: int = 80,
) -> DataFrame:
    """Compute signal and background counts and class fractions per column and non-empty bin."""
    bin_no = bin_number(col(_VALUE), bins_per_unit, first_bin, last_bin).alias("bin_no")
    melted = _melt_measured_values(events.filter(is_valid_label()), columns, LABEL)
    bin_counts = melted.groupBy(_POSITION, bin_no).agg(*class_counts())

    def class_fraction(count_col: str) -> Column:
        return try_divide(
            count_col, F.sum(count_col).over(Window.partitionBy(_POSITION))
        )

    return bin_counts.select(
        _feature_name(columns),
        "bin_no",
        "n_signal",
        "n_background",
        class_fraction("n_signal").alias("signal_fraction"),
        class_fraction("n_background").alias("background_fraction"),
    )


def quantile_edges(
    df: DataFrame,
    columns: Sequence[str] = MEASUREMENTS,
    bins: int = 32,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute equal-frequency bin edges for each column, accurate to within ``rank_error``."""
    by = [_POSITION]
    points, row_weight = quantile_points(
        _melt_measured_values(df, columns), by, _VALUE, rank_error
    )
    value_weights = points.groupBy(_POSITION, _VALUE).agg(F.sum(WEIGHT).alias(WEIGHT))
    sliced = assign_slices_by_value(value_weights, by, _VALUE)
    ranked = with_sliced_running_totals(
        sliced, by, [_VALUE], {"so_far": WEIGHT}, {"total": WEIGHT}
    )

    # A value is the edge for every quantile that the cumulative weight first reaches at that value.
    first_edge = expr(f"(so_far - {WEIGHT}) * {bins} DIV total + 1")
    last_edge = expr(f"least(so_far * {bins} DIV total, {bins - 1})")
    return ranked.select(
        _feature_name(columns),
        explode(when(first_edge <= last_edge, sequence(first_edge, last_edge))).alias(
            "edge_no"
        ),
        expr(f"total DIV {row_weight}").alias("n_values"),
        col(_VALUE).alias("edge_value"),
    )


def class_separation(events: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each column's class means and its exact AUC as a score. Expects usable events."""
    melted = _melt(events, columns, LABEL).withColumnRenamed(_VALUE, SCORE)
    score_counts = count_by_score(melted, [_POSITION])

    def weighted_mean(count_col: str) -> Column:
        return try_divide(F.sum(col(SCORE) * col(count_col)), F.sum(count_col))

    means = score_counts.groupBy(_POSITION).agg(
        weighted_mean("n_signal").alias("signal_mean"),
        weighted_mean("n_background").alias("background_mean"),
    )
    summary = means.join(auc_from_counts(score_counts, [_POSITION]), _POSITION)
    separation = greatest("auc", 1 - col("auc")).alias("separation")
    return _reindex_by_feature(summary, columns).select(
        "feature", "signal_mean", "background_mean", "auc", separation
    )


def scaling_report(
    events: DataFrame, in_train: Column, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Report each column's mean and standard deviation on the training and scaled test sets.

    Scaling is linear, so the scaled test moments follow from the unscaled ones in a single pass.
    """
    melted = _melt(events.withColumn("in_train", in_train), columns, "in_train")
    split_stats = melted.groupBy(_POSITION, "in_train").agg(
        avg(_VALUE).alias("mean"), sample_std(col(_VALUE)).alias("std")
    )
    summary = split_stats.groupBy(_POSITION).agg(
        *(
            F.max(when(col("in_train") == is_train, col(moment))).alias(
                f"{split}_{moment}"
            )
            for split, is_train in (("train", True), ("test", False))
            for moment in ("mean", "std")
        )
    )

    def scale_moment(moment: str, shift: Column | float) -> Column:
        value = coalesce(try_divide(col(moment) - shift, "train_std"), lit(0.0))
        return when(col(moment).isNotNull(), value)

    return _reindex_by_feature(summary, columns).select(
        "feature",
        col(_POSITION).cast("long").alias("feature_index"),
        "train_mean",
        "train_std",
        scale_moment("test_mean", col("train_mean")).alias("test_scaled_mean"),
        scale_moment("test_std", 0.0).alias("test_scaled_std"),
    )


def compute_drift(
    archive: DataFrame, feed: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Measure each column's distribution drift from the archive to the feed.

    ``mean_shift`` is in archive standard deviations. ``ks_distance`` is the exact two-sample
    Kolmogorov-Smirnov distance, the largest difference between the two empirical CDFs. Both
    are computed from the counts of each distinct value.
    """
    melted = _melt_measured_values(archive, columns).withColumn("in_feed", lit(False))
    melted = melted.unionByName(
        _melt_measured_values(feed, columns).withColumn("in_feed", lit(True))
    )
    value = col(_VALUE)
    archive_count = col("old")
    feed_count = col("new")
    counts = melted.groupBy(_POSITION, _VALUE).agg(
        count_if(~col("in_feed")).alias("old"), count_if("in_feed").alias("new")
    )
    cumulative_counts = with_sliced_running_totals(
        assign_slices_by_value(counts, [_POSITION], _VALUE).withColumn(
            "old_values", archive_count * value
        ),
        by=[_POSITION],
        order=[_VALUE],
        running={"old_so_far": "old", "new_so_far": "new"},
        totals={"n_archive": "old", "n_feed": "new", "archive_sum": "old_values"},
    )

    cdf_diff = try_divide("old_so_far", "n_archive") - try_divide(
        "new_so_far", "n_feed"
    )
    deviation = value - try_divide("archive_sum", "n_archive")
    sum_squares = F.sum(when(archive_count > 0, archive_count * deviation * deviation))
    archive_std = when(
        count_if(archive_count > 0) > 1, sqrt(sum_squares / (col("n_archive") - 1))
    )
    mean_shift = try_divide(
        try_divide(F.sum(feed_count * deviation), "n_feed"), archive_std
    )
    summary = cumulative_counts.groupBy(_POSITION, "n_archive", "n_feed").agg(
        mean_shift.alias("mean_shift"), F.max(F.abs(cdf_diff)).alias("ks_distance")
    )
    return (
        _reindex_by_feature(summary, columns)
        .drop(_POSITION)
        .fillna(0, ["n_archive", "n_feed"])
    )
