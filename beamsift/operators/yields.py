"""Signal yield estimation for unlabelled events, using a template fit of one mass spectrum.

Events are aggregated into bin counts on the map side, so each fit operates on one small array.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    greatest,
    grouping,
    lit,
    log1p,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from beamsift.functions.scores import class_counts
from beamsift.functions.values import bin_number, expand_struct, is_valid_measurement
from beamsift.schema import M_BB

_BISECTION_STEPS = 60


def signal_yields(
    archive: DataFrame,
    events: DataFrame,
    mass_col: str = M_BB,
    bins_per_unit: int = 16,
    last_bin: int = 48,
) -> DataFrame:
    """Estimate the signal fraction, yield and significance of ``events``, per run and overall.

    The signal and background templates are the labelled archive's histograms with add-one
    smoothing. The fit takes the smallest fraction that maximises the likelihood. ``significance``
    is the square root of twice the log-likelihood ratio against the background-only hypothesis.
    """

    def assign_bins(df: DataFrame) -> DataFrame:
        bin_no = bin_number(col(mass_col), bins_per_unit, 0, last_bin).cast("int")
        return df.filter(is_valid_measurement(mass_col)).withColumn("bin_no", bin_no)

    counts = np.ones((last_bin + 1, 2))
    for bin_no, *counts_by_class in (
        assign_bins(archive).groupBy("bin_no").agg(*class_counts()).collect()
    ):
        counts[bin_no] += counts_by_class
    signal_template, background_template = (counts / counts.sum(axis=0)).T
    # A bin's likelihood, relative to pure background, is 1 + signal_fraction * excess.
    excess = lit((signal_template / background_template - 1).tolist())[col("bin_no")]

    scope = when(grouping("run_id") == 1, "all").otherwise("run")
    grouped = assign_bins(events).groupingSets(
        [["run_id", "bin_no"], ["bin_no"]], "run_id", "bin_no"
    )
    bin_counts = grouped.agg(scope.alias("scope"), count("*").alias("n"))
    spectra = bin_counts.groupBy("scope", "run_id").agg(
        F.sum("n").alias("n_events"),
        sort_array(collect_list(struct(excess.alias("excess"), "n"))).alias("bins"),
    )
    fitted = spectra.select(
        "*", expand_struct(struct(_fit_signal_fraction().alias("signal_share")))
    )
    signal_fraction = col("signal_share")
    log_likelihood_ratio = _sum_over_bins(
        lambda excess: log1p(signal_fraction * excess)
    )
    return fitted.select(
        "scope",
        "run_id",
        "n_events",
        signal_fraction,
        (signal_fraction * col("n_events")).alias("signal_yield"),
        sqrt(2 * greatest(log_likelihood_ratio, lit(0.0))).alias("significance"),
    )


def _sum_over_bins(term: Callable[[Column], Column]) -> Column:
    return aggregate(
        "bins", lit(0.0), lambda acc, bin_: acc + bin_.n * term(bin_.excess)
    )


def _fit_signal_fraction() -> Column:
    """Find the maximum-likelihood signal fraction in [0, 1] by bisection.

    The log-likelihood is concave, so its maximum is at a boundary or where its derivative is zero.
    """

    def derivative(fraction: Column) -> Column:
        return _sum_over_bins(lambda excess: excess / (1 + fraction * excess))

    def bisect_step(lower_bound: Column, iteration: Column) -> Column:
        midpoint = lower_bound + F.pow(0.5, iteration)
        return when(derivative(midpoint) > 0, midpoint).otherwise(lower_bound)

    root = aggregate(sequence(lit(1), lit(_BISECTION_STEPS)), lit(0.0), bisect_step)
    return (
        when(derivative(lit(0.0)) <= 0, 0.0)
        .when(derivative(lit(1.0)) >= 0, 1.0)
        .otherwise(root)
    )
