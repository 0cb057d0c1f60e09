"""AUC confidence intervals and significance tests for AUC differences."""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    hypot,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from beamsift.functions.scores import (
    class_counts,
    is_valid_label,
    is_background,
    is_signal,
)
from beamsift.functions.statistics import exact_product, sample_std
from beamsift.operators.kernels import compute_resampled_aucs
from beamsift.operators.roc import counts_above_cut, score_cuts, with_placements
from beamsift.schema import EVENT_ID, LABEL, MODEL_NAME, SCORE, SEED
from beamsift.sources.workspace import materialize


def paired_auc_test(scores: DataFrame, baseline: str) -> DataFrame:
    """Run DeLong's test of every other model against ``baseline``, on the events both scored.

    ``scores`` must have one row per event and model. An event's *placement* is the fraction of the
    opposite class that it is correctly ranked against. The AUC is the mean placement, and the
    standard error of the AUC difference follows from the per-event placement differences (DeLong,
    DeLong and Clarke-Pearson, 1988). Models with fewer than two shared events in either class are
    excluded.
    """
    labelled = scores.where(is_valid_label())
    is_baseline = col(MODEL_NAME) == baseline
    baseline_scores = labelled.where(is_baseline).select(
        EVENT_ID, LABEL, col(SCORE).alias("base_score")
    )
    paired = labelled.where(~is_baseline).join(baseline_scores, [EVENT_ID, LABEL])
    exploded_scores = posexplode(array("base_score", SCORE)).alias("side", SCORE)
    unpivoted = materialize(paired.select(MODEL_NAME, EVENT_ID, LABEL, exploded_scores))

    # Keep placements as integers so that equal values cancel exactly. A background event's points
    # count misranked pairs, which flips the sign of its difference but leaves the variance as is.
    points = col("points")
    placements = (
        with_placements(unpivoted, [MODEL_NAME, "side"], EVENT_ID)
        .groupBy(MODEL_NAME, EVENT_ID, LABEL)
        .agg(
            F.max(when(col("side") == 0, points)).alias("base"),
            F.max(when(col("side") == 1, points)).alias("own"),
        )
    )

    placement_diff = col("own") - col("base")
    model_stats = placements.groupBy(MODEL_NAME).agg(
        *class_counts(),
        F.sum(when(is_signal(), col("own").cast("double"))).alias("own"),
        F.sum(when(is_signal(), col("base").cast("double"))).alias("base"),
        sample_std(when(is_signal(), placement_diff)).alias("signal_std"),
        sample_std(when(is_background(), placement_diff)).alias("background_std"),
    )
    n_signal = col("n_signal")
    n_background = col("n_background")
    std_error = hypot(
        col("signal_std") / (2 * n_background) / sqrt(n_signal),
        col("background_std") / (2 * n_signal) / sqrt(n_background),
    )
    results = model_stats.where((n_signal > 1) & (n_background > 1)).select(
        MODEL_NAME,
        n_signal,
        n_background,
        (col("own") / (2.0 * n_signal * n_background)).alias("auc"),
        (col("base") / (2.0 * n_signal * n_background)).alias("baseline_auc"),
        std_error.alias("std_error"),
    )
    z_score = try_divide(col("auc") - col("baseline_auc"), "std_error")
    return results.withColumn("z_score", z_score)


def _bin_roc_curve(scored: DataFrame, resolution: int) -> DataFrame:
    """Bin the ROC curve of each model with both classes into at most ``4 * resolution + 1`` cells.

    A cell holds either one distinct score or less than ``1 / resolution`` of each class.
    ``points`` sums over its background rows: 2 per higher-scoring signal row in any cell and
    1 per tie.
    """
    tp_above, fp_above = counts_above_cut()

    def quantize_position(tp, fp):
        return floor(
            resolution * (tp / col("signal_total") + fp / col("background_total"))
        )

    cell = quantize_position(tp_above, fp_above) + quantize_position(
        col("tp"), col("fp")
    )
    pair_points = exact_product(col("n_background"), col("tp") + tp_above)
    cuts = score_cuts(scored).where("signal_total > 0 AND background_total > 0")
    return cuts.groupBy(MODEL_NAME, cell.alias("cell")).agg(
        F.sum(pair_points).cast("double").alias("points"),
        F.sum("n_signal").alias("n_signal"),
        F.sum("n_background").alias("n_background"),
    )


def bootstrap_auc(
    scored: DataFrame,
    n_resamples: int = 200,
    confidence: float = 0.95,
    resolution: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each model's exact AUC with its bootstrap standard error and percentile interval.

    Sampling rows with replacement is a multinomial draw over the cells of the ROC curve, so the
    data is aggregated to cells once instead of being copied for every resample. Pairs within a
    cell keep their observed concordance rate; with up to ``resolution`` rows per class, all such
    pairs are ties. Models with only one class are excluded.
    """
    tail_prob = (1 - confidence) / 2

    def compute_interval(cells: pd.DataFrame) -> pd.DataFrame:
        model_name = cells[MODEL_NAME].iloc[0]
        rng = np.random.default_rng([seed, zlib.crc32(model_name.encode())])
        aucs = pd.Series(
            compute_resampled_aucs(cells.sort_values("cell"), n_resamples, rng)
        )
        n_pairs = float(cells["n_signal"].sum()) * float(cells["n_background"].sum())
        auc = cells["points"].sum() / (2 * n_pairs)
        return pd.DataFrame(
            [(model_name, auc, aucs.std(), *aucs.quantile([tail_prob, 1 - tail_prob]))]
        )

    schema = f"{MODEL_NAME} string, auc double, std_error double, ci_low double, ci_high double"
    return (
        _bin_roc_curve(scored, resolution)
        .groupBy(MODEL_NAME)
        .applyInPandas(compute_interval, schema)
    )
