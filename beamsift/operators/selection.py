"""Score-based event selection: working points, optimal cuts, mass spectra and top candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beamsift.functions.scores import (
    DECISION_CUT,
    class_counts,
    is_valid_label,
    is_background,
    is_signal,
)
from beamsift.functions.values import bin_number, is_valid_measurement
from beamsift.operators.joins import broadcast_if_small
from beamsift.operators.roc import BY_MODEL, roc_rates, score_cuts
from beamsift.schema import EVENT_ID, LABEL, M_BB, M_WWBB, MODEL_NAME, SCORE
from beamsift.sources.workspace import materialize


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = BY_MODEL, cut: float = DECISION_CUT
) -> DataFrame:
    """Compute the confusion matrix, accuracy, purity and efficiency of ``score > cut``."""
    is_selected = col(SCORE) > cut
    counts = scored.groupBy(*by).agg(
        count_if(is_selected & is_signal()).alias("tp"),
        count_if(is_selected & is_background()).alias("fp"),
        count_if(~is_selected & is_signal()).alias("fn"),
        count_if(~is_selected & is_background()).alias("tn"),
    )
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
            "purity": try_divide(tp, tp + fp),
            "efficiency": try_divide(tp, tp + fn),
        }
    )


def working_points(
    scored: DataFrame,
    by: Sequence[str] = BY_MODEL,
    rejections: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Find the lowest threshold with a false positive rate of at most ``1 / rejection``.

    If none qualifies, ``threshold`` is null and no rows are selected. Single-class groups are
    excluded.
    """
    total_cols = ["signal_total", "background_total"]
    cuts = score_cuts(scored, by).filter("signal_total > 0 AND background_total > 0")
    candidates = cuts.withColumn(
        "rejection", explode(lit(list(rejections)).cast("array<long>"))
    )
    meets_rejection = col("fp") * col("rejection") <= col("background_total")
    loosest_cuts = candidates.groupBy(*by, "rejection", *total_cols).agg(
        F.min(when(meets_rejection, col(SCORE))).alias("threshold"),
        F.max(when(meets_rejection, col("tp")).otherwise(0)).alias("tp"),
        F.max(when(meets_rejection, col("fp")).otherwise(0)).alias("fp"),
    )
    return loosest_cuts.select(*by, "rejection", "threshold", "tp", "fp", *roc_rates())


def most_significant_cut(scored: DataFrame, by: Sequence[str] = BY_MODEL) -> DataFrame:
    """Find the cut that maximises s / sqrt(s + b), breaking ties by the highest threshold."""
    n_signal = col("tp").cast("double")
    n_selected = col("tp") + col("fp")
    candidate = struct(
        # Compare squared significances so that rounding does not break exact ties.
        (n_signal * n_signal / n_selected).alias("squared"),
        col(SCORE).alias("threshold"),
        col("tp").alias("n_signal"),
        col("fp").alias("n_background"),
        (n_signal / sqrt(n_selected)).alias("significance"),
    )
    best_cuts = score_cuts(scored, by).groupBy(*by).agg(F.max(candidate).alias("best"))
    return best_cuts.select(*by, "best.*").drop("squared")


def mass_spectrum(
    scores: DataFrame,
    events: DataFrame,
    mass_col: str = M_BB,
    cut: float = DECISION_CUT,
    bins_per_unit: int = 16,
    last_bin: int = 48,
) -> DataFrame:
    """Build a mass histogram per model and class, before and after the cut.

    Labels come from ``events``. ``scores`` must have one row per event and model.
    """
    binned = events.filter(is_valid_label() & is_valid_measurement(mass_col)).select(
        EVENT_ID,
        LABEL,
        bin_number(col(mass_col), bins_per_unit, 0, last_bin).alias("bin_no"),
    )
    predictions = scores.select(
        EVENT_ID, MODEL_NAME, (col(SCORE) > cut).alias("selected")
    )
    return (
        predictions.join(binned, EVENT_ID)
        .groupBy(MODEL_NAME, "bin_no")
        .agg(
            *class_counts(),
            count_if(col("selected") & is_signal()).alias("signal_selected"),
            count_if(col("selected") & is_background()).alias("background_selected"),
        )
    )


def _prefilter_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the distinct rows that could be in their model's top ``k``, pruned before shuffling.

    Events are hashed into buckets. The maxima of ``k`` buckets belong to ``k`` different events,
    so the k-th highest bucket maximum is a lower bound on the top ``k`` scores.
    """
    bucket = pmod(xxhash64(EVENT_ID), lit(8 * k))
    bucket_maxima = scores.groupBy(MODEL_NAME, bucket).agg(F.max(SCORE).alias("bar"))
    rank = row_number().over(Window.partitionBy(MODEL_NAME).orderBy(desc("bar")))
    lower_bounds = materialize(
        bucket_maxima.select(MODEL_NAME, "bar", rank.alias("place")).filter(
            f"place = {k}"
        )
    )
    joined = scores.join(broadcast_if_small(lower_bounds), MODEL_NAME, "left")
    candidates = joined.filter(col("bar").isNull() | (col(SCORE) >= col("bar")))
    return candidates.select(MODEL_NAME, EVENT_ID, SCORE).distinct()


def top_candidates(scores: DataFrame, events: DataFrame, k: int = 100) -> DataFrame:
    """Return each model's ``k`` highest-scoring events, with run and key masses where available.

    Rows are deduplicated and ties are broken by the lowest id. For ``k`` up to 1,000, Spark applies
    the rank limit within each partition before shuffling by model, however many rows tie.
    """
    rank_window = Window.partitionBy(MODEL_NAME).orderBy(desc(SCORE), EVENT_ID)
    ranked = _prefilter_top_k(scores, k).withColumn(
        "candidate_rank", row_number().over(rank_window)
    )
    top_k = materialize(ranked.filter(col("candidate_rank") <= k))
    details = events.join(broadcast_if_small(top_k.select(EVENT_ID)), EVENT_ID, "semi")
    return top_k.join(details, EVENT_ID, "left").select(
        MODEL_NAME,
        col("candidate_rank").cast("long"),
        EVENT_ID,
        SCORE,
        "run_id",
        col(M_BB).alias("m_bb"),
        col(M_WWBB).alias("m_wwbb"),
    )
