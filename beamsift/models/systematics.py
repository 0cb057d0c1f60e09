"""Sensitivity of a fitted model to systematic shifts in the detector's momentum scales."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, struct

from beamsift.functions.scores import (
    DECISION_CUT,
    class_counts,
    is_background,
    is_signal,
)
from beamsift.models.scoring import with_score
from beamsift.operators.features import with_feature_vector
from beamsift.operators.roc import roc_auc
from beamsift.schema import JET_PTS, LABEL, LEPTON_PT, MEASUREMENTS, MET, SCORE
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import materialize

NOMINAL = "nominal"

# The measurements that share each momentum scale.
SCALES = {"lepton": (LEPTON_PT,), "met": (MET,), "jet": JET_PTS}


def shift_study(
    events_df: DataFrame,
    model: Transformer,
    shift: float = 0.05,
    scales: Mapping[str, Sequence[str]] = SCALES,
) -> DataFrame:
    """Report selection counts and AUC on usable events for the nominal and shifted scales.

    Each scale is varied down and up by the fraction ``shift``. The model takes unscaled vectors,
    and derived features are recomputed from the shifted measurements. All variations are scored as
    separate columns in one pass, so counting flipped predictions needs no join.
    """
    variations = {NOMINAL: {}} | {
        f"{scale}_{direction}": dict.fromkeys(columns, factor)
        for scale, columns in scales.items()
        for direction, factor in (("down", 1 - shift), ("up", 1 + shift))
    }
    wide_df = events_df.select(LABEL, struct("*").alias("event"))
    for name, factors in variations.items():
        shifted_cols = (col("event")[c] * factors.get(c, 1.0) for c in MEASUREMENTS)
        shifted_df = with_feature_vector(
            wide_df.withColumns(dict(zip(MEASUREMENTS, shifted_cols)))
        )
        wide_df = with_score(shifted_df, model, name).select(*wide_df.columns, name)
    scored_df = materialize(wide_df.drop("event")).withColumn(
        "as_nominal", col(NOMINAL) > DECISION_CUT
    )
    scored_df = scored_df.unpivot(
        [LABEL, "as_nominal"], [*variations], "variation", SCORE
    )

    is_selected = col(SCORE) > DECISION_CUT
    count_exprs = {
        "signal_selected": count_if(is_selected & is_signal()),
        "background_selected": count_if(is_selected & is_background()),
        "n_flipped": count_if(is_selected != col("as_nominal")),
    }
    summary_df = scored_df.groupBy("variation").agg(
        *class_counts(),
        *(expr.alias(name) for name, expr in count_exprs.items()),
        avg(SCORE).alias("mean_score"),
    )
    auc_df = roc_auc(scored_df, ["variation"]).select("variation", "auc")
    variations_df = create_small_dataframe(
        events_df.sparkSession, zip(variations), "variation string"
    )
    report_df = variations_df.join(
        summary_df.join(auc_df, "variation"), "variation", "left"
    )
    return report_df.fillna(0, ["n_signal", "n_background", *count_exprs])
