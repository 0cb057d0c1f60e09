"""Model inspection: feature importances, coefficients and per-round boosting metrics."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from beamsift.models.concurrency import map_concurrently
from beamsift.models.datasets import Split, training_partitions
from beamsift.models.scoring import predict
from beamsift.operators.roc import roc_auc
from beamsift.schema import EVENT_ID, FEATURES, LABEL, SCALED_VECTOR, SCORE, SEED
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.workspace import materialize_as_parquet

IMPORTANCE_SCHEMA = "importance_rank long, feature string, importance double"


def top_features(
    spark: SparkSession,
    model: Transformer,
    names: Sequence[str] = FEATURES,
    k: int = 15,
) -> DataFrame:
    """Return a tree model's top ``k`` features by impurity-based importance.

    For a pipeline, the last stage is inspected. Ties are broken by feature name.
    """
    while isinstance(model, PipelineModel):
        model = model.stages[-1]
    importances = dict(
        zip(names, model.featureImportances.toArray().tolist(), strict=True)
    )
    top_names = sorted(importances, key=lambda name: (-importances[name], name))[:k]
    rows = [
        (rank, name, importances[name]) for rank, name in enumerate(top_names, start=1)
    ]
    return create_small_dataframe(spark, rows, IMPORTANCE_SCHEMA)


def odds_ratios(
    spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each feature's odds ratio per unit increase, and the baseline odds of signal."""
    terms = [
        *zip(names, model.coefficients.toArray(), strict=True),
        ("intercept", model.intercept),
    ]
    rows = [(term, math.exp(value)) for term, value in terms]
    return create_small_dataframe(spark, rows, "term string, odds_ratio double")


def _staged_margins(df: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Return each row's margin as ``score`` after every boosting round (``n_rounds``)."""
    margin, margins = lit(0.0), []
    df = df.select(LABEL, SCALED_VECTOR)
    for index, (tree, weight) in enumerate(
        zip(model.trees, model.treeWeights, strict=True)
    ):
        column = f"tree_{index}"
        df = tree.setFeaturesCol(SCALED_VECTOR).setPredictionCol(column).transform(df)
        margin = margin + weight * col(column)
        margins.append(margin)
    staged_df = df.select(LABEL, posexplode(array(*margins)).alias("index", SCORE))
    return staged_df.select(
        (col("index") + 1).cast("long").alias("n_rounds"), LABEL, SCORE
    )


def boosting_progress(split: Split, model: GBTClassificationModel) -> DataFrame:
    """Return the train loss, test loss and exact test AUC after each boosting round."""
    spark = split.train.sparkSession

    def compute_losses(df: DataFrame) -> list[float | None]:
        if df.isEmpty():
            return [None] * model.getNumTrees
        # MLlib's boosting loss is twice the negative log-likelihood.
        return [loss / 2 for loss in model.evaluateEachIteration(df)]

    losses_by_split = map_concurrently(spark, compute_losses, [split.train, split.test])
    rows = zip(range(1, model.getNumTrees + 1), *losses_by_split, strict=True)
    loss_df = create_small_dataframe(
        spark, rows, "n_rounds long, train_loss double, test_loss double"
    )
    auc_df = roc_auc(_staged_margins(split.test, model), ["n_rounds"])
    return loss_df.join(
        auc_df.select("n_rounds", col("auc").alias("test_auc")), "n_rounds", "left"
    )


def with_permuted_column(
    df: DataFrame, column: str, key: str = EVENT_ID, seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` column holding the values of ``column`` randomly permuted across all rows.

    Rows are hashed into buckets of bounded size, and each takes the next row's value, wrapping
    around. Every value is used once and comes from a random row, with one shuffle and no join.
    """
    n_partitions = training_partitions(df.sparkSession, df.count())
    key_hash = xxhash64(key, lit(seed))
    bucketed_df = df.withColumn(
        "ring", pmod(key_hash, lit(4 * n_partitions))
    ).repartition(n_partitions, "ring")
    window = Window.partitionBy("ring").orderBy(key_hash, key)
    permuted_col = coalesce(lead(column).over(window), first(column).over(window))
    return bucketed_df.withColumn("donor", permuted_col).drop("ring")


def permutation_drops(
    test_df: DataFrame,
    model: Transformer,
    names: Sequence[str] = FEATURES,
    key: str = EVENT_ID,
    seed: int = SEED,
) -> DataFrame:
    """Compute permutation importance: the drop in test AUC when each feature is permuted."""
    original_df = test_df.select(
        key, LABEL, vector_to_array(col(SCALED_VECTOR)).alias("own")
    )
    # Variant n uses the permuted value of the n-th feature; variant 0 is the unmodified baseline.
    variants_df = with_permuted_column(original_df, "own", key, seed).withColumn(
        "variant", explode(sequence(lit(0), lit(len(names))))
    )
    feature_exprs = (
        f"if(variant = {i + 1}, donor[{i}], own[{i}])" for i in range(len(names))
    )
    vector = array_to_vector(array(*map(expr, feature_exprs))).alias(SCALED_VECTOR)
    scored_df = predict(
        variants_df.select("variant", LABEL, vector), model, "variant", LABEL
    )

    base_auc = first("auc").over(Window.orderBy("variant"))
    # Materialize the scores: exact AUC reads its input twice, and scoring every variant is costly.
    auc_df = roc_auc(materialize_as_parquet(scored_df), ["variant"]).withColumn(
        "base_auc", base_auc
    )
    features_df = create_small_dataframe(
        test_df.sparkSession, enumerate(names, 1), "variant int, feature string"
    )
    return features_df.join(auc_df, "variant", "left").select(
        "feature",
        "base_auc",
        col("auc").alias("permuted_auc"),
        (col("base_auc") - col("auc")).alias("auc_drop"),
    )
