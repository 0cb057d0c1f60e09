"""Shapley explanations for boosted trees: per-feature contributions to each event's log odds."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, lit

from beamsift.models import shapley
from beamsift.models.datasets import Split
from beamsift.models.scoring import with_score
from beamsift.schema import EVENT_ID, SCALED_VECTOR, SCORE

# MLlib's boosting margin is half the log odds.
_LOG_ODDS_PER_MARGIN = 2.0


def explain(
    split: Split, model: GBTClassificationModel, key: str = EVENT_ID
) -> DataFrame:
    """Return each event's ``score`` and ``contributions`` for a model fitted on the full train set.

    The contributions are the features' exact Shapley values. Together with ``base_value``, the mean
    log odds of the train set, they sum to the event's log odds. Event rows are not shuffled.
    """
    margins_df = with_score(split.train, model, raw=True)
    base_value = _LOG_ODDS_PER_MARGIN * margins_df.agg(avg(SCORE)).first()[0]
    return with_score(split.both_sides(), model).select(
        key,
        "split_name",
        SCORE,
        lit(base_value).alias("base_value"),
        _contributions(model, vector_to_array(col(SCALED_VECTOR))).alias(
            "contributions"
        ),
    )


def _contributions(model: GBTClassificationModel, features: Column) -> Column:
    n_features = model.numFeatures
    tables = [
        table
        for tree, weight in zip(model.trees, model.treeWeights, strict=True)
        for table in shapley.leaf_tables(
            tree_nodes(tree), _LOG_ODDS_PER_MARGIN * weight
        )
    ]

    def explain_batch(vectors: pa.Array) -> pa.Array:
        values = shapley.contributions(
            tables, vectors.flatten().to_numpy().reshape(-1, n_features)
        )
        offsets = np.arange(0, values.size + 1, n_features, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return arrow_udf(explain_batch, "array<double>")(features)


def tree_nodes(tree) -> shapley.Node:
    """Return an MLlib regression tree's root, read from the JVM as PySpark does not expose it."""

    def convert_node(node) -> shapley.Node:
        n_rows = node.impurityStats().count()
        value = node.prediction()
        if node.subtreeDepth() == 0:
            return shapley.Node(n_rows, value)
        split = node.split()
        children = map(convert_node, (node.leftChild(), node.rightChild()))
        return shapley.Node(
            n_rows, value, split.featureIndex(), split.threshold(), *children
        )

    return convert_node(tree._java_obj.rootNode())
