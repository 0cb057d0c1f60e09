"""Meta-feature tables built from the base learner scores of a stacked ensemble."""

from collections.abc import Iterable, Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from beamsift.functions.splits import is_train, split_name
from beamsift.models.datasets import Split
from beamsift.models.estimators import FOLD, META_VECTOR, StackingClassifier
from beamsift.models.scoring import with_score
from beamsift.operators.features import as_vector, fit_scaler
from beamsift.schema import EVENT_ID, LABEL, MODEL_NAME, SCALED_VECTOR, SCORE, VECTOR
from beamsift.sources.workspace import materialize


def _vector_to_columns(vector_col: str, names: Iterable[str]) -> list[Column]:
    values = vector_to_array(col(vector_col))
    return [values[index].alias(name) for index, name in enumerate(names)]


def base_probabilities(
    split: Split, stack: StackingClassifier, key: str = EVENT_ID
) -> DataFrame:
    """Fit the base learners and return their probabilities for every train and test row."""
    bases = stack.fit_bases(split.train)
    probability_cols = _vector_to_columns(META_VECTOR, stack.bases)
    return bases.transform(split.both_sides()).select(
        key, "split_name", LABEL, *probability_cols
    )


def out_of_fold_table(
    split: Split, stack: StackingClassifier, key: str = EVENT_ID
) -> DataFrame:
    """Fit a stacking classifier configured with folds and return the predictions of both levels.

    Train rows have their fold and out-of-fold base probabilities. Test rows have probabilities from
    the base learners fitted on the full train set, and the meta-learner's ``score``.
    """
    bases, train_df = stack.fit_first_level(split.train, key)
    test_df = bases.transform(split.test).select(key, LABEL, META_VECTOR)
    df = train_df.unionByName(
        with_score(test_df, stack.fit_meta(train_df)), allowMissingColumns=True
    )
    return df.select(
        key, FOLD, LABEL, *_vector_to_columns(META_VECTOR, stack.bases), SCORE
    )


def scaled_stored_scores(
    scores_df: DataFrame, columns: Mapping[str, str], label_from: str
) -> DataFrame:
    """Pivot stored scores to one column per model, scaled by its train set standard deviation.

    ``columns`` maps model names to output columns. Only events scored by all of these models are
    kept, with the label from the ``label_from`` model. Duplicate rows do not affect the result.
    """

    def max_for_model(model: str, column: str) -> Column:
        return F.max(when(col(MODEL_NAME) == model, col(column)))

    score_cols = list(columns.values())
    pivoted_df = (
        scores_df.filter(col(MODEL_NAME).isin(*columns))
        .groupBy(EVENT_ID)
        .agg(
            max_for_model(label_from, LABEL).alias(LABEL),
            *(
                max_for_model(model, SCORE).alias(name)
                for model, name in columns.items()
            ),
        )
    )
    df = materialize(pivoted_df.dropna(subset=score_cols)).withColumn(
        VECTOR, as_vector(score_cols)
    )
    scaler = fit_scaler(df.filter(is_train()), len(score_cols), center=False)
    return scaler.transform(df).select(
        EVENT_ID,
        split_name(is_train()),
        LABEL,
        *_vector_to_columns(SCALED_VECTOR, score_cols),
    )
