"""Model fitting and scoring. Scoring needs no join, shuffle or Python worker."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from beamsift.functions.scores import predicted_class, signal_element
from beamsift.models.concurrency import map_concurrently, fit_throttled
from beamsift.operators.roc import roc_auc
from beamsift.schema import LABEL, MODEL_NAME, SCORE
from beamsift.sources.workspace import materialize


def fit_model(train: DataFrame, estimator: Estimator) -> Transformer:
    """Fit an estimator, raising a clear ValueError if no training rows remain after cleaning."""
    if train.isEmpty():
        raise ValueError("there are no usable training rows to fit a model on")
    return fit_throttled(estimator, train)


def fit_models(
    train: DataFrame, estimators: Mapping[str, Estimator]
) -> dict[str, Transformer]:
    """Fit all estimators concurrently on the same training data."""
    models = map_concurrently(
        train.sparkSession, partial(fit_model, train), estimators.values()
    )
    return dict(zip(estimators, models, strict=True))


def with_scores(
    rows: DataFrame, model: Transformer, raw_flags: Mapping[str, bool]
) -> DataFrame:
    """Add a ``with_score`` column for each name in ``raw_flags``, applying the model only once."""
    scores = (
        signal_element(vector_to_array(col("rawPrediction" if raw else "probability")))
        for raw in raw_flags.values()
    )
    score_columns = (score.alias(name) for name, score in zip(raw_flags, scores))
    return model.transform(rows).select(*rows.columns, *score_columns)


def with_score(
    rows: DataFrame, model: Transformer, output_column: str = SCORE, raw: bool = False
) -> DataFrame:
    """Add a column with the model's signal probability or, if ``raw``, its margin or votes."""
    return with_scores(rows, model, {output_column: raw})


def predict(rows: DataFrame, model: Transformer, *keep_columns: str) -> DataFrame:
    """Return ``keep_columns``, the signal probability and the predicted class."""
    prediction = predicted_class(col(SCORE)).alias("prediction")
    return with_score(rows, model).select(*keep_columns, SCORE, prediction)


def score_all(
    rows: DataFrame,
    models: Mapping[str, Transformer],
    *keep_columns: str,
    raw: bool = False,
) -> DataFrame:
    """Score with all models in one pass, returning one row per input row and ``model_name``."""
    score_structs = []
    for index, (name, model) in enumerate(models.items()):
        column = f"score_{index}"
        rows = with_score(rows, model, column, raw)
        score_structs.append(
            struct(lit(name).alias(MODEL_NAME), col(column).alias(SCORE))
        )
    return rows.select(*keep_columns, inline(array(*score_structs)))


def predict_all(
    rows: DataFrame, models: Mapping[str, Transformer], *keep_columns: str
) -> DataFrame:
    """Return the ``score_all`` probabilities along with the predicted class."""
    return score_all(rows, models, *keep_columns).withColumn(
        "prediction", predicted_class(col(SCORE))
    )


def compute_auc(scored_df: DataFrame) -> float | None:
    """Compute the exact AUC of labelled scores in two scans; return None if a class is missing."""
    return roc_auc(scored_df, by=()).first()["auc"]


def auc_on(rows: DataFrame, model: Transformer) -> float | None:
    """Score each labelled row once and return the exact AUC, or None if a class is missing."""
    return compute_auc(materialize(with_score(rows, model).select(LABEL, SCORE)))
