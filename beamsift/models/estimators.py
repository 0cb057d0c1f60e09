"""Custom estimators. Both return standard MLlib models that support persistence and streaming."""

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.feature import StandardScaler, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from beamsift.functions.scores import SIGNAL_WEIGHT, class_weight
from beamsift.models.concurrency import map_concurrently, fit_throttled
from beamsift.schema import LABEL
from beamsift.sources.workspace import materialize

FOLD = "fold"
META_VECTOR = "meta_features"
_SCALED_META_VECTOR = "scaled_meta_features"
_WEIGHT = "sample_weight"


class SignalWeightedClassifier(Estimator):
    """Fits a classifier with a signal class weight. Scoring needs no weight or label column."""

    def __init__(self, classifier: Estimator, signal_weight: float = SIGNAL_WEIGHT):
        super().__init__()
        self.classifier = classifier
        self.signal_weight = signal_weight

    def _fit(self, dataset: DataFrame) -> Model:
        weighted_df = dataset.withColumn(_WEIGHT, class_weight(self.signal_weight))
        return fit_throttled(
            _copy_with_params(self.classifier, weightCol=_WEIGHT), weighted_df
        )


class StackingClassifier(Estimator):
    """A classifier trained on the signal probabilities of several base learners (Wolpert, 1992).

    By default the meta-learner is trained on in-sample scores, which favours the base learner
    that overfits most. If ``fold`` is given, as a column with values from 0 to ``folds - 1``,
    it is trained on out-of-fold scores instead.
    """

    def __init__(
        self,
        bases: Mapping[str, Estimator],
        meta: Estimator,
        fold: Column | None = None,
        folds: int = 3,
    ):
        super().__init__()
        self.bases = dict(bases)
        self.meta = meta
        self.fold = fold
        self.folds = folds

    def fit_bases(self, train_df: DataFrame) -> PipelineModel:
        """Fit the base learners into a pipeline that adds their probabilities as ``meta_features``.

        The models are applied in sequence to one DataFrame, so their scores need no join.
        """
        probability_cols = {name: f"{name}_by_class" for name in self.bases}

        def fit_base(name: str) -> Model:
            base = _copy_with_params(
                self.bases[name],
                probabilityCol=probability_cols[name],
                rawPredictionCol=f"{name}_raw",
            )
            return fit_throttled(base.setPredictionCol(f"{name}_class"), train_df)

        return PipelineModel(
            [
                *map_concurrently(train_df.sparkSession, fit_base, self.bases),
                VectorAssembler(
                    inputCols=[*probability_cols.values()], outputCol="base_outputs"
                ),
                VectorSlicer(
                    inputCol="base_outputs",
                    outputCol=META_VECTOR,
                    indices=[*range(1, 2 * len(probability_cols), 2)],
                ),
            ]
        )

    def fit_first_level(
        self, train_df: DataFrame, *keep_cols: str
    ) -> tuple[PipelineModel, DataFrame]:
        """Return the base learners fitted on all of ``train_df`` and the meta-learner's input.

        That input contains ``keep_cols``, the label, ``meta_features`` and the fold, if one is set.
        """
        if self.fold is None:
            bases = self.fit_bases(train_df)
            return bases, materialize(
                bases.transform(train_df).select(*keep_cols, LABEL, META_VECTOR)
            )

        folds_df = train_df.withColumn(FOLD, self.fold)
        fold_train_dfs = [
            folds_df.filter(col(FOLD) != fold) for fold in range(self.folds)
        ]
        bases, *fold_models = map_concurrently(
            train_df.sparkSession, self.fit_bases, [train_df, *fold_train_dfs]
        )
        out_of_fold_dfs = (
            model.transform(folds_df.filter(col(FOLD) == fold)).select(
                *keep_cols, FOLD, LABEL, META_VECTOR
            )
            for fold, model in enumerate(fold_models)
        )
        return bases, materialize(reduce(DataFrame.unionByName, out_of_fold_dfs))

    def fit_meta(self, meta_df: DataFrame) -> PipelineModel:
        """Fit the meta-learner on ``meta_features`` scaled to unit variance, without centring."""
        scaler = StandardScaler(
            inputCol=META_VECTOR, outputCol=_SCALED_META_VECTOR
        ).fit(meta_df)
        meta = _copy_with_params(self.meta, featuresCol=_SCALED_META_VECTOR)
        return PipelineModel([scaler, fit_throttled(meta, scaler.transform(meta_df))])

    def _fit(self, dataset: DataFrame) -> Transformer:
        bases, meta_df = self.fit_first_level(dataset)
        return PipelineModel([*bases.stages, *self.fit_meta(meta_df).stages])


def _copy_with_params(estimator: Estimator, **overrides) -> Estimator:
    """Return a copy of the estimator with ``overrides`` applied, safe to fit in any thread."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    copy = type(estimator)()
    for name, value in {**params, **overrides}.items():
        copy.set(copy.getParam(name), value)
    return copy
