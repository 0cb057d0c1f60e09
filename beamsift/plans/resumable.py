"""Checkpointed model comparison that can resume after an interruption at any point."""

import threading
from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamsift.models.concurrency import map_concurrently, fit_throttled
from beamsift.models.scoring import auc_on
from beamsift.models.store import load_model, save_model
from beamsift.plans.training_set import load_split, store_training_set
from beamsift.schema import EVENT_ID, MODEL_NAME
from beamsift.sources import files
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.versions import VersionStore

_RESULTS_SCHEMA = (
    "model_name string, attempt long, train_rows long, test_rows long, auc double"
)


class ResumableComparison:
    """A model comparison that checkpoints its progress under one location.

    It saves the prepared split once, each model as soon as it is fitted, and then that model's
    result. A step is committed only when fully written, so each attempt reruns only the steps
    that earlier attempts did not finish. A model's version is the attempt number that fitted it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._results = VersionStore(spark, files.join(location, "results"))
        self._results_lock = threading.Lock()

    def results(self) -> DataFrame:
        """Return one row per completed model."""
        if self._results.latest() is None:
            return create_small_dataframe(self._spark, [], _RESULTS_SCHEMA)
        return self._spark.read.schema(_RESULTS_SCHEMA).parquet(self._results.current())

    def model_location(self, name: str) -> str:
        """Return the path where a model and its scaler are saved for use by scoring jobs."""
        return files.join(self._location, "models", name)

    def attempt(
        self,
        events: DataFrame,
        estimators: Mapping[str, Estimator],
        max_models: int | None = None,
        key: str = EVENT_ID,
    ) -> DataFrame:
        """Fit and evaluate the models that have no result yet, up to the first ``max_models``.

        ``events`` is read only if no earlier attempt has saved the prepared split.
        """
        completed = {row[MODEL_NAME] for row in self.results().collect()}
        pending = [name for name in estimators if name not in completed][:max_models]
        if not pending:
            return self.results()

        attempt_id = self._claim_attempt()
        split_path = files.join(self._location, "prepared")
        if VersionStore(self._spark, split_path).latest() is None:
            store_training_set(events, split_path, key)
        split = load_split(self._spark, split_path, key)
        row_counts = split.train.count(), split.test.count()

        def fit_and_evaluate(name: str) -> None:
            location = self.model_location(name)
            saved_version = VersionStore(self._spark, location).latest()
            if saved_version is None:
                model = split.with_scaling(fit_throttled(estimators[name], split.train))
                save_model(self._spark, model, location, attempt_id)
            else:
                model = load_model(self._spark, location, saved_version)
            auc = auc_on(split.test, PipelineModel(model.stages[1:]))
            self._upsert(name, (name, saved_version or attempt_id, *row_counts, auc))

        map_concurrently(self._spark, fit_and_evaluate, pending)
        return self.results()

    def _claim_attempt(self) -> int:
        attempts_dir = files.join(self._location, "attempts")
        previous_ids = (
            int(name)
            for name in files.list_names(self._spark, attempts_dir)
            if name.isdigit()
        )
        attempt_id = max(previous_ids, default=0) + 1
        files.create_marker(self._spark, files.join(attempts_dir, str(attempt_id)))
        return attempt_id

    def _upsert(self, name: str, result: tuple) -> None:
        with self._results_lock:
            unchanged_df = self.results().filter(col(MODEL_NAME) != name)
            merged_df = unchanged_df.unionByName(
                create_small_dataframe(self._spark, [result], _RESULTS_SCHEMA)
            )
            with self._results.new() as version_dir:
                merged_df.coalesce(1).write.parquet(version_dir)
