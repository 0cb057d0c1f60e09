"""Retrain on a refreshed archive and promote the challenger only if it outperforms the champion."""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from beamsift.models.concurrency import map_concurrently
from beamsift.models.datasets import labelled_vectors
from beamsift.models.presets import boosted_trees
from beamsift.models.scoring import auc_on
from beamsift.models.store import load_model, load_model_notes, save_model
from beamsift.operators import sampling
from beamsift.operators.cleaning import drop_incomplete, usable_events
from beamsift.operators.updates import count_and_fingerprint
from beamsift.plans.scoring import train_model
from beamsift.schema import EVENT_COLUMNS, EVENT_ID, LABEL, SIGNAL
from beamsift.sources import files
from beamsift.sources.tables import create_small_dataframe
from beamsift.sources.versions import VersionStore
from beamsift.sources.workspace import materialize

_SERVING_VERSION_FILE = "version.json"
_REPORT_SCHEMA = (
    "model_role string, train_rows long, test_rows long, test_signal long, auc double, "
    "is_serving boolean"
)


class ModelRegistry:
    """Versioned models under one location, with a history of the serving version.

    Only fully saved models can be served, and the serving pointer takes effect only once fully
    written, so an interruption always leaves a complete model serving. Nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.models = files.join(location, "models")
        self._choices = VersionStore(spark, files.join(location, "serving"))

    def notes(self) -> dict[int, dict]:
        """Return the metadata of each registered model, keyed by version."""
        versions = VersionStore(self._spark, self.models).complete()
        return {
            version: load_model_notes(self._spark, self.models, version)
            for version in versions
        }

    def add(self, model: PipelineModel, metadata: dict) -> int:
        """Register a model without serving it, and return its new version."""
        save_model(self._spark, model, self.models, notes=metadata)
        return VersionStore(self._spark, self.models).latest()

    def serving(self) -> int | None:
        """Return the serving version, or ``None`` if none has been set."""
        if self._choices.latest() is None:
            return None
        pointer_path = files.join(self._choices.current(), _SERVING_VERSION_FILE)
        return json.loads(files.read_text(self._spark, pointer_path))

    def serve(self, version: int) -> None:
        """Set the serving version. This can also be used to roll back a promotion."""
        if version not in VersionStore(self._spark, self.models).complete():
            raise FileNotFoundError(f"no version {version} at {self.models}")
        if version != self.serving():
            with self._choices.new() as pointer_dir:
                files.write_text(
                    self._spark,
                    files.join(pointer_dir, _SERVING_VERSION_FILE),
                    json.dumps(version),
                )

    def load(self, version: int | None = None) -> PipelineModel:
        """Load a model with its scaler, defaulting to the serving version."""
        return load_model(self._spark, self.models, version or self.serving())


@dataclass(frozen=True)
class _ModelMetadata:
    """A model's data and hyperparameter fingerprint, training row count and AUC at registration."""

    fingerprint: str
    train_rows: int
    auc: float | None = None


def _build_model_metadata(events: DataFrame, estimator: Estimator) -> _ModelMetadata:
    train_df = usable_events(sampling.split(events.select(EVENT_ID, *EVENT_COLUMNS))[0])
    params = sorted(
        (param.name, value) for param, value in estimator.extractParamMap().items()
    )
    train_rows, fingerprint = count_and_fingerprint(train_df)
    return _ModelMetadata(json.dumps([fingerprint, params]), train_rows)


def retrain(
    registry: ModelRegistry,
    original_df: DataFrame,
    refreshed_df: DataFrame,
    estimator_factory: Callable[[], Estimator] = boosted_trees,
) -> DataFrame:
    """Compare the serving champion with a challenger fitted on the refreshed training split.

    Both are evaluated on the refreshed test split; unlabelled events are excluded. The challenger
    is promoted only if its AUC is strictly higher. An empty registry is seeded with a champion
    fitted on ``original_df``. A registered model with the same training data and hyperparameters
    is reused, and a challenger that is already serving is compared with the model it replaced.
    """
    spark = refreshed_df.sparkSession
    metadata_by_version = registry.notes()
    version_lookup = {
        entry["fingerprint"]: version for version, entry in metadata_by_version.items()
    }
    labelled_df = drop_incomplete(refreshed_df, [LABEL])
    test_df = materialize(labelled_vectors(sampling.split(labelled_df)[1]))

    def evaluate_candidate(events: DataFrame, version: int | None) -> tuple:
        if version is None:
            metadata = _build_model_metadata(events, estimator_factory())
            version = version_lookup.get(metadata.fingerprint)
        if version is None:
            model = train_model(events, estimator_factory())
        else:
            model = registry.load(version)
            metadata = _ModelMetadata(
                metadata_by_version[version]["fingerprint"],
                metadata_by_version[version]["train_rows"],
            )
        return version, model, replace(metadata, auc=auc_on(test_df, model))

    existing_champion = registry.serving()
    existing_challenger = (
        version_lookup.get(
            _build_model_metadata(labelled_df, estimator_factory()).fingerprint
        )
        if version_lookup
        else None
    )
    if existing_champion is not None and existing_champion == existing_challenger:
        existing_champion = metadata_by_version[existing_champion].get(
            "challenged", existing_champion
        )
    results = map_concurrently(
        spark,
        lambda args: evaluate_candidate(*args),
        [(original_df, existing_champion), (labelled_df, existing_challenger)],
    )
    (champion_version, champion_model, champion), (
        challenger_version,
        challenger_model,
        challenger,
    ) = results

    champion_version = champion_version or registry.add(
        champion_model, asdict(champion)
    )
    registry.serve(registry.serving() or champion_version)
    challenger_version = challenger_version or registry.add(
        challenger_model, asdict(challenger) | {"challenged": champion_version}
    )
    promoted = (
        None not in (champion.auc, challenger.auc) and challenger.auc > champion.auc
    )
    registry.serve(challenger_version if promoted else champion_version)

    test_counts = test_df.agg(count("*"), count_if(col(LABEL) == SIGNAL)).first()
    rows = [
        ("champion", champion.train_rows, *test_counts, champion.auc, not promoted),
        ("challenger", challenger.train_rows, *test_counts, challenger.auc, promoted),
    ]
    return create_small_dataframe(spark, rows, _REPORT_SCHEMA)
