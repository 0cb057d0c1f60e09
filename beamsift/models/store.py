"""Versioned persistence of fitted models on shared storage."""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from beamsift.sources import files
from beamsift.sources.versions import VersionStore

_PIPELINE_DIR = "pipeline"
_NOTES_FILE = "notes.json"


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    location: str,
    version: int | None = None,
    notes: dict | None = None,
) -> None:
    """Save a model as a new version. Earlier versions are kept and partial writes are ignored."""
    with VersionStore(spark, location).new(version) as version_dir:
        model.write().session(spark).save(files.join(version_dir, _PIPELINE_DIR))
        files.write_text(
            spark, files.join(version_dir, _NOTES_FILE), json.dumps(notes or {})
        )


def load_model_notes(spark: SparkSession, location: str, version: int) -> dict:
    """Load the notes saved with a model version."""
    version_dir = VersionStore(spark, location).path(version)
    return json.loads(files.read_text(spark, files.join(version_dir, _NOTES_FILE)))


def load_model(
    spark: SparkSession, location: str, version: int | None = None
) -> PipelineModel:
    """Load the given model version, defaulting to the latest complete one."""
    store = VersionStore(spark, location)
    version_dir = store.current() if version is None else store.path(version)
    return (
        PipelineModel.read().session(spark).load(files.join(version_dir, _PIPELINE_DIR))
    )
