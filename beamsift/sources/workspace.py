"""Intermediate data in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from beamsift.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="beamsift-")
        files.remove_at_exit(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write the DataFrame as a Parquet table in the checkpoint directory and read it back.

    Unlike a checkpoint, the table has columnar compression and a known size. Upstream shuffle
    files are cleaned up immediately, and the table is deleted when the application exits.
    """
    spark = df.sparkSession
    location = scratch_location(spark, "table")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(location, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    files.remove_at_exit(spark, location)
    return spark.read.schema(df.schema).parquet(location)


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no explicit output path."""
    return files.join(
        get_checkpoint_dir(spark), "beamsift", f"{prefix}-{uuid.uuid4().hex}"
    )
