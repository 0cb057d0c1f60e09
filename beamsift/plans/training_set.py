"""Save and load training sets: the scaled train and test splits and their fitted scaler."""

from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beamsift.functions.splits import is_train, split_name
from beamsift.models.datasets import Split, arrange
from beamsift.operators.cleaning import usable_events
from beamsift.operators.features import fit_scaler, with_feature_vector
from beamsift.schema import EVENT_ID, LABEL, SCALED_VECTOR
from beamsift.sources import files
from beamsift.sources.versions import VersionStore

_ROWS_DIR = "rows"
_SCALER_DIR = "scaler"


def train_scaler(events: DataFrame, key: str = EVENT_ID) -> StandardScalerModel:
    """Fit a scaler for the 32 features on the usable raw events in the training split."""
    return fit_scaler(with_feature_vector(usable_events(events.filter(is_train(key)))))


def store_training_set(
    events: DataFrame, location: str, key: str = EVENT_ID
) -> DataFrame:
    """Clean, split and scale raw events into a new version at ``location``; return its rows.

    Events are scanned twice and never shuffled. The output is Parquet partitioned by
    ``split_name``, with the features stored as a plain array so that any tool can read them.
    """
    scaler = train_scaler(events, key)
    scaled_df = scaler.transform(with_feature_vector(usable_events(events))).select(
        key,
        split_name(is_train(key)),
        LABEL,
        vector_to_array(col(SCALED_VECTOR)).alias(SCALED_VECTOR),
    )
    with VersionStore(events.sparkSession, location).new() as version_dir:
        scaled_df.write.partitionBy("split_name").parquet(
            files.join(version_dir, _ROWS_DIR)
        )
        scaler.save(files.join(version_dir, _SCALER_DIR))
    return read_training_set(events.sparkSession, location, key)


def read_training_set(
    spark: SparkSession, location: str, key: str = EVENT_ID
) -> DataFrame:
    """Read the latest version of the training set."""
    schema = f"`{key}` long, split_name string, {LABEL} double, {SCALED_VECTOR} array<double>"
    path = files.join(VersionStore(spark, location).current(), _ROWS_DIR)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(key, "split_name", LABEL, SCALED_VECTOR)
    )


def load_scaler(spark: SparkSession, location: str) -> StandardScalerModel:
    """Load the latest training set's scaler, for use on new events."""
    return StandardScalerModel.load(
        files.join(VersionStore(spark, location).current(), _SCALER_DIR)
    )


def load_split(spark: SparkSession, location: str, key: str = EVENT_ID) -> Split:
    """Load the latest training set as a ``Split`` ready for fitting."""
    df = read_training_set(spark, location, key)
    vectors_df = df.withColumn(SCALED_VECTOR, array_to_vector(col(SCALED_VECTOR)))
    train_df, test_df = (
        vectors_df.filter(col("split_name") == name).drop("split_name")
        for name in ("train", "test")
    )
    return Split(
        arrange(train_df, key, train_df.count()), test_df, load_scaler(spark, location)
    )
