"""Preparation of the scaled train and test sets used by every model, starting from raw events."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beamsift.functions.splits import TRAIN_SHARE, hash_limit, split_hash
from beamsift.operators import sampling
from beamsift.operators.cleaning import usable_events
from beamsift.operators.features import fit_scaler, with_feature_vector
from beamsift.schema import EVENT_COLUMNS, EVENT_ID, LABEL, SEED, VECTOR
from beamsift.sources.workspace import materialize

SPLIT_HASH = "split_hash"

# Marks the label as binary for MLlib, which saves a pass and applies even if one class is missing.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Session config for the number of training partitions. MLlib samples per partition, so a seed
# reproduces the same model as long as the partition count is the same.
PARTITIONS_SETTING = "spark.beamsift.trainingPartitions"
_MAX_PARTITION_ROWS = 250_000


def training_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return ``PARTITIONS_SETTING`` if set, else a multiple of half the cores sized to ``n_rows``.

    Small fits run hundreds of short jobs concurrently with other fits, so more tasks would only
    add overhead. Large fits use all cores, with a bounded partition size.
    """
    step = max(spark.sparkContext.defaultParallelism // 2, 2)
    n_steps = max(math.ceil(n_rows / (step * _MAX_PARTITION_ROWS)), 1)
    return int(spark.conf.get(PARTITIONS_SETTING, str(step * n_steps)))


def arrange(df: DataFrame, key: str, n_train: int) -> DataFrame:
    """Repartition by key into ``training_partitions``, sort each partition, and materialize.

    This makes seeded fits independent of the input file layout. It also truncates the lineage, so
    iterative fits never recompute the scan and cleaning steps.
    """
    n_partitions = training_partitions(df.sparkSession, n_train)
    partitioned = df.repartition(n_partitions, key).sortWithinPartitions(key)
    return materialize(partitioned).withMetadata(LABEL, _TWO_CLASSES)


def labelled_vectors(events: DataFrame, key: str = EVENT_ID) -> DataFrame:
    """Return the key, label and unscaled feature vector of each usable event."""
    usable = usable_events(events.select(key, *EVENT_COLUMNS))
    return with_feature_vector(usable).select(key, LABEL, VECTOR)


def _arrange_hashed(
    df: DataFrame, key: str, in_train: Column, events: DataFrame
) -> DataFrame:
    """Apply ``arrange`` to rows derived from ``events`` without hashing keys just for a count.

    Hashing costs more than scanning and cleaning, so partition for the expected ``in_train`` count
    and count afterwards. Repartition only if the actual count needs a different partition count.
    """
    spark = df.sparkSession
    n_expected = round(TRAIN_SHARE * labelled_vectors(events, key).count())
    partitioned = arrange(df, key, n_expected)
    n_train = partitioned.filter(in_train).count()
    partitions_match = training_partitions(spark, n_train) == training_partitions(
        spark, n_expected
    )
    return partitioned if partitions_match else arrange(partitioned, key, n_train)


def build_examples(
    events: DataFrame, key: str = EVENT_ID, seed: int = SEED, **extra_columns: Column
) -> DataFrame:
    """Materialize ``labelled_vectors`` with a ``split_hash`` column and any ``extra_columns``.

    An experiment's splits, folds and subsets are all filters on this one table.
    """
    new_columns = {SPLIT_HASH: split_hash(key, seed)} | extra_columns
    hashed = labelled_vectors(events, key).withColumns(new_columns)
    return _arrange_hashed(hashed, key, in_hash_fraction(), events)


def in_hash_fraction(fraction: float = TRAIN_SHARE) -> Column:
    """Return whether a ``build_examples`` row is in the lowest ``fraction`` of the hash range."""
    return col(SPLIT_HASH) < hash_limit(fraction)


@dataclass(frozen=True)
class Split:
    """Train and test sets with ``scaled_features``, plus the scaler fitted on the train set."""

    train: DataFrame
    test: DataFrame
    scaler: StandardScalerModel

    @classmethod
    def scaled(cls, train: DataFrame, test: DataFrame) -> "Split":
        """Fit a scaler on ``train`` and apply it to both sets of examples."""
        scaler = fit_scaler(train)
        return cls(scaler.transform(train), scaler.transform(test), scaler)

    @classmethod
    def of(cls, df: DataFrame, in_train: Column) -> "Split":
        """Split ``build_examples`` rows on the ``in_train`` condition and scale both sets."""
        return cls.scaled(df.filter(in_train), df.filter(~in_train))

    def both_sides(self) -> DataFrame:
        """Union the train and test sets, adding a ``split_name`` column."""
        train = self.train.withColumn("split_name", lit("train"))
        return train.unionByName(self.test.withColumn("split_name", lit("test")))

    def with_scaling(self, model: Transformer) -> PipelineModel:
        """Prepend the scaler to a model fitted on this split so it accepts unscaled vectors."""
        return PipelineModel([self.scaler, model])


def train_vectors(
    events: DataFrame, key: str = EVENT_ID, seed: int = SEED, n_train: int | None = None
) -> DataFrame:
    """Build and ``arrange`` the train set's vectors. ``n_train`` is the row count, if known."""
    train = labelled_vectors(sampling.split(events, key, seed=seed)[0], key)
    if n_train is None:
        return _arrange_hashed(train, key, lit(True), events)
    return arrange(train, key, n_train)


def standard_split(
    events: DataFrame, key: str = EVENT_ID, seed: int = SEED, n_train: int | None = None
) -> Split:
    """Clean raw events, derive their features, split them 80/20 and scale them.

    Only the train set is shuffled and materialized. Pass ``n_train``, the number of usable train
    events, to skip a count.
    """
    test = labelled_vectors(sampling.split(events, key, seed=seed)[1], key)
    return Split.scaled(train_vectors(events, key, seed, n_train), test)
