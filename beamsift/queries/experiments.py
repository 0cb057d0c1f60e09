"""Gradient-boosted tree experiments on the archive, varying hyperparameters, data and features."""

from pyspark.sql import DataFrame, SparkSession

from beamsift.functions.splits import hash_fold
from beamsift.models import studies, tuning
from beamsift.models.datasets import Split, build_examples, in_hash_fraction
from beamsift.sources.tables import read_table


def _read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_examples(read_table(spark, data_dir, "collisions"))


def gbt_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune depth and step size on validation data, then refit the best model and test it once."""
    trials = tuning.grid_search(_read_examples(spark, data_dir))
    return trials.drop("wave", "n_rounds", "subsample")


def gbt_bayesian_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count, depth, step size and subsampling rate with Bayesian optimisation."""
    return tuning.bayesian_search(_read_examples(spark, data_dir))


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the baseline to show how AUC varies between splits."""
    examples = build_examples(
        read_table(spark, data_dir, "collisions"), fold=hash_fold()
    )
    return studies.cross_validate(examples, fold_column="fold")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's AUC by training set size, to show the cost of capping the input."""
    return studies.compute_learning_curve(_read_examples(spark, data_dir))


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contributions of the low-level measurements, masses and derived features."""
    return studies.compare_feature_groups(
        Split.of(_read_examples(spark, data_dir), in_hash_fraction())
    )


def signal_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted trees at signal weights 1, 2 and 4, holding other settings fixed."""
    return studies.sweep_signal_weight(
        Split.of(_read_examples(spark, data_dir), in_hash_fraction())
    )


def cleaning_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the baseline's AUC with zero-filling and mean imputation on the same test events."""
    return studies.compare_cleaning_policies(read_table(spark, data_dir, "collisions"))
