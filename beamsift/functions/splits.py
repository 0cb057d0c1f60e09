"""Deterministic assignment of rows to train/test splits and cross-validation folds.

Assignment uses only a seeded hash of the row's key, so it is independent of file layout, other
rows and task retries, and can be reproduced in any tool that supports MD5.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, conv, lit, md5, substring, when

from beamsift.schema import EVENT_ID, SEED

TRAIN_SHARE = 0.8
_HEX_DIGITS = 6


def _seeded_hash(key: str, purpose: str, seed: int) -> Column:
    digest = md5(concat(col(key).cast("string"), lit(f":{purpose}{seed}")))
    return substring(digest, 1, _HEX_DIGITS)


def split_hash(key: str = EVENT_ID, seed: int = SEED) -> Column:
    """Return six uniformly distributed hex digits: the MD5 prefix of ``<key>:split<seed>``."""
    return _seeded_hash(key, "split", seed)


def hash_limit(fraction: float) -> str:
    """Return the hex threshold that ``fraction`` of split hashes sort below: ``'cccccd'`` for 0.8."""
    if not 0 < fraction < 1:
        raise ValueError(
            f"a split's share must lie strictly between 0 and 1, not {fraction}"
        )
    num_hashes = 16**_HEX_DIGITS
    return f"{min(math.ceil(fraction * num_hashes), num_hashes - 1):0{_HEX_DIGITS}x}"


def is_train(
    key: str = EVENT_ID, fraction: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Return whether the row belongs to the training split."""
    return split_hash(key, seed) < hash_limit(fraction)


def split_name(in_train: Column) -> Column:
    """Return ``'train'`` or ``'test'`` as a column named ``split_name``."""
    return when(in_train, "train").otherwise("test").alias("split_name")


def hash_fold(key: str = EVENT_ID, folds: int = 5, seed: int = SEED) -> Column:
    """Return the row's zero-based cross-validation fold, independent of its train/test split."""
    return conv(_seeded_hash(key, "fold", seed), 16, 10).cast("long") % folds
