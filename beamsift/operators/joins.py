"""Skew-resistant joins, and key range summaries for data skipping."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    first,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

NUM_SALTS = 1024
BROADCAST_ROWS = 1_000_000
_SALT = "_salt"
_CELL_BITS = 16


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table of any size with one row per key.

    Each key is salted across up to ``NUM_SALTS`` tasks by the hash of ``spread_by``. A lookup row
    is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = df.withColumn(_SALT, pmod(xxhash64(spread_by), lit(NUM_SALTS)))
    replicated_lookup = salted.select(*on, _SALT).distinct().join(lookup_df, list(on))
    return salted.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(df) if df.count() <= max_rows else df


def full_outer_join_by_key(
    key: str, num_partitions: int, **tables: DataFrame
) -> DataFrame:
    """Full outer join tables with one row per key, range-partitioning and sorting by the key.

    Each table becomes a struct column named after it, null where it lacks the key. All rows are
    shuffled once, and the output is already in the preferred order for writing.
    """
    packed = (
        table.select(key, struct("*").alias(name)) for name, table in tables.items()
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)
    aggs = (first(name, ignorenulls=True).alias(name) for name in tables)
    joined = unioned.repartitionByRange(num_partitions, key).groupBy(key).agg(*aggs)
    return joined.sortWithinPartitions(key)


class KeyRange(NamedTuple):
    """An inclusive key range from ``low`` to ``high``, with its row count."""

    low: int
    high: int
    n_rows: int


def compute_key_ranges(df: DataFrame, key: str, limit: int) -> list[KeyRange]:
    """Return at most ``limit`` ascending ranges covering an integer key, split at the widest gaps.

    This bounded-size summary is used to prune files for updates and lookups.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    bucket_id = shiftright(key, max((high - low).bit_length() - _CELL_BITS, 0))
    stats = (
        df.dropna(subset=key).groupBy(bucket_id).agg(F.min(key), F.max(key), count("*"))
    )
    buckets = sorted(KeyRange(*row[1:]) for row in stats.collect())
    gap_indices = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].high - buckets[i].low
    )
    splits = [0, *sorted(gap_indices[: limit - 1]), len(buckets)]
    groups = (buckets[start:end] for start, end in zip(splits, splits[1:]))
    return [
        KeyRange(group[0].low, group[-1].high, sum(b.n_rows for b in group))
        for group in groups
    ]
