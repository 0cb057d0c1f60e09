"""Deterministic row limits and train/test splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from beamsift.functions.splits import TRAIN_SHARE, is_train, split_name
from beamsift.schema import EVENT_ID, SEED

DEFAULT_MAX_ROWS = 500_000

# Right shift applied to the 64-bit key in each pass of the radix selection. Steps of 13 bits
# limit every histogram to 8,192 bins, regardless of the key distribution.
_RADIX_SHIFTS = (52, 39, 26, 13, 0)


def _nth_lowest(df: DataFrame, key: str, n: int) -> int | None:
    """Return the n-th lowest value of an integer key, or None if there are at most ``n`` rows.

    Each pass reads only the key, builds a histogram and narrows the range to the bin containing
    the target rank. The range filter is pushed down to the scan.
    """
    candidates = df.select(key)
    shift = _RADIX_SHIFTS[0]
    while True:
        bins = candidates.groupBy(shiftright(col(key).cast("long"), shift))
        histogram = sorted(bins.agg(F.min(key), F.max(key), F.count(key)).collect())
        if shift == _RADIX_SHIFTS[0] and sum(count for *_, count in histogram) <= n:
            return None
        for _, low, high, count in histogram:
            if n <= count:
                break
            n -= count
        if n == count or low == high:
            return high
        candidates = df.select(key).filter(col(key).between(low, high))
        shift = next(bits for bits in _RADIX_SHIFTS if low >> bits != high >> bits)


def cap_rows(
    df: DataFrame, n: int = DEFAULT_MAX_ROWS, key: str = EVENT_ID
) -> DataFrame:
    """Return the ``n`` rows with the lowest values of a unique, non-null integer key.

    ``orderBy().limit()`` would send ``n`` rows from every partition to a single task. Finding
    the cutoff first reduces the limit to a filter, which needs no shuffle.
    """
    if n < 1:
        raise ValueError(f"a cap must be at least 1, not {n}")
    cutoff = _nth_lowest(df, key, n)
    return df if cutoff is None else df.filter(col(key) <= cutoff)


def with_split(
    df: DataFrame,
    key: str = EVENT_ID,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name`` (``'train'`` or ``'test'``), based only on each row's key."""
    return df.select("*", split_name(is_train(key, train_share, seed)))


def split(
    df: DataFrame,
    key: str = EVENT_ID,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split all rows into disjoint train and test sets, without stratification."""
    in_train = is_train(key, train_share, seed)
    return df.filter(in_train), df.filter(~in_train)
