"""Training data cached as array blocks, for iterative fits that make hundreds of passes."""

import math
import threading
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark import RDD, CPickleSerializer, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    unwrap_udt,
    when,
)

from beamsift.models import kernels

# Passes are short, so use one task per core unless a task would exceed this many rows.
_MAX_TASK_ROWS = 2_000_000

# Number of partial sums that one task, or the driver, combines in the tree reduction.
_FAN_IN = 32


class _CacheEntry:
    """Cached blocks, their metadata, and a reference count of the fits using them."""

    def __init__(self):
        self.lock = threading.Lock()
        self.users = 0
        self.made = None


_block_cache: dict[Hashable, _CacheEntry] = {}
_block_cache_lock = threading.Lock()


@contextmanager
def shared(key: Hashable, make: Callable[[], tuple]) -> Iterator[tuple]:
    """Call ``make`` once and share its result among concurrent fits with the same key.

    The result's first element must be the cached blocks. The last fit to exit unpersists them.
    """
    with _block_cache_lock:
        entry = _block_cache.setdefault(key, _CacheEntry())
        entry.users += 1
    try:
        with entry.lock:
            if entry.made is None:
                entry.made = make()
                # Populate the cache eagerly so concurrent jobs don't each compute the blocks.
                entry.made[0].count()
        yield entry.made
    finally:
        with _block_cache_lock:
            entry.users -= 1
            if not entry.users and _block_cache.pop(key).made:
                entry.made[0].unpersist()


def input_columns(estimator: Estimator) -> tuple[str, str, str | None]:
    """Return the estimator's features, label and weight column names (weight may be None)."""
    has_weight = estimator.hasParam("weightCol") and estimator.isDefined("weightCol")
    weight_col = estimator.getWeightCol() if has_weight else None
    return estimator.getFeaturesCol(), estimator.getLabelCol(), weight_col


def _vector_values(vector: Column) -> Column:
    """Convert a vector to an array, reading dense values directly to avoid boxing."""
    unwrapped = unwrap_udt(vector)
    is_dense = unwrapped["indices"].isNull() & unwrapped["values"].isNotNull()
    return when(is_dense, unwrapped["values"]).otherwise(vector_to_array(vector))


def inputs(estimator: Estimator, rows: DataFrame) -> DataFrame:
    """Select the estimator's training columns as ``x``, ``label`` and ``weight``."""
    features_col, label_col, weight_col = input_columns(estimator)
    return rows.select(
        _vector_values(col(features_col)).alias("x"),
        col(label_col).cast("double").alias("label"),
        (col(weight_col) if weight_col else lit(1)).cast("double").alias("weight"),
    )


def in_blocks(
    rows: DataFrame, n_rows: int, edges: Sequence[np.ndarray] | None = None
) -> RDD:
    """Cache ``inputs`` rows as blocks, binned if ``edges`` is given. The caller must unpersist."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    with_ids = rows.withColumn("id", monotonically_increasing_id())
    packed = with_ids.mapInArrow(_make_task(kernels.pack, edges=edges), kernels.PACKED)
    dtype = kernels.PRECISION if edges is None else np.uint8
    blocks = map_blocks(packed.rdd, kernels.unpack, dtype=dtype)
    if edges is not None:
        blocks = map_blocks(blocks, kernels.folded)
    return cached(blocks.coalesce(cores * math.ceil(n_rows / (cores * _MAX_TASK_ROWS))))


def _make_task(kernel: Callable, *positional, **arguments) -> Callable:
    return partial(kernels.read_first, kernel=partial(kernel, *positional, **arguments))


def map_blocks(blocks: RDD, func: Callable, **arguments) -> RDD:
    """Apply ``func`` to each block and serialize each result as an unbatched record.

    This lets two cached RDDs ``zip`` directly. Batched records would be re-pickled on every pass.
    """
    mapped = blocks.mapPartitions(_make_task(map, partial(func, **arguments)))
    return mapped._reserialize(CPickleSerializer())


def cached(blocks: RDD) -> RDD:
    """Persist blocks in memory, uncompressed for repeated passes, spilling to disk if needed."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def total(blocks: RDD, kernel: Callable, **arguments) -> list:
    """Run ``kernel`` on each partition's blocks and sum the resulting lists element-wise."""
    depth = max(math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)), 1)
    partial_sums = blocks.mapPartitions(_make_task(kernel, **arguments))
    return partial_sums.treeReduce(
        lambda left, right: [a + b for a, b in zip(left, right)], depth
    )
