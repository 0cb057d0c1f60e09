"""Shared helpers for multi-stage operators: materialized tables and skew-safe joins."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, when

from beamsift.llm.arrays import Batches, blocks
from beamsift.operators.joins import salted_lookup
from beamsift.sources.workspace import materialize_as_parquet

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 250_000
_KEY_BLOCK_BYTES = 8 * 2**20


def skew_safe_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to a narrow lookup table with unique keys.

    The lookup table is materialized once and counted. If it is small, it is broadcast.
    Otherwise the join is salted by ``doc_id`` to spread each key's rows across tasks.
    """
    lookup = materialize_as_parquet(lookup)
    if lookup.count() <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), key, how)
    return salted_lookup(df, lookup, [key], "doc_id", how)


def find_duplicate_keys(
    docs: DataFrame, make_keys: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Map documents to rows with ``key`` and ``doc_id``, and materialize those with duplicate keys.

    Two rows are enough to detect a duplicate. To avoid skew, each task shuffles at most two rows
    per key and block to the key's window partition, and salts the surplus rows by document.
    """

    def flag_surplus(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(make_keys(batches), _KEY_BLOCK_BYTES):
            keys = block["key"].to_numpy()
            order = np.argsort(keys, kind="stable")
            is_surplus = np.zeros(len(keys), bool)
            is_surplus[order[2:]] = keys[order[2:]] == keys[order[:-2]]
            yield block.append_column("surplus", pa.array(is_surplus))

    # Sort for determinism, so a retried task flags the same rows as its first attempt.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    keyed = sorted_docs.mapInArrow(flag_surplus, f"{schema}, surplus boolean")
    window = Window.partitionBy("key", when(col("surplus"), col("doc_id")))
    counted = keyed.withColumn("copies", count("*").over(window))
    return materialize_as_parquet(
        counted.filter("surplus OR copies > 1").drop("surplus", "copies")
    )
