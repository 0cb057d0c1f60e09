"""Approximate nearest neighbour search with one robust-pruned graph per shard and batched queries.

Vectors are hash-partitioned into shards by id, so dense clusters and heavily duplicated vectors
do not cause skew. A *cell* is a group of shards that fits in one task. Each query is replicated
once per cell, searches all of its graphs, and emits only its local top k for the final ranking.
Shuffle size therefore scales with cells rather than shards, and the result does not depend on
how shards are grouped into cells.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from beamsift.llm.arrays import Batches, lengths_to_offsets, concat_ranges
from beamsift.llm.corpus import deduplicate_by_id
from beamsift.llm.graph_index import GraphSettings, PrunedGraph

SHARD_VECTORS = 4096
QUERY_BLOCK = 256
# Target number of vector components per cell. Each takes about 16 bytes, including the graphs.
CELL_COMPONENTS = 2**23

_RUN_KEY = ("cell", "width", "is_query", "shard")
# Parallel arrays of query ids, neighbour ids and distances.
_SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: GraphSettings = GraphSettings(),
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision Euclidean distance between
    the original vectors. Ties go to the smaller id. A query with fewer than ``k`` candidates
    returns all of them.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a
    null or non-finite value. Rows are deduplicated by id, keeping the greatest vector. Only
    vectors of the same dimension are compared. The result is empty if either input is empty.
    """
    vectors_df = _clean_vectors(vectors)
    queries_df = _clean_vectors(queries)
    n_vectors, n_components = vectors_df.agg(
        count("*"), F.sum(size("embedding"))
    ).first()
    n_shards = max(math.ceil(n_vectors / shard_vectors), 1)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_cells = min(
        n_shards, max(math.ceil((n_components or 0) / CELL_COMPONENTS), parallelism)
    )

    shard_id = pmod(xxhash64("vec_id"), lit(n_shards))
    all_cells = explode(sequence(lit(0), lit(n_cells - 1)))
    vectors_df = vectors_df.withColumns(
        {"is_query": lit(False), "shard": shard_id, "cell": shard_id % n_cells}
    )
    queries_df = queries_df.withColumns(
        {"is_query": lit(True), "shard": lit(0), "cell": all_cells}
    )
    # Use one partition per cell: hash partitioning would give some tasks several and others none.
    partitioned_df = vectors_df.unionByName(queries_df).repartitionById(
        n_cells, col("cell").cast("int")
    )
    # Sort a cell's vectors before its queries, so queries stream and only vectors stay in memory.
    partitioned_df = partitioned_df.withColumn("width", size("embedding"))
    sorted_df = partitioned_df.sortWithinPartitions(*_RUN_KEY, "vec_id")
    schema = "query_id long, vec_id long, score double"
    candidates_df = sorted_df.mapInArrow(partial(_search_cells, k, settings), schema)
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        "vec_id", col("embedding").cast("array<double>").alias("embedding")
    )
    # Spark orders NaN above infinity, and a null component makes the predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_non_zero = exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(
        typed_df.filter(is_finite & is_non_zero), "vec_id", greatest=["embedding"]
    )


def _split_by_run_key(
    batch: pa.RecordBatch,
) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Split a batch into blocks with a single ``_RUN_KEY``, yielding ``(key, ids, vectors)``."""
    keys = np.stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in _RUN_KEY], axis=1
    )
    run_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    for start, end in pairwise([*run_starts, len(batch)]):
        for offset in range(start, end, QUERY_BLOCK):
            block = batch[offset : min(offset + QUERY_BLOCK, end)]
            vectors = block["embedding"].flatten().to_numpy().reshape(len(block), -1)
            yield tuple(keys[start]), block["vec_id"].to_numpy(), vectors


def _search_cells(
    k: int, settings: GraphSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    shards, current_cell_key, beam = [], None, max(settings.search_beam, k + 1)
    runs = groupby(
        chain.from_iterable(map(_split_by_run_key, batches)), key=lambda block: block[0]
    )
    for (*cell_key, is_query, _), blocks in runs:
        if cell_key != current_cell_key:
            shards, current_cell_key = [], cell_key
        if not is_query:
            _, ids, vectors = zip(*blocks)
            shards.append(_Shard(np.concatenate(ids), np.vstack(vectors), settings))
        elif shards:
            for _, ids, vectors in blocks:
                candidates = zip(
                    *(shard.nearest(ids, vectors, k, beam) for shard in shards)
                )
                neighbours = _top_k(*map(np.concatenate, candidates), k)
                yield pa.record_batch(list(neighbours), ["query_id", "vec_id", "score"])


def _top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> _SearchResult:
    """Return the ``k`` nearest per query, excluding self-matches. Ties go to the smaller id."""
    order = np.lexsort((vec_ids, scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    sorted_query_ids = query_ids[order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return query_ids[top_indices], vec_ids[top_indices], scores[top_indices]


class _Shard:
    """A graph index with one node per distinct vector, mapped to its ids in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: GraphSettings):
        self._vectors, nodes, self._copies = np.unique(
            vectors, axis=0, return_inverse=True, return_counts=True
        )
        self._ids, self._first = ids[
            np.argsort(nodes, kind="stable")
        ], lengths_to_offsets(self._copies)
        self._graph = PrunedGraph(self._vectors, settings)

    def nearest(
        self, ids: np.ndarray, queries: np.ndarray, k: int, beam: int
    ) -> _SearchResult:
        nodes = self._graph.search(queries, beam)
        with np.errstate(over="ignore"):
            diffs = (
                self._vectors[candidates] - query
                for query, candidates in zip(queries, nodes)
            )
            squared_distances = [np.square(diff).sum(axis=1) for diff in diffs]
        # Only a vector's first k duplicates can reach the top k. Take one more for a self-match.
        copy_counts = np.minimum(self._copies[nodes], k + 1)
        query_ids = np.repeat(ids, copy_counts.sum(axis=1))
        vec_ids = self._ids[
            concat_ranges(self._first[nodes.ravel()], copy_counts.ravel())
        ]
        scores = np.repeat(np.sqrt(squared_distances).ravel(), copy_counts.ravel())
        return _top_k(query_ids, vec_ids, scores, k)
