"""Distributed connected components for document graphs that may not fit on one machine.

The algorithm alternates large-star and small-star steps (Kiveris et al., 2014) and converges in a
polylogarithmic number of iterations, even on long chains. After each iteration, every task also
contracts the edges in its own partition, so most graphs converge much sooner.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, nullif

from beamsift.llm.arrays import Batches, blocks
from beamsift.llm.stages import skew_safe_lookup
from beamsift.sources.workspace import materialize_as_parquet

_BLOCK_BYTES = 8 * 2**20


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(doc_id, component_id)`` assignments from ``(doc_id, other)`` edges.

    The component id is the minimum reachable id. That root document and any isolated documents
    are omitted from the output.
    """
    edges = _contract_edges(input_edges)
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize_as_parquet(_large_star(edges))))
    return edges.distinct().withColumnRenamed("other", "component_id")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the minimum neighbour of each vertex that has a smaller neighbour.

    Edges always point to the smaller id, so grouping by ``doc_id`` covers all such vertices.
    """
    return edges.groupBy(col("doc_id").alias(join_key)).agg(
        F.min("other").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined = skew_safe_lookup(edges, _min_neighbours(edges, "other"), "other", "left")
    return joined.select("doc_id", coalesce("least", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    reversed_edges = edges.select(
        col("doc_id").alias("centre"), col("other").alias("doc_id")
    )
    joined = skew_safe_lookup(
        reversed_edges, _min_neighbours(edges, "centre"), "centre"
    )
    source_id = coalesce(nullif("doc_id", "least"), "centre")
    return joined.select(source_id.alias("doc_id"), col("least").alias("other"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every leaf points to a single root and no root points to another vertex."""
    endpoints = edges.select(explode(array("doc_id", "other")).alias("end"), "other")
    conflict_flags = endpoints.groupBy("end").agg(
        (F.min("other") < F.max("other")).alias("torn")
    )
    return conflict_flags.filter("torn").count() == 0


def _contract_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("doc_id", "other").alias("doc_id"), least(
        "doc_id", "other"
    ).alias("other")
    # Unlike repartition, rebalance handles skew by splitting a high-degree vertex across tasks.
    rebalanced = edges.select(*endpoints).hint("rebalance", "other")
    return materialize_as_parquet(
        rebalanced.mapInArrow(_local_stars, "doc_id long, other long")
    )


def _local_stars(batches: Batches) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, _BLOCK_BYTES):
        ids, edges = np.unique(
            [column.to_numpy() for column in block.columns], return_inverse=True
        )
        roots = np.arange(len(ids))
        while (edges := edges[:, edges[0] != edges[1]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            edges = roots[edges]
        is_leaf = roots != np.arange(len(ids))
        yield pa.record_batch({"doc_id": ids[is_leaf], "other": ids[roots[is_leaf]]})
