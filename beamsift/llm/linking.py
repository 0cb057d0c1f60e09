"""Single-linkage clustering within groups, without enumerating all similar pairs.

A group that fits in one block is clustered by a single task. A larger group is hash-partitioned
into blocks, which are compared in pairs (*tiles*). The first pass compares block 0, the *seed*
block, with every other block. Members connected to the largest seed cluster form the group's
*core* and need no further comparison with each other. The second pass compares only non-core
members with the remaining blocks. Connectivity is preserved, and the cost for a group of
duplicates is linear in its size.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from beamsift.llm.arrays import Batches
from beamsift.llm.stages import skew_safe_lookup
from beamsift.sources.workspace import materialize_as_parquet

# Builds a matcher from a tile's payloads. The matcher flags the candidates similar to a member.
Similarity = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_TILE = ("group", "left", "right")
_LINK_RESULT_SCHEMA = (
    "group long, doc_id long, other long, weight long, in_core boolean, open boolean"
)
_BATCH_ROWS = 4096


def spanning_links(
    members: DataFrame, payloads: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return ``(doc_id, other)`` edges spanning the components of each group's similarity graph.

    ``members`` has ``group``, ``doc_id`` and a positive ``weight``, and is read twice.
    ``payloads`` has ``doc_id`` and the binary ``payload`` that ``similarity`` compares. A task
    holds two blocks at a time, each with a total weight of about ``block_weight``.
    """

    def count_blocks(weight: Column | str) -> Column:
        return ceil(coalesce(F.sum(weight), lit(0)) / block_weight)

    def compare_tiles(tiles: DataFrame, known_linked: bool) -> DataFrame:
        rows = tiles.join(payloads, "doc_id").repartition(*_TILE)
        ordered = rows.sortWithinPartitions(*_TILE, desc("leading"), "doc_id")
        projected = ordered.select(
            *_TILE, "doc_id", "weight", "leading", "open", "payload"
        )
        return materialize_as_parquet(
            projected.mapInArrow(
                partial(_link_tiles, similarity, known_linked), _LINK_RESULT_SCHEMA
            )
        )

    block_counts = members.groupBy("group").agg(count_blocks("weight").alias("blocks"))
    with_counts = skew_safe_lookup(
        members, block_counts.filter("blocks > 1"), "group", "left"
    ).fillna({"blocks": 1})
    links = compare_tiles(_seed_tiles(with_counts), known_linked=False)

    pending = links.filter("open")
    if pending.filter("NOT in_core").count():
        block_counts = pending.groupBy("group").agg(
            count_blocks(when(~col("in_core"), col("weight"))).alias("outer_blocks"),
            count_blocks(when(col("in_core"), col("weight"))).alias("core_blocks"),
        )
        with_counts = skew_safe_lookup(
            pending, block_counts.filter("outer_blocks > 0"), "group"
        )
        links = links.unionByName(
            compare_tiles(_remaining_tiles(with_counts), known_linked=True)
        )
    return links.filter("doc_id != other").select("doc_id", "other")


def _seed_tiles(members: DataFrame) -> DataFrame:
    """Pair block 0 with every other block. This fully covers groups of up to two blocks."""
    block = pmod(xxhash64("doc_id"), "blocks")
    n_blocks = col("blocks")
    other_blocks = sequence(lit(1), greatest(n_blocks - 1, lit(1)))
    return members.select(
        "group",
        "doc_id",
        "weight",
        lit(0).alias("left"),
        explode(when(block == 0, other_blocks).otherwise(array(block))).alias("right"),
        (block == 0).alias("leading"),
        ((block > 0) & (n_blocks > 2)).alias("open"),
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Pair each non-core block with every block, skipping pairs of core blocks."""
    id_hash = xxhash64("doc_id", lit(1))
    in_core = col("in_core")
    n_outer = col("outer_blocks")
    block = when(in_core, n_outer + pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, n_outer)
    )
    n_partners = when(in_core, n_outer).otherwise(n_outer + col("core_blocks"))
    return members.withColumn(
        "partner", explode(sequence(lit(0), n_partners - 1))
    ).select(
        "group",
        "doc_id",
        "weight",
        least(block, "partner").alias("left"),
        greatest(block, "partner").alias("right"),
        in_core.alias("leading"),
        lit(False).alias("open"),
    )


def _link_tiles(
    similarity: Similarity, known_linked: bool, batches: Batches
) -> Iterator[pa.RecordBatch]:
    def generate_links() -> Iterator[tuple]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for _, tile in groupby(rows, key=lambda row: row[: len(_TILE)]):
            groups, _, _, doc_ids, weights, is_leading, is_pending, payloads = zip(
                *tile
            )
            labels, core_label = _cluster(
                similarity(payloads), len(doc_ids), sum(is_leading), known_linked
            )
            root_ids = [doc_ids[label] for label in labels]
            yield from zip(
                groups,
                doc_ids,
                root_ids,
                weights,
                (labels == core_label).tolist(),
                is_pending,
            )

    links = generate_links()
    column_names = [field.split()[0] for field in _LINK_RESULT_SCHEMA.split(",")]
    while rows := list(islice(links, _BATCH_ROWS)):
        yield pa.record_batch([pa.array(column) for column in zip(*rows)], column_names)


def _cluster(
    matcher: Callable, n_members: int, n_leading: int, known_linked: bool
) -> tuple[np.ndarray, int]:
    """Label each member with its cluster's root, the lowest index in the cluster.

    Also return the label of the largest cluster among the leading members, or -1 if there are none.
    """
    indices = np.arange(n_members)
    labels = indices.copy()
    core_root = 0
    start = max(n_leading, 1) if known_linked else 1
    labels[:start] = 0
    for member in range(start, n_members):
        # Compare with cluster roots first, since a match skips the rest of that cluster.
        is_root = labels[:member] == indices[:member]
        for mask in (is_root, ~is_root):
            candidates = np.flatnonzero(mask & (labels[:member] != labels[member]))
            if len(candidates) and len(
                matches := candidates[matcher(member, candidates)]
            ):
                to_merge = np.zeros(n_members, bool)
                to_merge[labels[matches]] = to_merge[labels[member]] = True
                labels[to_merge[labels]] = to_merge.argmax()
        if member == n_leading - 1:
            core_root = np.bincount(labels[:n_leading]).argmax()
    return labels, labels[core_root] if n_leading else -1
