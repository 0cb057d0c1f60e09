"""Pack documents into training sequences using best-fit bin packing with conflicts.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are
hash-partitioned into shards, so every shard reflects the corpus's mix of sizes, sources and
duplicates. Each shard is packed independently, longest piece first. A table that is already in
training order is split into consecutive shards instead, so that the sequences follow that order.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from beamsift.llm.corpus import word_count
from beamsift.llm.stages import skew_safe_lookup
from beamsift.operators.ordering import with_running_totals
from beamsift.sources.workspace import materialize_as_parquet

SHARD_PIECES = 2**13
_COPY_BATCH_SIZE = 2**12
_PIECE_COLUMNS = ("doc_id", "copy", "piece", "start", "size", "source", "cluster")


@dataclass(frozen=True)
class BinRules:
    """Per-bin limits: ``capacity`` tokens, ``max_sources`` sources and one piece per cluster.

    ``keep_apart`` lists pairs of sources that never share a bin. A source paired with itself
    appears at most once in a bin.
    """

    capacity: int = 2048
    max_sources: int = 4
    keep_apart: Collection[tuple[str | None, str | None]] = ()

    def __post_init__(self):
        if self.capacity < 1 or self.max_sources < 1:
            raise ValueError("a bin needs room for a token and a source at least")


def pack_documents(
    docs: DataFrame,
    rules: BinRules = BinRules(),
    size: Column | None = None,
    cluster: Column | None = None,
    shard_pieces: int = SHARD_PIECES,
    keep_order: bool = False,
) -> DataFrame:
    """Pack all tokens of every row into bins by best fit, subject to ``rules``.

    ``size`` is a row's token count and defaults to its word count. ``cluster`` identifies its
    duplicate cluster and defaults to its exact text; a null cluster never conflicts. Row order is
    ignored by default. With ``keep_order``, for a table read directly from files, a bin only mixes
    rows from one range of ``shard_pieces`` rows, and ``bin_id`` increases from range to range.

    Returns one row per piece: ``bin_id``, ``offset`` in the bin, ``doc_id``, ``copy``, ``piece``,
    ``start`` in the document, ``size``, ``source`` and ``cluster`` (a hash). Duplicate rows are
    all packed and are distinguished by ``copy``: a 0-based index or, with ``keep_order``, the
    row's position in the table. Null ids and sources are treated as ordinary values. Rows without
    tokens, such as null texts, produce no pieces. Other columns are ignored. Empty input returns
    an empty result.
    """
    size = word_count("text") if size is None else size.cast("long")
    cluster = col("text") if cluster is None else cluster
    metadata_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("source").cast("string").alias("source"),
        when(cluster.isNotNull(), xxhash64(cluster)).alias("cluster"),
        size.alias("tokens"),
    )
    if keep_order:
        pieces_df = _split_into_pieces(_with_input_order(metadata_df), rules)
        shard_id = expr(f"copy DIV {shard_pieces}")
    else:
        pieces_df = _split_into_pieces(_with_copy_index(metadata_df), rules)
        shard_id = pmod(
            xxhash64(*_PIECE_COLUMNS),
            lit(max(-(-pieces_df.count() // shard_pieces), 1)),
        )

    def pack_shard(table: pa.Table) -> pa.Table:
        return _pack_shard(table, rules)

    schema = (
        "bin_id long, offset long, doc_id long, copy long, piece long, start long, size long, "
        "source string, cluster long"
    )
    shard_groups = pieces_df.select(*_PIECE_COLUMNS, shard_id.alias("shard")).groupBy(
        "shard"
    )
    return shard_groups.applyInArrow(pack_shard, schema)


def _with_copy_index(df: DataFrame) -> DataFrame:
    """Number duplicate rows using map-side counts, to avoid a skewed window partition."""
    counts_df = materialize_as_parquet(df.groupBy(*df.columns).count())
    batch_starts = sequence(lit(0), col("count") - 1, lit(_COPY_BATCH_SIZE))
    copy_indices = sequence("lot", least(col("lot") + _COPY_BATCH_SIZE, "count") - 1)
    return counts_df.withColumn("lot", explode(batch_starts)).withColumn(
        "copy", explode(copy_indices)
    )


def _with_input_order(df: DataFrame) -> DataFrame:
    """Number rows by file name and position in the file, regardless of how the scan is split."""
    input_split = struct(
        input_file_name().alias("file"),
        input_file_block_start().alias("start"),
        spark_partition_id().alias("partition"),
    )
    indexed_df = materialize_as_parquet(
        df.withColumns({"block": input_split, "place": monotonically_increasing_id()})
    )
    blocks_df = indexed_df.groupBy("block").agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    totals_df = with_running_totals(blocks_df, [], ["block"], {"so_far": "n"})
    joined_df = skew_safe_lookup(
        indexed_df, totals_df.selectExpr("block", "so_far - 1 - last AS shift"), "block"
    )
    return joined_df.withColumn("copy", col("place") + col("shift"))


def _split_into_pieces(df: DataFrame, rules: BinRules) -> DataFrame:
    piece_indices = sequence(lit(0), ceil(col("tokens") / rules.capacity) - 1)
    return (
        df.filter("tokens > 0")
        .withColumn("piece", explode(piece_indices))
        .withColumn("start", col("piece") * rules.capacity)
        .withColumn("size", least(col("tokens") - col("start"), lit(rules.capacity)))
    )


@dataclass
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Open bins indexed by remaining capacity, with a bitset for single-shift successor lookup."""

    def __init__(self):
        self._by_room: dict[int, dict[int, _Bin]] = defaultdict(dict)
        self._occupied = 0

    def add(self, bin_: _Bin) -> None:
        self._by_room[bin_.room][bin_.number] = bin_
        self._occupied |= 1 << bin_.room

    def remove(self, bin_: _Bin) -> None:
        del self._by_room[bin_.room][bin_.number]
        if not self._by_room[bin_.room]:
            self._occupied ^= 1 << bin_.room

    def successors(self, free_space: int) -> Iterator[_Bin]:
        """Yield bins with at least ``free_space`` remaining capacity, best fit first."""
        while remaining_bits := self._occupied >> free_space:
            free_space += (remaining_bits & -remaining_bits).bit_length() - 1
            yield from self._by_room[free_space].values()
            free_space += 1


def _pack_shard(shard: pa.Table, rules: BinRules) -> pa.Table:
    tie_breakers = ("cluster", "source", "doc_id", "copy", "piece")
    pieces = shard.sort_by(
        [("size", "descending"), *((name, "ascending") for name in tie_breakers)]
    )
    columns = (pieces[name].to_pylist() for name in ("size", "cluster", "source"))
    bin_numbers, offsets = zip(*_best_fit(*columns, rules))
    base_bin_id = shard["shard"][0].as_py() << 32
    assignments = {
        "bin_id": [base_bin_id + number for number in bin_numbers],
        "offset": offsets,
    }
    return pa.table(assignments | {name: pieces[name] for name in _PIECE_COLUMNS})


def _best_fit(
    sizes: list[int],
    clusters: list[int | None],
    sources: list[str | None],
    rules: BinRules,
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and the offset within that bin for each piece, in input order."""
    source_bits = {
        source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
    }
    repeated_clusters = [
        key for key, n in Counter(clusters).items() if n > 1 and key is not None
    ]
    cluster_bits = {cluster: 1 << bit for bit, cluster in enumerate(repeated_clusters)}
    conflict_masks = defaultdict(int)
    for source_a, source_b in rules.keep_apart:
        conflict_masks[source_a] |= source_bits.get(source_b, 0)
        conflict_masks[source_b] |= source_bits.get(source_a, 0)

    open_bins, n_bins = _OpenBins(), 0
    for cluster, run in groupby(
        zip(sizes, clusters, sources), key=lambda piece: piece[1]
    ):
        # Defer re-adding bins until this cluster's run ends, so its duplicates do not rescan them.
        cluster_bit = cluster_bits.get(cluster, 0)
        deferred_bins = []
        for size, _, source in run:
            for target_bin in open_bins.successors(size):
                conflicts = (
                    target_bin.clusters & cluster_bit
                    or target_bin.sources & conflict_masks[source]
                )
                n_sources = (target_bin.sources | source_bits[source]).bit_count()
                if not conflicts and n_sources <= rules.max_sources:
                    open_bins.remove(target_bin)
                    break
            else:
                target_bin = _Bin(n_bins, rules.capacity)
                n_bins = n_bins + 1
            yield target_bin.number, rules.capacity - target_bin.room
            target_bin.room -= size
            target_bin.sources |= source_bits[source]
            target_bin.clusters |= cluster_bit
            if cluster_bit:
                deferred_bins.append(target_bin)
            else:
                open_bins.add(target_bin)
        for bin_ in deferred_bins:
            open_bins.add(bin_)
