"""Partition a corpus so that identical text windows are always co-located in one small shard.

A window's *anchor* is the minimum hash of the short n-grams inside it (a minimizer; Roberts et
al., 2004). It depends only on the window's content, so identical windows have the same anchor. A
*passage* is a run of consecutive windows with the same anchor. Passages with a unique anchor
cannot contain duplicates and are never extracted. The rest are partitioned by anchor, so a
per-shard index finds every duplicate of that shard's windows. Hashes are only used for
partitioning: window equality is always checked on the text itself.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from beamsift.llm import arrays
from beamsift.llm.arrays import (
    Batches,
    RaggedArray,
    TextUnits,
    lengths_to_offsets,
    column_to_bytes,
    concat_ranges,
)
from beamsift.llm.corpus import deduplicate_by_id
from beamsift.llm.stages import skew_safe_lookup, find_duplicate_keys

# An anchor with more passages than this is a hot key. Its passages are first deduplicated across
# the cluster, then exploded into individual windows that are partitioned by their full content.
HOT_ANCHOR_PASSAGES = 2**14
_FOLD_BLOCK_BYTES = 8 * 2**20

_PLACES = "key long, doc_id long, start int, end int"
_PASSAGES = f"{_PLACES}, text binary"
_CORPUS_ORDER = [("doc_id", "ascending"), ("start", "ascending")]

# Takes a shard's passages in corpus order and their document ids. Returns each duplicate span's
# passage index and its start and end (exclusive) unit offsets within that passage.
Matcher = Callable[[pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class WindowSettings:
    """Duplicate match criteria: ``length`` bytes or words, optionally also within a document."""

    length: int
    anchor_length: int
    of_words: bool
    within_document: bool

    def __post_init__(self):
        if not 1 <= self.anchor_length <= self.length:
            raise ValueError(
                "a window needs a positive length, and room for its anchor"
            )

    def split(self, texts: RaggedArray) -> TextUnits:
        return arrays.split_words(texts) if self.of_words else arrays.split_bytes(texts)

    def hashes(self, texts: RaggedArray) -> RaggedArray:
        return arrays.hash_words(texts) if self.of_words else arrays.hash_bytes(texts)


def remove_repeats(
    docs: DataFrame, windows: WindowSettings, match: Matcher, shard_units: int
) -> DataFrame:
    """Find duplicate spans in each shard with ``match`` and remove them from their documents.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``spans`` (the merged removed spans, in units)
    and ``kept`` (the remaining bytes). Shards hold about ``shard_units`` bytes or words.
    """
    texts_df = deduplicate_by_id(
        docs.select("doc_id", col("text").cast("binary").alias("text"))
    )
    candidates_df = find_duplicate_keys(
        texts_df, partial(_compute_anchors, windows), _PLACES
    )

    hot_anchors_df = (
        candidates_df.groupBy("key").count().filter(col("count") > HOT_ANCHOR_PASSAGES)
    )
    candidates_df = skew_safe_lookup(candidates_df, hot_anchors_df, "key", "left")
    is_hot = col("count").isNotNull()
    n_units = col("end") - col("start")
    shuffle_units = when(
        is_hot, (n_units - windows.length + 1) * windows.length
    ).otherwise(n_units)
    max_shuffle_units, has_hot_anchors = candidates_df.agg(
        F.sum(shuffle_units), bool_or(is_hot)
    ).first()
    n_shards = math.ceil((max_shuffle_units or 1) / shard_units)

    def with_text(spans_df: DataFrame) -> DataFrame:
        sorted_spans = sort_array(collect_list(struct("start", "end", "key"))).alias(
            "places"
        )
        joined_df = texts_df.join(
            spans_df.groupBy("doc_id").agg(sorted_spans), "doc_id"
        )
        # Deduplication requires corpus order, which also makes task retries deterministic.
        sorted_df = joined_df.sortWithinPartitions("doc_id")
        return sorted_df.mapInArrow(partial(_extract_passages, windows), _PASSAGES)

    passages_df = with_text(candidates_df.filter(~is_hot))
    if has_hot_anchors:
        content_key = when(col("text").isNull(), col("key")).otherwise(xxhash64("text"))
        hot_passages_df = (
            with_text(candidates_df.filter(is_hot))
            .withColumn("key", content_key)
            .repartition("key")
        )
        sorted_df = hot_passages_df.sortWithinPartitions("key", "doc_id", "start")
        passages_df = passages_df.union(
            sorted_df.mapInArrow(partial(_split_hot_passages, windows), _PASSAGES)
        )

    def match_shard(shard: pa.Table) -> pa.Table:
        return _find_repeats(shard, match)

    shard_groups = passages_df.withColumn("key", pmod("key", lit(n_shards))).groupBy(
        "key"
    )
    duplicates_df = shard_groups.applyInArrow(
        match_shard, "doc_id long, start int, end int"
    )
    doc_spans_df = duplicates_df.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("places")
    )
    schema = (
        "doc_id long, n_units long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary"
    )
    return texts_df.join(doc_spans_df, "doc_id", "left").mapInArrow(
        partial(_remove_spans, windows), schema
    )


def _compute_anchors(
    windows: WindowSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor and span of every passage in each document."""
    ngrams_per_window = windows.length - windows.anchor_length + 1
    for chunk in arrays.chunks(batches):
        units = windows.hashes(column_to_bytes(chunk["text"]))
        ngram_hashes = arrays.rolling_hashes(units.values, windows.anchor_length)
        anchors = arrays.sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)

        is_boundary = np.zeros(len(units.values) + 1, bool)
        is_boundary[1:][: len(anchors[1:])] = anchors[1:] != anchors[:-1]
        is_boundary[units.bounds] = True
        # A run that extends past its anchor's first occurrence may contain internal duplicates.
        # Split it there so that its key appears twice and is not filtered out as unique.
        anchor_positions = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)
        run_ids = np.searchsorted(
            np.flatnonzero(is_boundary), anchor_positions, side="right"
        )
        is_boundary[anchor_positions[np.diff(run_ids, prepend=0) > 0] + 1] = True
        run_bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(units.bounds, run_bounds[:-1], side="right") - 1
        run_ends = np.minimum(
            run_bounds[1:], units.bounds[rows + 1] - windows.length + 1
        )

        # Split long runs, since periodic text never changes anchor. This also drops empty runs.
        n_parts = -(-np.maximum(run_ends - run_bounds[:-1], 0) // ngrams_per_window)
        run_starts = np.repeat(
            run_bounds[:-1], n_parts
        ) + ngrams_per_window * concat_ranges(0, n_parts)
        run_ends = np.minimum(
            np.repeat(run_ends, n_parts), run_starts + ngrams_per_window
        )
        rows = np.repeat(rows, n_parts)
        starts = run_starts - units.bounds[rows]
        ends = run_ends + windows.length - 1 - units.bounds[rows]
        yield _build_span_batch(
            anchors[run_starts], chunk["doc_id"].take(rows), starts, ends
        )


def _build_span_batch(
    keys: np.ndarray, doc_ids: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    columns = [
        keys.view(np.int64),
        doc_ids,
        starts.astype(np.int32),
        ends.astype(np.int32),
    ]
    return pa.record_batch(columns, ["key", "doc_id", "start", "end"])


def _listed(spans: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten span lists into an array of parent row indices, followed by one array per field."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    flat_spans = spans.flatten()
    columns = [flat_spans.field(name).to_numpy(zero_copy_only=False) for name in fields]
    return [np.repeat(np.arange(len(spans)), counts), *columns]


def _extract_text(
    windows: WindowSettings,
    column: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.Array:
    texts = column_to_bytes(column)
    units = windows.split(texts)
    byte_starts = units.starts[units.bounds[rows] + starts]
    sizes = units.ends[units.bounds[rows] + ends - 1] - byte_starts
    return arrays.bytes_to_column(
        RaggedArray(
            texts.values[concat_ranges(byte_starts, sizes)], lengths_to_offsets(sizes)
        )
    )


def _extract_passages(
    windows: WindowSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Extract the text of the requested passages and deduplicate them within each block."""

    def extract_batches() -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            rows, starts, ends, keys = _listed(chunk["places"], "start", "end", "key")
            text = _extract_text(windows, chunk["text"], rows, starts, ends)
            spans = _build_span_batch(keys, chunk["doc_id"].take(rows), starts, ends)
            yield spans.append_column("text", text)

    for block in arrays.blocks(extract_batches(), _FOLD_BLOCK_BYTES):
        yield _deduplicate_passages(windows, block)


def _split_hot_passages(
    windows: WindowSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Deduplicate passages partitioned by content, then explode the remaining ones into windows."""
    for block in arrays.blocks(arrays.chunks(batches), _FOLD_BLOCK_BYTES):
        deduplicated = _deduplicate_passages(
            windows, block.drop_null().sort_by(_CORPUS_ORDER)
        )
        for batch in (block, deduplicated):
            yield batch.filter(batch["text"].is_null()).cast(deduplicated.schema)
        window_batches = map(
            partial(_explode_windows, windows),
            arrays.chunks([deduplicated.drop_null()]),
        )
        for window_block in arrays.blocks(window_batches, _FOLD_BLOCK_BYTES):
            yield _deduplicate_passages(windows, window_block)


def _explode_windows(
    windows: WindowSettings, passages: pa.RecordBatch
) -> pa.RecordBatch:
    hashes = arrays.ngrams(
        windows.hashes(column_to_bytes(passages["text"])), windows.length
    )
    rows = hashes.owners()
    offsets = concat_ranges(0, hashes.lengths)
    starts = passages["start"].to_numpy()[rows] + offsets
    spans = _build_span_batch(
        hashes.values, passages["doc_id"].take(rows), starts, starts + windows.length
    )
    text = _extract_text(
        windows, passages["text"], rows, offsets, offsets + windows.length
    )
    return spans.append_column("text", text)


def _deduplicate_passages(
    windows: WindowSettings, block: pa.RecordBatch
) -> pa.RecordBatch:
    """Deduplicate a block map-side, sending only each passage's first occurrence to its shard.

    Later occurrences are duplicates in full. Their text is set to null and they are rekeyed across
    all shards, so that even a passage found in a third of the corpus does not cause skew.
    """
    codes = block["text"].dictionary_encode().indices.to_numpy()
    first_indices = np.unique(codes, return_index=True)[1][codes]
    keys, doc_ids, starts, ends = (column.to_numpy() for column in block.columns[:4])
    order = np.arange(len(block)) if windows.within_document else doc_ids
    is_duplicate = order[first_indices] < order
    position_hashes = arrays.hash_uint64(
        arrays.hash_uint64(doc_ids.view(np.uint64)) + starts.astype(np.uint64)
    )
    spans = _build_span_batch(
        np.where(is_duplicate, position_hashes.view(np.int64), keys),
        block["doc_id"],
        starts,
        ends,
    )
    return spans.append_column("text", pc.if_else(is_duplicate, None, block["text"]))


def _find_repeats(shard: pa.Table, match: Matcher) -> pa.Table:
    known_duplicates = shard.filter(shard["text"].is_null()).select(
        ["doc_id", "start", "end"]
    )
    passages = shard.drop_null().sort_by(_CORPUS_ORDER)
    if not len(passages):
        return known_duplicates
    doc_ids = passages["doc_id"].to_numpy()
    rows, starts, ends = match(passages["text"].combine_chunks(), doc_ids)
    offsets = passages["start"].to_numpy()[rows]
    matches = pa.table(
        [doc_ids[rows], offsets + starts, offsets + ends],
        schema=known_duplicates.schema,
    )
    return pa.concat_tables([known_duplicates, matches])


def _remove_spans(
    windows: WindowSettings, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Merge each document's duplicate spans and remove them from its text."""
    for chunk in arrays.chunks(batches):
        texts = column_to_bytes(chunk["text"])
        units = windows.split(texts)
        rows, starts, ends = _merge_intervals(*_listed(chunk["places"], "start", "end"))
        span_bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
        byte_starts = units.starts[units.bounds[rows] + starts]
        sizes = units.ends[units.bounds[rows] + ends - 1] - byte_starts
        keep_mask = np.ones(len(texts.values), bool)
        keep_mask[concat_ranges(byte_starts, sizes)] = False
        remaining_bytes = RaggedArray(
            texts.values[keep_mask],
            texts.bounds - lengths_to_offsets(sizes)[span_bounds],
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_units": np.diff(units.bounds),
                "n_removed": RaggedArray(ends - starts, span_bounds).sums(np.int64),
                "spans": pa.ListArray.from_arrays(span_bounds.astype(np.int32), spans),
                "kept": arrays.bytes_to_column(remaining_bytes),
            }
        )


def _merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each row's overlapping or adjacent intervals and return them in sorted order."""
    starts = np.sort((rows << 32) + starts)
    ends = np.sort((rows << 32) + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
