"""Byte-level substring deduplication, using suffix arrays merged by the logarithmic method.

``passages`` partitions the corpus so that identical substrings land in the same shard. Each shard
processes its text in batches, in corpus order. A batch's suffix array is merge-scanned against the
existing levels and then inserted; levels of equal size are merged (Bentley and Saxe, 1980).
Each suffix is therefore sorted only once and merged a logarithmic number of times.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beamsift.llm.arrays import column_to_bytes, concat_ranges, slice_by_size
from beamsift.llm.passages import WindowSettings, remove_repeats

SHARD_BYTES = 2**20
BATCH_SUFFIXES = 2**15
_SCAN_STEP = 2**13


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = SHARD_BYTES,
    batch_suffixes: int = BATCH_SUFFIXES,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that has an earlier occurrence.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one;
    occurrences may overlap. Text is compared as UTF-8 bytes, always against the original input,
    and substrings never cross document boundaries. The result is exact; ``shard_bytes`` and
    ``batch_suffixes`` only bound memory use.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal
    removed ranges; 0-based, end exclusive) and ``kept``, which is binary because a span may split
    a character. Null text is treated as empty. Rows with a null id are dropped, and duplicate ids
    keep the greatest text. Other columns are ignored. Empty input gives empty output.
    """
    settings = WindowSettings(
        min_bytes, -(-min_bytes // 4), of_words=False, within_document=True
    )
    matcher = partial(_find_repeated_strings, min_bytes, batch_suffixes)
    return remove_repeats(docs, settings, matcher, shard_bytes).withColumnRenamed(
        "n_units", "n_bytes"
    )


class SuffixLevels:
    """Suffix arrays over one text, sorted by the first ``depth`` bytes of each suffix.

    ``levels[k]`` is None or holds the suffixes from ``2**k`` batches. Only the first suffix with
    each ``depth``-byte prefix is stored, since matching one such suffix means matching them all.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._prefixes = np.ndarray(
            len(text) - depth + 1, f"S{depth}", text, strides=(1,)
        )
        self.levels: list[np.ndarray | None] = []

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index the suffixes at ascending ``positions``; return those matching an earlier one."""
        prefixes = self._prefixes[positions]
        order = np.argsort(prefixes, kind="stable")
        suffixes = positions[order]
        prefixes = prefixes[order]
        is_duplicate = np.concatenate([[False], prefixes[1:] == prefixes[:-1]])
        duplicates = [suffixes[is_duplicate]]
        suffixes = suffixes[~is_duplicate]
        for level in reversed(self.levels):
            if level is not None:
                _, is_duplicate = self._merge_scan(level, suffixes)
                duplicates.append(suffixes[is_duplicate])
                suffixes = suffixes[~is_duplicate]
        self._carry(suffixes)
        return np.concatenate(duplicates)

    def _carry(self, suffixes: np.ndarray) -> None:
        """Insert a batch, merging occupied levels upward like the carry in a binary counter."""
        for level_idx, level in enumerate(self.levels):
            if level is None:
                self.levels[level_idx] = suffixes
                return
            ranks, _ = self._merge_scan(level, suffixes)
            suffixes, self.levels[level_idx] = np.insert(level, ranks, suffixes), None
        self.levels.append(suffixes)

    def _merge_scan(
        self, level: np.ndarray, batch: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sorted batch entry's insertion rank in ``level`` and whether it is present."""
        ranks = np.full(len(batch), len(level))
        found = np.zeros(len(batch), bool)
        level_pos = batch_pos = 0
        while level_pos < len(level) and batch_pos < len(batch):
            level_keys = self._prefixes[level[level_pos : level_pos + _SCAN_STEP]]
            batch_keys = self._prefixes[batch[batch_pos : batch_pos + _SCAN_STEP]]
            probe_keys = batch_keys[
                : np.searchsorted(batch_keys, level_keys[-1:], side="right")[0]
            ]
            offsets = np.searchsorted(level_keys, probe_keys)
            chunk = slice(batch_pos, batch_pos + len(probe_keys))
            ranks[chunk], found[chunk] = (
                level_pos + offsets,
                level_keys[offsets] == probe_keys,
            )
            batch_pos = chunk.stop
            level_pos += (
                offsets[-1] if len(probe_keys) == len(batch_keys) else len(level_keys)
            )
        return ranks, found


def _find_repeated_strings(
    min_bytes: int, batch_suffixes: int, passages: pa.Array, _doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text = column_to_bytes(passages)
    offsets = text.bounds[:-1]
    suffix_counts = text.lengths - min_bytes + 1
    index = SuffixLevels(text.values, min_bytes)
    is_duplicate = np.zeros(len(text.values), bool)
    for batch in slice_by_size(suffix_counts, batch_suffixes):
        is_duplicate[index.add(concat_ranges(offsets[batch], suffix_counts[batch]))] = (
            True
        )

    edges = np.diff(is_duplicate, prepend=False, append=False)
    edges[text.bounds] = True
    run_starts = np.flatnonzero(edges[:-1] & is_duplicate)
    run_ends = np.flatnonzero(edges[1:] & is_duplicate)
    rows = np.searchsorted(text.bounds, run_starts, side="right") - 1
    return rows, run_starts - offsets[rows], run_ends + min_bytes - offsets[rows]
