"""Word-level substring deduplication across documents, using one FM-index per shard.

``passages`` partitions the corpus so that identical windows land in the same shard. Each shard
builds a word-level index of its distinct passages, then queries it with every document's passages.
Matching statistics at or above the threshold give the intervals to remove.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beamsift.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from beamsift.llm.fm_index import FMIndex
from beamsift.llm.passages import WindowSettings, remove_repeats

SHARD_WORDS = 2**18


def remove_repeated_words(
    docs: DataFrame, min_words: int = 50, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every ``min_words``-word sequence that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and always against the
    original input. Sequences repeated only within one document are kept. The result is exact;
    ``shard_words`` only bounds memory use.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal
    removed word ranges; 0-based, end exclusive) and the remaining ``text`` with its formatting
    preserved. Null text is treated as empty. Rows with a null id are dropped, and duplicate ids
    keep the greatest text. Other columns are ignored. Empty input gives empty output.
    """
    settings = WindowSettings(
        min_words, -(-min_words // 7), of_words=True, within_document=False
    )
    deduped = remove_repeats(
        docs, settings, partial(_find_long_matches, min_words), shard_words
    )
    text = col("kept").cast("string").alias("text")
    return deduped.select(
        "doc_id", col("n_units").alias("n_words"), "n_removed", "spans", text
    )


def _find_long_matches(
    min_words: int, passages: pa.Array, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = pc.ascii_split_whitespace(passages.cast(pa.binary()).view(pa.string()))
    vocabulary = words.flatten().dictionary_encode()
    queries = RaggedArray(
        vocabulary.indices.to_numpy(),
        lengths_to_offsets(words.value_lengths().to_numpy()),
    )
    doc_ranks = np.unique(doc_ids, return_inverse=True)[1]

    # Passages are in corpus order, so each one's first occurrence has the lowest document rank.
    first_idx = np.unique(
        passages.dictionary_encode().indices.to_numpy(), return_index=True
    )[1]
    lengths = queries.lengths[first_idx]
    distinct = RaggedArray(
        queries.values[concat_ranges(queries.bounds[first_idx], lengths)],
        lengths_to_offsets(lengths),
    )
    index = FMIndex(distinct, doc_ranks[first_idx], len(vocabulary.dictionary))

    match_lengths = index.matching_statistics(
        queries, before=doc_ranks, threshold=min_words
    )
    # A match is maximal unless the match starting at the previous word is longer.
    is_maximal = np.diff(match_lengths, prepend=0) >= 0
    is_maximal[queries.bounds[:-1]] = True
    positions = np.flatnonzero(is_maximal & (match_lengths > 0))
    rows = np.searchsorted(queries.bounds, positions, side="right") - 1
    starts = positions - queries.bounds[rows]
    return rows, starts, starts + match_lengths[positions]
