"""Near-duplicate clustering using a multi-index Hamming join of b-bit MinHash signatures.

By the pigeonhole principle, two signatures within Hamming distance ``radius`` have a chunk with at
most ``radius // chunks`` mismatches (Norouzi et al., 2012). Each chunk is indexed under every
combination of that many masked positions, so every such pair shares a bucket. Full signatures are
compared within each bucket, and the resulting candidate groups are verified on their shingle sets.

Two kinds of bucket skew are handled without quadratic work. For large groups of near-duplicates,
``linking`` compares members against a single seed block. Documents that share only boilerplate are
filtered out of oversized buckets, because too few of their shingles occur in any other member.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    xxhash64,
)

from beamsift.llm import arrays
from beamsift.llm.arrays import (
    Batches,
    RaggedArray,
    lengths_to_offsets,
    hash_uint64,
    concat_ranges,
)
from beamsift.llm.components import connected_components
from beamsift.llm.corpus import deduplicate_by_id
from beamsift.llm.linking import spanning_links
from beamsift.llm.stages import BROADCAST_ROWS, skew_safe_lookup, find_duplicate_keys
from beamsift.operators.joins import broadcast_if_small
from beamsift.sources.workspace import materialize_as_parquet

# Size limits for one comparison block, in documents and in shingles.
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 2**18


@dataclass(frozen=True)
class HammingIndex:
    """An index for joining MinHash signatures within Hamming distance ``radius``.

    A signature has ``chunks * chunk_length`` values of ``bits`` bits each. With the defaults, a
    pair with similarity 0.8 differs in 16 of 80 positions on average. The false negative rate is
    3 in 100,000 at similarity 0.8, and 1 in 20 million at 0.85.
    """

    chunks: int = 16
    chunk_length: int = 5
    bits: int = 16
    radius: int = 31
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.bits <= 16 and 0 <= self.radius < self.length):
            raise ValueError(
                "bits must be from 1 to 16, and the radius below the signature length"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one b-bit MinHash signature per set of shingle hashes."""
        salts = hash_uint64(np.arange(self.length, dtype=np.uint64), self.seed)
        multipliers = (salts.astype(np.uint32) | 1)[:, None]
        minhashes = np.zeros((len(shingle_sets), self.length), np.uint64)
        for row, shingles in enumerate(shingle_sets):
            if len(shingles):
                hashes32 = shingles.astype(np.uint32)
                step = -(-(2**20) // len(shingles))
                for i in range(0, self.length, step):
                    permuted = multipliers[i : i + step] * hashes32
                    minhashes[row, i : i + step] = shingles[permuted.argmin(axis=1)]
        return (hash_uint64(minhashes + salts) >> (64 - self.bits)).astype(np.uint16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys, one per chunk and set of masked positions."""
        positions = np.arange(self.length, dtype=np.uint64) << 16
        hashes = hash_uint64(signatures + positions).reshape(
            len(signatures), self.chunks, self.chunk_length
        )
        n_unmasked = self.chunk_length - self.radius // self.chunks
        subsets = combinations(range(self.chunk_length), n_unmasked)
        return np.hstack([hashes[:, :, subset].sum(axis=2) for subset in subsets])


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Find connected components of document pairs with Jaccard similarity at least ``threshold``.

    Each document is represented by the 64-bit hashes of its distinct ``shingle_words``-word
    shingles, with A-Z lowercased. Shorter texts produce a single shingle. Texts that are null or
    have no words have an empty set and never match. A threshold below 0.8 needs an ``index`` with
    a larger radius.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    its component) and ``kept`` (whether ``doc_id`` equals ``component_id``). Rows with a null id
    are dropped. For duplicate ids, the row with the greatest text is used. Other columns are
    ignored. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be in (0, 1]"
        )
    texts = deduplicate_by_id(
        docs.select("doc_id", col("text").cast("binary").alias("text"))
    )
    schema = "doc_id long, n_shingles long, digest binary, signature binary"
    sketches = materialize_as_parquet(
        texts.mapInArrow(partial(_compute_sketches, shingle_words, index), schema)
    )

    # Deduplicate identical shingle sets so each is searched once, under its minimum doc_id.
    duplicates = sketches.filter("n_shingles > 0").groupBy("digest")
    duplicates = duplicates.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).filter("n > 1")
    sketches = skew_safe_lookup(sketches, duplicates, "digest", "left")
    sketches = materialize_as_parquet(
        sketches.withColumn("first", coalesce("first", "doc_id")).drop("digest")
    )
    unique_sketches = sketches.filter("n_shingles > 0 AND doc_id = first")

    prefilter = partial(
        _filter_linkable_docs, unique_sketches, texts, shingle_words, threshold
    )
    candidates = hamming_components(
        unique_sketches.select("doc_id", "signature"), index, prefilter
    )
    links = _verify_candidates(
        candidates, unique_sketches, texts, shingle_words, threshold
    )
    components = connected_components(links).withColumnRenamed("doc_id", "first")
    component_id = coalesce("component_id", "first")
    return skew_safe_lookup(sketches, components, "first", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document per ``near_duplicate_classes`` component, preserving all columns."""
    deduplicated = deduplicate_by_id(docs)
    drop_ids = materialize_as_parquet(
        near_duplicate_classes(deduplicated, **options)
        .filter("NOT kept")
        .select("doc_id")
    )
    drop_ids = broadcast_if_small(drop_ids, BROADCAST_ROWS)
    return deduplicated.join(
        drop_ids, deduplicated["doc_id"] == drop_ids["doc_id"], "anti"
    )


def hamming_components(
    signatures: DataFrame,
    index: HammingIndex,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find connected components of ``(doc_id, signature)`` row pairs within the index's radius.

    As in ``connected_components``, the minimum id of each component has no output row.
    ``prefilter`` takes the ids in buckets too large for one task and returns those that should
    still be compared in those buckets.
    """
    postings = find_duplicate_keys(
        signatures, partial(_build_postings, index), "key long, doc_id long"
    )
    # Similar signatures share most of their buckets, so deduplicate buckets with the same members.
    checksums = [
        bit_xor(xxhash64(lit(name), "doc_id")).alias(name) for name in ("low", "high")
    ]
    is_oversized = (count("*") > 2 * BLOCK_DOCUMENTS).alias("crowded")
    bucket_groups = (
        postings.groupBy("key")
        .agg(*checksums, is_oversized)
        .groupBy("low", "high", "crowded")
    )
    members = skew_safe_lookup(
        postings,
        bucket_groups.agg(F.min("key").alias("key")).drop("low", "high"),
        "key",
    )
    skewed_members = members.filter("crowded")
    if prefilter and skewed_members.count():
        filtered = skewed_members.join(
            materialize_as_parquet(prefilter(skewed_members.select("doc_id"))),
            "doc_id",
            "semi",
        )
        members = members.filter("NOT crowded").unionByName(filtered)
    members = members.select(
        col("key").alias("group"), "doc_id", lit(1).alias("weight")
    )
    payloads = signatures.select("doc_id", col("signature").alias("payload"))
    similarity = partial(_HammingMatcher, index)
    return connected_components(
        spanning_links(members, payloads, similarity, BLOCK_DOCUMENTS)
    )


def _filter_linkable_docs(
    sizes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    ids: DataFrame,
) -> DataFrame:
    """Return the ``ids`` that share enough shingles with the rest to possibly meet ``threshold``."""

    def explode_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunks(batches):
            shingle_sets = _shingle_sets(chunk["text"], shingle_words)
            doc_ids = np.repeat(
                chunk["doc_id"].to_numpy(), [len(row) for row in shingle_sets]
            )
            yield pa.record_batch(
                {"key": np.concatenate(shingle_sets).view(np.int64), "doc_id": doc_ids}
            )

    shared_shingles = find_duplicate_keys(
        texts.join(ids, "doc_id", "semi"), explode_shingles, "key long, doc_id long"
    )
    overlap_counts = shared_shingles.groupBy("doc_id").count().join(sizes, "doc_id")
    min_overlap = floor(threshold * col("n_shingles"))
    return overlap_counts.filter(col("count") >= min_overlap).select("doc_id")


def _verify_candidates(
    candidates: DataFrame,
    sizes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
) -> DataFrame:
    endpoints = explode(array("doc_id", "component_id")).alias("doc_id")
    members = candidates.select(
        col("component_id").alias("group"), endpoints
    ).distinct()
    weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    members = materialize_as_parquet(
        members.join(sizes.select("doc_id", weight.alias("weight")), "doc_id")
    )
    member_ids = broadcast_if_small(members.select("doc_id"), BROADCAST_ROWS)
    payloads = texts.join(member_ids, "doc_id", "semi").withColumnRenamed(
        "text", "payload"
    )
    similarity = partial(
        _JaccardMatcher, shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    return spanning_links(members, payloads, similarity, BLOCK_SHINGLES)


def _shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    data, bounds = arrays.column_to_bytes(column)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = arrays.hash_words(RaggedArray(data + 32 * is_upper.view(np.uint8), bounds))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    shingles = arrays.ngrams(
        RaggedArray(padded, lengths_to_offsets(words.lengths + padding)), width
    )
    sorted_rows = map(np.sort, shingles.rows())
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_rows
    ]


def _compute_sketches(
    width: int, index: HammingIndex, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.chunks(batches):
        shingle_sets = _shingle_sets(chunk["text"], width)
        shingles = RaggedArray(
            np.concatenate(shingle_sets),
            lengths_to_offsets(np.array([len(row) for row in shingle_sets])),
        )
        checksums = [
            RaggedArray(hash_uint64(shingles.values, seed), shingles.bounds).sums(
                np.uint64
            )
            for seed in (1, 2)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": shingles.lengths,
                "digest": [row.tobytes() for row in np.stack(checksums, axis=1)],
                "signature": [row.tobytes() for row in index.signatures(shingle_sets)],
            }
        )


def _build_postings(index: HammingIndex, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_DOCUMENTS):
            block = batch.slice(start, BLOCK_DOCUMENTS)
            signatures = arrays.column_to_bytes(block["signature"]).values.view(
                np.uint16
            )
            keys = index.keys(signatures.reshape(len(block), index.length))
            doc_ids = np.repeat(block["doc_id"].to_numpy(), keys.shape[1])
            yield pa.record_batch(
                {"key": keys.ravel().view(np.int64), "doc_id": doc_ids}
            )


class _HammingMatcher:
    def __init__(self, index: HammingIndex, signatures: Sequence[bytes]):
        self._rows = np.frombuffer(b"".join(signatures), np.uint16).reshape(
            -1, index.length
        )
        self._radius = index.radius

    def __call__(self, member: int, candidates: np.ndarray) -> np.ndarray:
        mismatches = self._rows.take(candidates, axis=0) != self._rows[member]
        return mismatches.sum(axis=1, dtype=np.uint16) <= self._radius


class _JaccardMatcher:
    def __init__(self, width: int, threshold: Fraction, texts: Sequence[bytes]):
        batch = pa.record_batch({"text": pa.array(texts, pa.binary())})
        chunks = arrays.chunks([batch])
        shingle_sets = [
            row for chunk in chunks for row in _shingle_sets(chunk["text"], width)
        ]
        self._sizes = np.array([len(row) for row in shingle_sets])
        self._threshold = threshold
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # Skip shingles unique to one member, since they cannot be in any intersection.
        is_shared = counts[codes] > 1
        self._shared = RaggedArray(
            codes[is_shared],
            lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes)],
        )
        self._n_shared = self._shared.lengths
        self._n_codes = len(counts)

    def __call__(self, member: int, candidates: np.ndarray) -> np.ndarray:
        codes, bounds = self._shared
        max_overlap = np.minimum(self._n_shared[member], self._n_shared[candidates])
        is_similar = self._enough(max_overlap, member, candidates)
        if len(to_verify := candidates[is_similar]):
            in_member = np.zeros(self._n_codes, bool)
            in_member[codes[bounds[member] : bounds[member + 1]]] = True
            lengths = self._n_shared[to_verify]
            hits = RaggedArray(
                in_member[codes[concat_ranges(bounds[to_verify], lengths)]],
                lengths_to_offsets(lengths),
            )
            is_similar[np.flatnonzero(is_similar)] = self._enough(
                hits.sums(np.int64), member, to_verify
            )
        return is_similar

    def _enough(
        self, overlap: np.ndarray, member: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = self._sizes[member] + self._sizes[candidates] - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )
