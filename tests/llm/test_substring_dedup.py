"""Tests for the FM-index and word-level substring deduplication, checked against brute force."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from beamsift.llm import passages
from beamsift.llm.arrays import RaggedArray, lengths_to_offsets
from beamsift.llm.fm_index import FMIndex, WaveletTree
from beamsift.llm.substring_dedup import remove_repeated_words
from tests.llm import brute_force
from tests.llm.brute_force import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)

sequences_with_owners = st.lists(
    st.tuples(st.lists(st.integers(0, 2), max_size=20).map(bytes), st.integers(0, 5)),
    min_size=1,
    max_size=8,
)


def make_ragged(rows: list[tuple[bytes, int]]) -> tuple[RaggedArray, np.ndarray]:
    sequences, owners = zip(*rows)
    values = np.frombuffer(b"".join(sequences), np.uint8)
    return RaggedArray(
        values, lengths_to_offsets(np.array([*map(len, sequences)]))
    ), np.array(owners)


def assert_matches_brute_force(docs, texts: dict, min_words: int, **options) -> dict:
    rows = remove_repeated_words(docs, min_words, **options).collect()
    actual = {
        row.doc_id: (row.n_words, [*map(tuple, row.spans)], split_words(row.text))
        for row in rows
    }
    assert len(rows) == len(texts)
    assert actual == brute_force.repeated_words(texts, min_words)
    assert all(
        row.n_removed == row.n_words - len(split_words(row.text)) for row in rows
    )
    return {row.doc_id: row.text for row in rows}


@settings(deadline=None)
@given(st.lists(st.integers(0, 10), min_size=1, max_size=200), st.integers(0, 10))
def test_wavelet_tree_rank_and_range_minimum_queries(values, symbol):
    tree = WaveletTree(np.array(values), 11)
    ends = np.arange(len(values) + 1)
    positions = tree.descend(np.full(len(ends), symbol), ends)
    assert (positions - positions[0]).tolist() == [
        values[:end].count(symbol) for end in ends
    ]
    intervals = np.stack([ends[1:] // 2, ends[1:]])
    assert tree.minimum(intervals).tolist() == [
        min(values[a:b]) for a, b in intervals.T
    ]


@settings(deadline=None)
@given(sequences_with_owners, sequences_with_owners)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    indexed, queries
):
    def longest_match(suffix: bytes, query_owner: int) -> int:
        earlier_texts = [text for text, owner in indexed if owner < query_owner]
        return sum(
            any(suffix[: n + 1] in text for text in earlier_texts)
            for n in range(len(suffix))
        )

    index = FMIndex(*make_ragged(indexed), alphabet=3)
    expected = [
        longest_match(text[pos:], owner)
        for text, owner in queries
        for pos in range(len(text))
    ]
    assert index.matching_statistics(*make_ragged(queries)).tolist() == expected
    thresholded = [length * (length >= 3) for length in expected]
    assert (
        index.matching_statistics(*make_ragged(queries), threshold=3).tolist()
        == thresholded
    )


def test_matches_brute_force_on_synthetic_and_edge_cases(spark):
    base = split_words(generate_text(1, 400))
    passage = generate_text(2, 70)
    texts = EDGE_CASE_TEXTS | {
        5: " ".join(base),
        6: "\t\n".join(base),
        7: " ".join(["#", *base[10:59], "#", *base[100:150], "#", *base[200:251]]),
        8: f"{passage} {passage}",
        9: " ".join(base).upper(),
        10: "again " * 700,
        11: "again " * 50,
        12: f"{generate_text(4, 60_000)} {passage}",
        1: " ".join(base[300:380]),
    }
    deduped = assert_matches_brute_force(make_dirty_documents(spark, texts), texts, 50)
    assert deduped[8] == texts[8]


def test_result_is_unaffected_by_sharding_and_hot_anchors(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(passages, "HOT_ANCHOR_PASSAGES", 200)
    rng = np.random.default_rng(3)
    vocabulary = ["a", "b", "a\0", "é\xa0\x1c"]
    texts = {
        i: " ".join(rng.choice(vocabulary, 90, p=[0.7, 0.1, 0.1, 0.1]))
        for i in range(80)
    }
    assert_matches_brute_force(documents(spark, texts), texts, 10, shard_words=3000)


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(documents(spark, {}), {}, 50)
