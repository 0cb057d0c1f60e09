"""Tests for byte-level substring deduplication, checked against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beamsift.llm import passages, stages, suffix_dedup
from beamsift.llm.suffix_dedup import SuffixLevels, remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)


def assert_matches_brute_force(docs, texts: dict, min_bytes: int, **options) -> None:
    rows = remove_repeated_bytes(docs, min_bytes, **options).collect()
    actual = {
        row.doc_id: (row.n_bytes, [*map(tuple, row.spans)], row.kept) for row in rows
    }
    assert len(rows) == len(texts)
    assert actual == brute_force.repeated_bytes(texts, min_bytes)
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in rows)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=6, max_size=200),
    st.integers(1, 12),
)
def test_levels_stay_sorted_merge_in_powers_of_two_and_find_all_duplicates(
    values, num_batches
):
    text, depth = bytes(values), 4
    starts = np.arange(len(text) - depth + 1)
    batches = [batch for batch in np.array_split(starts, num_batches) if len(batch)]
    index = SuffixLevels(np.frombuffer(text, np.uint8), depth)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_dedup, "_SCAN_STEP", 3)
        duplicate_starts = sorted(
            np.concatenate([index.add(batch) for batch in batches])
        )

    assert duplicate_starts == [
        pos for pos in starts if text.find(text[pos : pos + depth]) < pos
    ]
    levels = {
        height: level for height, level in enumerate(index.levels) if level is not None
    }
    assert sum(2**height for height in levels) == len(batches)
    for level in levels.values():
        prefixes = [text[pos : pos + depth] for pos in level]
        assert prefixes == sorted(set(prefixes))


def test_matches_brute_force_on_synthetic_and_edge_cases(spark):
    base = generate_text(1, 400)
    short_text = generate_text(2, 60)
    texts = EDGE_CASE_TEXTS | {
        5: base,
        6: base,
        7: f"#{base[50:149]}#{base[300:400]}#{base[700:801]}",
        8: short_text[:60],
        9: short_text[60:120],
        10: short_text[:120],
        11: "a" * 101,
        12: "xy" * 700,
        13: generate_text(3, 80, "cc") * 2,
        14: generate_text(4, 60_000) + base,
        1: f"{generate_text(5, 30)} {base[1000:1300]}",
    }
    assert_matches_brute_force(make_dirty_documents(spark, texts), texts, 100)


def test_result_is_unaffected_by_sharding_batching_and_hot_anchors(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(passages, "HOT_ANCHOR_PASSAGES", 20)
    monkeypatch.setattr(stages, "BROADCAST_ROWS", 0)
    rng = np.random.default_rng(3)
    texts = {
        i: "".join(rng.choice([*"ab\0é"], 150, p=[0.7, 0.1, 0.1, 0.1]))
        for i in range(80)
    }
    assert_matches_brute_force(
        documents(spark, texts), texts, 14, shard_bytes=4000, batch_suffixes=50
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(documents(spark, {}), {}, 100)


def test_rejects_zero_minimum_length(spark):
    with pytest.raises(ValueError, match="positive length"):
        remove_repeated_bytes(documents(spark, {}), 0)
