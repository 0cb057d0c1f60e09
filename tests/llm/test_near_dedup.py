"""Test the Hamming join, connected components and near-duplicate clusters against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from beamsift.llm import near_dedup
from beamsift.llm.components import connected_components
from beamsift.llm.linking import spanning_links
from beamsift.llm.near_dedup import (
    HammingIndex,
    hamming_components,
    near_duplicate_classes,
)
from beamsift.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    make_dirty_documents,
)


def assert_matches_brute_force(docs, texts: dict, shingle_words: int) -> dict:
    rows = near_duplicate_classes(docs, shingle_words).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: row[1:3] for row in rows} == brute_force.find_near_duplicates(
        texts, shingle_words
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: row.component_id for row in rows}


def non_root_components(ids, edges) -> dict:
    return {
        node: root
        for node, root in brute_force.components(ids, edges).items()
        if root < node
    }


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@settings(deadline=None)
@given(st.integers(0, 19), st.randoms())
def test_signatures_within_radius_share_a_key(radius, rng):
    index = HammingIndex(chunks=4, chunk_length=5, bits=8, radius=radius)
    pair = np.array([[rng.randrange(256) for _ in range(20)]] * 2, np.uint16)
    pair[1, rng.sample(range(20), radius)] ^= 1
    assert set.intersection(*map(set, index.keys(pair)))


def test_signature_match_rate_approximates_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**64, (400, 100), np.uint64)
    left, right = (
        HammingIndex().signatures(sets) for sets in (hashes[:, :90], hashes[:, 10:])
    )
    distances = (left != right).sum(axis=1)
    assert distances.mean() == pytest.approx(16, abs=0.6)
    assert distances.std() == pytest.approx((80 * 0.2 * 0.8) ** 0.5, rel=0.15)


def test_hamming_join_matches_brute_force_when_buckets_span_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 4)
    index = HammingIndex(chunks=3, chunk_length=3, bits=2, radius=3)
    signatures = np.random.default_rng(2).integers(0, 4, (130, 9), np.uint16)
    rows = [(doc_id, row.tobytes()) for doc_id, row in enumerate(signatures)]
    actual = hamming_components(
        create_small_dataframe(spark, rows, "doc_id long, signature binary"), index
    )
    pairs = combinations(range(130), 2)
    edges = [(a, b) for a, b in pairs if (signatures[a] != signatures[b]).sum() <= 3]
    assert dict(actual.collect()) == non_root_components(range(130), edges)


def test_comparison_count_is_linear_for_large_duplicate_group(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_counting_matcher(payloads):
        assert len(payloads) < 200

        def match_all(member, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        return match_all

    members = spark.range(3000).selectExpr("7L AS group", "id AS doc_id", "1 AS weight")
    payloads = members.select("doc_id", lit(b"").alias("payload"))
    edges = spanning_links(
        members, payloads, make_counting_matcher, block_weight=50
    ).collect()
    assert set(brute_force.components(range(3000), edges).values()) == {0}
    assert comparison_count.value < 3 * 3000


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, as_on_a_cluster
):
    ids = random.Random(4).sample(range(-500, 500), 300)
    edges = [
        *zip(ids[:79], ids[1:80]),
        *((ids[80], node) for node in ids[80:280]),
        *[ids[298:]] * 2,
    ]
    actual = connected_components(
        create_small_dataframe(spark, edges, "doc_id long, other long")
    ).collect()
    assert sorted(actual) == sorted(non_root_components(ids, edges).items())


def test_clusters_known_duplicates_and_handles_edge_cases(spark):
    long_text = generate_text(1, 60_000)
    texts = EDGE_CASE_TEXTS | {
        1: make_numbered_words(0, 13),
        2: make_numbered_words(0, 11),
        3: make_numbered_words(100, 113),
        4: make_numbered_words(100, 110),
        5: "Two  WORDS",
        6: "two\nwords",
        7: "two words more",
        8: "ÉÉ",
        9: "éé",
        10: long_text,
        11: f"{long_text} and a tail",
    }
    component_ids = assert_matches_brute_force(
        make_dirty_documents(spark, texts), texts, 4
    )
    assert [component_ids[doc_id] for doc_id in range(1, 12)] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
        10,
    ]


def test_transitive_and_dense_clusters_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 600)
    rng = random.Random(5)
    starts = np.cumsum([rng.choice([4, 8, 10, 14]) for _ in range(50)])
    chained_texts = [make_numbered_words(start, start + 100) for start in starts]
    shared_prefix_texts = [
        f"{generate_text(1, 80)} {generate_text(seed, rng.randrange(25))}"
        for seed in range(2, 70)
    ]
    texts = dict(
        zip(
            rng.sample(range(1000), 150),
            [*chained_texts, *shared_prefix_texts, *[shared_prefix_texts[0]] * 32],
        )
    )
    assert_matches_brute_force(documents(spark, texts), texts, 5)


def test_prunes_boilerplate_only_matches_from_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 8)
    max_group_sizes = []

    def spanning_links_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().agg(F.max("count")).first()[0]
        )
        return spanning_links(members, *args)

    monkeypatch.setattr(near_dedup, "spanning_links", spanning_links_spy)
    texts = {
        doc_id: f"{generate_text(0, 60)} {generate_text(doc_id, 60)}"
        for doc_id in range(1, 200)
    }
    texts[200] = f"{texts[7]} toma"
    assert assert_matches_brute_force(documents(spark, texts), texts, 5)[200] == 7
    assert max_group_sizes[0] <= 16


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(documents(spark, {}), {}, 5)
