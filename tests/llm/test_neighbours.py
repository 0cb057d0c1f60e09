"""Test graph-based nearest neighbour search against brute force."""

from math import dist, inf, nan

import numpy as np
import pytest

from beamsift.llm import neighbours
from beamsift.llm.graph_index import GraphSettings, PrunedGraph
from beamsift.llm.neighbours import nearest_neighbours
from beamsift.sources.tables import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal


def table(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")


def test_pruning_keeps_one_edge_per_direction_for_collinear_points():
    points = np.arange(1.0, 41.0)[:, None]
    graph = PrunedGraph(points, GraphSettings(degree=8, slack=1.0))
    neighbour_ids = graph._prune(np.array([20]), np.array([[5, 17, 18, 23, 24, 39]]))
    assert neighbour_ids[0, :3].tolist() == [18, 23, len(points)]


def test_all_points_are_reachable():
    points = (
        np.random.default_rng(1).normal(size=(60, 3)) * np.logspace(-3, 3, 60)[:, None]
    )
    actual = PrunedGraph(points, GraphSettings(degree=2, build_beam=4)).search(
        points[:5], beam=60
    )
    assert (np.sort(actual) == np.arange(60)).all()


def test_recall_across_shards_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4500, 48))
    vectors[::3] = vectors[1] + rng.normal(0, 1e-3, (1500, 48))
    vectors[::14] = vectors[2]
    df = table(spark, enumerate(vectors.tolist()))
    actual = nearest_neighbours(
        df, df.where("vec_id % 100 = 0"), shard_vectors=1500
    ).toPandas()

    recalls = []
    for query_id, matches in actual.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = inf
        assert (
            matches["rank"].tolist() == [*range(1, 11)]
            and matches.score.is_monotonic_increasing
        )
        assert matches.score.tolist() == pytest.approx(
            distances[matches.vec_id], rel=1e-12
        )
        recalls.append(
            matches.vec_id.isin(np.argsort(distances, kind="stable")[:10]).mean()
        )
    assert len(recalls) == 45 and np.mean(recalls) >= 0.97


@pytest.mark.parametrize("cell_components", [1, 2**23])
def test_finds_all_neighbours_with_single_or_multi_shard_cells(
    spark, monkeypatch, cell_components
):
    monkeypatch.setattr(neighbours, "CELL_COMPONENTS", cell_components)
    rng = np.random.default_rng(3)
    vectors = {
        i: rng.integers(1, 5, 2 + i % 2).astype(float).tolist() for i in range(1200)
    }
    df = table(spark, vectors.items())
    # Each shard fits within the beam width, so the search is exact, including ties.
    actual = nearest_neighbours(df, df.where("vec_id < 6"), k=50, shard_vectors=10)

    expected = []
    for query_id in range(6):
        same_dim_ids = (i for i in vectors if i != query_id and i % 2 == query_id % 2)
        nearest = sorted(
            (round(dist(vectors[query_id], vectors[i]), 12), i) for i in same_dim_ids
        )[:50]
        expected += [
            (query_id, rank, i, score)
            for rank, (score, i) in enumerate(nearest, start=1)
        ]
    assert (
        sorted((*row[:3], round(row.score, 12)) for row in actual.collect()) == expected
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (5, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (4, [1.0, 0.0]),
        (6, [1e150, 0.0]),
    ]
    duplicate_rows = [valid_rows[1], (5, [0.5, 0.0])]
    invalid_rows = enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]], start=10
    )
    df = table(
        spark,
        [*valid_rows, *duplicate_rows, *invalid_rows, (None, [1.0, 0.0]), (20, [1.0])],
    )
    df = with_clashing_columns(df)
    actual = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10"))
    assert_rows_equal(
        actual, [(1, 1, 4, 0.0), (1, 2, 3, 2.0), (1, 3, 5, 2.0), (1, 4, 6, 1e150)]
    )


def test_empty_vectors_or_queries_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(empty_df, vectors_df).count()
        == nearest_neighbours(vectors_df, empty_df).count()
        == 0
    )
