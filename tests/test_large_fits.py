"""Check block-based training against MLlib models fitted on the same synthetic events."""

import threading
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, randn

from beamsift.models import blocks, concurrency, ensembles, kernels, presets, tuning
from beamsift.models.concurrency import fit_throttled
from beamsift.models.datasets import arrange, build_examples
from beamsift.models.explanation import tree_nodes
from beamsift.models.large_fits import LARGE_FIT_SETTING
from beamsift.models.scoring import fit_models, predict
from beamsift.models.trees import Tree
from beamsift.queries import training
from beamsift.schema import SCALED_VECTOR
from beamsift.sources.tables import read_table
from tests.support import append_parquet_file, pairwise_auc

N_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    random_values = spark.range(0, N_ROWS, 1, 2).select(
        col("id").alias("event_id"), *(randn(7 * i).alias(f"x{i}") for i in range(5))
    )
    features = array("x0", "x1", F.round("x2"), F.round("x3", 1), lit(0.0))
    label = expr("double(x0 * x1 + x2 + x4 > 0)").alias("label")
    examples = random_values.select(
        "event_id", label, array_to_vector(features).alias(SCALED_VECTOR)
    )
    return arrange(examples.withColumn("w", 0.3 + col("label")), "event_id", N_ROWS)


@pytest.fixture
def left_to_mllib(setting, monkeypatch):
    """Treat every fit as large and record the estimator classes that fall back to MLlib."""
    setting(LARGE_FIT_SETTING, "0")
    original_fit = JavaEstimator._fit
    class_names = set()

    def spy_fit(estimator, df):
        if estimator.hasParam("labelCol"):
            if not estimator.hasParam("maxIter") or estimator.getMaxIter():
                class_names.add(type(estimator).__name__)
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    return class_names


def predict_scores(df, model) -> np.ndarray:
    return (
        predict(df, model, "event_id")
        .toPandas()
        .sort_values("event_id")
        .score.to_numpy()
    )


@pytest.mark.parametrize(
    ("preset", "settings"),
    [
        (presets.boosted_trees, {"maxIter": 4, "maxDepth": 3}),
        (presets.boosted_trees, {"maxIter": 2, "maxDepth": 4, "weightCol": "w"}),
        (presets.forest, {"numTrees": 1, "maxDepth": 5, "bootstrap": False}),
    ],
)
def test_trees_match_mllib_without_sampling(
    rows, left_to_mllib, monkeypatch, preset, settings
):
    monkeypatch.setattr(ensembles, "_CHECKPOINT_ROUNDS", 2)
    model = fit_throttled(preset(**settings), rows)
    assert not left_to_mllib
    expected = preset(**settings).fit(rows)
    assert model.totalNumNodes == expected.totalNumNodes
    assert predict_scores(rows, model) == pytest.approx(
        predict_scores(rows, expected), abs=1e-10
    )
    assert np.allclose(
        model.featureImportances.toArray(), expected.featureImportances.toArray()
    )


@pytest.mark.parametrize(
    ("precision", "gap"), [(np.float64, 1e-7), (kernels.PRECISION, 1e-3)]
)
def test_neural_network_matches_mllib(rows, left_to_mllib, monkeypatch, precision, gap):
    monkeypatch.setattr(kernels, "PRECISION", precision)
    # MLlib averages per block, so blockSize=1 is needed to give every row exactly equal weight.
    network = presets.network(5, (6, 4), maxIter=20, blockSize=1)
    model = fit_throttled(network, rows)
    assert not left_to_mllib and model.getMaxIter() == 20
    assert predict_scores(rows, model) == pytest.approx(
        predict_scores(rows, network.fit(rows)), abs=gap
    )


@pytest.mark.parametrize(
    ("preset", "settings", "share"),
    [
        (presets.tuned_trees, {"maxIter": 3}, 0.8),
        (presets.forest, {"numTrees": 3}, 1.0),
    ],
)
def test_per_tree_samples_are_distinct_and_deterministic(
    rows, left_to_mllib, setting, monkeypatch, preset, settings, share
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "400")
    monkeypatch.setattr(kernels, "_BLOCK_BYTES", 4000)
    model, refit_model = (
        fit_throttled(preset(maxDepth=2, **settings), rows) for _ in range(2)
    )
    sample_sizes = [tree_nodes(tree).n_rows for tree in model.trees]
    assert len(set(sample_sizes)) == 3 and sample_sizes == pytest.approx(
        [share * N_ROWS] * 3, rel=0.05
    )
    assert (
        predict_scores(rows, model) == predict_scores(rows, refit_model)
    ).all() and not left_to_mllib


def test_task_consumes_all_input_blocks_before_yielding():
    blocks = iter([1, 2, 3])
    assert next(kernels.read_first(blocks, iter)) == 1 and not [*blocks]


def test_unsupported_params_fall_back_to_mllib(rows, left_to_mllib):
    fit_throttled(
        presets.boosted_trees(maxIter=1, maxDepth=1, minInstancesPerNode=9), rows
    )
    assert left_to_mllib == {"GBTClassifier"}


def test_large_fit_trains_all_six_models(
    spark, separable_tables, small_models, left_to_mllib
):
    scores_by_model = (
        training.batch_score(spark, separable_tables).toPandas().groupby("model_name")
    )
    assert left_to_mllib == {"LogisticRegression"} and len(scores_by_model) == 6
    assert all(
        pairwise_auc(group.label, group.score) > 0.8 for _, group in scores_by_model
    )


def test_large_fit_handles_single_class(
    spark, archive_rows, small_models, left_to_mllib, tmp_path
):
    append_parquet_file(
        tmp_path, "collisions", [row | {"label": 0.0} for row in archive_rows[:60]]
    )
    assert (
        training.batch_score(spark, str(tmp_path))
        .toPandas()
        .score.between(0, 0.5)
        .all()
    )


def make_random_block(n_features: int) -> dict:
    rng = np.random.default_rng(n_features)
    x = rng.integers(32, size=(n_features, 1501), dtype=np.uint8)
    label = (x[0] + rng.integers(32, size=1501) > 31).astype(np.uint8)
    return {
        "id": 3,
        "x": x,
        "label": label,
        "weight": rng.random(1501),
        "margin": rng.random(1501),
    }


def test_histograms_use_one_scatter_add_per_feature_pair(monkeypatch):
    block, scatter_calls = make_random_block(7), []
    mock_add = SimpleNamespace(at=lambda *args: scatter_calls.append(args))
    monkeypatch.setattr(kernels, "np", SimpleNamespace(**vars(np) | {"add": mock_add}))
    next(kernels.histograms([block], [Tree(1, 0, 7).request()], 32, None))
    assert len(scatter_calls) == 4


@pytest.mark.parametrize("candidates", [None, 3])
def test_histograms_include_all_sampled_rows_at_every_depth(candidates):
    block = make_random_block(7)
    tree = Tree(1, 0, 7, candidates)
    sample_counts = ensembles._copies(1.0, True)
    draws = np.random.default_rng([*tree.seed, 3]).integers(
        2**16, size=1501, dtype="u2"
    )
    sign = 2.0 * block["label"] - 1
    targets = 4 * sign / (1 + np.exp(2 * sign * block["margin"]))
    values = sample_counts[draws] * block["weight"] * (1 + 1j * targets)
    for _ in range(9):
        _, (_, feature, split_bin, left), nodes, features = request = tree.request()
        sums, _ = next(kernels.histograms([block], [request], 32, sample_counts))
        expected = np.zeros((candidates or 7, len(nodes), 32), complex)
        for bins, value in zip(block["x"].T, values):
            node = 0
            while left[node] != node:
                node = left[node] + (bins[feature[node]] > split_bin[node])
            for slot in np.flatnonzero(nodes == node):
                candidate_bins = bins[features[slot]] if candidates else bins
                expected[np.arange(len(candidate_bins)), slot, candidate_bins] += value
        np.testing.assert_allclose(sums, expected, rtol=0, atol=1e-10)
        tree.split(sums)


def test_split_breaks_ties_by_lowest_feature_index():
    block, tree = make_random_block(3), Tree(1, 0, 6)
    block["x"] = np.tile(block["x"], (2, 1))
    for _ in range(5):
        tree.split(next(kernels.histograms([block], [tree.request()], 32, None))[0])
    assert set(tree.routes()[1]) == {0, 1, 2}


def test_concurrent_fits_reuse_binned_rows(rows, left_to_mllib, monkeypatch):
    estimators = {
        "shallow": presets.boosted_trees(maxIter=3, maxDepth=1),
        "forest": presets.forest(numTrees=2, maxDepth=2),
        "weighted": presets.boosted_trees(maxIter=1, maxDepth=1, weightCol="w"),
    }
    sequential_models = {
        name: fit_throttled(estimator, rows) for name, estimator in estimators.items()
    }
    original_in_blocks = ensembles.in_blocks
    original_shared = ensembles.shared
    block_rdds = []
    start_barrier = threading.Barrier(len(estimators), timeout=120)

    def spy_in_blocks(*args):
        block_rdds.append(rdd := original_in_blocks(*args))
        return rdd

    @contextmanager
    def shared_with_barrier(*args):
        with original_shared(*args) as binned:
            start_barrier.wait()
            yield binned

    monkeypatch.setattr(ensembles, "in_blocks", spy_in_blocks)
    monkeypatch.setattr(ensembles, "shared", shared_with_barrier)
    concurrent_models = fit_models(rows, estimators)
    assert [rdd.is_cached for rdd in block_rdds] == [False, False]
    for name, model in concurrent_models.items():
        assert (
            predict_scores(rows, model) == predict_scores(rows, sequential_models[name])
        ).all()


@pytest.mark.parametrize("settings", [{}, {"weightCol": "w"}])
def test_boosting_on_three_features_takes_one_pass(
    rows, left_to_mllib, monkeypatch, settings
):
    sliced_vector = array_to_vector(F.slice(vector_to_array(col(SCALED_VECTOR)), 1, 3))
    df = rows.withColumn(SCALED_VECTOR, sliced_vector)
    original_total = ensembles.total
    passes = []

    def spy_total(blocks, kernel, **kwargs):
        passes.append(kernel)
        return original_total(blocks, kernel, **kwargs)

    monkeypatch.setattr(ensembles, "total", spy_total)
    estimator = presets.boosted_trees(maxIter=4, maxDepth=3, **settings)
    model = fit_throttled(estimator, df)
    assert len(passes) == 1 and not left_to_mllib
    expected = estimator.fit(df)
    assert model.totalNumNodes == expected.totalNumNodes
    assert predict_scores(df, model) == pytest.approx(
        predict_scores(df, expected), abs=1e-10
    )
    assert np.allclose(
        model.featureImportances.toArray(), expected.featureImportances.toArray()
    )


@pytest.mark.parametrize(
    ("heavy", "n_bytes"), [(2.0, 1), (255.0, 1), (256.0, 8), (1.5, 8)]
)
def test_small_integer_weights_are_downcast_without_changing_histograms(heavy, n_bytes):
    block = make_random_block(4)
    weight = np.where(block["label"], heavy, 1.0)
    row = SimpleNamespace(**block | {"weight": weight})
    block, request = kernels.unpack(row, np.uint8), Tree(1, 0, 4).request()
    assert block["weight"].itemsize == n_bytes
    for sample_counts in (None, ensembles._copies(1.0, True)):
        actual, expected = (
            next(kernels.histograms([variant], [request], 32, sample_counts))[0]
            for variant in (block, block | {"weight": weight})
        )
        assert (actual == expected).all()


def test_boosting_round_caches_margins_but_not_bins(rows, left_to_mllib, monkeypatch):
    original_cached = ensembles.cached
    margin_rdds = []
    cached_keys = set()

    def spy_cached(margins):
        margin_rdds.append(margins)
        cached_keys.update(margins.flatMap(list).collect())
        return original_cached(margins)

    monkeypatch.setattr(ensembles, "cached", spy_cached)
    fit_throttled(presets.boosted_trees(maxIter=3, maxDepth=2), rows)
    assert cached_keys and not cached_keys & {"x", "label", "weight"}
    assert [rdd.is_cached for rdd in margin_rdds] == [False, False]


@pytest.mark.parametrize("candidates", [None, 3])
def test_forest_counts_classes_without_computing_targets(monkeypatch, candidates):
    block = make_random_block(7)
    tree = Tree(1, 0, 7, candidates)
    sample_counts = ensembles._copies(1.0, True)
    zero_margin_block = block | {"margin": 0 * block.pop("margin")}
    for _ in range(9):
        request = tree.request()
        # At zero margin, the targets are twice the signed class labels (-1 and 1).
        doubled_sums, _ = next(
            kernels.histograms([zero_margin_block], [request], 32, sample_counts)
        )
        with monkeypatch.context() as patch:
            patch.delattr(kernels, "_targets")
            sums, _ = next(kernels.histograms([block], [request], 32, sample_counts))
        np.testing.assert_allclose(
            sums, doubled_sums.real + 0.5j * doubled_sums.imag, rtol=0, atol=1e-10
        )
        tree.split(sums)


def test_grid_search_trials_share_data_passes(
    spark, separable_tables, left_to_mllib, monkeypatch
):
    original_total, passes = ensembles.total, []

    def spy_total(blocks, kernel, **kwargs):
        passes.append(kernel)
        return original_total(blocks, kernel, **kwargs)

    monkeypatch.setattr(ensembles, "total", spy_total)
    events = build_examples(read_table(spark, separable_tables, "collisions"))
    trials = tuning.grid_search(events, depths=[2], step_sizes=[0.1, 0.2], n_rounds=2)
    # 5 passes (2 trees x 2 levels + the last tree's leaves) for all trials, then 5 for the refit.
    assert trials.count() == 2 and len(passes) == 2 * 5 and not left_to_mllib


def test_fits_with_shared_passes_match_sequential_fits(rows, left_to_mllib, setting):
    setting(concurrency.PARALLELISM_SETTING, "2")
    estimators = [
        presets.boosted_trees(maxIter=2, maxDepth=3),
        presets.boosted_trees(maxIter=3, maxDepth=2, stepSize=0.3, subsamplingRate=0.7),
        presets.boosted_trees(maxIter=2, maxDepth=1),
    ]
    concurrent_models = concurrency.fit_concurrently(estimators, rows, N_ROWS)
    for estimator, model in zip(estimators, concurrent_models, strict=True):
        sequential_model = fit_throttled(estimator, rows)
        assert (
            predict_scores(rows, model) == predict_scores(rows, sequential_model)
        ).all()
        assert model.featureImportances == sequential_model.featureImportances


def test_only_sparse_vectors_are_converted(spark, monkeypatch):
    vectors = [
        Vectors.dense(1.0, 2.0, 3.0),
        Vectors.sparse(3, [1], [4.0]),
        Vectors.sparse(3, {}),
    ]
    df = spark.createDataFrame(
        [(0.0, vector) for vector in vectors], ["label", SCALED_VECTOR]
    )

    def collect_features() -> list:
        return [row.x for row in blocks.inputs(presets.forest(), df).collect()]

    assert collect_features() == [[1, 2, 3], [0, 4, 0], [0, 0, 0]]
    monkeypatch.setattr(blocks, "vector_to_array", lambda vector: lit(None))
    assert collect_features() == [[1, 2, 3], None, None]


@pytest.mark.parametrize(
    ("width", "n_bins", "n_bytes"), [(32, 32, 22), (2, 32, 2), (7, 33, 7)]
)
def test_three_small_bins_pack_into_two_bytes_without_changing_histograms(
    width, n_bins, n_bytes
):
    block = make_random_block(width)
    tree = Tree(1, 0, width)
    block["x"][0, 0] = n_bins - 1
    packed = kernels.folded(block)
    assert packed["x"].nbytes == n_bytes * len(block["label"])
    for _ in range(4):
        requests = [tree.request()]
        expected, actual = (
            next(kernels.histograms([b], requests, n_bins, None))
            for b in (block, packed)
        )
        assert (expected[0] == actual[0]).all()
        tree.split(expected[0])


def test_cached_bins_are_bit_packed(rows):
    with ensembles._shared_bins(presets.forest(), rows, N_ROWS) as (bins, edges):
        assert (
            len(edges) == 5
            and sum(block["x"].nbytes for block in bins.collect()) == 4 * N_ROWS
        )
