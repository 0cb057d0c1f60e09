"""Tests for ROC curves, AUC and standard errors against reference implementations."""

import numpy as np
import pandas as pd
import pytest

from beamsift.operators import roc, sketches, uncertainty
from beamsift.operators.ordering import with_running_totals
from beamsift.queries import evaluation
from beamsift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, pairwise_auc, pairwise_wins

TIED_SCORES = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.6), (0, 0.4), (0, 0.1)]


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Synthetic model scores that are spread out, tightly clustered, heavily tied or constant."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 1500).astype(float)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels - 0.5)))
    scores_by_model = {
        "smooth": base_scores,
        "noisy": (base_scores + rng.random(len(labels))) / 2,
        "crowded": 1 - 1e-9 * (1 - base_scores),
        "coarse": base_scores.round(1),
        "one_big_tie": np.where(rng.random(len(labels)) < 0.4, 0.5, base_scores),
        "constant": np.full(len(labels), 0.3),
    }
    return pd.concat(
        pd.DataFrame({"model_name": name, "label": labels, "score": values})
        for name, values in scores_by_model.items()
    ).reset_index(names="event_id")


def iter_model_groups(result_df, scores):
    result_pdf = result_df.toPandas()
    assert set(result_pdf.model_name) == set(scores.model_name)
    for name, model_scores in scores.groupby("model_name"):
        yield result_pdf[result_pdf.model_name == name], model_scores


def compute_delong_standard_error(wins: np.ndarray) -> float:
    n_signal, n_background = wins.shape
    return np.sqrt(
        wins.mean(1).var(ddof=1) / n_signal + wins.mean(0).var(ddof=1) / n_background
    )


def test_tied_scores_share_roc_point_and_get_half_credit(spark):
    scored_df = create_small_dataframe(spark, TIED_SCORES, "label double, score double")
    assert_rows_equal(roc.roc_auc(scored_df, by=()), [(3, 3, 7.5 / 9)])
    points = [
        (None, 0, 0),
        (0.9, 1, 0),
        (0.8, 2, 1),
        (0.6, 3, 1),
        (0.4, 3, 2),
        (0.1, 3, 3),
    ]
    assert_rows_equal(
        roc.roc_curve(scored_df, by=()), [(*p, p[1] / 3, p[2] / 3) for p in points]
    )


def test_exact_auc_matches_pairwise_auc(spark, scores, as_on_a_cluster):
    for result, model_scores in iter_model_groups(
        roc.roc_auc(spark.createDataFrame(scores)), scores
    ):
        assert result.auc.item() == pytest.approx(
            pairwise_auc(model_scores.label, model_scores.score), abs=1e-12
        )


def test_pair_counts_beyond_64_bits_do_not_overflow(spark):
    n_copies = 10**12
    df = create_small_dataframe(
        spark,
        [(*row, n_copies) for row in TIED_SCORES],
        "label double, score double, n long",
    )
    assert_rows_equal(
        roc.roc_auc(df, by=(), copies="n"), [(3 * n_copies, 3 * n_copies, 7.5 / 9)]
    )


@pytest.mark.parametrize("max_error", [0.001, 0.05])
def test_approximate_auc_is_within_error_bound(spark, scores, max_error, monkeypatch):
    monkeypatch.setattr(sketches, "_FAN_IN", 2)
    scored_df = spark.createDataFrame(scores).repartition(5)
    for result, model_scores in iter_model_groups(
        roc.approximate_auc(scored_df, max_error=max_error), scores
    ):
        assert result.n_signal.item() == model_scores.label.sum()
        assert (
            result.n_background.item() == len(model_scores) - model_scores.label.sum()
        )
        assert result.auc.item() == pytest.approx(
            pairwise_auc(model_scores.label, model_scores.score), abs=max_error
        )


def test_roc_grid_lies_on_exact_curve(spark, scores):
    for result, model_scores in iter_model_groups(
        roc.roc_grid(spark.createDataFrame(scores)), scores
    ):
        counts = pd.crosstab(model_scores.score, model_scores.label).sort_index(
            ascending=False
        )
        fpr, tpr = np.vstack([[0, 0], counts.cumsum() / counts.sum()]).T
        grid = result.sort_values("grid_no")
        assert grid.grid_no.tolist() == [*range(101)]
        expected_tpr = np.interp(grid.fpr + 1e-12, fpr, tpr)
        assert grid.tpr.tolist() == pytest.approx(expected_tpr, abs=1e-8)


def test_approximate_roc_grid_is_within_error_bound(spark, scores, monkeypatch):
    monkeypatch.setattr(sketches, "_FAN_IN", 2)
    grids = roc.approximate_roc_grid(spark.createDataFrame(scores).repartition(3))
    for result, model_scores in iter_model_groups(grids, scores):
        counts = pd.crosstab(model_scores.score, model_scores.label).sort_index(
            ascending=False
        )
        fpr, tpr = np.vstack([[0, 0], counts.cumsum() / counts.sum()]).T
        grid = result.sort_values("grid_no")
        low, high = (
            np.interp(grid.fpr + error, fpr, tpr) + error for error in (-0.001, 0.001)
        )
        assert len(grid) == 101 and grid.tpr.between(low, high).all()
        assert grid.tpr.is_monotonic_increasing and grid.tpr.iloc[-1] == 1


def test_paired_auc_test_matches_delong_reference(spark, scores, as_on_a_cluster):
    baseline = scores[scores.model_name == "coarse"]
    baseline_wins = pairwise_wins(baseline.label, baseline.score)
    comparison_df = uncertainty.paired_auc_test(spark.createDataFrame(scores), "coarse")
    for result, model_scores in iter_model_groups(
        comparison_df, scores.drop(baseline.index)
    ):
        wins = pairwise_wins(model_scores.label, model_scores.score)
        std_error = compute_delong_standard_error(wins - baseline_wins)
        expected = [
            wins.mean(),
            baseline_wins.mean(),
            std_error,
            (wins - baseline_wins).mean() / std_error,
        ]
        actual = result[["auc", "baseline_auc", "std_error", "z_score"]].iloc[0]
        assert actual.tolist() == pytest.approx(expected)


@pytest.mark.parametrize("resolution", [1000, 20])
def test_bootstrap_matches_delong_standard_error(spark, scores, resolution):
    intervals = uncertainty.bootstrap_auc(
        spark.createDataFrame(scores), resolution=resolution
    )
    for result, model_scores in iter_model_groups(intervals, scores):
        wins = pairwise_wins(model_scores.label, model_scores.score)
        auc = wins.mean()
        std_error = compute_delong_standard_error(wins)
        assert result.auc.item() == pytest.approx(auc, abs=1e-12)
        assert result.std_error.item() == pytest.approx(std_error, rel=0.25)
        assert result.ci_low.item() == pytest.approx(
            auc - 1.96 * std_error, abs=std_error
        )
        assert result.ci_high.item() == pytest.approx(
            auc + 1.96 * std_error, abs=std_error
        )


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_queries_without_reference_sql_match_exact_auc(spark, tables, request):
    input_dir = request.getfixturevalue(tables)
    exact = evaluation.roc_auc(spark, input_dir).collect()
    auc_by_model = {row.model_name: row.auc for row in exact}
    binned = evaluation.roc_auc_binned(spark, input_dir).collect()
    assert_rows_equal([row[:3] for row in binned], [row[:3] for row in exact])
    assert {row.model_name: row.auc for row in binned} == pytest.approx(
        auc_by_model, abs=0.001
    )

    non_null_aucs = [
        (name, auc) for name, auc in auc_by_model.items() if auc is not None
    ]
    intervals = evaluation.auc_bootstrap_interval(spark, input_dir)
    assert_rows_equal(intervals.select("model_name", "auc"), non_null_aucs)
    grid_sizes = (
        evaluation.roc_curve_grid(spark, input_dir).groupBy("model_name").count()
    )
    assert_rows_equal(grid_sizes, [(name, 101) for name, _ in non_null_aucs])


def test_running_totals_span_slices_and_handle_null_group_key(spark, as_on_a_cluster):
    group_sizes = {"large": 300, None: 40, "single": 1}
    rows = [
        (group, n) for group, size in group_sizes.items() for n in range(1, size + 1)
    ]
    df = create_small_dataframe(spark, rows, "name string, n long")
    result = with_running_totals(df, ["name"], ["n"], {"so_far": "n"}, {"total": "n"})
    expected = [
        (group, n, sum(range(n + 1)), sum(range(group_sizes[group] + 1)))
        for group, n in rows
    ]
    assert_rows_equal(result.select("name", "n", "so_far", "total"), expected)
