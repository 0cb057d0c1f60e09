"""NumPy routines that run on the executors.

This module imports nothing else from the package and is pickled by value with each task, so the
executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of Arrow batches aggregated together: 160,000 rows at Spark's default batch size.
_BATCHES_PER_BLOCK = 16


def _combine_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_iter = iter(batches)
    while block := list(islice(batch_iter, _BATCHES_PER_BLOCK)):
        yield from pa.Table.from_batches(block).combine_chunks().to_batches()


def _centre(
    values: np.ndarray, present: np.ndarray | bool = True
) -> tuple[np.ndarray, dict]:
    """Return the deviations from the column means (0 where missing) and each column's moments."""
    mean = values.mean(axis=0, where=present)
    deviations = np.where(present, values - mean, 0.0)
    return deviations, {
        "mean": mean,
        "squares": np.square(deviations).sum(axis=0),
        "low": values.min(axis=0, where=present, initial=np.inf),
        "high": values.max(axis=0, where=present, initial=-np.inf),
    }


def _compute_moments(matrix: np.ndarray) -> dict:
    """Compute a matrix's row count, column moments and centred cross products."""
    deviations, moments = _centre(matrix)
    return moments | {"count": len(matrix), "products": deviations.T @ deviations}


def _merge_moments(left: dict, right: dict) -> dict:
    """Merge two ``_compute_moments`` results (Chan et al., 1979)."""
    count = left["count"] + right["count"]
    delta = right["mean"] - left["mean"]
    correction = np.outer(delta, delta) * (left["count"] * right["count"] / count)
    return {
        "count": count,
        "mean": left["mean"] + delta * (right["count"] / count),
        "squares": left["squares"] + right["squares"] + correction.diagonal(),
        "products": left["products"] + right["products"] + correction,
        "low": np.minimum(left["low"], right["low"]),
        "high": np.maximum(left["high"], right["high"]),
    }


def _compute_group_moments(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], by: str
) -> dict:
    """Compute the moments for each value of ``by``, holding one batch in memory at a time."""
    by_group = {}
    for batch in batches:
        matrix = np.column_stack([batch[name].to_numpy() for name in columns]).astype(
            float
        )
        groups = batch[by].dictionary_encode(null_encoding="encode")
        for index, group in enumerate(groups.dictionary.to_pylist()):
            stats = _compute_moments(matrix[groups.indices.to_numpy() == index])
            by_group[group] = (
                _merge_moments(by_group[group], stats) if group in by_group else stats
            )
    return by_group


def column_pair_moments(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], by: str
) -> Iterator[pa.RecordBatch]:
    """Yield pairwise column moments per block and value of ``by``, assuming no missing values."""
    names = np.array(columns)
    moments = ("mean", "squares", "low", "high")
    idx_a, idx_b = np.triu_indices(len(columns), k=1)
    batch_iter = filter(len, batches)
    while by_group := _compute_group_moments(
        islice(batch_iter, _BATCHES_PER_BLOCK), columns, by
    ):
        for group, stats in by_group.items():
            yield pa.record_batch(
                {
                    by: pa.repeat(pa.scalar(group, pa.string()), len(idx_a)),
                    "feature_a": names[idx_a],
                    "feature_b": names[idx_b],
                    "n_events": np.full(len(idx_a), stats["count"]),
                    "products": stats["products"][idx_a, idx_b],
                    **{f"{moment}_a": stats[moment][idx_a] for moment in moments},
                    **{f"{moment}_b": stats[moment][idx_b] for moment in moments},
                }
            )


def _build_score_matrix(score_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Pivot (model, score) lists into model names and an event-by-model matrix, NaN if missing."""
    models, scores = score_lists.flatten().flatten()
    models = models.dictionary_encode()
    matrix = np.full((len(score_lists), len(models.dictionary)), np.nan)
    matrix[score_lists.value_parent_indices().to_numpy(), models.indices.to_numpy()] = (
        scores.to_numpy()
    )
    return np.array(models.dictionary.to_pylist(), dtype=object), matrix


def model_pair_moments(
    batches: Iterable[pa.RecordBatch], cut: float
) -> Iterator[pa.RecordBatch]:
    """Yield each model pair's moments over their shared events, per block of event score lists.

    ``n_split`` counts the events that exactly one of the two models scores above ``cut``.
    """
    for batch in _combine_batches(batches):
        names, matrix = _build_score_matrix(batch.column(0))
        for index, name in enumerate(names):
            scored_rows = matrix[~np.isnan(matrix[:, index])]
            pair_mask = (names > names[[index]]) & ~np.isnan(scored_rows).all(axis=0)
            if not pair_mask.any():
                continue
            scores_b = scored_rows[:, pair_mask]
            scores_a = np.broadcast_to(scored_rows[:, [index]], scores_b.shape)
            is_shared = ~np.isnan(scores_b)
            deviations_a, moments_a = _centre(scores_a, is_shared)
            deviations_b, moments_b = _centre(scores_b, is_shared)
            yield pa.record_batch(
                {
                    "model_a": pa.repeat(name, pair_mask.sum()),
                    "model_b": names[pair_mask],
                    "n_split": (((scores_a > cut) != (scores_b > cut)) & is_shared).sum(
                        axis=0
                    ),
                    "n_events": is_shared.sum(axis=0),
                    "products": (deviations_a * deviations_b).sum(axis=0),
                    **{f"{moment}_a": values for moment, values in moments_a.items()},
                    **{f"{moment}_b": values for moment, values in moments_b.items()},
                }
            )


def compute_resampled_aucs(
    roc_bins: pd.DataFrame, n_resamples: int, rng: np.random.Generator
) -> np.ndarray:
    """Bootstrap a model's AUC from ROC bins sorted by descending score.

    Resamples that contain only one class are dropped.
    """
    counts = roc_bins[["n_signal", "n_background"]].to_numpy().T
    signal, background = counts.astype(float)
    within_bin_wins = roc_bins["points"].to_numpy() / 2 - background * (
        signal.cumsum() - signal
    )
    win_rate = within_bin_wins / np.maximum(signal * background, 1)

    resampled_counts = rng.multinomial(
        counts.sum(), counts.ravel() / counts.sum(), n_resamples
    )
    signal, background = np.hsplit(resampled_counts.astype(float), 2)
    wins = (background * (signal.cumsum(axis=1) - signal * (1 - win_rate))).sum(axis=1)
    n_pairs = signal.sum(axis=1) * background.sum(axis=1)
    return np.clip(wins[n_pairs > 0] / n_pairs[n_pairs > 0], 0, 1)


def pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge sorted ``[low, high]`` score blocks until their signal fractions strictly increase."""
    pooled = []
    for end, (signal_count, row_count) in enumerate(
        zip(blocks["n_signal"], blocks["n_rows"])
    ):
        start = end
        while pooled and pooled[-1][2] * row_count >= signal_count * pooled[-1][3]:
            start, _, prev_signal_count, prev_row_count = pooled.pop()
            signal_count = signal_count + prev_signal_count
            row_count = row_count + prev_row_count
        pooled.append((start, end, signal_count, row_count))
    starts, ends, n_signal, n_rows = map(np.array, zip(*pooled))
    high = blocks["high"].to_numpy()[ends]
    return blocks.iloc[starts].assign(high=high, n_signal=n_signal, n_rows=n_rows)
