"""Hyperparameter search for gradient-boosted trees.

Trials are fitted on 60% of the ``build_examples`` rows and validated on the next 20%. Only the best
trial is refitted on both parts and evaluated, once, on the test set.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame

from beamsift.models import surrogate
from beamsift.models.concurrency import (
    map_concurrently,
    fit_throttled,
    fit_concurrently,
)
from beamsift.models.datasets import Split, in_hash_fraction
from beamsift.models.presets import boosted_trees
from beamsift.models.scoring import auc_on
from beamsift.schema import SEED
from beamsift.sources.tables import create_small_dataframe

FIT_SHARE = 0.6
_CANDIDATE_POINTS = 2000

_REPORT_SCHEMA = (
    "candidate long, wave long, n_rounds long, max_depth long, step_size double, subsample double, "
    "fit_rows long, validation_rows long, validation_auc double, is_best boolean, test_auc double"
)


@dataclass(frozen=True)
class TreeSettings:
    """The hyperparameters that a search tunes."""

    n_rounds: int
    max_depth: int
    step_size: float
    subsample: float = 1.0

    def estimator(self) -> GBTClassifier:
        """Create a GBT classifier with these settings."""
        return boosted_trees(
            maxIter=self.n_rounds,
            maxDepth=self.max_depth,
            stepSize=self.step_size,
            subsamplingRate=self.subsample,
        )

    def auc(self, split: Split) -> float | None:
        """Fit a GBT with these settings on ``split.train`` and return its AUC on ``split.test``."""
        return auc_on(split.test, fit_throttled(self.estimator(), split.train))


@dataclass(frozen=True)
class SearchSpace:
    """Lower and upper hyperparameter bounds. The step size is searched on a log scale."""

    low: TreeSettings = TreeSettings(
        n_rounds=15, max_depth=2, step_size=0.04, subsample=0.6
    )
    high: TreeSettings = TreeSettings(
        n_rounds=50, max_depth=8, step_size=0.4, subsample=1.0
    )

    def at(self, point: Sequence[float]) -> TreeSettings:
        """Map a point in the four-dimensional unit cube to hyperparameter settings."""
        low, high = self.low, self.high
        n_rounds, max_depth, step_size, subsample = map(float, point)
        return TreeSettings(
            round(low.n_rounds + n_rounds * (high.n_rounds - low.n_rounds)),
            round(low.max_depth + max_depth * (high.max_depth - low.max_depth)),
            round(low.step_size * (high.step_size / low.step_size) ** step_size, 4),
            round(low.subsample + subsample * (high.subsample - low.subsample), 3),
        )


class _Search:
    """Runs and tracks search trials on one table of examples."""

    def __init__(self, df: DataFrame):
        self._rows = df
        self._validation = Split.of(
            df.filter(in_hash_fraction()), in_hash_fraction(FIT_SHARE)
        )
        self._sizes = self._validation.train.count(), self._validation.test.count()
        self._trials: list[tuple[int, TreeSettings, float | None]] = []

    def run(self, wave: int, trial_settings: Sequence[TreeSettings]) -> None:
        """Fit and validate one wave of trials concurrently."""
        estimators = [settings.estimator() for settings in trial_settings]
        models = fit_concurrently(estimators, self._validation.train, self._sizes[0])
        aucs = map_concurrently(
            self._rows.sparkSession, partial(auc_on, self._validation.test), models
        )
        self._trials += [
            (wave, *trial) for trial in zip(trial_settings, aucs, strict=True)
        ]

    def results(self) -> np.ndarray:
        """Return the validation AUCs in trial order, using 0.5 (chance level) where undefined."""
        return np.array([0.5 if auc is None else auc for *_, auc in self._trials])

    def report(self) -> DataFrame:
        """Refit and test the best trial (the first, if tied) and return one row per trial."""
        best_idx = int(self.results().argmax())
        test_auc = self._trials[best_idx][1].auc(
            Split.of(self._rows, in_hash_fraction())
        )
        rows = []
        for index, (wave, settings, auc) in enumerate(self._trials):
            best_trial_fields = (True, test_auc) if index == best_idx else (False, None)
            rows.append(
                (
                    index + 1,
                    wave,
                    *astuple(settings),
                    *self._sizes,
                    auc,
                    *best_trial_fields,
                )
            )
        return create_small_dataframe(self._rows.sparkSession, rows, _REPORT_SCHEMA)


def grid_search(
    df: DataFrame,
    depths: Sequence[int] = (4, 6, 8),
    step_sizes: Sequence[float] = (0.08, 0.15),
    n_rounds: int = 30,
) -> DataFrame:
    """Evaluate every combination of depth and step size, returning one row per trial."""
    search = _Search(df)
    search.run(
        1, [TreeSettings(n_rounds, *params) for params in product(depths, step_sizes)]
    )
    return search.report()


def bayesian_search(
    df: DataFrame,
    space: SearchSpace = SearchSpace(),
    wave_sizes: Sequence[int] = (6, 3, 3),
    seed: int = SEED,
) -> DataFrame:
    """Run Bayesian optimization in waves of concurrent trials, returning one row per trial.

    The first wave is a Latin hypercube sample of the space. Later waves maximize expected
    improvement under a Gaussian process fitted to the validation results so far.
    """
    rng = np.random.default_rng(seed)
    n_dims = len(astuple(space.low))
    search, x_obs = _Search(df), np.empty((0, n_dims))
    for wave, n_trials in enumerate(wave_sizes, start=1):
        if wave == 1:
            points = surrogate.sample_latin_hypercube(n_trials, n_dims, rng)
        else:
            candidates = rng.random((_CANDIDATE_POINTS, n_dims))
            points = surrogate.select_by_expected_improvement(
                x_obs, search.results(), candidates, n_trials
            )
        search.run(wave, [space.at(point) for point in points])
        x_obs = np.vstack([x_obs, points])
    return search.report()
