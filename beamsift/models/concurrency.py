"""Helpers for running independent Spark actions concurrently."""

import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Transformer
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import DataFrame, SparkSession

from beamsift.models.ensembles import fit_boosted_together
from beamsift.models.large_fits import can_boost_together, fit_by_size

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config for the maximum number of concurrent fits. Each fit caches its own binned or
# blocked copy of the training data, so lower it if those copies strain cluster storage.
PARALLELISM_SETTING = "spark.beamsift.parallelFits"
DEFAULT_PARALLELISM = 6

_fit_slots: dict[int, threading.Semaphore] = {}


def _parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get(PARALLELISM_SETTING, str(DEFAULT_PARALLELISM)))


def _get_fit_semaphore(spark: SparkSession) -> threading.Semaphore:
    limit = _parallelism(spark)
    return _fit_slots.setdefault(limit, threading.Semaphore(limit))


def fit_throttled(
    estimator: Estimator, df: DataFrame, n_rows: int | None = None
) -> Transformer:
    """Fit an estimator within the ``PARALLELISM_SETTING`` limit, even across nested callers.

    Only native MLlib estimators acquire the semaphore; a composite estimator would hold it while
    its stages wait for it. Pass ``n_rows``, if known, to skip a count.
    """
    if not isinstance(estimator, JavaEstimator):
        return estimator.fit(df)
    with _get_fit_semaphore(df.sparkSession):
        return fit_by_size(estimator, df, n_rows)


def fit_concurrently(
    estimators: Sequence[Estimator], df: DataFrame, n_rows: int
) -> list[Transformer]:
    """Fit estimators on the same ``n_rows`` rows, up to ``PARALLELISM_SETTING`` at a time.

    Large boosting fits with identical binning share their data passes and one semaphore slot.
    """
    spark = df.sparkSession
    if not can_boost_together(estimators, df, n_rows):
        return map_concurrently(
            spark, lambda est: fit_throttled(est, df, n_rows), estimators
        )
    models, limit = [], _parallelism(spark)
    for start in range(0, len(estimators), limit):
        with _get_fit_semaphore(spark):
            models += fit_boosted_together(
                estimators[start : start + limit], df, n_rows
            )
    return models


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in threads that inherit the caller's job group and pool.

    A fit runs hundreds of short jobs and leaves the cluster idle between them. Concurrent fits
    use that idle time, so running several takes little longer than the slowest one.
    """
    with ThreadPoolExecutor(_parallelism(spark)) as pool:
        # Wrapping per item gives every thread its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
