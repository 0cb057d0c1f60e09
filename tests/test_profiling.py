"""Tests for quantiles, correlations and drift against NumPy reference values."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from beamsift.operators import kernels, sketches
from beamsift.operators.correlation import correlation_matrix
from beamsift.operators.profiling import compute_drift
from beamsift.queries.exploration import feature_quantiles
from beamsift.schema import MEASUREMENTS
from beamsift.sources.tables import table_path
from tests.support import assert_rows_equal, data_dir


def assert_quantiles_match(spark, input_dir: str) -> None:
    events = pd.read_parquet(table_path(input_dir, "collisions"))
    result = feature_quantiles(spark, input_dir).toPandas().sort_values("edge_no")
    for name in MEASUREMENTS:
        values = np.sort(
            events[name][np.isfinite(events[name]) & (events[name] != -999)]
        )
        edges = result[result.feature == name]
        count = len(values)
        assert edges.edge_no.tolist() == ([*range(1, 32)] if count else [])
        assert (edges.n_values == count).all()
        assert (
            edges.edge_value.isin(values).all()
            and edges.edge_value.is_monotonic_increasing
        )
        quantile = edges.edge_no / 32
        assert (
            values.searchsorted(edges.edge_value, "left")
            <= (quantile + 0.001) * count + 1
        ).all()
        assert (
            values.searchsorted(edges.edge_value, "right")
            >= (quantile - 0.001) * count - 1
        ).all()


def test_quantiles_are_within_rank_error_bound(spark):
    assert_quantiles_match(spark, data_dir("sf0.01"))


def test_quantiles_skip_invalid_values_and_merge_shards(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(sketches, "_FAN_IN", 1)
    assert_quantiles_match(spark, awkward_tables)


def test_correlation_is_numerically_stable_with_large_offset(spark, as_on_a_cluster):
    x, noise = np.random.default_rng(6).normal(size=(2, 500))
    pdf = pd.DataFrame({"kind": "all", "a": 1e9 + x, "b": x + noise, "flat": 0.1})
    df = spark.createDataFrame(pdf).repartition(5)
    pairs = correlation_matrix(df, ["a", "b", "flat"], "kind").collect()
    expected = {("a", "b"): pdf.a.corr(pdf.b), ("a", "flat"): None, ("b", "flat"): None}
    assert {(p.feature_a, p.feature_b): p.correlation for p in pairs} == pytest.approx(
        expected
    )


def test_correlation_moments_are_aggregated_with_bounded_memory():
    values = np.random.default_rng(3).normal(size=(80_000, 8)).cumsum(axis=0)
    table = pa.table(dict(zip("abcdefgh", values.T)) | {"kind": ["all"] * len(values)})
    batches = table.to_batches(5000)
    tracemalloc.start()
    try:
        (moments,) = kernels.column_pair_moments(batches, [*"abcdefgh"], "kind")
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * batches[0].nbytes
    pairs = moments.to_pandas()
    correlations = pairs.products / np.sqrt(pairs.squares_a * pairs.squares_b)
    assert correlations.to_numpy() == pytest.approx(
        np.corrcoef(values.T)[np.triu_indices(8, 1)]
    )


def test_drift_is_numerically_stable_with_large_offset(spark):
    archive_df, feed_df = (
        spark.createDataFrame(pd.DataFrame({"x": 1e9 + np.array(values)}))
        for values in ([1.0, 2.0, 3.0], [3.0, 5.0])
    )
    assert_rows_equal(
        compute_drift(archive_df, feed_df, ["x"]), [("x", 3, 2, 2.0, 2 / 3)]
    )
