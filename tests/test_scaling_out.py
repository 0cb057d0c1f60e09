"""Tests for the query plans and partition balance that keep jobs fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from beamsift.models import presets
from beamsift.models.datasets import (
    PARTITIONS_SETTING,
    standard_split,
    training_partitions,
)
from beamsift.models.scoring import fit_models, predict, predict_all
from beamsift.operators import ordering
from beamsift.operators.joins import (
    broadcast_if_small,
    compute_key_ranges,
    salted_lookup,
)
from beamsift.operators.roc import count_by_score
from beamsift.operators.updates import relabel
from beamsift.plans.training_set import load_split, store_training_set
from beamsift.queries.catalog import QUERIES
from beamsift.sources.tables import read_table, create_small_dataframe
from tests.support import (
    assert_rows_equal,
    data_dir,
    event,
    make_dataframe,
    physical_plan,
    make_separable_events,
    shuffled_rows,
)


def get_query_plan(spark, name: str) -> str:
    return physical_plan(QUERIES[name](spark, data_dir("sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "csv_scan",
        "clean_events",
        "impute_mean",
        "row_cap",
        "physics_features",
        "assemble_vector",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, name):
    assert not re.search("Exchange|Python|Arrow", get_query_plan(spark, name))


def test_csv_scan_parses_each_line_once(spark):
    assert get_query_plan(spark, "csv_scan").count("from_csv") == 1


def test_roc_auc_prunes_columns_and_pushes_down_filters(spark):
    plan = get_query_plan(spark, "roc_auc")
    assert (
        "ReadSchema: struct<model_name:string,label:double,probability:array<double>>"
        in plan
    )
    assert re.search(r"PushedFilters: \[[^]]*In\(label", plan)
    assert "SinglePartition" not in plan


def test_predict_all_runs_in_one_jvm_pass(spark, separable_tables, small_models):
    split = standard_split(read_table(spark, separable_tables, "collisions"))
    scores = predict_all(
        split.test, fit_models(split.train, presets.standard_estimators())
    )
    assert not re.search("Exchange|Join|Union|Python", physical_plan(scores))


def test_permutation_importance_auc_does_not_recompute_scores(
    spark, separable_tables, small_models
):
    assert "UDF" not in physical_plan(
        QUERIES["permutation_importance"](spark, separable_tables)
    )


def test_small_label_update_does_not_shuffle_archive(
    spark, awkward_tables, as_on_a_cluster
):
    archive_df = read_table(spark, awkward_tables, "collisions")
    relabelled_df = relabel(
        archive_df, read_table(spark, awkward_tables, "label_updates")
    )
    assert "hashpartitioning" not in physical_plan(relabelled_df)


def test_slice_size_is_bounded_with_skewed_groups_and_values(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 64)
    skewed_df = spark.range(3000).selectExpr(
        "id", "id % 3 = 0 AS hot", "greatest(id, 2000) AS value"
    )
    slice_sizes = (
        ordering.assign_slices(skewed_df, ["hot"], ["value", "id"])
        .groupBy(ordering.SLICE)
        .count()
    )
    assert tuple(slice_sizes.agg(F.max("count"), F.sum("count")).first()) == (64, 3000)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_distributes_hot_key_and_matches_plain_join(
    spark, how, as_on_a_cluster
):
    skewed_df = spark.range(4000).selectExpr(
        "nullif(greatest(id, 3800), 3999) AS key", "id"
    )
    lookup_df = spark.range(3700, 3900).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], "id", how)
    assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 800
    )


def test_broadcast_if_small_respects_row_threshold(spark, as_on_a_cluster):
    def get_join_plan(max_rows: int) -> str:
        keys_df = broadcast_if_small(spark.range(10), max_rows)
        return physical_plan(spark.range(100).join(keys_df, "id"))

    assert "Broadcast" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(9)


@pytest.fixture
def default_layout(spark, setting):
    setting(PARTITIONS_SETTING, "3")
    assert training_partitions(spark, 10**9) == 3
    spark.conf.unset(PARTITIONS_SETTING)


@pytest.mark.parametrize("n_rows", [0, 1, 10**4, 10**7, 10**11])
def test_training_partitions_have_bounded_size_and_scale_with_cores(
    spark, default_layout, n_rows
):
    n_partitions = training_partitions(spark, n_rows)
    assert 0 <= n_rows / n_partitions <= 250_000
    assert n_partitions >= max(spark.sparkContext.defaultParallelism // 2, 2)


def test_rows_dropped_by_cleaning_do_not_affect_model(spark, default_layout, tmp_path):
    valid_rows = make_separable_events(3600)
    invalid_rows = [event(event_id, f9=-999.0) for event_id in range(5000, 5400)]
    clean_df, dirty_df = (
        make_dataframe(spark, "collisions", rows)
        for rows in (valid_rows, valid_rows + invalid_rows)
    )
    store_training_set(dirty_df, str(tmp_path))
    baseline_scores, *other_scores = (
        predict(
            split.test,
            presets.forest(numTrees=5, maxDepth=4).fit(split.train),
            "event_id",
        )
        for split in (
            *map(standard_split, (clean_df, dirty_df)),
            load_split(spark, str(tmp_path)),
        )
    )
    for scores in other_scores:
        assert_rows_equal(scores, baseline_scores)


@pytest.mark.parametrize(
    ("name", "many_rows", "most"),
    [
        ("roc_auc", 20_000, 2),
        ("roc_curve", 20_000, 2),
        ("roc_curve_grid", 20_000, 0),
        ("feature_separation", 20_000, 2),
        ("feed_drift", 20_000, 2),
    ],
)
def test_ordered_queries_run_at_most_two_large_shuffles(
    spark, tmp_path, name, many_rows, most
):
    with shuffled_rows(spark, tmp_path) as shuffle_row_counts:
        result = QUERIES[name](spark, data_dir("sf0.1"))
        result.write.format("noop").mode("overwrite").save()
    assert sum(n_rows > many_rows for n_rows in shuffle_row_counts) == most
    assert not most or not re.search(
        "rangepartitioning|ExistingRDD", physical_plan(result)
    )


def test_value_slice_size_is_bounded_with_clustered_and_tied_scores(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 64)
    scored_df = spark.range(9000).selectExpr(
        "0D AS label", "1 - 1e-15 * greatest(id, 3000) AS score"
    )
    sliced = ordering.assign_slices_by_value(
        count_by_score(scored_df, by=[]), [], "score"
    ).toPandas()
    assert sliced.sort_values("score")[ordering.SLICE].is_monotonic_increasing
    assert len(sliced) == 6000 and sliced[ordering.SLICE].value_counts().max() < 8 * 64


def test_key_ranges_split_at_largest_gaps(spark):
    keys = [-(2**63), 5, 5, 6, 2**62, 2**63 - 1, None]
    ranges = compute_key_ranges(
        create_small_dataframe(spark, zip(keys), "key long"), "key", limit=2
    )
    assert ranges == [(-(2**63), -(2**63), 1), (5, 2**63 - 1, 5)]
