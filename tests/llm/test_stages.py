"""Tests for the join, sampling and deduplication helpers shared by the operators."""

import pytest
from pyspark.sql.functions import col

from beamsift.llm import stages
from beamsift.llm.corpus import deduplicate_by_id, sample_by_id
from tests.llm.support import documents
from tests.support import assert_rows_equal, physical_plan


@pytest.mark.parametrize("limit", [10, 9])
def test_lookup_broadcasts_only_within_row_limit(
    spark, as_on_a_cluster, monkeypatch, limit
):
    monkeypatch.setattr(stages, "BROADCAST_ROWS", limit)
    df = spark.range(100).selectExpr("least(id, 15) AS key", "id AS doc_id")
    lookup_df = spark.range(10, 20).selectExpr("id AS key", "-id AS value")
    joined = stages.skew_safe_lookup(df, lookup_df, "key", "left")
    assert ("Broadcast" in physical_plan(joined)) == (limit == 10)
    assert_rows_equal(joined, df.join(lookup_df, "key", "left"))


def test_find_duplicate_keys_returns_all_rows_for_hot_and_rare_keys(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id % 2900) AS key", "id AS doc_id"
    )
    duplicates = stages.find_duplicate_keys(df, iter, "key long, doc_id long")
    duplicate_keys = df.groupBy("key").count().filter("count > 1")
    assert_rows_equal(duplicates, df.join(duplicate_keys, "key", "semi"))


def test_sample_is_bounded_well_distributed_and_independent_of_partitioning(spark):
    ids = spark.range(5000).select(col("id").alias("doc_id"))
    sample = sorted(sample_by_id(ids, 50, seed=1).collect())
    assert len(sample) == 50 and sample[0].doc_id < 1000 < 4000 < sample[-1].doc_id
    assert sorted(sample_by_id(ids.repartition(7), 50, seed=1).collect()) == sample


def test_deduplicate_by_id_skips_shuffle_when_ids_are_unique(spark):
    assert "Exchange" not in physical_plan(
        deduplicate_by_id(documents(spark, {1: "a", 2: "a"}))
    )
    dirty_docs = documents(spark, [(1, None), (1, "b"), (1, "a"), (None, "c")])
    assert_rows_equal(
        deduplicate_by_id(dirty_docs).select("doc_id", "text"), [(1, "b")]
    )
