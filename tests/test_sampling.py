"""Tests that splits, folds and row caps are deterministic and depend only on the keys."""

from hashlib import md5

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from beamsift.functions.splits import hash_fold, hash_limit
from beamsift.operators.sampling import cap_rows, split
from beamsift.sources.tables import create_small_dataframe
from tests.support import assert_rows_equal, in_train


def create_event_ids_df(spark, keys):
    return create_small_dataframe(spark, [(key,) for key in keys], "event_id long")


@pytest.mark.parametrize("partitions", [1, 7])
def test_split_matches_key_hash_regardless_of_partitioning(spark, partitions):
    keys = range(-100, 400)
    train_df, test_df = split(create_event_ids_df(spark, keys).repartition(partitions))
    assert_rows_equal(train_df, [(key,) for key in keys if in_train(key)])
    assert_rows_equal(test_df, [(key,) for key in keys if not in_train(key)])


def test_train_fraction_and_seed_are_configurable(spark):
    df = create_event_ids_df(spark, range(4000))
    first_train_df, second_train_df = (
        split(df, train_share=0.5, seed=seed)[0] for seed in (1, 2)
    )
    assert first_train_df.count() == pytest.approx(2000, abs=120)
    assert first_train_df.intersect(second_train_df).count() == pytest.approx(
        1000, abs=120
    )


def test_hash_limits():
    assert [hash_limit(fraction) for fraction in (0.5, 0.6, 0.8)] == [
        "800000",
        "99999a",
        "cccccd",
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        hash_limit(1.0)


def test_fold_assignment_uses_fold_specific_hash(spark):
    expected = [
        (key, int(md5(b"%d:fold42" % key).hexdigest()[:6], 16) % 5) for key in range(99)
    ]
    assert_rows_equal(
        create_event_ids_df(spark, range(99)).select("event_id", hash_fold()), expected
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    keys=st.sets(st.integers(-(2**63), 2**63 - 1), min_size=5), cap=st.integers(1, 8)
)
@example(keys={-(2**63), -1, 0, 2**63 - 1}, cap=3)
@example(keys=set(range(8000, 8400)), cap=200)
@example(keys=set(), cap=1)
def test_cap_rows_keeps_lowest_keys(spark, keys, cap):
    assert_rows_equal(
        cap_rows(create_event_ids_df(spark, keys), cap),
        [(key,) for key in sorted(keys)[:cap]],
    )


def test_cap_rows_requires_positive_limit(spark):
    with pytest.raises(ValueError, match="at least 1"):
        cap_rows(create_event_ids_df(spark, [1]), 0)
