"""Test source mixing targets, schedules and training order."""

from collections import Counter

import numpy as np

from beamsift.llm import mixing
from beamsift.sources.tables import create_small_dataframe
from tests.llm import brute_force
from tests.llm.support import documents, generate_text, with_clashing_columns
from tests.support import assert_rows_equal


def make_sizes_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, source string, size long")


def make_schedules_df(spark, **schedules):
    return create_small_dataframe(
        spark, schedules.items(), "source string, schedule array<double>"
    )


def test_mix_respects_targets_and_caps_with_edge_case_rows(spark):
    sources = ["hot"] * 80 + ["B", "a", "é", None] * 10 + ["tiny"]
    rows = [
        (i, generate_text(i, 10 + i % 7), "aa", source)
        for i, source in enumerate(sources)
    ]
    rows += [
        (200, None, None, "mute"),
        (201, " ", None, "a"),
        (202, generate_text(0, 900), "aa", "hot"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[0], (None, "no id", "aa", "a")])
    )
    mix = mixing.standard_mix(docs)
    usage = mix.usage().collect()

    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.mix_targets(sizes)
    expected = [
        (i, s, len(brute_force.split_words(t)), sizes[s], targets[s])
        for i, t, _, s in rows
    ]
    assert_rows_equal([row[:5] for row in usage], expected)
    for row in usage:
        assert row.taken in [epochs * row.size for epochs in range(4)]
        sampled_words[row.source] += row.taken
    for source, target in targets.items():
        max_doc_size = max(row.size for row in usage if row.source == source)
        assert abs(sampled_words[source] - target) <= max_doc_size / 2
    assert sampled_words["tiny"] == 3 * sizes["tiny"]

    ordered_rows = mix.arrange(docs).collect()
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert sum(len(brute_force.split_words(row.text)) for row in ordered_rows) == sum(
        sampled_words.values()
    )


def test_order_follows_schedules_regardless_of_partitioning(spark, monkeypatch):
    rows = [(i, ["early", "middle", "late"][i % 3], 5 + i % 11) for i in range(3000)]
    schedules = make_schedules_df(
        spark, early=[1.0, 0, 0], middle=[0, 1.0, None], late=[-1.0, 0, 1.0]
    )
    samples = mixing.plan_mix(make_sizes_df(spark, rows), schedules).reads.toPandas()
    ordered = samples.sort_values(["position", "doc_id"])
    cumulative_size = ordered["size"].cumsum()
    total = ordered["size"].sum()
    assert np.abs(cumulative_size - ordered["size"] / 2 - ordered.position).max() < 25

    progress = cumulative_size / total
    early, late = (
        ordered["size"].where(ordered.doc_id % 3 == n, 0).cumsum() / total
        for n in (0, 2)
    )
    assert np.abs(early - (0.25 - np.maximum(0.5 - progress, 0) ** 2)).max() < 0.002
    assert np.abs(late - np.maximum(progress - 0.5, 0) ** 2).max() < 0.002
    assert ordered[ordered.doc_id % 3 == 1].epoch.is_monotonic_increasing

    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", 20)
    monkeypatch.setattr(mixing, "_BUCKETS_PER_RANGE", 4)
    repartitioned_samples = mixing.plan_mix(
        make_sizes_df(spark, rows[::-1]).repartition(5), schedules
    ).reads
    assert_rows_equal(repartitioned_samples, samples.itertuples(index=False))


def test_skips_unweighted_sources_and_caps_others_at_max_epochs(spark):
    rows = [(1, "some", 10), (2, "zero", 100), (3, "unlisted", 100), (4, "some", None)]
    sizes = make_sizes_df(spark, rows)
    mix = mixing.plan_mix(
        sizes, make_schedules_df(spark, some=[1.0, 1.0], zero=[0.0, 0.0]), max_epochs=2
    )
    assert_rows_equal(mix.reads, [(1, 10, 0, 5.0), (1, 10, 1, 15.0)])


def test_last_sampled_document_best_fits_source_target(spark):
    rows = [(doc_id, "only", 1000 if doc_id else 90) for doc_id in range(11)]
    mix = mixing.plan_mix(
        make_sizes_df(spark, rows),
        make_schedules_df(spark, only=[1.0, 1.0]),
        budget=0.01,
    )
    assert_rows_equal(mix.reads, [(0, 90, 0, 45.0)])


def test_empty_input_returns_no_rows(spark):
    assert mixing.standard_mix(documents(spark, {})).usage().count() == 0
