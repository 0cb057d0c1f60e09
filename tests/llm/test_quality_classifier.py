"""Tests for the quality classifier on held-out documents and edge cases."""

import numpy as np
import pytest

from beamsift.llm.quality_classifier import (
    ClassifierSettings,
    classify_quality,
    train_quality_model,
    training_sample,
)
from beamsift.sources.tables import create_small_dataframe
from tests.llm.brute_force import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def make_synthetic_text(doc_id: int) -> str:
    """Return clean text for odd IDs and one of three kinds of corrupted text for even IDs."""
    text = generate_text(doc_id, 40 + doc_id % 50, ["aa", "bb", "cc"][doc_id // 6 % 3])
    repetitive_text = " ".join(word for word in split_words(text)[:8] for _ in range(9))
    return {0: text.replace(" ", "### "), 2: text.upper(), 4: repetitive_text}.get(
        doc_id % 6, text
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark, {doc_id: make_synthetic_text(doc_id) for doc_id in range(600)}
    )


@pytest.fixture(scope="module")
def labels():
    return [(doc_id, doc_id % 2) for doc_id in range(400)]


@pytest.fixture(scope="module")
def model(spark, corpus, labels):
    return train_quality_model(corpus, make_labels_df(spark, labels))


def test_held_out_accuracy(corpus, model):
    scored = classify_quality(corpus.where("doc_id >= 400"), model).toPandas()
    assert (scored.predicted == scored.doc_id % 2).mean() >= 0.98
    assert (scored.predicted == (scored.score >= 0.5)).all()


def test_training_is_unaffected_by_partitioning_and_invalid_labels(
    spark, corpus, labels, model
):
    bad_labels = [(500, None), (501, 7), (None, 1), (9999, 0), labels[3], (2, 1)]
    docs = with_clashing_columns(corpus.union(corpus.limit(5)).repartition(3))
    retrained = train_quality_model(
        docs, with_clashing_columns(make_labels_df(spark, bad_labels + labels[::-1]))
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_scores_edge_cases_and_does_not_truncate_long_text(spark, model):
    corrupted_tail_text = (
        f"{generate_text(1, 5000)} {generate_text(2, 55_000).replace(' ', '### ')}"
    )
    rows = [
        *EDGE_CASE_TEXTS.items(),
        *[(1, make_synthetic_text(1))] * 2,
        (None, make_synthetic_text(1)),
        (2, corrupted_tail_text),
    ]
    scored = classify_quality(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[-7] == scores[-3] and scores[None] == scores[1] > 0.5 > scores[2]


def test_training_sample_respects_limits_without_truncating_text(spark, corpus, labels):
    row_limited, byte_limited = (
        training_sample(
            corpus, make_labels_df(spark, labels), ClassifierSettings(**limit)
        ).collect()
        for limit in ({"max_examples": 30}, {"max_bytes": 9000})
    )
    assert len(row_limited) == 30
    assert 8000 < sum(len(row["text"].encode()) for row in byte_limited) <= 9000
    assert all(
        row["text"] == make_synthetic_text(row["doc_id"])
        for row in row_limited + byte_limited
    )


def test_empty_training_set_gives_neutral_score(spark):
    empty_docs = documents(spark, {})
    empty_model = train_quality_model(empty_docs, make_labels_df(spark, []))
    assert classify_quality(empty_docs, empty_model).collect() == []
    assert classify_quality(documents(spark, {1: "any text"}), empty_model).first()[
        -2:
    ] == (0.5, 1)
