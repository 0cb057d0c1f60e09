"""Tests for the built-in queries on the sample tables, against brute force and held-out labels."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from beamsift.llm import queries
from beamsift.llm.__main__ import main
from tests.llm import brute_force
from tests.llm.support import read_sample_rows
from tests.support import assert_rows_equal, data_dir


@pytest.fixture(scope="module")
def texts() -> dict:
    return {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}


@pytest.fixture
def run(spark):
    """Return a helper that runs a query, checks its leading schema fields, and collects its rows."""

    def run_query(query, schema_prefix: str, scale: str = "sf0.001") -> list:
        result = query(spark, data_dir(scale))
        assert ", ".join(map(" ".join, result.dtypes)).startswith(schema_prefix)
        return result.collect()

    return run_query


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def test_repeated_bytes(run, texts):
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    expected = [
        (doc_id, size, size - len(kept_bytes), len(spans), digest(kept_bytes))
        for doc_id, (size, spans, kept_bytes) in brute_force.repeated_bytes(
            texts, 100
        ).items()
    ]
    assert_rows_equal(run(queries.repeated_bytes, schema), expected)


def test_repeated_passages(run, texts):
    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    expected = [
        (doc_id, size, size - len(kept_words), digest(" ".join(kept_words)))
        for doc_id, (size, _, kept_words) in brute_force.repeated_words(
            texts, 50
        ).items()
    ]
    assert_rows_equal(run(queries.repeated_passages, schema), expected)


def test_near_duplicates(run, texts):
    schema = "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean"
    components = brute_force.find_near_duplicates(texts, 4).items()
    expected = [
        (doc_id, size, min_id, min_id == doc_id)
        for doc_id, (size, min_id) in components
    ]
    assert_rows_equal(run(queries.near_duplicates, schema), expected)


def test_rule_verdicts(run, texts):
    rows = run(
        queries.rule_verdicts,
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
        "n_repeat_words bigint, base_failed boolean, kept boolean",
    )
    expected = [
        (doc_id, *brute_force.base_counts(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:7] for row in rows], expected)
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    assert all(
        row.kept == labels.get(row.doc_id, row.kept)
        for row in rows
        if not row.base_failed
    )


def test_secret_findings(run, texts):
    rows = run(
        queries.secret_findings,
        "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "spans string",
    )
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = brute_force.find_secrets_by_pattern(texts[row.doc_id])
        kind_counts = Counter(span[0] for span in spans)
        span_strings = ["{}:{}:{}".format(*s) for s in spans]
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == digest(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))


def test_embedding_neighbours(run):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    result = run(queries.embedding_neighbours, schema, "sf0.1")
    actual = {(row.query_id, row.vec_id) for row in result}
    rows = read_sample_rows("embeddings", "sf0.1")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 100 == 0)
        for neighbour_idx in np.argsort(
            np.linalg.norm(vectors - vectors[query_idx], axis=1)
        )[1:11]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.97 * len(
        expected
    )


def test_source_mix(run, texts):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    rows = run(queries.source_mix, schema)
    sources = {row["doc_id"]: row["source"] for row in read_sample_rows("documents")}
    doc_sizes = {
        doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        source_sizes[sources[row.doc_id]] += doc_sizes[row.doc_id]
        sampled_sizes[sources[row.doc_id]] += row.taken
    targets = brute_force.mix_targets(source_sizes)
    expected = [
        (doc_id, doc_sizes[doc_id], source_sizes[source], targets[source])
        for doc_id, source in sources.items()
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    assert sampled_sizes == pytest.approx(targets, abs=max(doc_sizes.values()) / 2)


def test_packed_sequences(run, texts):
    rows = run(queries.packed_sequences, "bin_id bigint, offset bigint, doc_id bigint")
    packed_sizes = Counter()
    for row in rows:
        assert row.offset + row.size <= 2048
        packed_sizes[row.doc_id] += row.size
    assert packed_sizes == Counter(
        {doc_id: len(brute_force.split_words(text)) for doc_id, text in texts.items()}
    )
    assert packed_sizes.total() / (2048 * len({row.bin_id for row in rows})) > 0.85


def test_quality_scores(run):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = run(queries.quality_scores, schema, "sf0.01")
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows)
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows("labels", "sf0.01")
    }
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97


def test_document_languages(run):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = run(queries.document_languages, schema, "sf0.01")
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_cli_writes_complete_result(spark, texts, tmp_path):
    main(["packed_sequences", data_dir("sf0.001"), str(tmp_path / "packed")])
    output = spark.read.parquet(str(tmp_path / "packed"))
    assert output.select("doc_id").distinct().count() == len(texts)
