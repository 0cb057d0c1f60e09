"""End-to-end tests for the corpus pipeline, where each stage consumes the previous one's output."""

from collections import Counter

import corpus_pipeline
from beamsift.llm.corpus import DOCUMENT_COLUMNS
from beamsift.sources.tables import create_small_dataframe, table_path
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# Fake credential, for testing only.
SECRET = "password = madeup-42"


def write_tables(spark, base_dir, rows, labels) -> str:
    docs = with_clashing_columns(documents(spark, rows))
    docs.write.parquet(table_path(str(base_dir), "documents"))
    labels_df = create_small_dataframe(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(table_path(str(base_dir), "labels"))
    return str(base_dir)


def test_applies_every_stage_and_retains_clean_documents(spark, tmp_path, monkeypatch):
    clean = {doc_id: generate_text(doc_id, 100) for doc_id in range(90)} | {
        90: generate_text(90, 5000)
    }
    clean[91] = f"{generate_text(91, 100)} {SECRET}"
    duplicates = {200: clean[3], 201: f"{clean[4]} toma"}
    # Deliberately corrupted text.
    corrupted = {
        doc_id: generate_text(doc_id, 100).replace(" ", "$$$ ")
        for doc_id in range(300, 360)
    }
    sources = {91: "rare"} | dict.fromkeys(range(10), None)
    rows = [
        (i, text, "aa", sources.get(i, "web"))
        for i, text in (clean | duplicates | corrupted).items()
    ]
    rows += [*EDGE_CASE_TEXTS.items(), rows[0], (None, clean[1], "aa", "web")]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *corrupted][::2]]
    input_dir = write_tables(spark, tmp_path, rows, labels)

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs)
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, input_dir).collect()
    assert all(tuple(docs.columns) == DOCUMENT_COLUMNS for docs in stage_inputs[1:])
    filtered, deduped, redacted, mixed = (docs.collect() for docs in stage_inputs[1:])

    assert {row.doc_id for row in filtered} - set(EDGE_CASE_TEXTS) == {
        *clean,
        *duplicates,
        None,
    }
    assert sorted(
        row.doc_id for row in deduped if row.doc_id not in EDGE_CASE_TEXTS
    ) == sorted(clean)
    (changed_row,) = set(redacted) - set(deduped)
    assert len(redacted) == len(deduped)
    assert changed_row.text == clean[91].replace(SECRET, "[REDACTED]")
    assert changed_row.n_chars == len(changed_row.text)
    assert set(mixed) < set(redacted) and mixed.count(changed_row) == 3

    input_word_counts = Counter()
    packed_word_counts = Counter()
    for row in mixed:
        input_word_counts[row.doc_id] += len(brute_force.split_words(row.text))
    for row in packed:
        packed_word_counts[row.doc_id] += row.size
    assert packed_word_counts == input_word_counts
    assert len({(row.bin_id, row.doc_id) for row in packed}) == len(packed)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
