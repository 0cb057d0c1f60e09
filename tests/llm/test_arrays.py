"""Test the vectorised text helpers against pure Python reference implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from beamsift.llm import arrays
from tests.llm.brute_force import split_words

texts = st.lists(
    st.none() | st.text("ab \t\n\0é\xa0", max_size=30), min_size=1, max_size=6
)


def column(values: list) -> pa.Array:
    """Return the values as an Arrow slice with a non-zero offset, mimicking a batch chunk."""
    return pa.array(["before", *values, "after"], pa.string())[1:-1]


def assert_one_to_one(hashes: arrays.RaggedArray, expected: list[list]) -> None:
    assert hashes.lengths.tolist() == [len(row) for row in expected]
    items = [item for row in expected for item in row]
    assert (
        len(set(zip(items, hashes.values)))
        == len(set(items))
        == len(set(hashes.values))
    )


@settings(deadline=None)
@given(texts, st.integers(1, 7))
def test_word_and_ngram_hashes_are_one_to_one(values, width):
    word_lists = [split_words(text) for text in values]
    hashes = arrays.hash_words(arrays.column_to_bytes(column(values)))
    assert_one_to_one(hashes, word_lists)
    ngrams = [
        [tuple(row[pos : pos + width]) for pos in range(len(row) - width + 1)]
        for row in word_lists
    ]
    assert_one_to_one(arrays.ngrams(hashes, width), ngrams)


@settings(deadline=None)
@given(texts)
def test_bytes_round_trip(values):
    restored = arrays.bytes_to_column(arrays.column_to_bytes(column(values)))
    assert restored.to_pylist() == [(text or "").encode() for text in values]


def test_chunking_preserves_all_rows_intact(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 10)
    values = ["abcd", None, "x" * 50, "", "efghij", "klmnop", "q"]
    batch = pa.record_batch({"text": values})
    chunks = [chunk["text"].to_pylist() for chunk in arrays.chunks([batch])]
    assert len(chunks) > 2 and sum(chunks, []) == values
