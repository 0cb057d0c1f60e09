"""Tests for best-fit bin packing with conflicts, checked against an exhaustive bin search."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, shiftright

from beamsift.llm import packing
from beamsift.llm.packing import BinRules, pack_documents
from tests.llm.brute_force import split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

sources = st.sampled_from([*"abc", None])
pieces = st.tuples(st.integers(1, 12), st.none() | st.integers(0, 5), sources)


@settings(deadline=None)
@given(st.lists(pieces, min_size=1, max_size=60))
def test_best_fit_selects_fullest_compatible_bin(items):
    rules = BinRules(capacity=12, max_sources=2, keep_apart=[("a", "b"), ("c", "c")])
    bins = {}

    def free_space(bin_items: list) -> int:
        return 12 - sum(size for size, _, _ in bin_items)

    placements = packing._best_fit(*zip(*items), rules)
    for (size, cluster, source), (bin_id, offset) in zip(
        items, placements, strict=True
    ):
        candidates = {
            candidate_id: free_space(bin_items)
            for candidate_id, bin_items in bins.items()
            if free_space(bin_items) >= size
            and (cluster is None or cluster not in [other for _, other, _ in bin_items])
            and len({source, *(other for _, _, other in bin_items)}) <= 2
            and not any(
                {source, other} in ({"a", "b"}, {"c"}) for _, _, other in bin_items
            )
        }
        assert (
            candidates[bin_id] == min(candidates.values())
            if candidates
            else bin_id not in bins
        )
        assert offset == 12 - free_space(bins.setdefault(bin_id, []))
        bins[bin_id].append((size, cluster, source))


def test_packs_every_word_once_with_duplicates_in_separate_bins(spark):
    rows = [
        (i, generate_text(i, 3 + i * 7 % 90), "aa", f"s{max(i % 9, 3)}")
        for i in range(600)
    ]
    rows += [(700 + i, generate_text(1, 20), "aa", None) for i in range(40)]
    rows += [
        *EDGE_CASE_TEXTS.items(),
        (800, generate_text(2, 20_050)),
        *[(None, "no id")] * 3,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    rules = BinRules(100, max_sources=2)
    packed = pack_documents(docs, rules, shard_pieces=300).toArrow()
    packed_pdf = packed.to_pandas().fillna({"doc_id": -1, "source": ""})

    for _, group in packed_pdf.sort_values("offset").groupby("bin_id"):
        assert group.offset.tolist() == [0, *group["size"].cumsum()[:-1]]
        assert (
            group["size"].sum() <= 100
            and group.cluster.is_unique
            and group.source.nunique() <= 2
        )
    sizes = {-1 if row[0] is None else row[0]: len(split_words(row[1])) for row in rows}
    for (doc_id, _), doc_pieces in packed_pdf.sort_values("piece").groupby(
        ["doc_id", "copy"]
    ):
        assert doc_pieces.start.tolist() == [*range(0, sizes[doc_id], 100)]
        assert doc_pieces["size"].sum() == sizes[doc_id]
    assert packed_pdf["size"].sum() == sum(len(split_words(row[1])) for row in rows)
    assert packed_pdf["size"].sum() / (100 * packed_pdf.bin_id.nunique()) > 0.95
    assert_rows_equal(
        pack_documents(documents(spark, rows[::-1]), rules, shard_pieces=300), packed
    )


def test_accepts_custom_size_and_cluster_columns(spark):
    docs = documents(spark, {1: "aaaa", 2: "bbb", 3: "cc", 4: "d"})
    packed = pack_documents(docs, BinRules(10), col("n_chars"), col("doc_id") % 2)
    placements = packed.select("doc_id", "bin_id", "offset")
    assert_rows_equal(placements, [(1, 0, 0), (2, 0, 4), (3, 1, 0), (4, 1, 2)])


def test_keep_order_preserves_stored_row_order(spark, tmp_path):
    docs = documents(
        spark, {doc_id: generate_text(doc_id, 1 + doc_id // 9) for doc_id in range(300)}
    )
    path = str(tmp_path / "ordered")
    id_desc = desc("doc_id")
    docs.repartitionByRange(5, id_desc).sortWithinPartitions(id_desc).write.parquet(
        path
    )
    packed = pack_documents(
        spark.read.load(path), BinRules(40), shard_pieces=50, keep_order=True
    )
    placements = packed.select("doc_id", "copy", shiftright("bin_id", 32))
    assert_rows_equal(placements, [(299 - pos, pos, pos // 50) for pos in range(300)])


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, {})).count() == 0
