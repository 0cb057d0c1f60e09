"""Tests for base counts (checked against brute force), each quality rule, and cascade ordering."""

import re

from pyspark.sql.functions import col, lit, raise_error

from beamsift.llm.quality_rules import (
    apply_cascade,
    apply_quality_rules,
    order_rules,
    plan_cascade,
    standard_rules,
)
from tests.llm.brute_force import base_counts, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, physical_plan

CLEAN_TEXT = generate_text(1, 120)

# Synthetic low-quality texts, keyed by the single rule that each one violates.
LOW_QUALITY_TEXTS = {
    "word_length": " ".join(word * 3 for word in split_words(CLEAN_TEXT)),
    "symbols": CLEAN_TEXT.replace(" ", "$ ", 20),
    "duplicate_lines": "\nmenu\nmenu\n".join(CLEAN_TEXT.split("\n")),
    "capitals": CLEAN_TEXT.upper(),
    "digits": CLEAN_TEXT.replace(" ", "1234 "),
    "letterless_words": CLEAN_TEXT.replace(" ", " ---- ", 40),
    "bullet_lines": "- " + CLEAN_TEXT.replace("\n", "\n- "),
    "ellipsis_lines": CLEAN_TEXT.replace("\n", "...\n"),
    "placeholder_text": f"Lorem Ipsum {CLEAN_TEXT}",
}


def test_base_counts_match_brute_force_on_synthetic_and_edge_cases(spark):
    texts = [
        "a a a a",
        "a b c x a b c y a b",
        "one\none\n one\n\n \n \none\r\none",
        "#*$%&|<> @ 😀\xa0é",
        generate_text(2, 49),
        generate_text(2, 50),
        f"{generate_text(3, 50)} {generate_text(4, 25)} {generate_text(4, 25)}",
        f"{generate_text(3, 49)} {generate_text(4, 25)} {generate_text(4, 25)}",
        generate_text(5, 60_000),
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_TEXTS.items(),
        (0, texts[0]),
        (None, CLEAN_TEXT),
    ]
    result = apply_quality_rules(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_rows_equal(
        [row[:7] for row in result],
        [(doc_id, *base_counts(text)) for doc_id, text in rows],
    )
    assert all(row.kept != row.base_failed for row in result)


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    docs = documents(
        spark,
        enumerate(
            [CLEAN_TEXT, generate_text(2, 120, "cc"), *LOW_QUALITY_TEXTS.values()]
        ),
    )
    expected = [(0, None), (1, None), *enumerate(LOW_QUALITY_TEXTS, start=2)]
    for rules in (standard_rules(), dict(reversed(standard_rules().items()))):
        result = apply_cascade(docs, rules)
        assert_rows_equal(result.select("doc_id", "rejected_by"), expected)
        assert not re.search("Exchange|Python|Arrow", physical_plan(result))


def test_cascade_short_circuits_after_first_rejection(spark):
    rules = {
        "undecided": lit(None).cast("boolean"),
        "first": col("n_words") > 0,
        "second": raise_error("text").isNull(),
    }
    result = apply_cascade(documents(spark, {1: CLEAN_TEXT, 2: "short"}), rules)
    assert_rows_equal(
        result.select("doc_id", "rejected_by"), [(1, "first"), (2, "base")]
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    cost_seconds = {"dear": 10.0, "cheap": 1.0, "echo": 1.5, "rare": 1.0, "idle": 0.5}
    hit_counts = [({"dear"}, 30), ({"cheap", "echo"}, 20), ({"rare"}, 5), (set(), 45)]
    estimates = order_rules(cost_seconds, hit_counts)
    assert [estimate.name for estimate in estimates] == [
        "cheap",
        "rare",
        "dear",
        "idle",
        "echo",
    ]
    assert [estimate.rejection for estimate in estimates] == [
        20 / 100,
        5 / 80,
        30 / 75,
        0,
        0,
    ]


def test_plan_cascade_puts_most_selective_rule_first(spark):
    docs = documents(
        spark, enumerate([CLEAN_TEXT, LOW_QUALITY_TEXTS["capitals"]] * 100)
    )
    first, *others = plan_cascade(docs, standard_rules(), sample_size=50)
    assert first.name == "capitals" and 0.3 < first.rejection < 0.7
    assert [estimate.rejection for estimate in others] == [0] * 8


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, {})).count() == 0
