"""Tests for secret patterns (against Python regexes), Markov chains on held-out tokens, and redaction.

All credentials in this file are fake and for testing only.
"""

import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from beamsift.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_token_model,
    weakly_labelled_samples,
)
from beamsift.sources.tables import create_small_dataframe
from tests.llm.brute_force import find_secrets_by_pattern
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, physical_plan

# Fake credentials, for testing only.
HEX_TOKEN = "0a1b2c3d4e5f6a7b8c9d0e1f"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_TOKEN = "q7ZkP2vX9bLw4RtY8nMc3JhF6sDg"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        {seed: generate_text(seed, 300, ["aa", "bb"][seed % 2]) for seed in range(20)},
    )
    return train_token_model(weakly_labelled_samples(with_clashing_columns(docs)))


def test_pattern_spans_match_brute_force_on_synthetic_and_edge_cases(spark, model):
    texts = [
        "😀 é PassWord = 'hunter22' and api_key:\"abcde\" and APIKEY=abcdef",
        "secret: token : abcdefgh",
        "ſecret=abcdefgh toKen=abcdefgh token\n=abcdefgh",
        f"{HEX_TOKEN} {HEX_TOKEN[1:]} x{HEX_TOKEN}{HEX_TOKEN}x {HEX_TOKEN.upper()}",
        f"{ACCESS_KEY} {ACCESS_KEY[:-1]} AKIA{ACCESS_KEY}",
        f'token = "{HEX_TOKEN}" passwd={ACCESS_KEY}',
        f"é {HEX_TOKEN} token=a " * 700,
        f"{generate_text(1, 60_000)} {HEX_TOKEN}",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_TEXTS.items(),
        (0, texts[0]),
        (None, HEX_TOKEN),
    ]
    findings = find_secrets(with_clashing_columns(documents(spark, rows)), model)
    assert not re.search("Exchange|Python|Arrow", physical_plan(findings))
    pattern_matches = F.filter("secrets", lambda span: span.kind != "random")
    spans = findings.select("doc_id", pattern_matches).collect()
    assert_rows_equal(
        spans, [(doc_id, find_secrets_by_pattern(text)) for doc_id, text in rows]
    )


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = ["".join(rng.choices(alphabets[n % 2], k=32)) for n in range(200)]
    non_secrets = [
        "internationalization",
        "getUserAccountBalanceById",
        "MAX_CONNECTION_POOL_SIZE",
        "docs/reference/getting-started",
        "annual-report-2024",
        "4000123412341234",
        "-" * 40,
        *(
            "".join(generate_text(seed, 5, "bb").replace("ö", "o").split())
            for seed in range(100, 200)
        ),
    ]
    docs = documents(spark, enumerate(f"see {token}." for token in keys + non_secrets))
    spans = dict(find_secrets(docs, model).select("doc_id", "secrets").collect())
    assert sum(spans[n] == [("random", 4, 36)] for n in range(200)) >= 190
    assert [token for n, token in enumerate(non_secrets, start=200) if spans[n]] == []


def test_markov_chains_learn_from_provided_labels(spark):
    rows = [("abababab", True), ("aabbaabb", False)] * 20 + [
        (None, True),
        ("", False),
        ("b", None),
    ]
    model = train_token_model(
        create_small_dataframe(spark, rows, "sample string, is_random boolean")
    )
    scores = spark.range(1).select(
        *(model.score(lit(token)) for token in ("abab", "aabb"))
    )
    alternating_score, doubled_score = scores.first()
    assert alternating_score > 0 > doubled_score


def test_redacts_all_secret_spans_and_preserves_other_text(spark, model):
    cases = {
        f'é token = "{HEX_TOKEN}" 😀 {HIGH_ENTROPY_TOKEN}': 'é [REDACTED]" 😀 [REDACTED]',
        f"{ACCESS_KEY}\n{HEX_TOKEN}.": "[REDACTED]\n[REDACTED].",
        f"a {HEX_TOKEN}, " * 300: "a [REDACTED], " * 300,
        **{text: text for text in (generate_text(1, 100), "", None)},
    }
    docs = with_clashing_columns(documents(spark, enumerate(cases)))
    redacted = redact_secrets(docs, model)
    assert redacted.columns == docs.columns
    assert_rows_equal(redacted.select("doc_id", "text"), enumerate(cases.values()))


def test_empty_input_returns_no_rows_and_empty_model_falls_back_to_patterns(spark):
    empty_docs = documents(spark, {})
    empty_model = train_token_model(weakly_labelled_samples(empty_docs))
    assert find_secrets(empty_docs, empty_model).count() == 0
    findings = find_secrets(
        documents(spark, {1: f"{HIGH_ENTROPY_TOKEN} {HEX_TOKEN}"}), empty_model
    )
    assert findings.first().secrets == [("hex", 29, 53)]
