"""Test language identification on held-out documents and edge cases."""

import string

import pytest

from beamsift.llm.language_id import (
    FilterSettings,
    identify_languages,
    train_language_filters,
)
from tests.llm.support import SYLLABLES, documents, generate_text, with_clashing_columns


def make_corpus(seeds: range, n_words: int) -> list[tuple]:
    languages = [*SYLLABLES]
    lang_by_seed = {seed: languages[seed % 3] for seed in seeds}
    return [
        (seed, generate_text(seed, n_words, lang), lang)
        for seed, lang in lang_by_seed.items()
    ]


def collect_language_predictions(spark, rows, filters) -> list:
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, rows)), filters
    )
    return predictions_df.select("doc_id", "lang", "lang_pred", "score").collect()


@pytest.fixture(scope="module")
def filters(spark):
    mislabelled_row = (100, generate_text(100, 200, "cc"), "aa")
    invalid_rows = [
        (101, None, "xx"),
        (102, "123 !?", "yy"),
        (None, generate_text(1, 50), None),
    ]
    rows = [*make_corpus(range(60), 200), mislabelled_row, *invalid_rows]
    return train_language_filters(with_clashing_columns(documents(spark, rows)))


def test_identifies_short_held_out_texts_despite_label_noise(spark, filters):
    assert set(filters.languages) == set(SYLLABLES)
    predictions = collect_language_predictions(
        spark, make_corpus(range(200, 350), 3), filters
    )
    assert all(
        row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in predictions
    )


def test_handles_edge_cases_and_does_not_truncate_long_text(spark, filters):
    non_alphabetic = [None, "", " \n", "12 + 3 = 15 😀"]
    texts = [
        generate_text(1, 9, "cc").upper(),
        f"{generate_text(2, 5000)} {generate_text(3, 55_000, 'bb')}",
        "漢",
    ]
    rows = [*enumerate(non_alphabetic + texts), (None, texts[0]), (None, texts[0])]
    predictions = [
        row[2:] for row in collect_language_predictions(spark, rows, filters)
    ]
    assert predictions[:4] == [("und", 0)] * 4
    assert [language for language, _ in predictions[4:6]] == ["cc", "bb"]
    assert predictions[6][0] in SYLLABLES and predictions[6][1] == 0
    assert predictions[7] == predictions[8] == predictions[4]


def test_scores_correct_for_false_positives_in_saturated_filters(spark):
    undersized_settings = FilterSettings(slot_bits=10, hashes=1)
    filters = train_language_filters(
        documents(spark, make_corpus(range(30), 200)), undersized_settings
    )
    assert filters.false_positive_rates.min() > 0.3
    unknown_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    unknown_row, *known_rows = collect_language_predictions(
        spark, [(0, unknown_text), *make_corpus(range(50, 80), 40)], filters
    )
    assert unknown_row.score < 0.05
    assert all(row.lang_pred == row.lang and row.score > 0.8 for row in known_rows)


def test_supports_more_than_eight_languages_up_to_limit(spark):
    rows = [
        (n, f"{letter * 4} " * 5, letter)
        for n, letter in enumerate(string.ascii_lowercase)
    ]
    filters = train_language_filters(documents(spark, rows))
    assert all(
        row.lang_pred == row.lang
        for row in collect_language_predictions(spark, rows, filters)
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_filters(documents(spark, rows), FilterSettings(max_languages=25))


def test_empty_training_set_predicts_undetermined(spark):
    empty_filters = train_language_filters(documents(spark, {}))
    assert collect_language_predictions(spark, [], empty_filters) == []
    assert collect_language_predictions(spark, [(1, "some text")], empty_filters) == [
        (1, None, "und", 0)
    ]
