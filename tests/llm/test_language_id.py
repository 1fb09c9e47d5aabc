"""Test language identification on held-out texts in three synthetic languages."""

import pytest

from chalkmart.llm.language_id import (
    MIN_MARGIN,
    LanguageDictionaries,
    drop_unidentified,
    identify_languages,
)
from tests.llm.support import (
    assert_colliding_columns_preserved,
    make_documents_df,
    edge_case_documents,
    get_executed_plan,
    random_text,
    with_colliding_columns,
)
from tests.support import collect_rows

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha",
    "bb": "sch ein keit ung be ge ch ä ver en",
    "cc": "ción que ar os ñ do ra mente ll es",
}


def make_labelled_rows(seeds, n_words):
    return [
        (seed, random_text(seed, n_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [(1, None, "dd"), (2, "12 34", "dd"), (3, "no label", None)]
    rows = [*make_labelled_rows(range(40), 200), *invalid_rows]
    return LanguageDictionaries.fit(
        with_colliding_columns(make_documents_df(spark, rows, "lang"))
    )


def test_identifies_short_and_long_held_out_texts(spark, dictionaries):
    rows = [
        *make_labelled_rows(range(100, 130), 12),
        *make_labelled_rows([200], 50_000),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, rows, "lang"), dictionaries
    )
    assert set(dictionaries.contents) == set(SYLLABLES)
    assert collect_rows(predictions_df, "lang_pred = lang", "rejected") == [
        (True, False)
    ] * len(rows)


def test_prediction_is_not_biased_towards_start_of_long_text(dictionaries):
    text = f"{random_text(1, 3000, SYLLABLES['aa'])} {random_text(2, 9000, SYLLABLES['cc'])}"
    assert dictionaries.guess(text)[0] == dictionaries.guess(text.upper())[0] == "cc"


def test_short_text_is_identified_above_min_margin(dictionaries):
    language, margin = dictionaries.guess("Que mente ardo.")
    assert language == "cc" and margin > MIN_MARGIN


def test_edge_cases_get_predictions_and_low_margins_are_rejected(spark, dictionaries):
    rows = [*edge_case_documents(), (50, "12 + 3 = 15"), (51, "日本語")]
    predictions_df = identify_languages(make_documents_df(spark, rows), dictionaries)
    predictions = {
        text: prediction
        for text, *prediction in collect_rows(predictions_df.drop("doc_id"))
    }
    assert predictions_df.count() == len(rows)
    assert all(0 <= score <= 1 for _, score, _ in predictions.values())
    assert (
        predictions[None]
        == predictions[""]
        == predictions["12 + 3 = 15"]
        == ["und", 0, True]
    )
    assert predictions["日本語"] == ["aa", 0, True]


def test_drops_rejected_rows_and_preserves_the_rest(spark, dictionaries):
    rows = [(1, random_text(100, 50, SYLLABLES["bb"])), (2, "日本語"), (3, None)]
    documents_df = with_colliding_columns(make_documents_df(spark, rows))
    identified_df = drop_unidentified(documents_df, dictionaries)
    assert get_executed_plan(identified_df).count("ArrowEvalPython") == 1
    assert collect_rows(identified_df, "doc_id") == [(1,)]
    assert_colliding_columns_preserved(identified_df)
    output_columns = ("lang_pred", "score", "rejected")
    assert_colliding_columns_preserved(
        identify_languages(documents_df, dictionaries), output_columns
    )


def test_single_language_is_scored_against_no_dictionary_baseline(dictionaries):
    single_language_model = LanguageDictionaries({"aa": dictionaries.contents["aa"]})
    assert single_language_model.guess(random_text(1, 10))[1] > 0.1
    assert single_language_model.guess("日本語") == ("aa", 0)


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_model = LanguageDictionaries.fit(make_documents_df(spark, [], "lang"))
    assert empty_model.guess("some words") == ("und", 0)
    assert identify_languages(make_documents_df(spark, []), empty_model).collect() == []


def test_fit_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        LanguageDictionaries.fit(
            make_documents_df(spark, make_labelled_rows(range(9), 9), "lang"),
            2,
            max_languages=2,
        )
