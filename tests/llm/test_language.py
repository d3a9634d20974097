"""Test language identification on synthetic languages, where related languages share most of their syllables."""

import random

import numpy as np
import pytest

from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column
from wickline.llm.language import fit_language_model, fit_svm, extract_ngram_features

NORTH = "sk ve hjo den er og til ne".split()
SOUTH = "la ci do ra que mi es tu".split()
LANGUAGES = {
    "da": [*NORTH, "æg", "øj"],
    "no": [*NORTH, "kk", "øy"],
    "sv": [*NORTH, "ck", "ör"],
    "es": [*SOUTH, "ña", "ll"],
    "pt": [*SOUTH, "ão", "lh"],
    "xx": "жи ко ны да".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        {"text": prose(rng, rng.randint(5, 150), LANGUAGES[lang]), "lang": lang}
        for lang in [*LANGUAGES] * 60
    ]
    rows += [*make_edge_case_rows("no language"), {"text": None, "lang": "da"}]
    return fit_language_model(
        with_conflicting_columns(create_documents_df(spark, rows)), per_language=50
    )


def predict_languages(spark, model, texts: list) -> list[dict]:
    return collect_column(
        create_documents_df(spark, texts).withColumn("found", model.predict()),
        "found",
        "doc_id",
    )


def test_predicts_family_and_language_of_held_out_texts(spark, model):
    rng = random.Random(1)
    expected_langs = [*LANGUAGES] * 30
    predictions = predict_languages(
        spark, model, [prose(rng, 60, LANGUAGES[lang]) for lang in expected_langs]
    )
    assert [row["family"] for row in predictions] == (
        ["germanic"] * 3 + ["romance"] * 2 + ["xx"]
    ) * 30
    assert [row["lang"] for row in predictions] == expected_langs
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(2)
    mixed_text = prose(rng, 3000, LANGUAGES["es"]) + prose(
        rng, 300_000, LANGUAGES["sv"]
    )
    long_text, single_letter, *no_letters = predict_languages(
        spark, model, [mixed_text, "語", None, "", "12 + ² = _ !"]
    )
    assert long_text["lang"] == "sv" and single_letter["lang"] in LANGUAGES
    assert no_letters == [{"family": "und", "lang": "und", "score": 0.0}] * 3


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = ["one", "", "Two words", "é"]
    np.testing.assert_array_equal(
        extract_ngram_features(texts),
        np.vstack([extract_ngram_features([text]) for text in texts]),
    )


def test_svm_converges_to_objective_minimum():
    rng = np.random.default_rng(0)
    labels = np.array([1, -1] * 30)
    features = (rng.normal(size=(60, 5)) + labels[:, None] / 2).astype(np.float32) / 3
    weights = fit_svm(features, labels, cost=2.0, epochs=200)
    slack = np.maximum(1 - labels * (features @ weights), 0)
    np.testing.assert_allclose(
        weights, 2 * 2.0 * (slack * labels) @ features, atol=1e-3
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([{"text": "ord", "lang": "da"}], "da")]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    assert (
        predict_languages(
            spark, fit_language_model(create_documents_df(spark, rows)), ["anything"]
        )[0]["lang"]
        == expected
    )
