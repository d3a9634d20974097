"""Test the quality classifier against reference Gaussian formulas, and on held-out prose and synthetic junk."""

import random

import numpy as np
import pytest

from tests.llm.made_up_corpus import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_column
from wickline.llm.quality import (
    RATIO_FEATURES,
    SIZE_FEATURES,
    drop_low_quality,
    fit_quality_model,
    aggregate_moment_rows,
    compute_text_statistics,
)


def junk(rng: random.Random, count: int) -> str:
    word_list = words(rng, count)
    return rng.choice(
        [
            " | ".join(word_list),
            "!! ".join(word_list).upper(),
            "### ".join(word_list),
            f"{word_list[0]} " * count,
        ]
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[str], list[int]]:
    rng = random.Random(0)
    labels = [int(rng.random() < 0.8) for _ in range(400)]
    return [
        (prose if label else junk)(rng, rng.randint(30, 500)) for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts, labels = corpus
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts, *make_edge_case_rows("unlabelled")])
    )
    return fit_quality_model(
        docs,
        create_labels_df(spark, "quality", [*labels[:300], None, 7]),
        pooling=0.2,
        ridge=0.01,
    )


def test_text_statistics_match_hand_computed_values():
    empty_stats, stats = compute_text_statistics(
        [b"", "Aé b, c#1\nAé b, c#1\n\nlonger".encode()]
    )
    assert not empty_stats.any()
    assert dict(zip(SIZE_FEATURES, np.expm1(stats))) == pytest.approx(
        {"words": 7, "word_length": 20 / 7, "line_words": 7 / 3}
    )
    char_ratios = {
        "letters": 14 / 20,
        "capitals": 0.1,
        "digits": 0.1,
        "punctuation": 0.1,
        "symbols": 0.1,
    }
    repetition_ratios = {
        "top_word": 1 / 47,
        "repeated_words": 3 / 47,
        "repeated_trigrams": 1 / 47,
        "repeated_lines": 1 / 11,
    }
    assert dict(zip(RATIO_FEATURES, stats[len(SIZE_FEATURES) :] ** 2)) == pytest.approx(
        char_ratios | repetition_ratios | {"short_words": 6 / 7}
    )


def test_log_odds_match_reference_formula(corpus, model):
    statistics = compute_text_statistics([text.encode() for text in corpus[0]])
    rows_by_class = [
        statistics[:300][np.array(corpus[1][:300]) == label] for label in (0, 1)
    ]
    pooled_covariance = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in rows_by_class) / 300
    )

    def log_density(rows: np.ndarray) -> np.ndarray:
        covariance = (
            0.8 * np.cov(rows.T, bias=True)
            + 0.2 * pooled_covariance
            + 0.01 * np.eye(rows.shape[1])
        )
        deviations = statistics - rows.mean(axis=0)
        mahalanobis = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        return (
            np.log(len(rows) + 1) - (np.linalg.slogdet(covariance)[1] + mahalanobis) / 2
        )

    log_odds = model.good.log_density(statistics) - model.junk.log_density(statistics)
    np.testing.assert_allclose(
        log_odds,
        log_density(rows_by_class[1]) - log_density(rows_by_class[0]),
        atol=1e-6,
    )


def test_drops_held_out_junk_and_keeps_prose(spark, corpus, model):
    docs = with_conflicting_columns(create_documents_df(spark, corpus[0])).where(
        "doc_id >= 300"
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_column(filtered_df, "doc_id", "doc_id") == [
        doc_id for doc_id in range(300, 400) if corpus[1][doc_id]
    ]


def test_scores_every_row_independently_using_full_text(spark, model):
    good_text = prose(random.Random(1), 300)
    texts = [None, "", good_text, good_text + " spam" * 500_000, good_text]
    scores = collect_column(
        create_documents_df(spark, texts).withColumn("score", model.score()),
        "score",
        "doc_id",
    )
    assert 0 <= scores[0] == scores[1] <= 1 and scores[3] < 0.3 < scores[2] == scores[4]


@pytest.mark.parametrize(
    ("texts", "labels", "score"), [([], [], 0.5), (["a", "b"], [1, 1], 0.75)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, texts, labels, score):
    fitted_model = fit_quality_model(
        create_documents_df(spark, texts), create_labels_df(spark, "quality", labels)
    )
    assert create_documents_df(spark, ["anything"]).select(
        fitted_model.score()
    ).first()[0] == pytest.approx(score)


def test_fit_computes_statistics_only_once(spark, capsys):
    aggregate_moment_rows(
        create_documents_df(spark, ["ka lo", "mi"]),
        create_labels_df(spark, "label", [0, 1]),
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
