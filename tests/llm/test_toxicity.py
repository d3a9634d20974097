"""Tests for fuzzy lexicon matching against a reference edit distance, and for toxicity scoring. All insults are synthetic."""

import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import collect_column
from wickline.llm.lexicon import Lexicon, allowed_edits
from wickline.llm.text import TextBlock
from wickline.llm.toxicity import THRESHOLD, fit_toxicity_model

INSULTS = ["grobnik", "zuffhead", "quagbag"]


@cache
def distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    costs = [
        distance(left[1:], right[1:]) + (left[0] != right[0]),
        distance(left[1:], right) + 1,
    ]
    if len(left) > 1 and left[1::-1] == right[:2]:
        costs.append(distance(left[2:], right[2:]) + 1)
    return min(*costs, distance(left, right[1:]) + 1)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=12, unique=True),
    st.lists(
        st.text("abéc𝄞", min_size=1, max_size=10)
        | st.text("abé", min_size=3, max_size=9),
        max_size=30,
    ),
    st.integers(0, 2),
)
def test_lexicon_finds_nearest_term(terms, query_words, max_edits):
    block = TextBlock.of_characters([" ".join(query_words)])
    spans = block.words(~block.test(np.char.isspace))
    term_indices, edits = Lexicon(terms, max_edits).nearest(
        block.units, spans.starts, spans.ends
    )
    for word, term_index, n_edits in zip(query_words, term_indices, edits, strict=True):
        candidates = [(distance(word, term), index) for index, term in enumerate(terms)]
        allowed = [
            (dist, index)
            for dist, index in candidates
            if dist <= allowed_edits(terms[index], max_edits)
        ]
        assert (n_edits, term_index) == min(allowed) if allowed else term_index == -1


def test_stem_matches_any_suffix_but_not_misspellings():
    block = TextBlock.of_characters(["grob grobs grobbing gro grub"])
    spans = block.words(block.test(np.char.isalpha))
    assert Lexicon(["grob*"]).nearest(block.units, spans.starts, spans.ends)[
        0
    ].tolist() == [0, 0, 0, -1, -1]


@pytest.fixture(scope="module")
def corpus() -> tuple[list[str], list[int]]:
    rng = random.Random(0)
    labels = [int(rng.random() < 0.2) for _ in range(400)]
    token_lists = [
        words(rng, rng.randint(5, 80))
        + rng.choices(INSULTS, k=label * rng.randint(1, 3))
        for label in labels
    ]
    return [" ".join(rng.sample(tokens, len(tokens))) for tokens in token_lists], labels


@pytest.fixture(scope="module")
def model(spark, corpus):
    # "quagbog" is a benign word that is one edit away from an insult.
    texts = [
        text + " quagbog" * (doc_id % 7 == 0) for doc_id, text in enumerate(corpus[0])
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*texts, *make_edge_case_rows("unlabelled")])
    )
    return fit_toxicity_model(
        docs_df, create_labels_df(spark, "toxic", [*corpus[1][:300], None])
    )


def score_texts(spark, model, texts: list) -> list[float]:
    return collect_column(
        create_documents_df(spark, texts).withColumn("score", model.score()),
        "score",
        "doc_id",
    )


def test_classifies_held_out_documents(spark, corpus, model):
    assert [
        score >= THRESHOLD for score in score_texts(spark, model, corpus[0][300:])
    ] == corpus[1][300:]


def test_flags_misspelled_insults_but_not_benign_words(spark, model):
    spellings = [
        "GROBNIK!",
        "gr0bnik",
        "grobnk",
        "grobbnik",
        "gorbnik",
        "gr*bnik",
        "quagbog",
        "grabnak",
    ]
    scores = score_texts(spark, model, [f"you {spelling}" for spelling in spellings])
    assert [score >= THRESHOLD for score in scores] == [True] * 6 + [False] * 2


def test_quoted_and_reported_insults_score_lower_than_direct_abuse(spark, model):
    texts = [
        "so you are a grobnik",
        "so it is a grobnik",
        "somebody called it a grobnik",
    ]
    texts += [
        'so "you are a grobnik"',
        "so «you are a grobnik»",
        "> so you are a grobnik",
        '"so" it is a grobnik "',
    ]
    targeted, plain, reported, *quoted, after_quote = score_texts(spark, model, texts)
    assert targeted > plain == after_quote > THRESHOLD > max(quoted)
    assert plain > reported > max(quoted)


def test_texts_are_scored_independently_without_truncation(spark, model):
    long_text = prose(random.Random(1), 300_000)
    texts = [
        None,
        "",
        long_text,
        long_text + " grobnik" * 3000,
        "you said",
        "grobnik",
        "you said",
    ]
    scores = collect_column(
        create_documents_df(spark, texts, 1).withColumn("score", model.score()),
        "score",
        "doc_id",
    )
    assert scores[0] == scores[1] <= scores[2] < 0.01 and scores[3] > THRESHOLD
    assert [scores[5]] == score_texts(spark, model, ["grobnik"])


def test_abuse_never_lowers_score_when_isolated_insults_are_labelled_non_toxic(
    spark, corpus
):
    rng = random.Random(2)
    negative_examples = [f"{prose(rng, 200)} {insult}" for insult in INSULTS * 4]
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, corpus[0] + negative_examples),
        create_labels_df(spark, "toxic", corpus[1] + [0] * 12),
    )
    long_text = prose(rng, 20_000)
    suffixes = ["it is", 'a "grobnik"', "a grobnik", "you grobnik"]
    clean, quoted, plain, targeted = score_texts(
        spark, fitted_model, [f"{long_text} {suffix}" for suffix in suffixes]
    )
    assert clean < quoted < plain < targeted


def test_benign_words_in_toxic_near_duplicates_are_not_flagged(spark, corpus):
    near_duplicates = [f"{corpus[0][0]} grobnik teapot {i}" for i in range(200)]
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, corpus[0] + near_duplicates),
        create_labels_df(spark, "toxic", corpus[1] + [1] * 200),
    )
    assert [
        score >= THRESHOLD
        for score in score_texts(spark, fitted_model, ["you teapot", "you grobnik"])
    ] == [False, True]


@pytest.mark.parametrize("known", [[], ["Grobnik"]])
def test_flags_only_known_terms_without_labels(spark, known):
    fitted_model = fit_toxicity_model(
        create_documents_df(spark, []),
        create_labels_df(spark, "toxic", []),
        known_terms=known,
    )
    assert [
        score >= THRESHOLD
        for score in score_texts(spark, fitted_model, ["you gr0bnik", "you"])
    ] == [bool(known), False]
