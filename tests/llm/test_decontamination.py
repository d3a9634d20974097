"""Test that winnowing finds exactly the same overlaps as a brute-force comparison of all windows."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_column, collect_records
from wickline.llm.decontamination import benchmark_overlap, drop_contaminated, winnow
from wickline.llm.text import hash_ngrams
from wickline.session import create_small_dataframe


def split(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(
    texts: list, items: dict, window: int = 10
) -> list[tuple[int, set[int], list]]:
    """Return the word count, matched word positions and matched benchmark item ids for each text."""
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in items.items():
        tokens = split(item_text)
        for i in range(max(len(tokens) - window, 0) + 1) if tokens else ():
            ngram_index.setdefault(tokens[i : i + window], set()).add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for tokens in map(split, texts):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(tokens) - n + 1)
            if tokens[i : i + n] in ngram_index
        ]
        hits = {position for i, n in matches for position in range(i, i + n)}
        results.append(
            (
                len(tokens),
                hits,
                sorted(
                    {
                        item_id
                        for i, n in matches
                        for item_id in ngram_index[tokens[i : i + n]]
                    }
                ),
            )
        )
    return results


def create_benchmark_df(spark, items: dict):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items.items()]
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 8),
    st.integers(1, 8),
    st.integers(0, 30),
)
def test_winnow_selects_min_ngram_hash_per_window(values, window, gram, boundary):
    hashes = np.array(values, np.uint64)
    text_ids = (np.arange(len(values)) >= boundary).astype(int)
    fingerprints = zip(*winnow(hashes, text_ids, window, gram))
    actual = [
        (i, min_hash)
        for min_hash, start, n_windows in fingerprints
        for i in range(start, start + n_windows)
    ]
    window_starts = [
        i
        for i in range(len(values) - window + 1)
        if text_ids[i] == text_ids[i + window - 1]
    ]
    assert actual == [
        (i, hash_ngrams(hashes[i : i + window], min(gram, window)).min())
        for i in window_starts
    ]


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (4, 1)])
def test_overlap_matches_brute_force_on_small_vocabulary(
    spark, as_if_huge, window, gram
):
    rng = random.Random(window)

    def make_text(length: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "É"]) + rng.choice([" ", "_", ",\n"])
            for _ in range(length)
        )

    items = {
        i: make_text(length) for i, length in enumerate([0, 5, 7, 9, 10, 11, 40, 200])
    } | {20: None, 21: "Solo"}
    items[22] = items[6]
    texts = [make_text(rng.randint(0, 150)) for _ in range(60)]
    texts += [f"x {items[6][20:]} y {items[4]}", "a " * 50, "solo", "solos", items[7]]
    actual = collect_records(
        benchmark_overlap(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, items),
            window,
            gram,
        ),
        "doc_id",
    )
    for row, (n_words, hits, item_ids) in zip(
        actual, brute_force_overlap(texts, items, window), strict=True
    ):
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hits),
            item_ids,
        )
        assert [
            i for span in row["spans"] for i in range(span["start"], span["end"])
        ] == sorted(hits)
        assert row["contaminated"] == bool(hits)


def test_detects_ten_word_but_not_nine_word_overlap_at_end_of_long_text(spark):
    item_words = [f"w{i}" for i in range(30)]
    filler = " ".join(words(random.Random(0), 400_000))
    docs = create_documents_df(
        spark,
        [
            f"{filler} {' '.join(item_words[7:17])}",
            f"{filler} {' '.join(item_words[7:16])}",
        ],
    )
    overlap_df = benchmark_overlap(
        docs, create_benchmark_df(spark, {1: " ".join(item_words)})
    )
    assert collect_column(overlap_df, "spans", "doc_id") == [
        [{"start": 400_000, "end": 400_010}],
        [],
    ]


def test_filters_edge_case_rows_by_text_and_preserves_columns(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_rows("a leaked answer"))
    )
    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, {None: "Leaked answer!"})
    )
    assert clean_df.columns == docs.columns
    assert collect_column(clean_df, "text", "doc_id") == [
        None,
        "",
        " \n\t",
        "another text",
        None,
    ]


def test_empty_tables(spark):
    (row,) = collect_records(
        benchmark_overlap(
            create_documents_df(spark, ["two words"]), create_benchmark_df(spark, {})
        )
    )
    assert (row["n_words"], row["n_hit"], row["item_ids"], row["contaminated"]) == (
        2,
        0,
        [],
        False,
    )
    assert (
        benchmark_overlap(
            create_documents_df(spark, []), create_benchmark_df(spark, {1: "word"})
        ).count()
        == 0
    )
