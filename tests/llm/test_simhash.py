"""Test SimHash fingerprints and near-duplicate groups against a bit-by-bit reference and an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_column, collect_records
from wickline.llm import gray_index
from wickline.llm.simhash import drop_near_duplicates, find_near_duplicates
from wickline.session import create_small_dataframe


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def brute_force_edges(fingerprints: list[int], max_distance: int = 4) -> list:
    codes = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    return np.argwhere(
        np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    ).tolist()


def make_clustered_codes(rng: random.Random, count: int) -> list[int]:
    """Generate 64-bit codes: random walks flipping a few bits per step, a dense cluster, and signed boundary values."""
    codes = [0, 2**63, 2**63 - 1, 2**64 - 1]
    centre = rng.getrandbits(64)
    for _ in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        codes.append(
            rng.choice(
                [codes[-1] ^ flip_mask] * 5 + [centre ^ flip_mask, rng.getrandbits(64)]
            )
        )
    return sorted({code - 2**64 * (code >= 2**63) for code in codes})


@pytest.mark.parametrize(
    ("distance", "page_size", "chance_group"), [(4, 4096, 256), (4, 3, 256), (7, 50, 1)]
)
def test_index_connected_components_match_brute_force(
    spark, monkeypatch, distance, page_size, chance_group
):
    monkeypatch.setattr(gray_index, "CHANCE_GROUP", chance_group)
    codes = make_clustered_codes(random.Random(page_size), 900)
    fingerprints_df = create_small_dataframe(
        spark, [{"fingerprint": code} for code in codes], "fingerprint bigint"
    )
    edges = gray_index.find_spanning_edges(
        fingerprints_df, distance, page_size
    ).collect()
    expected = reference_connected_components(
        codes, [(codes[a], codes[b]) for a, b in brute_force_edges(codes, distance)]
    )
    assert reference_connected_components(codes, edges) == expected
    assert 50 < len(set(expected.values())) < 700


def test_bit_permutation_count_grows_with_corpus_size():
    permutation_sets = [
        gray_index.build_bit_permutations(4, size)
        for size in (10**5, 10**8, 3 * 10**10)
    ]
    assert [len(permutations) for permutations in permutation_sets] == [5, 15, 35]
    assert all(
        sorted(bit for field in permutation.fields for bit in field) == list(range(64))
        for permutation in permutation_sets[-1]
    )


def test_near_duplicates_match_brute_force(spark, as_if_huge):
    rng = random.Random(1)
    texts = [None, "", " \x0b", "One", "one  TWO\tthree", "É é x\x1cy a b", "a b " * 40]
    texts.append(" ".join(words(rng, 300_000)))
    for _ in range(12):
        mutated_words = words(rng, 400)
        for _ in range(8):
            mutated_words[rng.randrange(400)] = "changed"
            texts += [" ".join(mutated_words)] * rng.randint(1, 2)
    rng.shuffle(texts)
    actual = collect_records(
        find_near_duplicates(create_documents_df(spark, texts)), "doc_id"
    )
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_connected_components(
        range(len(texts)), brute_force_edges(fingerprints)
    )
    assert [row["fingerprint"] % 2**64 for row in actual] == fingerprints
    assert [(row["component_id"], row["is_first"]) for row in actual] == [
        (root, doc_id == root) for doc_id, root in components.items()
    ]
    assert len(set(components.values())) < len(set(fingerprints))


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *make_edge_case_rows("the same text"),
                {"doc_id": None, "text": "nameless"},
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (9000, None),
        (9003, "another text"),
        (9003, "the same text"),
        (None, "nameless"),
    ]
    assert [
        (row["doc_id"], row["text"])
        for row in collect_records(deduplicated_df, "doc_id", "text")
    ] == expected


def test_empty_table_has_no_groups(spark):
    assert (
        collect_column(
            drop_near_duplicates(create_documents_df(spark, [])), "doc_id", "doc_id"
        )
        == []
    )
