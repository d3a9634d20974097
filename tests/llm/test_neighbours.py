"""Tests for HNSW search, compared with brute-force inner product search."""

import math

import numpy as np
import pytest

from tests.llm.made_up_corpus import with_conflicting_columns
from tests.support import collect_records
from wickline.llm.hnsw import HnswGraph, scale_to_float32
from wickline.llm.neighbours import (
    BUILD_BEAM_WIDTH,
    DEGREE,
    SEARCH_BEAM_WIDTH,
    build_index,
    exact_search,
    compute_recall,
    search_index,
)
from wickline.session import create_small_dataframe
from wickline.sources.scratch import materialize


def vectors(spark, rows):
    records = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows]
    return with_conflicting_columns(
        create_small_dataframe(spark, records, "vec_id bigint, embedding array<float>")
    )


def collect_neighbours(neighbours_df) -> dict[int, list[int]]:
    neighbours_by_query: dict[int, list[int]] = {}
    for row in collect_records(neighbours_df, "query_id", "rank"):
        neighbours_by_query.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(neighbours_by_query[row["query_id"]])
    return neighbours_by_query


def brute_force_knn(matrix: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (matrix.astype(float) * matrix[query_id]).sum(axis=1)
    return [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven norms", "clusters", "a third near copies"]
)
def test_hnsw_recall_is_at_least_95_percent(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2400, 48))
    if shape == "clusters":
        points = points / 5 + points[rng.integers(0, 30, len(points))]
    if shape == "a third near copies":
        points[::3] = points[::3] / 20 + points[1]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points = scale_to_float32(
        points
        * (rng.lognormal(size=(len(points), 1)) if shape == "uneven norms" else 1)
    )
    graph = HnswGraph.from_flat(
        points, HnswGraph.build(points, DEGREE, BUILD_BEAM_WIDTH).flat_links(), DEGREE
    )
    assert [len(layer) for layer in graph.layers] == [2400, 100, 5, 1]
    approx_ids = graph.search(points[-200:], SEARCH_BEAM_WIDTH)[:, :20]
    exact_ids = np.argsort(-points[-200:] @ points.T)[:, :20]
    assert (
        np.mean(
            [
                len(set(actual) & set(expected))
                for actual, expected in zip(approx_ids, exact_ids)
            ]
        )
        >= 0.95 * 20
    )


def test_merges_shards_and_query_blocks_into_global_top_k(spark):
    matrix = np.random.default_rng(1).normal(size=(1500, 24)).astype(np.float32)
    matrix[::3] = matrix[0]
    vectors_df = vectors(spark, enumerate(matrix))
    index_df = materialize(build_index(vectors_df, shard_rows=400))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    assert sorted(
        vec_id for row in collect_records(index_df) for vec_id in row["ids"]
    ) == list(range(1500))
    approx_df, exact_df = (
        materialize(find(index_df, queries_df, 20, block_queries=30))
        for find in (search_index, exact_search)
    )
    assert collect_neighbours(exact_df) == {
        query_id: brute_force_knn(matrix, query_id, 20)
        for query_id in range(0, 1500, 20)
    }
    assert compute_recall(approx_df, exact_df) > 0.99 and compute_recall(
        approx_df.where("rank <= 10"), exact_df
    ) == pytest.approx(0.5, abs=0.01)
    assert collect_neighbours(approx_df)[0] == list(range(3, 63, 3))
    for row in collect_records(approx_df):
        inner_product = matrix[row["query_id"]].astype(float) @ matrix[row["vec_id"]]
        assert row["score"] == pytest.approx(inner_product, rel=1e-13)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [3e38, 1]),
        (2, [3e38, 1]),
        (3, [-1, 0]),
        (4, [0, 1e-40]),
        (5, [0, 2]),
        (6, [1, 1, 1]),
    ]
    invalid_embeddings = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    vectors_df = vectors(
        spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_embeddings, 10)]
    )
    neighbours_by_query = collect_neighbours(
        search_index(materialize(build_index(vectors_df)), vectors_df, 20)
    )
    assert neighbours_by_query == {
        1: [2, 4, 5, 3],
        2: [1, 5, 4, 3],
        3: [4, 5, 1, 2],
        4: [5, 2, 1, 3],
        5: [2, 4, 1, 3],
    }


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = vectors(spark, [])
    single_vector_df = vectors(spark, [(0, [1.0])])
    assert (
        search_index(materialize(build_index(empty_df)), single_vector_df, 5).count()
        == 0
    )
    assert (
        search_index(materialize(build_index(single_vector_df)), empty_df, 5).count()
        == 0
    )
