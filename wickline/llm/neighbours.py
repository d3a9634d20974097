"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging the results.

Vectors are hash-partitioned by id, so shards stay balanced regardless of the data distribution and duplicate vectors
are spread across shards. The index is a regular table with one row per shard and can be written and read like any
other. Every query batch is searched against every shard, so search cost scales with queries times shards.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from wickline.llm.hnsw import HnswGraph, scale_to_float32
from wickline.llm.text import offsets, lengths_to_run_ids, concat_ranges

SHARD_ROWS = 8192
QUERY_BATCH_SIZE = 4096
DEGREE = 24
BUILD_BEAM_WIDTH = 64
SEARCH_BEAM_WIDTH = 96
# Each distinct vector in a shard is one graph node. The ids of node i are `ids[first_ids[i]:first_ids[i + 1]]`.
INDEX_SCHEMA = (
    "dimensions int, shard int, degree int, vectors array<double>, first_ids array<bigint>, ids array<bigint>, "
    "links array<int>"
)

# Takes a shard's index row, its vectors and the query vectors; returns the same number of candidate nodes per query.
CandidateFinder = Callable[[dict[str, pa.Scalar], np.ndarray, np.ndarray], np.ndarray]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return `vec_id`, `embedding` and `dimensions` for rows with a non-null id and a finite, non-zero vector."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = vectors.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid_df.select(
        col("vec_id").cast("bigint"), "embedding", size("embedding").alias("dimensions")
    )


def _hash_bucket(n_buckets: int, salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), lit(n_buckets)).cast("int")


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(rows), -1)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    max_vector = F.max(struct("dimensions", "embedding")).alias("vector")
    return (
        filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(max_vector)
        .select("vec_id", "vector.*")
    )


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Index the rows that pass `filter_valid_vectors` in shards of about `shard_rows` rows; see `INDEX_SCHEMA`.

    Persist the index before searching it. Larger shards make searches cheaper but need a wider search beam. Vectors of
    different dimensions go into separate shards. Rows are deduplicated by id, and the build is deterministic.
    """
    if degree < 2:
        raise ValueError("The degree must be at least 2")

    def build_shard(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        unique_vectors, inverse = np.unique(
            _to_embedding_matrix(rows), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        node_vectors = unique_vectors[permutation]
        node_ids = np.argsort(permutation)[inverse]
        columns = {
            "degree": np.int32([degree]),
            "vectors": [node_vectors.ravel()],
            "first_ids": [offsets(np.bincount(node_ids))],
            "ids": [ids[np.lexsort((ids, node_ids))]],
            "links": [
                HnswGraph.build(
                    scale_to_float32(node_vectors), degree, beam
                ).flat_links()
            ],
        }
        return pa.table(
            {"dimensions": rows["dimensions"][:1], "shard": rows["shard"][:1]} | columns
        )

    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    sharded_df = (
        _deduplicate_by_id(vectors)
        .withColumn("shard", _hash_bucket(n_shards, "shard"))
        .repartitionById(n_shards, "shard")
    )
    return sharded_df.groupBy("shard", "dimensions").applyInArrow(
        build_shard, INDEX_SCHEMA
    )


def _search_shard(
    shard: dict[str, pa.Scalar],
    queries: pa.Table,
    find_candidates: CandidateFinder,
    k: int,
) -> pa.Table:
    """Return the top `k` rows per query, reranking the nodes from `find_candidates` by exact score."""
    query_vectors = _to_embedding_matrix(queries)
    query_ids = queries["vec_id"].to_numpy()
    node_vectors, id_offsets, ids = (
        shard[name].values.to_numpy() for name in ("vectors", "first_ids", "ids")
    )
    node_vectors = node_vectors.reshape(-1, query_vectors.shape[1])
    nodes = find_candidates(shard, node_vectors, query_vectors)
    # Sum in a fixed order so that identical vectors get identical floating-point scores across shards.
    scores = np.zeros(nodes.shape)
    for node_components, query_components in zip(
        node_vectors.T.copy(), query_vectors.T
    ):
        scores += node_components[nodes] * query_components[:, None]

    # Ties are broken by smallest id, so only each node's first k + 1 ids are needed (one may be the query's own id).
    ids_per_node = np.minimum(np.diff(id_offsets), k + 1)[nodes.ravel()]
    flat_idx = lengths_to_run_ids(ids_per_node)
    query_idx = flat_idx // nodes.shape[1]
    hit_ids = ids[concat_ranges(id_offsets[nodes.ravel()], ids_per_node)]
    hit_scores = scores.ravel()[flat_idx]
    order = np.lexsort((hit_ids, -hit_scores, query_idx))
    order = order[hit_ids[order] != query_ids[query_idx[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": hit_ids[top_k],
            "score": hit_scores[top_k],
        }
    )


def _search_and_merge_shards(
    index: DataFrame,
    queries: DataFrame,
    find_candidates: CandidateFinder,
    k: int,
    block_queries: int,
) -> DataFrame:
    def search_cogroup(shards: pa.Table, query_batch: pa.Table) -> pa.Table:
        if not len(shards) or not len(query_batch):
            return pa.table(
                {
                    "query_id": np.int64([]),
                    "vec_id": np.int64([]),
                    "score": np.float64([]),
                }
            )
        shard = {name: shards[name][0] for name in shards.column_names}
        chunks = (
            query_batch.slice(start, 512) for start in range(0, len(query_batch), 512)
        )
        return pa.concat_tables(
            _search_shard(shard, chunk, find_candidates, k) for chunk in chunks
        )

    def replicate_and_group(
        df: DataFrame, replica_col: str, n_replicas: int
    ) -> GroupedData:
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        partition_id = (
            col("block").cast("bigint") * n_shards + col("shard")
        ) % n_partitions
        partitioned_df = replicated_df.withColumn(
            "task", partition_id.cast("int")
        ).repartitionById(n_partitions, "task")
        return partitioned_df.groupBy("task", "shard", "block", "dimensions")

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_batches = max(math.ceil(queries.count() / block_queries), 1)
    n_partitions = min(
        n_shards * n_batches,
        max(n_shards, 16 * index.sparkSession.sparkContext.defaultParallelism),
    )
    batches_df = _deduplicate_by_id(queries).withColumn(
        "block", _hash_bucket(n_batches, "block")
    )
    cogrouped = replicate_and_group(index, "block", n_batches).cogroup(
        replicate_and_group(batches_df, "shard", n_shards)
    )
    candidates_df = cogrouped.applyInArrow(
        search_cogroup, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM_WIDTH,
    block_queries: int = QUERY_BATCH_SIZE,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Queries must also pass `filter_valid_vectors`. Each is searched against the indexed vectors of the same dimension,
    excluding its own id. If fewer than `k` are eligible, all are returned; if none are, the query produces no rows.
    Ties are broken by smallest id.
    """

    def search_hnsw(
        shard: dict[str, pa.Scalar], node_vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        graph = HnswGraph.from_flat(
            scale_to_float32(node_vectors),
            shard["links"].values.to_numpy(),
            shard["degree"].as_py(),
        )
        return graph.search(scale_to_float32(query_vectors, axis=1), max(beam, k + 1))

    return _search_and_merge_shards(index, queries, search_hnsw, k, block_queries)


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = QUERY_BATCH_SIZE
) -> DataFrame:
    """Return the exact results that `search_index` approximates, by comparing every query with every indexed vector."""

    def search_brute_force(
        shard: dict[str, pa.Scalar], node_vectors: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        id_order = np.argsort(
            shard["ids"].values.to_numpy()[shard["first_ids"].values.to_numpy()[:-1]]
        )
        return id_order[
            np.argsort(
                -(query_vectors @ node_vectors[id_order].T), axis=1, kind="stable"
            )[:, : k + 1]
        ]

    return _search_and_merge_shards(
        index, queries, search_brute_force, k, block_queries
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of `exact_search` results also found by `search_index`, or 1 if `exact_df` is empty."""
    joined_df = exact_df.select("query_id", "vec_id").join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    n_found, n_exact = joined_df.agg(count("rank"), count("*")).first()
    return n_found / n_exact if n_exact else 1.0
