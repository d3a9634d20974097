"""Connected components of a graph with orderable node IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from wickline.operators.lookups import prepare_lookup_table
from wickline.sources.scratch import materialize, materialize_and_release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of an undirected edge list (`node`, `other`) to the minimum node of its component.

    The minimum nodes themselves get no row. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the number of edges never grows, and even a long chain
    needs only a logarithmic number of steps in practice.
    """
    edges = materialize(_canonicalize_edges(edges))
    while not _has_converged(edges):
        for step in (_large_star, _small_star):
            edges = materialize_and_release(edges, step(edges))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger node to its smaller one, dropping self-loops and duplicates."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.where(col("node") != col("other")).select(*endpoints).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.select(col("other").alias("node"), col("node").alias("other"))
    )


def _min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(least("node", F.min("other")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = prepare_lookup_table(
        _min_neighbour(_symmetrize_edges(edges)).withColumnRenamed("node", "other")
    )
    return (
        edges.join(min_neighbours, "other")
        .select("node", col("least").alias("other"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = edges.join(prepare_lookup_table(_min_neighbour(edges)), "node")
    return _canonicalize_edges(
        joined_df.select(explode(array("node", "other")), "least").toDF("node", "other")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return nodes.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty()
