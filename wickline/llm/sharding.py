"""Co-locate linked documents in evenly sized shards using balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start evenly distributed. In each iteration they request a move to the shard with most of their
neighbours, and requests are granted in priority order, subject to shard capacity. Unlinked documents can go anywhere,
so they are assigned last to balance the shards. Decisions are based on aggregates of bounded size.
"""

import logging
import math
from collections.abc import Sequence
from heapq import heapify, heapreplace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wickline.operators.lookups import (
    broadcast_if_small,
    prepare_lookup_table,
    with_bucket_index,
)
from wickline.sources.scratch import materialize, materialize_and_release

log = logging.getLogger(__name__)

N_SHARDS = 16
MAX_SHARDS = 256
# This many of the largest documents per shard are assigned individually to avoid skew.
LARGEST_PER_SHARD = 16

_N_BUCKETS = 4096
_N_GAIN_BINS = 32
_MAX_REQUEST_GROUPS = 250_000
_CONVERGENCE_TOLERANCE = 1e-3


def build_group_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Build edges (`doc_id`, `other`) from each document to the minimum id with the same non-null `group_col` value."""
    members = df.select("doc_id", col(group_col).alias("group")).dropna()
    hubs = members.groupBy("group").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("n_members")
    )
    hubs = prepare_lookup_table(
        hubs.where(col("n_members") > 1).drop("n_members"), row_weight=2
    )
    return (
        members.join(hubs, "group")
        .select("doc_id", "other")
        .where(col("doc_id") != col("other"))
    )


def _hash_bucket() -> Column:
    return pmod(xxhash64("doc_id"), lit(_N_BUCKETS))


def _with_offset(
    df: DataFrame, keys: Sequence[str], bucket: Column, amount: Column
) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `amount` per key, ordered by bucket, descending size and id.

    The row-level window is partitioned by bucket, so no task has to process a whole key. There are at most
    `_N_BUCKETS` buckets for each of `MAX_SHARDS` shards, so the bucket totals can be broadcast.
    """
    df = df.withColumns({"lot": bucket, "amount": amount})
    bucket_offset = F.sum("total").over(Window.partitionBy(*keys).orderBy("lot")) - col(
        "total"
    )
    totals = df.groupBy(*keys, "lot").agg(F.sum("amount").alias("total"))
    bucket_window = Window.partitionBy(*keys, "lot").orderBy(desc("size"), "doc_id")
    row_offset = F.sum("amount").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("amount")
    return (
        df.join(
            broadcast(totals.select(*keys, "lot", bucket_offset.alias("offset"))),
            [*keys, "lot"],
        )
        .withColumn("offset", col("offset") + row_offset)
        .drop("lot", "amount")
    )


def _allocate_shard_quotas(loads: Sequence[int], amount: int) -> list[float]:
    """Split `amount` across shards by water-filling: raise the least-loaded shards to a common level."""
    level = min(
        (amount + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(level - load, 0.0) for load in loads]


def _balance_shards(df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Add a `shard` column to a materialised DataFrame, balancing shard sizes given their existing `loads`.

    The largest rows are assigned greedily to the least-loaded shard. The rest are ordered by hash bucket and split
    into contiguous ranges that fit each shard's remaining quota.
    """
    n_largest = LARGEST_PER_SHARD * len(loads)
    top_sizes = [
        row.size
        for row in df.select("size")
        .orderBy(desc("size"))
        .limit(n_largest + 1)
        .collect()
    ]
    size_threshold = top_sizes[-1] if len(top_sizes) > n_largest else 0
    large_sizes = [size for size in top_sizes if size > size_threshold]
    shard_loads = [(load, shard) for shard, load in enumerate(loads)]
    shards = []
    heapify(shard_loads)
    for size in large_sizes:
        load, shard = shard_loads[0]
        heapreplace(shard_loads, (load + size, shard))
        shards.append(shard)
    # Put the least-loaded shard last, because the final range is unbounded.
    shard_loads.sort(reverse=True)
    quotas = _allocate_shard_quotas(
        [load for load, _ in shard_loads],
        (df.agg(F.sum("size")).first()[0] or 0) - sum(large_sizes),
    )
    upper_bounds = [
        float(bound) for bound in accumulate([*large_sizes, *quotas[:-1]])
    ] + [math.inf]
    shards += [shard for _, shard in shard_loads]

    with_offsets = _with_offset(
        df,
        [],
        when(col("size") > size_threshold, -1).otherwise(_hash_bucket()),
        col("size"),
    )
    with_midpoints = with_offsets.withColumns(
        {"middle": col("offset") + col("size") / 2, "ends": lit(upper_bounds)}
    )
    with_ranges = with_bucket_index(
        with_midpoints, "stretch", "middle", "ends", len(upper_bounds)
    )
    return with_ranges.select(
        *df.columns, get(lit(shards), col("stretch")).alias("shard")
    )


def _build_move_requests(
    edges: DataFrame, assignments: DataFrame, full_shards: set[int], iteration: int
) -> DataFrame:
    """Return the best `target` and its `gain` for documents that would have more neighbours in a non-full shard.

    Moving all neighbours at once could oscillate indefinitely. Each request therefore assumes that its higher-ranked
    neighbours move first, and is dropped if it no longer has a positive gain (Gilbert et al., "Jet", 2024).
    """
    lookup = broadcast_if_small(assignments)
    count = col("count")
    is_current_shard = col("target") == col("shard")
    candidate = struct(
        count,
        xxhash64("doc_id", "target", lit(iteration)).alias("draw"),
        "target",
        "crowd",
    )
    gain = col("best.count") - coalesce("n_at_home", lit(0))
    move_rank = struct(
        (gain / col("degree")).alias("share"),
        (-col("degree")).alias("ease"),
        "best.draw",
    )
    requests = materialize(
        edges.join(
            lookup.select("doc_id", "shard", "degree").toDF("other", "target", "crowd"),
            "other",
        )
        .groupBy("doc_id", "target")
        .agg(F.count("*").alias("count"), F.min("crowd").alias("crowd"))
        .join(lookup, "doc_id")
        .groupBy(*assignments.columns)
        .agg(
            F.max(
                when(~is_current_shard & ~col("target").isin(full_shards), candidate)
            ).alias("best"),
            F.max(when(is_current_shard, count)).alias("n_at_home"),
        )
        .where(gain > 0)
        .select(
            *assignments.columns,
            "best.target",
            "best.crowd",
            gain.alias("gain"),
            move_rank.alias("resolve"),
        )
    )

    def compute_edge_gain(shard_col: str) -> Column:
        return (col(shard_col) == col("own.target")).cast("int") - (
            col(shard_col) == col("own.shard")
        ).cast("int")

    request_lookup = broadcast_if_small(requests).select(
        "doc_id", struct("shard", "target", "resolve")
    )
    corrections = (
        edges.join(request_lookup.toDF("doc_id", "own"), "doc_id")
        .join(request_lookup.toDF("other", "near"), "other")
        .where(col("near.resolve") > col("own.resolve"))
        .groupBy("doc_id")
        .agg(
            F.sum(
                compute_edge_gain("near.target") - compute_edge_gain("near.shard")
            ).alias("correction")
        )
    )
    corrected_gain = col("gain") + zeroifnull("correction")
    return (
        requests.drop("resolve")
        .join(corrections, "doc_id", "left")
        .withColumn("gain", corrected_gain)
        .where("gain > 0")
    )


def _move_priority(n_shards: int, iteration: int) -> Column:
    """Compute a priority that buckets requests into a bounded number of groups, each with a single source shard.

    Ties are split into small groups by hash. Requests rank by gain per byte, divided by the degree of the neighbour
    being joined. This co-locates small clusters before a huge one, which must be split anyway, uses up the capacity.
    """
    n_groups = max(_MAX_REQUEST_GROUPS // (_N_GAIN_BINS * n_shards**2), 1)
    gain_bin = (
        floor(F.log(4.0, col("gain") / col("size") / col("crowd"))) + _N_GAIN_BINS - 2
    )
    gain_bin = greatest(least(gain_bin, lit(_N_GAIN_BINS - 1)), lit(0))
    group = pmod(xxhash64("doc_id", lit(iteration)), lit(n_groups))
    return (gain_bin * n_groups + group) * n_shards + col("shard")


def grant_move_requests(
    groups: Sequence[tuple], loads: Sequence[int], capacity: int
) -> tuple[list[int], list[int], int]:
    """Return each shard's highest rejected priority (-1 if none), the updated loads, and the total gain.

    `groups` holds (priority, source, target, size, gain) tuples. All moves are granted initially, so full shards can
    swap documents. Each overloaded shard then rejects its lowest-priority incoming moves until every shard is within
    `capacity` or its original load, whichever is larger.
    """
    new_loads = list(loads)
    incoming = [[] for _ in loads]
    cutoffs = [-1] * len(loads)
    for priority, source, target, size, gain in sorted(groups, reverse=True):
        new_loads[source] -= size
        new_loads[target] += size
        incoming[target].append((priority, source, size, gain))
    unchecked = set(range(len(loads)))
    while unchecked:
        shard = unchecked.pop()
        while new_loads[shard] > max(capacity, loads[shard]):
            cutoffs[shard], source, size, _ = incoming[shard].pop()
            new_loads[shard] -= size
            new_loads[source] += size
            unchecked.add(source)
    return cutoffs, new_loads, sum(gain for granted in incoming for *_, gain in granted)


def _run_label_propagation(
    edges: DataFrame,
    assignments: DataFrame,
    n_shards: int,
    capacity: int,
    max_iterations: int,
) -> tuple[DataFrame, list[int]]:
    """Refine materialised assignments until two consecutive iterations have negligible gain; also return the loads."""
    totals = dict(assignments.groupBy("shard").sum("size").collect())
    loads = [totals.get(shard, 0) for shard in range(n_shards)]
    full_shards = set()
    n_stalled = 0
    gain_threshold = _CONVERGENCE_TOLERANCE * edges.count()
    for iteration in range(max_iterations):
        requests = _build_move_requests(edges, assignments, full_shards, iteration)
        requests = prepare_lookup_table(
            requests.withColumn("priority", _move_priority(n_shards, iteration))
        )
        groups = (
            requests.groupBy("priority", "shard", "target")
            .sum("size", "gain")
            .collect()
        )
        cutoffs, loads, gain = grant_move_requests(groups, loads, capacity)
        log.info("Sweep %d cut %d fewer links", iteration, gain)
        if gain:
            granted = requests.where(col("priority") > get(lit(cutoffs), col("target")))
            with_targets = assignments.join(
                granted.select("doc_id", "target"), "doc_id", "left"
            )
            shard = coalesce("target", "shard").alias("shard")
            assignments = materialize_and_release(
                assignments, with_targets.select("doc_id", "degree", "size", shard)
            )
        n_stalled = n_stalled + 1 if gain <= gain_threshold else 0
        if n_stalled == 2 or not (groups or full_shards):
            break
        # Exclude full shards as targets in the next iteration, so rejected documents can co-locate elsewhere.
        full_shards = {shard for shard, priority in enumerate(cutoffs) if priority >= 0}
    return assignments, loads


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    slack: float = 0.02,
    max_iterations: int = 8,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous, zero-based `slot` within that shard.

    `docs` must be materialised and have `doc_id` and `size` columns. `links` (`doc_id`, `other`) are undirected edges.
    No move takes a shard more than `slack` above the mean size, so a group too large for one shard is split; only a
    single very large document can exceed that limit. Every row is assigned deterministically. Sizes that are null or
    below 1 count as 1. Rows sharing a linked id move together. Duplicate edges, self-loops and edges with a null or
    unknown endpoint are ignored. Existing `shard` and `slot` columns are replaced; all others are preserved.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {n_shards}")
    docs = docs.drop("shard", "slot")
    size = greatest("size", lit(1)).cast("bigint").alias("size")
    sized_docs = docs.select("doc_id", size, struct("*").alias("original"))
    valid_links = links.select("doc_id", "other").where(col("doc_id") != col("other"))
    for endpoint_col in valid_links.columns:
        valid_links = valid_links.join(
            sized_docs.select(col("doc_id").alias(endpoint_col)),
            endpoint_col,
            "left_semi",
        )
    edges = materialize(
        valid_links.select("doc_id", "other")
        .union(valid_links.select("other", "doc_id"))
        .distinct()
    )

    degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
    linked = materialize(
        sized_docs.join(degrees, "doc_id")
        .groupBy("doc_id", "degree")
        .agg(F.sum("size").alias("size"))
    )
    capacity = math.ceil(
        (1 + slack) * (sized_docs.agg(F.sum("size")).first()[0] or 0) / n_shards
    )
    assignments, loads = _run_label_propagation(
        edges,
        materialize(_balance_shards(linked, [0] * n_shards)),
        n_shards,
        capacity,
        max_iterations,
    )

    with_shards = materialize(
        sized_docs.join(
            broadcast_if_small(assignments.select("doc_id", "shard")), "doc_id", "left"
        )
    )
    unlinked = _balance_shards(with_shards.where(isnull("shard")).drop("shard"), loads)
    all_assignments = materialize(
        with_shards.dropna(subset="shard").unionByName(unlinked)
    )
    with_offsets = _with_offset(all_assignments, ["shard"], _hash_bucket(), lit(1))
    return with_offsets.select("original.*", "shard", col("offset").alias("slot"))


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory, partitioned by shard and sorted by slot. Ids must be unique."""
    sharded_docs = docs.drop("shard", "slot").join(
        assignments.select("doc_id", "shard", "slot"), "doc_id"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
