"""A Gray-order hierarchical index for matching 64-bit fingerprints within a Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
When sorted by Gray rank, adjacent fingerprints share most leading bits. Each index node stores the bit pattern common
to all fingerprints in its subtree as their bitwise AND (`every`) and bitwise OR (`some`). Differences between two
nodes' patterns accumulate during top-down traversal, and the pair is pruned once they exceed the maximum distance.

The lower levels are stored in pages of bounded size and searched within tasks. The upper levels are DataFrames and are
searched with joins, so a dense cluster of any size is distributed across many tasks. One index is built for each of a
few bit permutations (Manku, Jain and Das Sarma, 2007), chosen so that any two matching fingerprints have the same
prefix under at least one. Node pairs whose prefixes differ are pruned immediately.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
)

from wickline.sources.scratch import materialize

PAGE_SIZE = 4096
MAX_DISTANCE = 7
# Permutations are added until at most roughly this many unrelated fingerprints share a prefix.
CHANCE_GROUP = 256

_UPPER_FANOUT_BITS = 5
_LOWER_FANOUT = 4
_PAIR_BATCH_SIZE = 2**14
_PAGE_SCHEMA = "layout int, lead bigint, part int, number int, every bigint, some bigint, codes binary, fingerprints binary"


class BitPermutation(NamedTuple):
    """A permutation of bit ranges, most significant first. The first `n_leading` ranges form the prefix."""

    fields: tuple[range, ...]
    n_leading: int

    def apply(self, fingerprint: Column) -> Column:
        """Return the fingerprint with its bits permuted."""
        code = lit(0).cast("bigint")
        for field in self.fields:
            bits = shiftrightunsigned(
                shiftleft(fingerprint, 64 - field.stop), 64 - len(field)
            )
            code = shiftleft(code, len(field)).bitwiseOR(bits)
        return code

    @property
    def lead(self) -> int:
        """The bitmask that selects the prefix."""
        return -1 << (64 - sum(map(len, self.fields[: self.n_leading])))


def build_bit_permutations(
    max_distance: int, n_fingerprints: int
) -> list[BitPermutation]:
    """Split the bits into `max_distance` + n fields and return one permutation per choice of n prefix fields.

    Two fingerprints within `max_distance` agree in at least n fields, so they share a prefix under some permutation.
    """
    min_prefix_bits = min((n_fingerprints // CHANCE_GROUP).bit_length(), 32)
    n_leading = next(
        n for n in range(1, 65) if 64 * n // (max_distance + n) >= min_prefix_bits
    )
    n_fields = max_distance + n_leading
    fields = [
        range(64 * i // n_fields, 64 * (i + 1) // n_fields) for i in range(n_fields)
    ]
    return [
        BitPermutation(
            (
                *prefix_fields,
                *(field for field in fields if field not in prefix_fields),
            ),
            n_leading,
        )
        for prefix_fields in combinations(fields, n_leading)
    ]


def _build_pages(
    fingerprints: DataFrame, permutations: list[BitPermutation], page_size: int
) -> DataFrame:
    """Sort the fingerprints by Gray rank under each permutation and split them into pages."""
    prefix_masks = [permutation.lead for permutation in permutations]

    def split_into_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_number = 0
        for batch in batches:
            permutation_ids, ranks, original_fingerprints, partition_ids = (
                column.to_numpy() for column in batch.columns
            )
            codes = ranks ^ (ranks.view(np.uint64) >> np.uint64(1)).view(np.int64)
            boundaries = {
                *range(0, len(batch), page_size),
                *(np.flatnonzero(np.diff(permutation_ids)) + 1),
                len(batch),
            }
            for start, end in pairwise(sorted(boundaries)):
                yield pa.record_batch(
                    {
                        "layout": permutation_ids[[start]],
                        "lead": [prefix_masks[permutation_ids[start]]],
                        "part": partition_ids[[start]],
                        "number": np.int32([page_number]),
                        "every": np.bitwise_and.reduce(codes[start:end], keepdims=True),
                        "some": np.bitwise_or.reduce(codes[start:end], keepdims=True),
                        "codes": [codes[start:end].tobytes()],
                        "fingerprints": [original_fingerprints[start:end].tobytes()],
                    }
                )
                page_number += 1

    codes = array(
        *(permutation.apply(col("fingerprint")) for permutation in permutations)
    )
    ranked_df = reduce(
        lambda df, shift: df.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        ),
        (1, 2, 4, 8, 16, 32),
        fingerprints.select(posexplode(codes).alias("layout", "rank"), "fingerprint"),
    )
    sorted_df = ranked_df.repartitionByRange("layout", "rank").sortWithinPartitions(
        "layout", "rank"
    )
    return sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        split_into_pages, _PAGE_SCHEMA
    )


def _join_node_content(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the `content` of both nodes onto each pair as `of_left` and `of_right`."""
    for side in ("left", "right"):
        content = nodes.select(
            "layout", col("node").alias(side), col("content").alias(f"of_{side}")
        )
        pairs = pairs.join(content, ["layout", side])
    return pairs


def _find_candidate_page_pairs(
    pages: DataFrame, node_bits: int, max_distance: int
) -> DataFrame:
    """Traverse the index top-down to find the page pairs that could contain a match within `max_distance`."""
    left, right = col("left"), col("right")
    differing_bits = (left["every"].bitwiseAND(bitwise_not(right["some"]))).bitwiseOR(
        right["every"].bitwiseAND(bitwise_not(left["some"]))
    )
    is_candidate = (bit_count(differing_bits) <= max_distance) & (
        differing_bits.bitwiseAND(col("lead")) == 0
    )
    root = lit(0).cast("bigint")
    pairs = (
        pages.select("layout", "lead")
        .distinct()
        .withColumns({"left": root, "right": root})
    )
    for shift in reversed(range(0, node_bits, _UPPER_FANOUT_BITS)):
        parents = (
            pages.groupBy("layout", shiftright("node", shift).alias("child"))
            .agg(bit_and("every").alias("every"), bit_or("some").alias("some"))
            .groupBy("layout", shiftright("child", _UPPER_FANOUT_BITS).alias("node"))
            .agg(collect_list(struct("child", "every", "some")).alias("content"))
        )
        pairs = (
            _join_node_content(pairs, parents)
            .withColumn("left", explode("of_left"))
            .withColumn("right", explode("of_right"))
            .where((left["child"] <= right["child"]) & is_candidate)
            .select(
                "layout",
                "lead",
                left["child"].alias("left"),
                right["child"].alias("right"),
            )
        )
    return pairs


def _build_level_patterns(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Compute the AND and OR masks of a page's nodes at each level, from the leaves up."""
    levels = [(codes, codes)]
    while len(levels) < height:
        and_masks, or_masks = levels[-1]
        group_starts = np.arange(0, len(and_masks), _LOWER_FANOUT)
        levels.append(
            (
                np.bitwise_and.reduceat(and_masks, group_starts),
                np.bitwise_or.reduceat(or_masks, group_starts),
            )
        )
    return levels


def find_close_pairs(
    left: np.ndarray, right: np.ndarray, lead: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for codes in two pages within `max_distance` and equal under mask `lead`."""
    height = next(
        h for h in range(1, 64) if _LOWER_FANOUT**h >= max(len(left), len(right))
    )
    levels = list(
        zip(_build_level_patterns(left, height), _build_level_patterns(right, height))
    )
    left_offsets, right_offsets = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (and_masks_a, or_masks_a), (and_masks_b, or_masks_b) = levels[level]
        a, b = (a[:, None] * _LOWER_FANOUT + left_offsets).ravel(), (
            b[:, None] * _LOWER_FANOUT + right_offsets
        ).ravel()
        in_bounds = (a < len(and_masks_a)) & (b < len(and_masks_b))
        a, b = a[in_bounds], b[in_bounds]
        differing_bits = (and_masks_a[a] & ~or_masks_b[b]) | (
            and_masks_b[b] & ~or_masks_a[a]
        )
        is_candidate = (np.bitwise_count(differing_bits) <= max_distance) & (
            differing_bits & lead == 0
        )
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
        else:
            chunks = (
                slice(start, start + _PAIR_BATCH_SIZE)
                for start in range(0, len(a), _PAIR_BATCH_SIZE)
            )
            stack += [(level - 1, a[chunk], b[chunk]) for chunk in chunks]


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the union-find sets of each pair from `a` and `b`, updating `roots` in place with path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`node`, `other`) that span exactly the connected components of matching fingerprints.

    `fingerprints` must be materialized and distinct. Two fingerprints match if they differ in at most `max_distance`
    bits. Each page pair emits fewer edges than it has fingerprints, however many matches it contains.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The distance must be from 0 to {MAX_DISTANCE} bits, not {max_distance}"
        )

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for prefix_mask, *page_pair in zip(
                batch["lead"].to_numpy().view(np.uint64),
                batch["of_left"],
                batch["of_right"],
            ):
                left, right = (
                    np.frombuffer(page["codes"].as_py(), np.uint64)
                    for page in page_pair
                )
                node_ids = np.frombuffer(
                    b"".join(page["fingerprints"].as_py() for page in page_pair),
                    np.int64,
                )
                node_ids, inverse_indices = np.unique(node_ids, return_inverse=True)
                roots = np.arange(len(node_ids))
                for a, b in find_close_pairs(left, right, prefix_mask, max_distance):
                    _union_roots(
                        roots, inverse_indices[a], inverse_indices[len(left) + b]
                    )
                is_non_root = node_ids != node_ids[roots]
                yield pa.record_batch(
                    {
                        "node": node_ids[is_non_root],
                        "other": node_ids[roots][is_non_root],
                    }
                )

    pages = materialize(
        _build_pages(
            fingerprints,
            build_bit_permutations(max_distance, fingerprints.count()),
            page_size,
        )
    )
    partition_bits, page_number_bits = (
        (max_value or 0).bit_length()
        for max_value in pages.agg(F.max("part"), F.max("number")).first()
    )
    pages = pages.withColumn(
        "node", shiftleft(col("part").cast("bigint"), page_number_bits) + col("number")
    )
    pairs = _find_candidate_page_pairs(
        pages, partition_bits + page_number_bits, max_distance
    )
    pairs_with_content = _join_node_content(
        pairs, pages.withColumn("content", struct("codes", "fingerprints"))
    )
    return pairs_with_content.select("lead", "of_left", "of_right").mapInArrow(
        search_page_pairs, "node bigint, other bigint"
    )
