"""Train one random forest per symbol, growing all forests together one level at a time.

MLlib would run several cluster-wide jobs for each of thousands of symbols. Instead, each symbol's rows are binned and
packed into blocks of bounded size. At every level, each block builds a histogram by tree, node, feature and bin, and
the histograms are summed per symbol. Bootstrap weights are hashed from row keys and counts are integers, so a forest
depends only on its symbol's training rows, not on their partitioning. A symbol that fits in one block needs no
aggregation, so its forest is trained within a single task and its histograms are never shuffled.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count_if, percentile, pmod, when, xxhash64

from wickline.functions.candles import BAR_KEY
from wickline.functions.numbers import to_indicator, fraction_where
from wickline.models.direction import DRAW, with_random_draw
from wickline.models.recipes import SEED, RandomForest
from wickline.operators.datasets import Holdout
from wickline.operators.lookups import prepare_lookup_table
from wickline.operators.metrics import DEFAULT_THRESHOLD, accuracy, roc_auc, with_signal
from wickline.session import arrow_schema, repartition_by_size
from wickline.sources.scratch import materialize

MIN_TRAIN_ROWS = 200
SYMBOL_FOREST = RandomForest(trees=30, depth=4, min_leaf_rows=20)
BINS = 16
# As in MLlib, bin edges are quantiles of a sample. About this many training rows are sampled per symbol.
EDGE_SAMPLE_ROWS = 2_000
BLOCK_ROWS = 10_000

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_EDGE_QUANTILES = [step / BINS for step in range(1, BINS)]
_SCORE_SCHEMA = "symbol string, y int, proba double"


def _in_edge_sample() -> Column:
    return F.col("is_train") & (F.col(DRAW) * F.col("n_train") <= EDGE_SAMPLE_ROWS)


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Compute each column's bin edges using the same interpolation as Spark's `percentile`."""
    ordered = np.sort(sample, axis=0).T
    position = (len(sample) - 1) * np.array(_EDGE_QUANTILES)
    low_index = np.floor(position).astype(int)
    high_index = np.ceil(position).astype(int)
    low = ordered[:, low_index]
    high = ordered[:, high_index]
    return np.where(
        low == high, low, (high_index - position) * low + (position - low_index) * high
    )


def _assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.searchsorted(col_edges, col) for col_edges, col in zip(edges, values.T)]
    ).astype(np.int8)


def _pack_blocks(rows: DataFrame, features: list[str], block_rows: int) -> DataFrame:
    """Pack each symbol's training and test rows into separate blocks of `bins`, `y` and hashed `keys`."""

    def pack_block(block: pa.Table) -> pa.Table:
        values = np.column_stack([block[name].to_numpy() for name in features]).astype(
            float
        )
        arrays = {
            "values": values,
            "y": block["y"].to_numpy().astype(np.int8),
            "keys": block["key"].to_numpy(),
        }
        group_keys = {name: block[name][:1] for name in ("symbol", "is_train")}
        return pa.table(
            group_keys | {name: [array.tobytes()] for name, array in arrays.items()}
        )

    def bin_block(block: dict) -> dict:
        values = np.frombuffer(block["values"]).reshape(-1, len(features))
        return {
            name: [value]
            for name, value in (
                block | {"bins": _assign_bins(values, block["edges"]).tobytes()}
            ).items()
        }

    sample = with_random_draw(rows).where(_in_edge_sample()).groupBy("symbol")
    edges = sample.agg(
        F.array(*(percentile(name, _EDGE_QUANTILES) for name in features)).alias(
            "edges"
        )
    )
    n_blocks = ceil(
        when(F.col("is_train"), F.col("n_train")).otherwise(F.col("n_test"))
        / block_rows
    )
    key = xxhash64(*BAR_KEY)
    packed = (
        rows.select(
            "symbol",
            "is_train",
            pmod(key, n_blocks).alias("block"),
            key.alias("key"),
            "y",
            *features,
        )
        .groupBy("symbol", "is_train", "block")
        .applyInArrow(
            pack_block,
            "symbol string, is_train boolean, values binary, y binary, keys binary",
        )
        .join(prepare_lookup_table(edges, row_weight=4 * len(features)), "symbol")
    )
    return _map_rows(
        packed,
        bin_block,
        "symbol string, is_train boolean, bins binary, y binary, keys binary",
    )


def _map_rows(
    rows: DataFrame, map_fn: Callable[[dict], dict], schema: str
) -> DataFrame:
    """Apply `map_fn` to each row and concatenate the resulting batches. Meant for rows that hold a block or forest."""
    output_schema = arrow_schema(schema)

    def to_python(scalar: pa.Scalar) -> object:
        return (
            scalar.values.to_numpy(zero_copy_only=False)
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield pa.record_batch(
                    map_fn(dict(zip(batch.column_names, map(to_python, row)))),
                    output_schema,
                )

    return rows.mapInArrow(map_batches, schema)


def _sample_candidate_features(
    forest: RandomForest, level: int, n_features: int
) -> np.ndarray:
    """Sample the candidate split features for each tree and node at `level`."""
    sort_keys = np.random.default_rng([SEED, level]).random(
        (forest.trees, 2**level, n_features)
    )
    return sort_keys.argsort(axis=2)[:, :, : math.ceil(math.sqrt(n_features))]


def _route_to_nodes(block: dict, n_trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's bins and, for each tree, the node that each row reaches after applying the current `splits`.

    A split encodes a feature and the last bin routed to the left child. Splits are ordered by level, node and tree.
    """
    bins = np.frombuffer(block["bins"], np.int8).reshape(len(block["y"]), -1)
    splits = block["splits"].reshape(-1, n_trees)
    trees = np.arange(n_trees)[:, None]
    nodes = np.zeros((n_trees, len(bins)), np.int64)
    for level in range(len(splits).bit_length()):
        feature, split_bin = np.divmod(splits[2**level - 1 + nodes, trees], BINS)
        nodes = 2 * nodes + (bins[np.arange(len(bins)), feature] > split_bin)
    return bins, nodes


def _class_counts(block: dict, candidates: np.ndarray) -> np.ndarray:
    """Sum the block's bootstrap weights by tree, node, candidate feature, bin and class."""
    (bins, nodes), n_candidates = (
        _route_to_nodes(block, len(candidates)),
        candidates.shape[2],
    )
    keys = np.frombuffer(block["keys"], np.uint64)
    y = np.frombuffer(block["y"], np.int8)
    multipliers = (
        np.random.default_rng(SEED).integers(
            2**63, size=len(candidates), dtype=np.uint64
        )
        * 2
        + 1
    )
    counts = []
    for tree_candidates, node, multiplier in zip(candidates, nodes, multipliers):
        weights = np.searchsorted(_POISSON_CDF, keys * multiplier / 2.0**64)
        candidate_bins = np.take_along_axis(bins, tree_candidates[node], axis=1)
        indices = (
            (node[:, None] * n_candidates + np.arange(n_candidates)) * BINS
            + candidate_bins
        ) * 2 + y[:, None]
        counts.append(
            np.bincount(
                indices.ravel(),
                weights.repeat(n_candidates),
                tree_candidates.size * BINS * 2,
            )
        )
    return np.concatenate(counts)


def _find_best_splits(
    counts: np.ndarray, candidates: np.ndarray, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split with the lowest Gini impurity for each tree and node, and the positive rate of each child."""
    left = counts.reshape(*candidates.shape, BINS, 2).cumsum(axis=3)
    child_counts = np.stack([left, left[..., -1:, :] - left], axis=4)
    sizes = child_counts.sum(axis=5)
    n_up = child_counts[..., 1]
    purity = (n_up**2 / np.maximum(sizes, 1)).sum(axis=4)
    # Splitting after the last bin is a no-op, so it is always allowed.
    purity[..., :-1][sizes.min(axis=4)[..., :-1] < min_leaf_rows] = -1
    best_candidate, split_bin = np.divmod(
        purity.reshape(*candidates.shape[:2], -1).argmax(axis=2), BINS
    )
    best_index = *np.indices(best_candidate.shape), best_candidate
    return (
        candidates[best_index] * BINS + split_bin,
        (n_up / np.maximum(sizes, 1))[*best_index, split_bin],
    )


def _grow_level(
    train: DataFrame, candidates: np.ndarray, min_leaf_rows: int
) -> DataFrame:
    """Grow each symbol's forest by one level, returning the extended `splits` and the probabilities in `leaves`."""

    def count_classes(block: dict) -> dict:
        return {
            "symbol": [block["symbol"]],
            "splits": [block["splits"]],
            "counts": [_class_counts(block, candidates)],
        }

    def split_nodes(totals: dict) -> dict:
        new_splits, leaves = _find_best_splits(
            totals["counts"], candidates, min_leaf_rows
        )
        splits = np.append(totals["splits"], new_splits.T).astype(np.int32)
        return {
            "symbol": [totals["symbol"]],
            "splits": [splits],
            "leaves": [leaves.ravel()],
        }

    counts = _map_rows(
        train, count_classes, "symbol string, splits array<int>, counts array<double>"
    )
    summed_counts = vector_to_array(
        Summarizer.sum(array_to_vector(F.col("counts")))
    ).alias("counts")
    totals = counts.groupBy("symbol", "splits").agg(summed_counts)
    return _map_rows(
        totals, split_nodes, "symbol string, splits array<int>, leaves array<double>"
    )


def _scores(block: dict, n_trees: int) -> dict:
    leaves = block["leaves"].reshape(n_trees, -1)
    y = np.frombuffer(block["y"], np.int8)
    tree_probas = np.take_along_axis(leaves, _route_to_nodes(block, n_trees)[1], axis=1)
    return {
        "symbol": [block["symbol"]] * len(y),
        "y": y.astype(np.int32),
        "proba": sum(tree_probas) / n_trees,
    }


def _score_single_block_symbols(
    rows: DataFrame, features: list[str], forest: RandomForest
) -> DataFrame:
    """Compute the equivalent of `_held_out_scores` with a single shuffle, for symbols that fit in one block."""

    def fit_and_score(group: pa.Table) -> pa.Table:
        values = np.column_stack([group[name].to_numpy() for name in features]).astype(
            float
        )
        bins = _assign_bins(
            values, _compute_bin_edges(values[group["in_sample"].to_numpy()])
        )
        arrays = {
            "bins": bins,
            "y": group["y"].to_numpy().astype(np.int8),
            "keys": group["key"].to_numpy(),
        }
        is_train = group["is_train"].to_numpy()
        train, test = (
            {name: arrays[name][mask].tobytes() for name in arrays}
            for mask in (is_train, ~is_train)
        )
        splits = np.array([], np.int32)
        for level in range(forest.depth):
            candidates = _sample_candidate_features(forest, level, len(features))
            new_splits, leaves = _find_best_splits(
                _class_counts(train | {"splits": splits}, candidates),
                candidates,
                forest.min_leaf_rows,
            )
            splits = np.append(splits, new_splits.T)
        fitted_forest = {
            "symbol": group["symbol"][0].as_py(),
            "splits": splits,
            "leaves": leaves,
        }
        return pa.table(_scores(test | fitted_forest, forest.trees))

    flagged = with_random_draw(rows).withColumns(
        {"key": xxhash64(*BAR_KEY), "in_sample": _in_edge_sample()}
    )
    projected = flagged.select("symbol", "is_train", "in_sample", "key", "y", *features)
    return projected.groupBy("symbol").applyInArrow(fit_and_score, _SCORE_SCHEMA)


def _held_out_scores(
    blocks: DataFrame, n_features: int, forest: RandomForest
) -> DataFrame:
    with_splits = blocks.withColumn("splits", F.array().cast("array<int>"))
    for level in range(forest.depth):
        forests = _grow_level(
            with_splits.where("is_train"),
            _sample_candidate_features(forest, level, n_features),
            forest.min_leaf_rows,
        )
        with_splits = blocks.join(
            prepare_lookup_table(forests, row_weight=forest.trees * 2**level // 2),
            "symbol",
        )
    return _map_rows(
        with_splits.where("NOT is_train"),
        lambda block: _scores(block, forest.trees),
        _SCORE_SCHEMA,
    )


def evaluate_per_symbol_forests(
    holdout: Holdout,
    forest: RandomForest = SYMBOL_FOREST,
    min_train_rows: int = MIN_TRAIN_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Fit a forest per symbol and report its held-out accuracy and AUC, along with the majority-class baseline accuracy.

    A symbol is eligible if it has at least `min_train_rows` training rows covering both classes, and at least one
    held-out row. `block_rows` affects performance only.
    """
    is_train = F.col("is_train")
    rows = holdout.rows.withColumn("is_train", F.col("ts") <= holdout.cutoff_column)
    n_train = F.col("n_train")
    n_up = F.col("n_train_up")
    eligible = prepare_lookup_table(
        rows.groupBy("symbol")
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(is_train & (F.col("y") == 1)).alias("n_train_up"),
            count_if(~is_train).alias("n_test"),
        )
        .where(
            (n_train >= min_train_rows)
            & n_up.between(1, n_train - 1)
            & (F.col("n_test") > 0)
        )
    )
    is_single_block = n_train + F.col("n_test") <= block_rows
    small, large = (
        rows.join(eligible.where(predicate), "symbol")
        for predicate in (is_single_block, ~is_single_block)
    )
    blocks = materialize(_pack_blocks(large, holdout.features, block_rows))
    scored = _score_single_block_symbols(
        repartition_by_size(small, rows.count(), "symbol"), holdout.features, forest
    )
    scored = materialize(
        scored.union(_held_out_scores(blocks, len(holdout.features), forest))
    )
    report = (
        with_signal(scored, DEFAULT_THRESHOLD)
        .join(eligible, "symbol")
        .groupBy("symbol", "n_train", "n_test")
        .agg(
            fraction_where(F.col("y") == to_indicator(2 * n_up > n_train)).alias(
                "majority_accuracy"
            ),
            accuracy().alias("accuracy"),
        )
    )
    return report.join(
        roc_auc(scored, ["symbol"]).select("symbol", "roc_auc"), "symbol"
    )
