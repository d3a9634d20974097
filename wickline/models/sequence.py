"""A small convolutional network over sequences of recent bars, with distributed training.

MLlib has no convolutional learner, so this uses local SGD (Stich, 2019): in each epoch a fixed number of tasks each
train a model replica on their own partition, and an aggregation averages the weights. Only the averaged vector is
collected to the driver. Rows are sharded and ordered by key hashes, so the result does not depend on the cluster.

Consecutive sequences overlap almost entirely. To avoid shuffling and caching each bar sixty times, runs of adjacent
rows are compressed together, and row order is randomized only when a task decompresses a shard of many runs.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    pmod,
    posexplode,
    unix_micros,
    xxhash64,
)

from wickline.functions.candles import BAR_KEY
from wickline.models.direction import DRAW, with_random_draw
from wickline.models.recipes import SEED
from wickline.operators.datasets import SEQUENCES, Holdout
from wickline.operators.lookups import prepare_lookup_table
from wickline.operators.metrics import DEFAULT_THRESHOLD, with_signal
from wickline.sources.scratch import cached

FILTERS = 8
KERNEL_BARS = 4
# Average-pooling window sizes, counted back from the most recent position; None pools over all positions.
POOLS = (1, 2, 8, None)
REPLICAS = 8
BATCH_ROWS = 32
LEARNING_RATE = 0.05
MOMENTUM = 0.9
SHARD_ROWS = 50_000
RUN_ROWS = 32

_KERNEL_SIZE = KERNEL_BARS * len(SEQUENCES)


def _stack_sequences(batch: pa.RecordBatch) -> np.ndarray:
    """Stack the sequence columns into an array of shape (rows, bars, channels)."""
    return np.stack(
        [
            batch[name].flatten().to_numpy().reshape(len(batch), -1)
            for name in SEQUENCES
        ],
        axis=2,
    )


def _normalize_inputs(sequences: np.ndarray) -> np.ndarray:
    """Scale each row's channels by their mean absolute value and apply arcsinh, so that symbols are comparable."""
    scale = np.abs(sequences).mean(axis=1, keepdims=True)
    return np.arcsinh((sequences / np.where(scale > 0, scale, 1)).astype(np.float32))


def _unpack_weights(
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    kernels, biases, head, intercept = np.split(
        weights, [_KERNEL_SIZE * FILTERS, (_KERNEL_SIZE + 1) * FILTERS, -1]
    )
    return (
        kernels.reshape(_KERNEL_SIZE, FILTERS),
        biases,
        head.reshape(len(POOLS), FILTERS),
        intercept,
    )


def _pooling_matrix(n_positions: int) -> np.ndarray:
    lags = np.arange(n_positions)[::-1]
    mask = np.array(
        [lags < (pool_size or n_positions) for pool_size in POOLS], np.float32
    )
    return mask / mask.sum(axis=1, keepdims=True)


def _forward(
    weights: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass and return the probability of a price rise, the input patches and the activations."""
    kernels, biases, head, intercept = _unpack_weights(weights)
    flat = inputs.reshape(len(inputs), -1)
    patches = np.ascontiguousarray(
        sliding_window_view(flat, _KERNEL_SIZE, axis=1)[:, :: len(SEQUENCES)]
    )
    activations = np.maximum(patches @ kernels + biases, 0)
    logit = (
        np.tensordot(activations, _pooling_matrix(activations.shape[1]).T @ head, 2)
        + intercept
    )
    return (1 + np.tanh(logit / 2)) / 2, patches, activations


def probability(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Predict the probability of a price rise for each row of a batch."""
    return _forward(weights, inputs)[0].astype(float)


def log_loss_gradient(
    weights: np.ndarray, inputs: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean log loss of a batch."""
    proba, patches, activations = _forward(weights, inputs)
    pooling = _pooling_matrix(activations.shape[1])
    error = ((proba - y) / len(y)).astype(weights.dtype)
    conv_grad = (
        error[:, None, None]
        * (pooling.T @ _unpack_weights(weights)[2])
        * (activations > 0)
    )
    kernel_grad = np.tensordot(patches, conv_grad, ([0, 1], [0, 1]))
    head_grad = pooling @ np.tensordot(error, activations, 1)
    return np.concatenate(
        [
            kernel_grad.ravel(),
            conv_grad.sum(axis=(0, 1)),
            head_grad.ravel(),
            [error.sum()],
        ]
    )


def initial_weights() -> np.ndarray:
    """Initialize random kernels and a small random head from a fixed seed."""
    rng = np.random.default_rng(SEED)
    kernels = rng.normal(0, _KERNEL_SIZE**-0.5, _KERNEL_SIZE * FILTERS)
    head = rng.normal(0, 0.1, len(POOLS) * FILTERS)
    return np.concatenate([kernels, np.zeros(FILTERS), head, [0.0]]).astype(np.float32)


def _assign_shards(df: DataFrame, copies: int, piles_each: int) -> DataFrame:
    """Add the shard ID `pile`, where `pile % copies` is the row's replica.

    Rows are hashed individually if each replica has one shard, and in runs of adjacent rows otherwise.
    """
    shard_key = BAR_KEY
    if piles_each > 1:
        micros = unix_micros("ts")
        run_length = ceil(
            (F.max(micros) - F.min(micros) + 1) / count("*") * RUN_ROWS
        ).alias("run_length")
        df = df.join(
            prepare_lookup_table(df.groupBy("symbol").agg(run_length)), "symbol"
        )
        shard_key = "symbol", floor(micros / col("run_length"))
    replica_id = pmod(F.hash(*shard_key), lit(copies))
    shard_index = pmod(xxhash64(*shard_key), lit(piles_each))
    return df.withColumn("pile", shard_index * copies + replica_id)


def _pack_rows(df: DataFrame) -> DataFrame:
    """Pack the random draws, labels and sequences into one compressed matrix per Arrow batch and shard."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("pile")
            matrix = np.column_stack(
                [
                    batch[DRAW],
                    batch["y"],
                    _stack_sequences(batch).reshape(len(batch), -1),
                ]
            )
            shard_ids, offsets = np.unique(batch["pile"].to_numpy(), return_index=True)
            blocks = np.split(matrix, offsets[1:])
            content = [
                pa.compress(block.tobytes(), "zstd", asbytes=True) for block in blocks
            ]
            yield pa.record_batch(
                {
                    "pile": shard_ids,
                    "shape": [block.shape for block in blocks],
                    "content": content,
                }
            )

    input_df = with_random_draw(df).select("pile", DRAW, "y", *SEQUENCES)
    return input_df.mapInArrow(
        compress_batches, "pile bigint, shape array<bigint>, content binary"
    )


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (inputs, labels) minibatches from `_pack_rows` output, ordered by random draw within each shard."""

    def decompress_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
        content = pa.decompress(block["content"], 8 * math.prod(block["shape"]), "zstd")
        matrix = np.frombuffer(content).reshape(block["shape"])
        return matrix[:, :2].copy(), _normalize_inputs(
            matrix[:, 2:].reshape(len(matrix), -1, len(SEQUENCES))
        )

    for _, blocks in groupby(
        (block for batch in batches for block in batch.to_pylist()), itemgetter("pile")
    ):
        draws_and_labels, inputs = map(
            np.concatenate, zip(*map(decompress_block, blocks))
        )
        draws, y = draws_and_labels.T
        for indices in np.split(
            draws.argsort(), range(BATCH_ROWS, len(draws), BATCH_ROWS)
        ):
            yield inputs[indices], y[indices]


def _train_epoch(
    packed_df: DataFrame, weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = weights.copy()
        velocity = np.zeros_like(weights)
        n_rows = 0
        for inputs, y in _iter_minibatches(batches):
            velocity = (
                MOMENTUM * velocity
                + log_loss_gradient(local_weights, inputs, y) * len(y) / BATCH_ROWS
            )
            local_weights -= learning_rate * velocity
            n_rows += len(y)
        yield pa.record_batch(
            {"n_rows": [n_rows], "weights": [local_weights.astype(float)]}
        )

    replicas_df = packed_df.mapInArrow(
        train_replica, "n_rows bigint, weights array<double>"
    )
    weighted_mean = F.sum(col("col") * col("n_rows")) / F.sum("n_rows")
    averaged_df = (
        replicas_df.select("n_rows", posexplode("weights"))
        .groupBy("pos")
        .agg(weighted_mean)
    )
    return np.array([weight for _, weight in sorted(averaged_df.collect())], np.float32)


def fit_sequence_model(
    train_df: DataFrame,
    epochs: int = 4,
    copies: int = REPLICAS,
    pile_rows: int = SHARD_ROWS,
) -> np.ndarray | None:
    """Train for `epochs` epochs on materialized `build_sequence_rows` output. Return the weights, or None if empty.

    `copies` is the number of replicas, which is both a hyperparameter and the task count: use about one per million
    rows. `pile_rows` is the approximate shard size, the number of rows that a task shuffles in memory at a time.
    """
    n_rows = train_df.count()
    if not n_rows:
        return None
    shards_df = _pack_rows(
        _assign_shards(train_df, copies, math.ceil(n_rows / (copies * pile_rows)))
    )
    weights = initial_weights()
    replica_id = (col("pile") % copies).cast("int")
    with cached(
        shards_df.repartitionById(copies, replica_id).sortWithinPartitions("pile")
    ) as packed_df:
        for epoch in range(epochs):
            weights = _train_epoch(packed_df, weights, LEARNING_RATE / (1 + epoch))
    return weights


def score_sequences(
    df: DataFrame, weights: np.ndarray, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score `build_sequence_rows` output, returning each row's key and label with `proba` and `pred`."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            proba = probability(weights, _normalize_inputs(_stack_sequences(batch)))
            yield batch.select([*BAR_KEY, "y"]).append_column("proba", pa.array(proba))

    return with_signal(
        df.mapInArrow(
            score_batches, "symbol string, ts timestamp, y int, proba double"
        ),
        threshold,
    )


def sequence_predictions(holdout: Holdout, copies: int = REPLICAS) -> DataFrame:
    """Fit the network on the training split of a sequence holdout and score the test split."""
    weights = fit_sequence_model(holdout.train, copies=copies)
    if weights is None:
        return score_sequences(holdout.test.limit(0), initial_weights())
    return score_sequences(holdout.test, weights)
