"""Train a single-hidden-layer neural network as standard MLlib models, using compressed blocks for large datasets.

Scaling, initial weights, loss and optimizer steps match MLlib's `RobustScaler` and `MultilayerPerceptronClassifier`
on the output of `cache_training_rows`. That approach caches every row twice at full width, and once the caches spill,
each step reads from disk. Here adjacent rows are compressed together, so shared lag values are stored only once.
Each step runs one Spark job, which returns one gradient per partition.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import RobustScaler, RobustScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_repeat, col, lit, spark_partition_id

from wickline.functions.candles import BAR_KEY
from wickline.models.descent import minimize
from wickline.models.direction import (
    DRAW,
    FEATURE_ARRAY,
    repartition_by_symbol_hour,
    cache_training_rows,
)
from wickline.sources.scratch import cached

# Below this row count, MLlib's caches are small and its native fit is faster than launching Python tasks per step.
MIN_PACKED_ROWS = 1_000_000
# Small enough for a block's features and activations to fit in the CPU cache.
BLOCK_ROWS = 2_500
MAX_ROWS_PER_TASK = 4_000_000
# As in MLlib, the loss is the mean of the per-group means. Each partition is split into groups in `DRAW` order.
GROUP_ROWS = 1024
# The buffer size of Spark's quantile sketch. Sorting the buffer is slow unless the values are presorted.
SKETCH_ROWS = 50_000

_CODEC = "lz4_raw"
_PACKED_SCHEMA = "shape array<bigint>, features binary, labels binary, turns binary, part_rows bigint"


class Block(NamedTuple):
    """A block of rows from partition `part`: compressed `features`, labels as -1 or 1, and each row's group size."""

    part: int
    features: bytes
    signs: np.ndarray
    group_sizes: np.ndarray


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one partition into compressed blocks. `turns` holds each row's rank by `DRAW` within the partition."""
    blocks, draws = [], []
    for rows in (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    ):
        features = (
            rows[FEATURE_ARRAY]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(rows), -1)
        )
        labels = rows["label"].to_numpy(zero_copy_only=False)
        if np.isnan(features).any() or not np.isin(labels, (0, 1)).all():
            raise ValueError(
                "Features must not be null or NaN, and labels must be 0 or 1"
            )
        payload = pa.compress(features.tobytes(), _CODEC, asbytes=True)
        blocks.append(
            {
                "shape": [features.shape],
                "features": [payload],
                "labels": [labels.astype(np.int8).tobytes()],
            }
        )
        draws.append(rows[DRAW].to_numpy().copy())
    if blocks:
        ranks = np.concatenate(draws).argsort(kind="stable").argsort().astype(np.int32)
        for block, block_ranks in zip(
            blocks, np.split(ranks, np.cumsum([len(chunk) for chunk in draws]))
        ):
            yield pa.record_batch(
                block | {"turns": [block_ranks.tobytes()], "part_rows": [len(ranks)]}
            )


def _pack_rows(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition the rows and pack them into blocks, recording the partition ID in `part`."""
    partitioned = repartition_by_symbol_hour(
        rows.select(*BAR_KEY, FEATURE_ARRAY, "label"), n_rows
    ).sortWithinPartitions(*BAR_KEY)
    blocks = partitioned.select(FEATURE_ARRAY, "label", DRAW).mapInArrow(
        _pack_blocks, _PACKED_SCHEMA
    )
    return blocks.withColumn("part", spark_partition_id())


def _unpack_features(features: bytes, *shape: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(features, 8 * math.prod(shape), _CODEC)).reshape(
        shape
    )


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each partition into runs of `SKETCH_ROWS` rows in `DRAW` order, sorting each feature within each run."""
    for _, blocks in groupby(
        (block for batch in batches for block in batch.to_pylist()), itemgetter("part")
    ):
        values = None
        for block in blocks:
            if values is None:
                values = np.empty((block["part_rows"], block["shape"][1]))
            values[np.frombuffer(block["turns"], np.int32)] = _unpack_features(
                block["features"], *block["shape"]
            )
        for start in range(0, len(values), SKETCH_ROWS):
            values[start : start + SKETCH_ROWS].sort(axis=0)
        for chunk in np.split(values, range(BLOCK_ROWS, len(values), BLOCK_ROWS)):
            offsets = np.arange(0, chunk.size + 1, chunk.shape[1], np.int32)
            yield pa.record_batch(
                {"values": pa.ListArray.from_arrays(offsets, chunk.ravel())}
            )


def _build_sorted_vectors(packed: DataFrame) -> DataFrame:
    _, n_features = packed.select("shape").first().shape
    vectors = array_to_vector(col("values")).alias(
        "features", metadata={"ml_attr": {"num_attrs": n_features}}
    )
    return packed.mapInArrow(_build_sorted_runs, "values array<double>").select(vectors)


def _fit_scaler(vectors: DataFrame) -> RobustScalerModel:
    return RobustScaler(
        inputCol="features", outputCol="scaled", withCentering=True
    ).fit(vectors)


def _row_to_block(packed: Row) -> Block:
    group_starts = np.frombuffer(packed.turns, np.int32) // GROUP_ROWS * GROUP_ROWS
    group_sizes = np.minimum(packed.part_rows - group_starts, GROUP_ROWS).astype(
        np.int16
    )
    return Block(
        packed.part,
        packed.features,
        2 * np.frombuffer(packed.labels, np.int8) - 1,
        group_sizes,
    )


def _totals(
    blocks: Iterable[Block],
    weights: np.ndarray,
    medians: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Return a partition's group count, sum of group losses and the gradient of that sum as one vector.

    `weights` follow MLlib's layout: for each layer, the weight matrix indexed by input and unit, then the biases.
    Feature scaling is folded into the first layer instead of being applied to every row.
    """
    n_hidden = (len(weights) - 2) // (len(scales) + 3)
    w_hidden, b_hidden, w_out, b_out = np.split(
        weights, [len(scales) * n_hidden, (len(scales) + 1) * n_hidden, -2]
    )
    neg_w_scaled = -w_hidden.reshape(-1, n_hidden).T * scales
    w_logit = w_out[1::2] - w_out[::2]
    b_adjusted = (b_hidden + neg_w_scaled @ medians)[:, None]
    n_groups = loss = grad_w_hidden = grad_b_hidden = grad_w_logit = grad_b_logit = 0
    buffers = np.empty((2, n_hidden * BLOCK_ROWS))
    for block in blocks:
        features, row_weights = (
            _unpack_features(block.features, len(block.signs), len(scales)),
            1 / block.group_sizes,
        )
        hidden, hidden_deltas = (
            buffer[: n_hidden * len(features)].reshape(n_hidden, -1)
            for buffer in buffers
        )
        with np.errstate(over="ignore"):
            np.matmul(neg_w_scaled, features.T, out=hidden)
            hidden -= b_adjusted
            np.exp(hidden, out=hidden)
            hidden += 1
            np.divide(1, hidden, out=hidden)
            margins = block.signs * (w_logit @ hidden + (b_out[1] - b_out[0]))
            errors = -block.signs * row_weights / (1 + np.exp(margins))
        np.subtract(1, hidden, out=hidden_deltas)
        hidden_deltas *= hidden
        hidden_deltas *= errors
        n_groups += row_weights.sum()
        loss += row_weights @ (
            np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
        )
        grad_w_hidden += hidden_deltas @ features
        grad_b_hidden += hidden_deltas.sum(axis=1)
        grad_w_logit += hidden @ errors
        grad_b_logit += errors.sum()
    grad_hidden = (
        np.vstack(
            [
                ((grad_w_hidden - np.outer(grad_b_hidden, medians)) * scales).T,
                grad_b_hidden,
            ]
        )
        * w_logit
    )
    grad_out = np.outer(np.append(grad_w_logit, grad_b_logit), [-1, 1])
    return np.concatenate([[n_groups, loss], grad_hidden.ravel(), grad_out.ravel()])


def _loss_and_gradient(
    blocks: RDD, scaler: RobustScalerModel, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    def sum_by_partition(
        task_blocks: Iterable[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (part, _totals(part_blocks, weights, medians, scales))
            for part, part_blocks in groupby(task_blocks, attrgetter("part"))
        )

    medians = scaler.median.toArray()
    ranges = scaler.range.toArray()
    scales = np.divide(1, ranges, out=np.zeros(len(ranges)), where=ranges != 0)
    # Sum in partition order so that floating-point rounding does not depend on the number of tasks.
    totals = sum(
        subtotal
        for _, subtotal in sorted(blocks.mapPartitions(sum_by_partition).collect())
    )
    return totals[1] / totals[0], totals[2:] / totals[0]


def _build_mlp_model(
    spark: SparkSession, network: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """Build a model from the initial weights of `network`. A zero-iteration fit returns them regardless of the data."""
    zeros = array_to_vector(array_repeat(lit(0.0), network.getLayers()[0]))
    dummy_rows = spark.range(1, numPartitions=1).select(
        zeros.alias("scaled"), lit(0.0).alias("label")
    )
    model = network.fit(dummy_rows, {network.maxIter: 0})
    model.set(model.maxIter, network.getMaxIter())
    return model


def _fit_packed(
    rows: DataFrame,
    n_rows: int,
    build_network: Callable[[RobustScalerModel], MultilayerPerceptronClassifier],
) -> list[Transformer]:
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    with ExitStack() as stack:
        with cached(_pack_rows(rows, n_rows)) as packed:
            scaler = _fit_scaler(_build_sorted_vectors(packed))
            # Coalesce partitions, as launching a task costs more than computing a small partition's gradient.
            blocks = packed.coalesce(
                cores * math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK))
            ).rdd.map(_row_to_block)
            stack.callback(blocks.unpersist)
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
        network = build_network(scaler)
        initial_weights = _build_mlp_model(spark, network).weights.toArray()
        weights = minimize(
            partial(_loss_and_gradient, blocks, scaler),
            initial_weights,
            network.getMaxIter(),
        )
    return [scaler, _build_mlp_model(spark, network.setInitialWeights(weights))]


def fit_network(
    rows: DataFrame, n_hidden: int, max_steps: int, seed: int
) -> list[Transformer]:
    """Fit the scaler and network on a `Recipe`'s input rows, which should be cheap to count."""

    def build_network(scaler: RobustScalerModel) -> MultilayerPerceptronClassifier:
        layers = [len(scaler.median), n_hidden, 2]
        return MultilayerPerceptronClassifier(
            featuresCol="scaled",
            layers=layers,
            maxIter=max_steps,
            blockSize=GROUP_ROWS,
            seed=seed,
        )

    n_rows = rows.count()
    if n_rows >= MIN_PACKED_ROWS:
        return _fit_packed(rows, n_rows, build_network)
    with cache_training_rows(rows, ["features", "label"]) as train:
        scaler = _fit_scaler(train)
        return [scaler, build_network(scaler).fit(scaler.transform(train))]
