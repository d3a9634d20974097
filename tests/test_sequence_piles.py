"""Tests that overlapping sequences add little storage or shuffle overhead and are all used in training."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import settings, get_file_bytes
from wickline.models import sequence
from wickline.operators.datasets import build_sequence_holdout
from wickline.queries.inputs import load_series

SEQUENCE_BYTES = 60 * 3 * 8


@pytest.fixture(scope="module")
def rows(spark, learnable_dir):
    return build_sequence_holdout(load_series(spark, learnable_dir)).rows


def test_packed_shards_are_compact_and_contain_each_sequence_once(rows):
    packed = (
        sequence._pack_rows(sequence._assign_shards(rows, copies=2, piles_each=5))
        .orderBy("pile")
        .toArrow()
    )
    assert max(packed.nbytes, get_file_bytes(rows)) < rows.count() * SEQUENCE_BYTES / 10
    samples = [
        (x.tobytes(), y)
        for minibatch in sequence._iter_minibatches(packed.to_batches())
        for x, y in zip(*minibatch)
    ]
    (full_batch,) = rows.toArrow().combine_chunks().to_batches()
    inputs = sequence._normalize_inputs(sequence._stack_sequences(full_batch))
    assert sorted(samples) == sorted(
        zip(map(np.ndarray.tobytes, inputs), full_batch["y"].to_pylist())
    )


def test_multi_shard_training_is_independent_of_partitioning(spark, rows):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        repartitioned_weights = sequence.fit_sequence_model(
            rows.repartition(3, col("ts")), epochs=1, copies=2, pile_rows=200
        )
    np.testing.assert_allclose(
        repartitioned_weights,
        sequence.fit_sequence_model(rows, 1, copies=2, pile_rows=200),
        atol=1e-7,
    )
