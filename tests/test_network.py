"""Tests that feed-forward training on large datasets matches MLlib while caching shared lag values only once."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import RobustScaler
from pyspark.sql.functions import col, minute, when

from tests.support import SESSION_OPEN, collect_column
from wickline.models import direction, network
from wickline.models.direction import DirectionModel, fit_direction_model
from wickline.models.recipes import SEED, FeedForward
from wickline.operators.features import DEFAULT_LAGS, LAG_FAMILIES, lag_names_by_family
from wickline.sources.scratch import materialize

N_ROWS = 52_000
FEATURES = lag_names_by_family()


@pytest.fixture(autouse=True)
def as_if_many(monkeypatch):
    monkeypatch.setattr(network, "MIN_PACKED_ROWS", N_ROWS)


@pytest.fixture(scope="module")
def rows(spark):
    """Return synthetic lag features of heavy-tailed random series, with a noisy label derived from one feature."""
    rng = np.random.default_rng(0)
    series = {
        family: rng.standard_t(3, N_ROWS) * 10.0**exponent
        for exponent, family in enumerate(LAG_FAMILIES)
    }
    lags = {
        f"{family}_lag{k}": np.roll(series[family], k)
        for family in series
        for k in range(1, DEFAULT_LAGS + 1)
    }
    keys = {
        "symbol": "AAA",
        "ts": pd.date_range(SESSION_OPEN, periods=N_ROWS, freq="min"),
    }
    y = (lags["ret_lag1"] + rng.normal(0, 2, N_ROWS) > 0).astype(int)
    return materialize(
        spark.createDataFrame(pd.DataFrame(keys | lags | {"constant": 7.0, "y": y}))
    )


def by_mllib(rows):
    scaler = RobustScaler(
        inputCol="features", outputCol="scaled", withCentering=True
    ).fit(rows)
    perceptron = MultilayerPerceptronClassifier(
        featuresCol="scaled",
        layers=[len(scaler.median), 12, 2],
        maxIter=40,
        blockSize=1024,
        seed=SEED,
    )
    return [scaler, perceptron.fit(scaler.transform(rows))]


def test_total_training_cache_is_smaller_than_feature_matrix(spark, rows, monkeypatch):
    def get_cache_sizes() -> dict[int, int]:
        storage_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_infos}

    def record_sizes_and_unpersist(df):
        recorded_sizes.extend(
            size
            for rdd_id, size in get_cache_sizes().items()
            if rdd_id not in existing_caches
        )
        return original_unpersist(df)

    existing_caches = get_cache_sizes()
    recorded_sizes = []
    original_unpersist = type(rows).unpersist
    monkeypatch.setattr(type(rows), "unpersist", record_sizes_and_unpersist)
    fit_direction_model(rows, FEATURES, FeedForward(max_steps=1))
    assert 0 < sum(recorded_sizes) < 0.75 * N_ROWS * 8 * len(FEATURES)


@pytest.mark.parametrize("part_rows", [N_ROWS, 2_500])
def test_scaler_and_probabilities_match_mllib(spark, rows, part_rows, out, monkeypatch):
    monkeypatch.setattr(direction, "MIN_ROWS_PER_TASK", part_rows)
    actual, expected = (
        fit_direction_model(rows, [*FEATURES, "constant"], fit)
        for fit in (FeedForward(), by_mllib)
    )
    actual.save(spark, out)
    scaler = actual.stages.stages[1]
    expected_scaler = expected.stages.stages[1]
    assert (scaler.median, scaler.range) == (
        expected_scaler.median,
        expected_scaler.range,
    )
    proba = collect_column(DirectionModel.load(spark, out).score(rows), "proba")
    np.testing.assert_allclose(
        proba, collect_column(expected.score(rows), "proba"), rtol=0, atol=1e-7
    )


def test_small_dataset_weights_match_mllib_exactly(rows):
    small_df = rows.where(minute("ts") == 0)
    actual, expected = (
        fit_direction_model(small_df, FEATURES, fit).stages.stages[-1]
        for fit in (FeedForward(), by_mllib)
    )
    assert actual.weights == expected.weights


def test_rejects_null_feature(rows):
    null_feature_df = rows.withColumn(
        "ret_lag1", when(col("ts") > SESSION_OPEN, col("ret_lag1"))
    )
    with pytest.raises(Exception, match="must not be null"):
        fit_direction_model(null_feature_df, FEATURES, FeedForward())
