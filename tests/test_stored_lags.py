"""Tests that materialized training tables store each lagged value about once and round-trip losslessly."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when, xxhash64

from tests.support import collect_records, get_file_bytes
from wickline.operators.bars import bar_series
from wickline.operators.datasets import Holdout, build_full_holdout, build_full_rows
from wickline.operators.features import LAG_FAMILIES, lag_names_by_family
from wickline.sources.scratch import materialize
from wickline.sources.tables import read_table


@pytest.fixture(scope="module")
def rows(spark):
    lags = {
        f"{family}_lag{k}": when(
            col("id") >= k, xxhash64(lit(family), col("id") - k) / 2.0**64
        )
        for k in range(1, 6)
        for family in LAG_FAMILIES
    }
    return spark.range(0, 3000, 1, 1).withColumns(
        lags | {"ts": timestamp_seconds("id")}
    )


def test_shared_lags_are_stored_once_and_round_trip(rows):
    stored_df = Holdout.of(rows, lag_names_by_family()).rows
    assert stored_df.dtypes == rows.dtypes
    assert collect_records(stored_df, "id") == collect_records(rows, "id")
    assert (
        get_file_bytes(stored_df)
        < get_file_bytes(materialize(rows, {"compression": "zstd"})) / 2
    )


def test_per_row_price_ratios_are_recomputed_on_read(spark, learnable_dir):
    series = bar_series(read_table(spark, learnable_dir, "bars"))
    stored_df = build_full_holdout(series).rows
    expected_df = build_full_rows(series)
    assert stored_df.dtypes == expected_df.dtypes
    assert (
        collect_records(stored_df, "symbol", "ts")
        == collect_records(expected_df, "symbol", "ts")
        != []
    )
    parquet_columns = spark.read.parquet(*stored_df.inputFiles()).columns
    assert not {"intraday_pct", "body", "upper_wick", "lower_wick"} & set(
        parquet_columns
    )
