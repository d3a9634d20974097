"""Tests that volume standard deviation is exact at any magnitude and avoids decimal arithmetic for typical volumes."""

from statistics import stdev

import pytest
from pyspark.sql import Window

from tests.support import make_bar, collect_column, create_table_df
from wickline.operators.bars import bar_series
from wickline.operators.features import volume_zscore


def test_typical_volumes_are_not_summed_as_decimals(spark):
    sum_exprs, _ = volume_zscore().layers(Window.partitionBy("symbol").orderBy("ts"))
    df = create_table_df(
        spark, "bars", [make_bar(minute, volume=10**6 + minute) for minute in range(3)]
    ).withColumns(sum_exprs)
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    assert df.dropna(how="all", subset=decimal_columns).isEmpty()


def test_stddev_is_exact_across_bigint_overflow_boundary(spark):
    base_volumes = (10**3, 35_700_000, 35_900_000, -(10**8), 2**31 - 9, 10**3)
    volumes = [base + step % 7 for base in base_volumes for step in range(70)]
    bars = create_table_df(
        spark,
        "bars",
        [make_bar(minute, volume=volume) for minute, volume in enumerate(volumes)],
    )
    actual = collect_column(
        bar_series(bars).with_rolling(volume_zscore()).rows(), "vol_std"
    )
    expected = [
        stdev(volumes[max(end - 60, 0) : end]) for end in range(10, len(volumes) + 1)
    ]
    assert actual[9:] == pytest.approx(expected, rel=1e-13)
