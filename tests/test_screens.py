"""Boundary tests for the trading hours, lookback and liquidity filters."""

from datetime import datetime

import numpy as np
import pytest

from tests.support import parse_utc, make_bar, collect_column, data_dir, create_table_df
from wickline.operators.bars import filter_to_lookback
from wickline.sources.tables import read_table


def test_lookback_includes_start_and_excludes_end(spark, abroad):
    timestamps = [
        "2024-03-08 19:59:59.999999",
        "2024-03-08 20:00",
        "2024-03-15 19:59:59.999999",
        "2024-03-15 20:00",
    ]
    bars = create_table_df(
        spark, "bars", [make_bar(0, ts=parse_utc(ts)) for ts in timestamps]
    )
    assert collect_column(filter_to_lookback(bars, parse_utc(timestamps[3])), "ts") == [
        parse_utc(timestamps[1]),
        parse_utc(timestamps[2]),
    ]
    with pytest.raises(ValueError, match="time zone"):
        filter_to_lookback(bars, datetime(2024, 3, 15))
