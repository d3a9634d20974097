"""Tests that holdout splits and folds do not leak the test period into training."""

import pytest

from tests.support import parse_utc
from wickline.operators.datasets import Holdout
from wickline.session import create_small_dataframe


@pytest.fixture
def rows(spark):
    timestamps = [
        parse_utc(f"2024-03-{day:02} {hour}:00")
        for day in (7, 8, 11, 12)
        for hour in (15, 16)
    ]
    records = [
        {"symbol": "AAA", "ts": ts, "next_ts": next_ts, "y": 1}
        for ts, next_ts in zip(timestamps, [*timestamps[1:], None])
    ]
    return create_small_dataframe(
        spark, records, "symbol string, ts timestamp, next_ts timestamp, y int"
    )


@pytest.mark.parametrize(
    ("test_days", "sizes"),
    [(1, (6, 2)), (1.03125, (5, 3)), (3, (4, 4)), (4, (4, 4)), (9, (0, 8))],
)
def test_holdout_uses_elapsed_hours_and_includes_cutoff_in_train(
    rows, abroad, test_days, sizes
):
    holdout = Holdout.of(rows, [], test_days)
    assert (holdout.train.count(), holdout.test.count()) == sizes
