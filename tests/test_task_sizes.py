"""Tests that task count, not task size, scales with row count, regardless of the session's partition setting."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import MINUTE, SESSION_OPEN, make_bar, settings, create_table_df
from wickline.operators import exits
from wickline.operators.bars import bar_series, distinct_bar_keys, resample
from wickline.operators.news import sentiment_features
from wickline.operators.quality import build_quality_report
from wickline.operators.series import SEGMENT_ROWS_SETTING
from wickline.session import TASK_ROWS_SETTING


@pytest.fixture
def bars(spark):
    with settings(spark, {TASK_ROWS_SETTING: 50}):
        yield create_table_df(
            spark,
            "bars",
            [
                make_bar(minute, symbol=f"S{i}")
                for i in range(200)
                for minute in range(5)
            ],
        )


@pytest.mark.parametrize("aggregate", [resample])
def test_series_aggregation_partitions_scale_with_row_count(bars, aggregate):
    assert (
        aggregate(bar_series(bars)).select(spark_partition_id()).distinct().count()
        == 20
    )


def test_trade_simulation_partitions_scale_with_row_count(spark, bars, monkeypatch):
    partition_counts = []
    original_materialize = exits.materialize
    monkeypatch.setattr(
        exits,
        "materialize",
        lambda df: partition_counts.append(df.rdd.getNumPartitions())
        or original_materialize(df),
    )
    market_day = {
        "trade_date": SESSION_OPEN.date(),
        "open_at": SESSION_OPEN,
        "close_at": SESSION_OPEN + 390 * MINUTE,
    }
    assert (
        exits.simulate_trades(
            bar_series(bars),
            create_table_df(spark, "market_days", [market_day]),
            signals=bars,
        ).count()
        == 200
    )
    assert partition_counts == [20]


def test_quality_report_repartitions_before_aggregating(bars, capsys):
    build_quality_report(bars).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[-1]
    assert ", 20)" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("aggregate", [resample])
def test_hot_symbol_is_repartitioned_by_segment_before_aggregating(
    spark, aggregate, capsys
):
    with settings(spark, {TASK_ROWS_SETTING: 50, SEGMENT_ROWS_SETTING: 1}):
        aggregate(
            bar_series(
                create_table_df(
                    spark, "bars", [make_bar(minute) for minute in range(1000)]
                )
            )
        ).explain()
    plan_below_generate = capsys.readouterr().out.split("Generate")[-1]
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, _segment#\d+, 20\)",
        plan_below_generate,
    )


def test_distinct_bar_keys_partitions_scale_with_row_count(bars):
    keys_df = distinct_bar_keys(bars.union(bars))
    assert (keys_df.columns, keys_df.count(), keys_df.rdd.getNumPartitions()) == (
        ["symbol", "ts"],
        1000,
        40,
    )


def test_sentiment_features_partitions_scale_with_row_count(spark, bars):
    sentiment_df = sentiment_features(
        bars,
        create_table_df(spark, "headlines", []),
        create_table_df(spark, "sentiment_words", []),
    )
    assert sentiment_df.rdd.getNumPartitions() == 20
