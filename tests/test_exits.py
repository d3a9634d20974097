"""Tests for trade simulation with exit rules, using synthetic bars and hand-computed results."""

import pytest

from tests.support import (
    MINUTE,
    SESSION_OPEN,
    make_bar,
    collect_records,
    create_table_df,
)
from wickline.operators.bars import bar_series
from wickline.operators.exits import ExitRules, simulate_trades

MINUTES_PER_DAY = 24 * 60


def collect_trades(
    spark, bars: list[dict], signals: list[dict] | None, rules: ExitRules = ExitRules()
) -> list[dict]:
    """Simulate and collect trades over two one-hour sessions, in which time exits apply from minute 45."""
    session_opens = [SESSION_OPEN, SESSION_OPEN + MINUTES_PER_DAY * MINUTE]
    market_days = [
        {"trade_date": ts.date(), "open_at": ts, "close_at": ts + 60 * MINUTE}
        for ts in session_opens
    ]
    signals_df = None if signals is None else create_table_df(spark, "bars", signals)
    trades_df = simulate_trades(
        bar_series(create_table_df(spark, "bars", bars)),
        create_table_df(spark, "market_days", market_days),
        signals_df,
        rules,
    )
    return collect_records(trades_df, "symbol", "entry_ts")


def summarise_exits(trades: list[dict]) -> list[tuple]:
    return [
        (
            *(
                (row[ts_col] - SESSION_OPEN) / MINUTE
                for ts_col in ("entry_ts", "exit_ts")
            ),
            row["exit_reason"],
        )
        for row in trades
    ]


def test_exit_rules_apply_in_precedence_order(spark):
    closes = {
        -1: 50.0,
        0: 100.0,
        1: 100.499,
        2: 100.5,
        3: 200.0,
        4: None,
        5: 0.0,
        6: 199.0,
        7: 100.0,
        44: 100.1,
    }
    closes |= {
        45: 100.2,
        46: 100.0,
        MINUTES_PER_DAY + 44: 100.0,
        MINUTES_PER_DAY + 50: 90.0,
    }
    bars = [make_bar(minute, close) for minute, close in closes.items()]
    bars += [make_bar(minute, symbol="THIN") for minute in (3, 9, 61, MINUTES_PER_DAY)]
    trades = collect_trades(spark, bars, [*bars, *bars, make_bar(2.5)])
    assert summarise_exits(trades) == [
        (0, 2, "take_profit"),
        (3, 6, "stop_loss"),
        (7, 45, "time_exit"),
        (MINUTES_PER_DAY + 44, MINUTES_PER_DAY + 50, "stop_loss"),
        (3, 9, "last_bar"),
        (MINUTES_PER_DAY, MINUTES_PER_DAY, "last_bar"),
    ]
    assert [row["ret"] for row in trades] == pytest.approx(
        [0.005, -0.005, 0.002, -0.1, 0, 0]
    )


def test_three_consecutive_losses_halve_position_size_across_sessions(
    spark, as_if_huge
):
    entry_minutes = [
        0,
        2,
        MINUTES_PER_DAY,
        *(MINUTES_PER_DAY + offset for offset in (2, 4, 6)),
    ]
    exit_prices = [98.0, 98.0, 98.0, 98.0, 103.0, 98.0]
    bars = [
        make_bar(entry_minute + offset, close)
        for entry_minute, exit_price in zip(entry_minutes, exit_prices)
        for offset, close in enumerate([100.0, exit_price])
    ]
    trades = collect_trades(
        spark,
        [*bars, make_bar(0.5, 99.0)],
        bars[::2],
        ExitRules(stop_loss=0.02, take_profit=0.03),
    )
    assert [row["exit_price"] for row in trades] == exit_prices
    assert [row["size"] for row in trades] == [1, 1, 1, 0.5, 0.5, 1]


def test_signals_default_to_volume_spikes(spark):
    bars = [
        make_bar(minute, volume=900 if minute in (5, 12) else 100)
        for minute in range(15)
    ]
    assert summarise_exits(collect_trades(spark, bars, None)) == [(12, 14, "last_bar")]
    assert collect_trades(spark, [], None) == []
