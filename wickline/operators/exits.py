"""Simulate trades from long signals under risk rules: a stop-loss, a take-profit, no position near the close, and
a reduced position size after a losing streak. Trades are filled at close prices, without transaction costs.

Whether a signal opens a position depends on when the previous trade exited, so a session must be processed in order.
No position is held overnight, so each (symbol, session) is independent and even a hot symbol spreads over many tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from wickline.functions.candles import BAR_KEY
from wickline.operators.features import volume_zscore
from wickline.operators.indicators import priced
from wickline.operators.series import Rolling, Series
from wickline.operators.sessions import in_sessions, is_closing_soon
from wickline.session import arrow_schema, repartition_by_size
from wickline.sources.scratch import materialize

_TRADE_SCHEMA = "symbol string, entry_ts timestamp, entry_price double, exit_ts timestamp, exit_price double, exit_reason string"
_TRADES_PER_BATCH = 10_000
# Round returns and z-scores before comparing them to a threshold, so floating-point error cannot change the result.
_RETURN_DECIMALS, _ZSCORE_DECIMALS = 9, 6


@dataclass(frozen=True)
class ExitRules:
    """Stop-loss and take-profit thresholds, and the position size after `losing_run` consecutive losses."""

    stop_loss: float = 0.005
    take_profit: float = 0.005
    losing_run: int = 3
    reduced_size: float = 0.5

    def reason_to_sell(
        self, entry_price: float, close: float, closing_soon: bool
    ) -> str | None:
        """Return the first exit rule triggered at this close, or None."""
        trade_return = round(close / entry_price - 1, _RETURN_DECIMALS)
        if trade_return <= -self.stop_loss:
            return "stop_loss"
        if trade_return >= self.take_profit:
            return "take_profit"
        return "time_exit" if closing_soon else None


def find_volume_spikes(series: Series, min_z: float = 1.0) -> DataFrame:
    """Return the keys of the bars whose rolling volume z-score is at least `min_z`."""
    is_spike = F.round("vol_z", _ZSCORE_DECIMALS) >= min_z
    return series.with_rolling(volume_zscore()).where(is_spike).select(*BAR_KEY)


def _simulate_session_trades(
    bars: Iterable[tuple], rules: ExitRules
) -> Iterator[tuple]:
    entry = None
    for symbol, _, ts, close, closing_soon, is_signal in bars:
        if entry is None:
            entry = (symbol, ts, close) if is_signal and not closing_soon else None
        elif reason := rules.reason_to_sell(entry[-1], close, closing_soon):
            yield *entry, ts, close, reason
            entry = None
    if entry:
        yield *entry, ts, close, "last_bar"


def _position_sizing(rules: ExitRules) -> Rolling:
    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        is_loss = col("exit_price") < col("entry_price")
        n_losses = count_if(is_loss).over(window.rowsBetween(-rules.losing_run, -1))
        return [
            {
                "size": when(
                    n_losses == rules.losing_run, rules.reduced_size
                ).otherwise(1.0)
            }
        ]

    return Rolling(build_layers, before=rules.losing_run)


def simulate_trades(
    series: Series,
    market_days: DataFrame,
    signals: DataFrame | None = None,
    rules: ExitRules = ExitRules(),
) -> DataFrame:
    """Return one row per trade triggered by `signals`, any table with `symbol` and `ts` (default: volume spikes).

    A signal on a priced, in-session bar enters at its close, unless the session is about to close or the symbol has a
    position that is open or exits on that bar. If no rule triggers, the trade exits on the symbol's last session bar.
    """
    schema = arrow_schema(_TRADE_SCHEMA)

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bars = (
            bar
            for batch in batches
            for bar in zip(
                *(column.to_numpy(False).tolist() for column in batch.columns)
            )
        )
        trades = (
            trade
            for _, session in groupby(bars, itemgetter(0, 1))
            for trade in _simulate_session_trades(session, rules)
        )
        for trade_batch in batched(trades, _TRADES_PER_BATCH):
            yield pa.record_batch(list(zip(*trade_batch)), schema)

    signal_flags = (find_volume_spikes(series) if signals is None else signals).select(
        *BAR_KEY, lit(True).alias("is_signal")
    )
    events = (
        priced(series)
        .select(*BAR_KEY, "close")
        .unionByName(signal_flags.distinct(), allowMissingColumns=True)
    )
    session_events = in_sessions(events, market_days).withColumn(
        "closing_soon", is_closing_soon()
    )
    bars = (
        repartition_by_size(session_events, series.cuts.n_rows, "symbol", "trade_date")
        .groupBy("symbol", "trade_date", unix_micros("ts").alias("micros"))
        .agg(F.max("close").alias("close"), F.max("closing_soon"), count("is_signal"))
        .where(isnotnull("close"))
        .sortWithinPartitions("symbol", "trade_date", "micros")
    )
    trades = materialize(bars.mapInArrow(simulate_partition, _TRADE_SCHEMA))
    trades_with_returns = trades.withColumn(
        "ret", col("exit_price") / col("entry_price") - 1
    )
    return (
        Series.of(trades_with_returns, ["symbol"], "entry_ts")
        .with_rolling(_position_sizing(rules))
        .rows()
    )
