"""Queries for features, labels and technical indicators, with one row per bar."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.candles import (
    BAR_COLUMNS,
    BAR_KEY,
    candle_shape,
    high_low_range,
)
from wickline.operators import features, indicators, streaks
from wickline.operators.bars import deduplicate_bars
from wickline.operators.datasets import build_sequence_rows
from wickline.operators.features import DEFAULT_LAGS
from wickline.operators.per_series import apply_per_series
from wickline.queries.inputs import load_series
from wickline.sources.scratch import scratch_path
from wickline.sources.tables import read_table, write_table


def intraday_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC day's opening price and the change since the open for each bar."""
    intraday = features.with_intraday_change(load_series(spark, data_dir))
    return intraday.select(*BAR_KEY, "date", "day_open", "intraday_pct")


def candle_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's range, signed body, and upper and lower wicks relative to price."""
    shape_cols = {"hl_range": high_low_range()} | candle_shape()
    return (
        deduplicate_bars(read_table(spark, data_dir, "bars"))
        .withColumns(shape_cols)
        .select(*BAR_KEY, *shape_cols)
    )


def return_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing returns over one, three and five bars."""
    periods = {"bar_return": 1} | features.BURSTS
    return (
        load_series(spark, data_dir)
        .with_rolling(features.returns(periods))
        .select(*BAR_KEY, *periods)
    )


def volume_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume z-score over a rolling 60-bar window per symbol."""
    volume_stats = load_series(spark, data_dir).with_rolling(features.volume_zscore())
    return volume_stats.select(*BAR_KEY, "vol_mean", "vol_std", "vol_z")


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's volume relative to its symbol's 20-bar rolling mean."""
    return (
        load_series(spark, data_dir)
        .with_rolling(features.relative_volume())
        .select(*BAR_KEY, "volume", "rvol20")
    )


def lag_features(
    spark: SparkSession, data_dir: str, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Compute lagged return, range, volume and volume z-score features for each bar."""
    lagged = load_series(spark, data_dir).with_rolling(features.lag_features(lags))
    return lagged.select(*BAR_KEY, *features.lag_names_by_bar(lags))


def interaction_features(
    spark: SparkSession, data_dir: str, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Compute lagged returns and ranges weighted by their volume z-scores."""
    interaction_cols = features.volume_interactions(lags)
    lagged = load_series(spark, data_dir).with_rolling(features.lag_features(lags))
    return lagged.with_columns(interaction_cols).select(*BAR_KEY, *interaction_cols)


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar with the next bar's return and direction."""
    return (
        load_series(spark, data_dir)
        .with_rolling(features.next_bar_label())
        .select(*BAR_KEY, *features.LABELS)
    )


def all_features(
    spark: SparkSession, data_dir: str, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Build the full feature table: intraday change, lags, candle shape, trailing returns and relative volume."""
    feature_table = features.with_all_features(load_series(spark, data_dir), lags)
    return feature_table.select(*BAR_COLUMNS, *features.feature_table_names(lags))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each labeled bar's previous 60 bars as arrays for sequence models and return the saved table."""
    return write_table(
        build_sequence_rows(load_series(spark, data_dir)),
        scratch_path(spark, "export"),
        "sequences",
    )


def per_symbol_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a pandas function to each symbol's ordered bars to compute row position, peak close and up streak."""
    closes = load_series(spark, data_dir).keep("close")
    return apply_per_series(
        closes, streaks.close_streaks, streaks.STREAK_SCHEMA, streaks.RESUME_STREAKS
    )


def sma_bollinger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5- and 20-bar simple moving averages, momentum and Bollinger Bands."""
    return indicators.moving_averages(load_series(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, their slope and MACD over each symbol's full history."""
    return indicators.macd(load_series(spark, data_dir))


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) over each symbol's full history."""
    return indicators.rsi(load_series(spark, data_dir))


def vwap_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday volume-weighted average price (VWAP) and each close's distance from it."""
    return indicators.vwap_distance(load_series(spark, data_dir))


def rolling_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bar rolling medians of close and volume as outlier-robust baselines."""
    medians = load_series(spark, data_dir).with_rolling(indicators.rolling_medians())
    return medians.select(*BAR_KEY, "median_close", "median_volume")


def momentum_five_minute_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum over 5, 10 and 30 minutes of elapsed time, and a five-minute-ahead direction label."""
    return indicators.clock_momentum(load_series(spark, data_dir))
