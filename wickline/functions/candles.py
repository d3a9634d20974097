"""OHLCV column definitions and expressions for per-bar validation, candlestick features and aggregation."""

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from wickline.functions.clock import to_micros, micros_between
from wickline.functions.numbers import (
    finite_or_null,
    first_present,
    is_finite,
    last_present,
    safe_divide,
)

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "ts")
BAR_COLUMNS = (*BAR_KEY, *OHLCV_COLUMNS)
ALLOWED_LATENESS = timedelta(minutes=10)


def has_key() -> Column:
    """Return whether both key columns, `symbol` and `ts`, are non-null."""
    return col("symbol").isNotNull() & col("ts").isNotNull()


def is_on_time(event_time_col: str = "ts") -> Column:
    """Return whether the row arrived within the allowed lateness, or null if its event time is null."""
    return micros_between(event_time_col, "received_at") <= to_micros(ALLOWED_LATENESS)


def has_all_prices() -> Column:
    """Return whether all four OHLC prices are non-null and finite."""
    return coalesce(reduce(and_, map(is_finite, PRICE_COLUMNS)), lit(False))


def is_complete() -> Column:
    """Return whether all prices are finite and volume is non-null."""
    return has_all_prices() & col("volume").isNotNull()


def has_invalid_ohlcv() -> Column:
    """Return whether the bar has a non-positive price, negative volume, or a price outside its high-low range."""
    has_invalid_range = (col("high") < greatest(*PRICE_COLUMNS)) | (
        col("low") > least(*PRICE_COLUMNS)
    )
    lowest_price = least(*map(finite_or_null, PRICE_COLUMNS))
    return (
        (lowest_price <= 0)
        | (col("volume") < 0)
        | (has_all_prices() & has_invalid_range)
    )


def high_low_range() -> Column:
    """Return the bar's high-low range relative to its close."""
    return safe_divide(col("high") - col("low"), "close")


def candle_shape() -> dict[str, Column]:
    """Return the signed `body` relative to the open, and the upper and lower wicks relative to the close."""
    # `greatest` and `least` skip nulls, but the wicks must be null when a missing open leaves the body undefined.
    has_open = col("open").isNotNull()
    body_top = when(has_open, greatest("open", "close"))
    body_bottom = when(has_open, least("open", "close"))
    return {
        "body": safe_divide(col("close") - col("open"), "open"),
        "upper_wick": safe_divide(col("high") - body_top, "close"),
        "lower_wick": safe_divide(body_bottom - col("low"), "close"),
    }


def ohlcv_aggregates() -> list[Column]:
    """Return expressions that aggregate a group of bars into one OHLCV candle, ignoring nulls in each column."""
    return [
        first_present("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_present("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
    ]
