"""Data quality checks for issues in raw bars that would silently distort features and labels."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, when

from wickline.functions.candles import (
    BAR_KEY,
    has_key,
    is_complete,
    has_invalid_ohlcv,
    is_on_time,
)
from wickline.functions.clock import bucket_start, to_micros, micros_between
from wickline.functions.numbers import to_indicator
from wickline.operators.sessions import in_sessions
from wickline.session import repartition_by_size


def build_quality_report(bars: DataFrame) -> DataFrame:
    """Count rows, duplicates, superseded versions and the distinct records failing each check, per symbol."""
    failure_conditions = {
        "n_no_time": col("ts").isNull(),
        "n_late": ~is_on_time(),
        "n_incomplete": ~is_complete(),
        "n_impossible": has_invalid_ohlcv(),
    }
    flags = [
        to_indicator(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    # Records without a key supersede nothing, so salt them with bar_id to avoid a skewed partition.
    flagged = bars.select(
        "bar_id", *BAR_KEY, when(~has_key(), col("bar_id")).alias("keyless_id"), *flags
    )
    salted_key = [*BAR_KEY, "keyless_id"]
    deduplicated = (
        repartition_by_size(flagged, bars.count(), *salted_key)
        .groupBy(*salted_key, "bar_id", *failure_conditions)
        .agg(count("*").alias("copies"))
    )
    bar_counts = deduplicated.groupBy(*salted_key).agg(
        F.sum("copies").alias("n_rows"),
        F.sum(col("copies") - 1).alias("n_repeats"),
        when(has_key(), count("*") - 1).otherwise(0).alias("n_superseded"),
        *(F.sum(name).alias(name) for name in failure_conditions),
    )
    count_cols = [
        "n_rows",
        "n_repeats",
        "n_no_time",
        "n_superseded",
        "n_late",
        "n_incomplete",
        "n_impossible",
    ]
    return bar_counts.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def find_session_gaps(
    bars: DataFrame,
    market_days: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Find gaps longer than `gap_threshold` between a symbol's consecutive bars within a session.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last timestamps are
    shuffled. This reduces a session to a few dozen rows per symbol, regardless of trading frequency.
    """
    buckets = (
        in_sessions(bars, market_days)
        .groupBy("symbol", "trade_date", bucket_start("ts", gap_threshold))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    )
    session_window = Window.partitionBy("symbol", "trade_date").orderBy("gap_end")
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        buckets.withColumn("gap_start", lag("last_ts").over(session_window))
        .where(gap_micros > to_micros(gap_threshold))
        .select(
            "symbol",
            "trade_date",
            "gap_start",
            "gap_end",
            (gap_micros / 1e6).alias("gap_seconds"),
        )
    )
