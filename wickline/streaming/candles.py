"""Streaming event-time aggregation of bars into longer candles. Deliveries must be in arrival order."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, max_by, when, window
from pyspark.sql.streaming import DataStreamWriter

from wickline.functions.candles import (
    ALLOWED_LATENESS,
    BAR_KEY,
    OHLCV_COLUMNS,
    has_key,
    is_complete,
    is_on_time,
    ohlcv_aggregates,
)
from wickline.functions.clock import to_interval_string
from wickline.session import create_small_dataframe
from wickline.streaming.runtime import Job, read_appended, read_table_stream

CANDLE_WIDTH = timedelta(minutes=5)

_TICK_SCHEMA = "received_at timestamp"
_CANDLE_SCHEMA = (
    "symbol string, window_start timestamp, open double, high double, low double, close double, volume bigint, "
    "n_bars bigint"
)


def _build_parquet_writer(df: DataFrame, out_dir: str, name: str) -> DataStreamWriter:
    options = {
        "path": f"{out_dir}/{name}",
        "checkpointLocation": f"{out_dir}/checkpoint/{name}",
    }
    return df.writeStream.format("parquet").options(**options)


def live_candles(
    deliveries: DataFrame, out_dir: str, width: timedelta = CANDLE_WIDTH
) -> Job:
    """Append each candle to `candles` once the watermark closes its window. Rejected bars go to `set_aside`.

    Only complete, on-time bars are aggregated, using the latest delivery of each. The watermark tracks arrival times
    rather than bar timestamps, so a single future-dated bar cannot close every window.
    """
    rejection_reason = when(~(has_key() & is_complete()), "incomplete").when(
        ~is_on_time(), "late"
    )
    flagged_bars = deliveries.withColumn("reason", rejection_reason)
    heartbeats = read_table_stream(
        deliveries.sparkSession, f"{out_dir}/clock", _TICK_SCHEMA
    )
    arrival_times = (
        deliveries.select("received_at").union(heartbeats).toDF("event_time")
    )
    valid_bars = flagged_bars.where(isnull("reason")).withColumn(
        "event_time", col("ts")
    )
    candles = (
        arrival_times.withWatermark("event_time", to_interval_string(ALLOWED_LATENESS))
        .unionByName(valid_bars, allowMissingColumns=True)
        .groupBy(window("event_time", to_interval_string(width)), *BAR_KEY)
        .agg(*(max_by(name, "bar_id").alias(name) for name in OHLCV_COLUMNS))
        .groupBy("window", "symbol")
        .agg(*ohlcv_aggregates(), count("ts").alias("n_bars"))
        .where(col("n_bars") > 0)
        .select(
            "symbol",
            col("window.start").alias("window_start"),
            *OHLCV_COLUMNS,
            "n_bars",
        )
    )
    outputs = {"candles": candles, "set_aside": flagged_bars.dropna(subset="reason")}
    return Job(
        deliveries.sparkSession,
        [_build_parquet_writer(df, out_dir, name) for name, df in outputs.items()],
    )


def advance_watermark(spark: SparkSession, out_dir: str, now: datetime) -> None:
    """Write a heartbeat telling `live_candles` that all data received before `now` has landed.

    This flushes the final candles when the feed is idle, such as after market close.
    """
    create_small_dataframe(spark, [{"received_at": now}], _TICK_SCHEMA).write.mode(
        "append"
    ).parquet(f"{out_dir}/clock")


def read_candles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the candles written by `live_candles`."""
    return read_appended(spark, out_dir, "candles", _CANDLE_SCHEMA)
