"""Queries that replay stored tables through the streaming jobs and return their output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from wickline.functions.candles import ALLOWED_LATENESS
from wickline.functions.clock import MINUTE, from_epoch_micros
from wickline.plans.experiments import fit_lag_model
from wickline.session import create_small_dataframe
from wickline.sources.scratch import scratch_path
from wickline.sources.tables import SCHEMAS, read_table
from wickline.streaming import candles, features, ingest, monitor, news
from wickline.streaming.replay import land_feeds, replay
from wickline.streaming.runtime import Job, read_feed_stream, read_table_stream

MIN_ROWS_PER_PARTITION = 25_000


def _replay_tables(
    spark: SparkSession,
    data_dir: str,
    make_job: Callable[..., Job],
    *tables: str,
    order: str,
) -> tuple[str, Job]:
    """Replay `tables` through the job built by `make_job(*streams, out_dir)` and return `(out_dir, job)`."""
    out_dir = scratch_path(spark, "live")
    inputs = {
        f"{out_dir}/landing/{name}": read_table(spark, data_dir, name)
        for name in tables
    }
    job = make_job(
        *(
            read_table_stream(spark, landing_dir, SCHEMAS[name])
            for landing_dir, name in zip(inputs, tables)
        ),
        out_dir,
    )
    n_rows = sum(df.count() for df in inputs.values())
    replay(job, inputs, order, max_partitions=1 + n_rows // MIN_ROWS_PER_PARTITION)
    return out_dir, job


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest feed files as they arrive and return the valid lines."""
    out_dir = scratch_path(spark, "live")
    landing_dir = f"{out_dir}/landing"
    job = ingest.ingest_feeds(read_feed_stream(spark, landing_dir), out_dir)
    replay(
        job,
        {landing_dir: read_table(spark, data_dir, "feed_files")},
        "fetched_at",
        land=land_feeds,
    )
    return ingest.read_ingested(spark, out_dir)


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream containing duplicates, revisions and late rows, and return the current bars."""
    out_dir, _ = _replay_tables(
        spark, data_dir, ingest.keep_current_bars, "bars", order="received_at"
    )
    return ingest.read_current_bars(spark, out_dir)


def stream_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag features computed as each bar arrives."""
    out_dir, _ = _replay_tables(
        spark, data_dir, features.live_lag_features, "bars", order="bar_id"
    )
    return features.read_lag_features(spark, out_dir)


def stream_next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels emitted as each symbol's next bar arrives."""
    out_dir, _ = _replay_tables(
        spark, data_dir, features.live_labels, "bars", order="bar_id"
    )
    return features.read_labels(spark, out_dir)


def stream_live_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the lag model, then return its streaming signals for bars after the training cutoff."""
    model, _ = fit_lag_model(read_table(spark, data_dir, "bars"))
    if model is None:
        return create_small_dataframe(spark, [], features.SIGNAL_SCHEMA)
    model_dir = scratch_path(spark, "model")
    model.save(spark, model_dir)
    make_job = partial(features.live_signals, model_dir=model_dir)
    out_dir, _ = _replay_tables(spark, data_dir, make_job, "bars", order="bar_id")
    return features.read_signals(spark, out_dir)


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate complete, on-time bars into five-minute candles, advancing the watermark to close the final windows."""
    out_dir, job = _replay_tables(
        spark, data_dir, candles.live_candles, "bars", order="received_at"
    )
    max_event_time = from_epoch_micros(
        read_table(spark, data_dir, "bars").agg(unix_micros(F.max("ts"))).first()[0]
    )
    if max_event_time:
        candles.advance_watermark(
            spark,
            out_dir,
            max_event_time + candles.CANDLE_WIDTH + ALLOWED_LATENESS + MINUTE,
        )
        job.run()
    return candles.read_candles(spark, out_dir)


def stream_signal_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and signal returns over a one-hour sliding window."""
    out_dir, _ = _replay_tables(
        spark, data_dir, monitor.monitor_signals, "predictions", order="pred_id"
    )
    return monitor.read_windows(spark, out_dir)


def stream_news_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price and volume in the 15 minutes after each headline."""
    out_dir, _ = _replay_tables(
        spark,
        data_dir,
        news.track_news_reactions,
        "headlines",
        "bars",
        order="received_at",
    )
    return news.read_reactions(spark, out_dir)
