"""Streaming ingestion of feed files, and upserts into a table of current bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.functions.candles import BAR_COLUMNS, BAR_KEY, OHLCV_COLUMNS, has_key
from wickline.operators.bars import deduplicate_bars
from wickline.sources.feeds import parse_feed_lines, to_quarantine_records
from wickline.sources.period_tables import HourTable
from wickline.sources.scratch import cached
from wickline.streaming.runtime import (
    Job,
    append_batch,
    build_foreach_batch_job,
    read_appended,
)

_INGESTED_SCHEMA = (
    "file_id bigint, line_no int, symbol string, ts timestamp, open double, high double, low double, close double, "
    "volume bigint"
)


def ingest_feeds(feeds: DataFrame, out_dir: str) -> Job:
    """Append valid feed lines to `bars` exactly once, and invalid lines to `quarantine` with their parse errors."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("faults") == ""
        with cached(parse_feed_lines(batch_df)) as lines:
            append_batch(
                lines.where(is_valid).select("file_id", "line_no", *BAR_COLUMNS),
                out_dir,
                "bars",
                batch_id,
            )
            append_batch(
                to_quarantine_records(lines.where(~is_valid)),
                out_dir,
                "quarantine",
                batch_id,
            )

    return build_foreach_batch_job(feeds, out_dir, process_batch)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the valid lines written by `ingest_feeds`."""
    return read_appended(spark, out_dir, "bars", _INGESTED_SCHEMA)


def keep_current_bars(deliveries: DataFrame, out_dir: str) -> Job:
    """Upsert deliveries into `current`, keeping the highest `bar_id` per bar regardless of arrival order or lateness.

    Each batch rewrites only the affected hourly partitions. Rows missing a symbol or timestamp go to `quarantine`.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df.where(~has_key()), out_dir, "quarantine", batch_id)
        updates = batch_df.where(has_key()).select(*BAR_KEY, "bar_id", *OHLCV_COLUMNS)
        table = HourTable(batch_df.sparkSession, f"{out_dir}/current")
        table.merge(
            updates,
            lambda existing, incoming: deduplicate_bars(incoming.unionByName(existing)),
        )

    return build_foreach_batch_job(deliveries, out_dir, process_batch)


def read_current_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `keep_current_bars`."""
    return HourTable(spark, f"{out_dir}/current").read()
