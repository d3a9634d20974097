"""Keep bars beyond the vendor's retention period in a date-partitioned archive and a store that supports upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, lit, struct, when

from wickline.functions.candles import BAR_COLUMNS, BAR_KEY, OHLCV_COLUMNS, has_key
from wickline.functions.clock import utc_date
from wickline.operators.bars import deduplicate_bars
from wickline.operators.splits import day_calendar
from wickline.sources.feeds import (
    FETCH_ORDER,
    parse_feed_lines,
    deduplicate_feed_lines,
    to_quarantine_records,
)
from wickline.sources.files import Folder
from wickline.sources.period_tables import DayTable
from wickline.sources.scratch import materialize
from wickline.sources.tables import write_table

_FETCH_TYPE = "struct<fetched_at: timestamp, file_id: bigint, line_no: int>"


def archive_by_day(bars: DataFrame, out_dir: str) -> DataFrame:
    """Write the latest version of each bar to `archive`, partitioned by UTC date, and return the full archive.

    Only partitions for dates present in `bars` are overwritten. Files cover balanced, contiguous time ranges and are
    sorted by timestamp and symbol. This run's rows with a missing symbol or timestamp go to `unkeyed_rows`.
    """
    spark = bars.sparkSession
    path = f"{out_dir}/archive"
    write_table(bars.where(~has_key()), out_dir, "unkeyed_rows")
    latest_bars = deduplicate_bars(bars).select(
        *BAR_COLUMNS, utc_date("ts").alias("date")
    )
    sorted_bars = latest_bars.repartitionByRange("ts", "symbol").sortWithinPartitions(
        "date", "ts", "symbol"
    )
    Folder(spark, path).create()
    sorted_bars.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("date").parquet(path)
    return spark.read.schema(latest_bars.schema).parquet(path)


def archive_calendar(archive: DataFrame) -> DataFrame:
    """Return one row per archived date with a sequential day index and summary statistics."""
    aggregations = {
        "n_symbols": count_distinct("symbol"),
        "first_ts": F.min("ts"),
        "last_ts": F.max("ts"),
        "total_volume": F.sum("volume"),
    }
    daily_stats = day_calendar(
        archive, *(expr.alias(name) for name, expr in aggregations.items())
    )
    return daily_stats.select(
        "date", "day_idx", col("n_rows").alias("n_bars"), *aggregations
    )


def _open_store(spark: SparkSession, out_dir: str) -> DayTable:
    return DayTable(spark, f"{out_dir}/store")


def initialize_store(bars: DataFrame, out_dir: str) -> None:
    """Initialize the bar store with the latest version of each bar. Do nothing if the store already exists."""
    store = _open_store(bars.sparkSession, out_dir)
    if not store.version:
        audit_cols = {
            "fetch": lit(None).cast(_FETCH_TYPE),
            "change": lit("inserted"),
            "changed_in": lit(1),
        }
        store.write(deduplicate_bars(bars).select(*BAR_COLUMNS).withColumns(audit_cols))


def merge_feeds(feeds: DataFrame, out_dir: str) -> None:
    """Upsert feed files into the bar store, replacing each bar's OHLCV values with those from its latest fetch.

    Fetch metadata is stored with each bar, so a late-arriving older fetch cannot overwrite it. An interrupted merge
    leaves the store unchanged and is safe to retry. Lines without a timestamp are quarantined in `untimed_lines`.
    """
    store = _open_store(feeds.sparkSession, out_dir)
    next_version = store.version + 1
    lines = materialize(parse_feed_lines(feeds))
    write_table(
        to_quarantine_records(lines.where(isnull("ts"))),
        out_dir,
        f"untimed_lines/merge={next_version}",
    )

    def upsert_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        record = struct("fetch", struct(*OHLCV_COLUMNS).alias("values"))
        joined = existing.select(*BAR_KEY, record.alias("old")).join(
            incoming.select(*BAR_KEY, record.alias("new")), list(BAR_KEY), "full"
        )
        old, new = col("old"), col("new")
        latest = when(new.isNull() | (new["fetch"] < old["fetch"]), old).otherwise(new)
        change_type = when(old.isNull(), "inserted").when(
            latest["values"] != old["values"], "updated"
        )
        merge_cols = {
            "winner": latest,
            "change": change_type.otherwise("unchanged"),
            "changed_in": lit(next_version),
        }
        return joined.withColumns(merge_cols).select(
            *BAR_KEY, "winner.values.*", "winner.fetch", "change", "changed_in"
        )

    fetch_metadata = struct(*FETCH_ORDER).cast(_FETCH_TYPE)
    store.merge(
        deduplicate_feed_lines(lines.where(has_key())).withColumn(
            "fetch", fetch_metadata
        ),
        upsert_bars,
    )


def read_store(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all stored bars with their change type in the latest write: `inserted`, `updated` or `unchanged`."""
    store = _open_store(spark, out_dir)
    change_type = when(col("changed_in") == store.version, col("change")).otherwise(
        "unchanged"
    )
    return store.read().select(*BAR_COLUMNS, change_type.alias("change"))
