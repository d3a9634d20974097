"""Ingestion jobs: build the universe from listings, and load bars from feed files and combined CSV files."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, isnull

from wickline.operators.bars import LOOKBACK_DAYS, filter_to_lookback
from wickline.operators.lookups import prepare_lookup_table
from wickline.operators.universe import clean_universe, restrict_to_universe
from wickline.sources import candle_files
from wickline.sources.bar_files import read_csv, write_bar_csv
from wickline.sources.csv_text import REQUIRED_HEADERS
from wickline.sources.feeds import (
    FETCH_ORDER,
    find_empty_feeds,
    parse_feed_lines,
    to_quarantine_records,
)
from wickline.sources.files import mark_superseded
from wickline.sources.scratch import materialize
from wickline.sources.tables import write_table

log = logging.getLogger(__name__)

COLLECTED_COLUMNS = ("ts", *REQUIRED_HEADERS)
_COLLECTED_CSV = "Datetime timestamp, Open double, High double, Low double, Close double, Volume bigint, symbol string"
_ORIGIN_CSV = "fetched_at timestamp, file_id bigint, line_no int"


def build_universe(listings: DataFrame, out_dir: str) -> DataFrame:
    """Write the valid symbols to the `universe` table in code-point order and return the table.

    All listings are read before the overwrite, so an unreadable listing leaves the existing table intact.
    """
    universe = write_table(
        materialize(clean_universe(listings)).orderBy("symbol"), out_dir, "universe"
    )
    log.info("The universe has %d symbols", universe.count())
    return universe


def read_universe(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the `universe` table written by `build_universe`."""
    return spark.read.schema("symbol string").parquet(f"{out_dir}/universe")


def _origin_columns(with_origin: bool) -> Sequence[str]:
    return FETCH_ORDER if with_origin else ()


def collect_bars(
    feeds: DataFrame,
    universe: DataFrame,
    out_dir: str,
    end: datetime,
    days: float = LOOKBACK_DAYS,
    with_origin: bool = False,
) -> DataFrame:
    """Write the universe's feed lines within the lookback window to the `bars` CSV dataset and return it.

    Rows are not deduplicated; `with_origin` adds the lineage columns needed to deduplicate downstream. Empty feeds
    are listed in `empty_feeds`, and lines without a timestamp are quarantined in `untimed_lines`. If no bars remain,
    none are written, and readers reject the superseded bars from any previous run.
    """
    universe_feeds = restrict_to_universe(feeds, universe)
    lines = materialize(parse_feed_lines(universe_feeds))
    mark_superseded(feeds.sparkSession, out_dir, "bars")
    n_empty = write_table(
        find_empty_feeds(universe_feeds, lines), out_dir, "empty_feeds"
    ).count()
    n_quarantined = write_table(
        to_quarantine_records(lines.where(isnull("ts"))), out_dir, "untimed_lines"
    ).count()
    log.info(
        "Skipped %d empty feeds and set aside %d lines without a valid time",
        n_empty,
        n_quarantined,
    )

    recent_bars = filter_to_lookback(lines, end, days).select(
        *COLLECTED_COLUMNS, *_origin_columns(with_origin)
    )
    if not write_bar_csv(recent_bars, out_dir, "bars", _origin_columns(with_origin)):
        log.warning(
            "No feed has a bar in the %s days before %s, so no bars were written",
            days,
            end,
        )
        return recent_bars
    return read_collected_bars(feeds.sparkSession, out_dir, with_origin)


def read_collected_bars(
    spark: SparkSession, out_dir: str, with_origin: bool = False
) -> DataFrame:
    """Read the `bars` CSV dataset written by `collect_bars`."""
    schema = f"{_COLLECTED_CSV}, {_ORIGIN_CSV}" if with_origin else _COLLECTED_CSV
    return read_csv(spark, f"{out_dir}/bars", schema).toDF(
        *COLLECTED_COLUMNS, *_origin_columns(with_origin)
    )


def load_candle_files(files: DataFrame, out_dir: str, *, strict: bool) -> DataFrame:
    """Load combined CSV files into the `bars` table, sorted by timestamp with nulls last, and return the table.

    Each file is accepted or rejected as a whole. Rejections and their reasons are written to `rejected_files`.
    """
    validation_results = prepare_lookup_table(
        (candle_files.strict_verdicts if strict else candle_files.lenient_verdicts)(
            files
        )
    )
    rejected = files.join(validation_results.dropna(subset="reason"), "file_id").select(
        "file_id", "file_name", "reason"
    )
    log.info(
        "Rejected %d files",
        write_table(rejected.distinct(), out_dir, "rejected_files").count(),
    )
    # A global sort samples its input first, so materialize the parsed lines to avoid parsing them twice.
    bars = materialize(candle_files.accepted_bars(files, validation_results))
    return write_table(
        bars.orderBy(asc_nulls_last("ts"), "file_id", "line_no"), out_dir, "bars"
    )
