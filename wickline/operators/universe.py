"""Build the symbol universe (listed common stocks) and report its bar coverage."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from wickline.functions.clock import utc_date
from wickline.functions.symbols import normalize_symbol, classify_symbol
from wickline.operators.bars import LOOKBACK_DAYS, distinct_bar_keys, filter_to_lookback
from wickline.operators.lookups import broadcast_if_small


def _with_validation_result(listings: DataFrame) -> DataFrame:
    normalized = listings.where(col("raw_symbol").isNotNull()).withColumn(
        "symbol", normalize_symbol("raw_symbol")
    )
    return normalized.withColumn("verdict", classify_symbol(col("symbol")))


def validate_listings(listings: DataFrame) -> DataFrame:
    """Return each listing's distinct entries with their normalized symbol, validation result and row count."""
    entry_counts = listings.groupBy("listing", "raw_symbol").agg(
        count("*").alias("n_rows")
    )
    return _with_validation_result(entry_counts).select(
        "listing", "raw_symbol", "symbol", "verdict", "n_rows"
    )


def clean_universe(listings: DataFrame) -> DataFrame:
    """Return the distinct normalized symbols that pass validation, across all listings."""
    return (
        _with_validation_result(listings)
        .where(col("verdict") == "kept")
        .select("symbol")
        .distinct()
    )


def restrict_to_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter to rows whose symbol exactly matches one in the universe, without normalizing it."""
    return df.join(broadcast_if_small(universe.select("symbol")), "symbol", "left_semi")


def universe_coverage(
    universe: DataFrame, bars: DataFrame, end: datetime, days: float = LOOKBACK_DAYS
) -> DataFrame:
    """Return each symbol's bar statistics and coverage status over the lookback window.

    The status is `covered`, `no_data` (listed but has no bars) or `unlisted` (has bars but is not listed).
    """
    bar_stats = (
        distinct_bar_keys(filter_to_lookback(bars, end, days))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_bars"),
            count_distinct(utc_date("ts")).cast("int").alias("n_days"),
            F.max("ts").alias("last_ts"),
        )
    )
    joined = universe.select("symbol", lit(True).alias("listed")).join(
        bar_stats, "symbol", "full"
    )
    status = (
        when(isnull("listed"), "unlisted")
        .when(isnull("n_bars"), "no_data")
        .otherwise("covered")
    )
    return joined.select(
        "symbol", status.alias("status"), "n_bars", "n_days", "last_ts"
    ).fillna(0)
