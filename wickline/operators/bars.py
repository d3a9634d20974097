"""Clean and deduplicate raw bars into one bar per symbol and timestamp."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from wickline.functions.candles import (
    BAR_KEY,
    PRICE_COLUMNS,
    OHLCV_COLUMNS,
    has_key,
    ohlcv_aggregates,
)
from wickline.functions.clock import HOUR, MINUTE, bucket_start
from wickline.functions.numbers import finite_or_null
from wickline.operators.series import Series
from wickline.operators.versions import latest_per_key
from wickline.session import repartition_by_size

DELIVERY_COLUMNS = ("bar_id", "received_at")
LOOKBACK_DAYS = 7


def clean_bars(bars: DataFrame) -> DataFrame:
    """Drop bars without a symbol or timestamp, and replace NaN and infinite prices with nulls."""
    return bars.where(has_key()).withColumns(
        {price: finite_or_null(price) for price in PRICE_COLUMNS}
    )


def _delivery_version(bars: DataFrame) -> Column:
    """Return the version used for deduplication: `bar_id` if present, else an arbitrary but deterministic hash."""
    return (
        col("bar_id")
        if "bar_id" in bars.columns
        else xxhash64(*OHLCV_COLUMNS, *map(isnull, OHLCV_COLUMNS))
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the latest version per symbol and timestamp. Use this when row order does not matter."""
    return latest_per_key(clean_bars(bars), BAR_KEY, _delivery_version(bars))


def bar_series(bars: DataFrame) -> Series:
    """Return the rows of `deduplicate_bars` as one time series per symbol. Extra columns pass through."""
    return Series.of(clean_bars(bars), ["symbol"], "ts").latest(_delivery_version(bars))


def _repartition_by_hour(df: DataFrame, n_rows: int) -> DataFrame:
    return repartition_by_size(
        df.withColumn("_hour", bucket_start("ts", HOUR)), n_rows, "symbol", "_hour"
    )


def distinct_bar_keys(bars: DataFrame) -> DataFrame:
    """Return the distinct (symbol, timestamp) keys, regardless of bar values. `bars` should be cheap to count."""
    return (
        _repartition_by_hour(bars.where(has_key()).select(*BAR_KEY), bars.count())
        .distinct()
        .drop("_hour")
    )


def filter_to_lookback(
    bars: DataFrame, end: datetime, days: float = LOOKBACK_DAYS
) -> DataFrame:
    """Keep the bars in the `days` * 24 hours before `end`, which is exclusive and must be timezone-aware."""
    if end.tzinfo is None:
        raise ValueError("The end of the look-back needs a time zone")
    start = end.astimezone(UTC) - timedelta(days=days)
    return bars.where((col("ts") >= start) & (col("ts") < end))


def concat_bars(tables: Sequence[DataFrame]) -> DataFrame:
    """Union bar tables by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def aggregate_per_bar(df: DataFrame, n_rows: int, *aggregates: Column) -> DataFrame:
    """Aggregate by symbol and timestamp, with the partition count sized for `n_rows` rows.

    Rows are partitioned by symbol and hour. Adjacent bars share their lags and most of their key, so the shuffle data
    compresses far better than if they were spread across partitions.
    """
    return (
        _repartition_by_hour(df, n_rows)
        .groupBy("symbol", "_hour", "ts")
        .agg(*aggregates)
        .drop("_hour")
    )


def join_bar_values(
    df: DataFrame, sources: Sequence[DataFrame], n_rows: int
) -> DataFrame:
    """Left-join `sources` to `df` (about `n_rows` rows) in one shuffle. Each source must be unique on the bar key."""
    left_struct = struct(
        *(df[f"`{name}`"] for name in df.columns if name not in BAR_KEY)
    ).alias("_own")
    value_columns = [
        name for source in sources for name in source.columns if name not in BAR_KEY
    ]
    aggregates = collect_list("_own").alias("_own"), *(
        F.max(name).alias(name) for name in value_columns
    )
    joined_df = aggregate_per_bar(
        concat_bars([df.select(*BAR_KEY, left_struct), *sources]),
        2 * n_rows,
        *aggregates,
    )
    return joined_df.select(*BAR_KEY, inline("_own"), *value_columns)


def overlay_bars(tables: Sequence[DataFrame]) -> DataFrame:
    """Union bar tables, versioned so that later tables take precedence when the result is deduplicated."""
    if len(tables) == 1:
        return tables[0]
    return concat_bars(
        [
            deduplicate_bars(bars).withColumn("bar_id", lit(version))
            for version, bars in enumerate(tables)
        ]
    )


def resample(series: Series, widths_minutes: Sequence[int] = (1, 5, 30)) -> DataFrame:
    """Resample bars into OHLCV candles of each width, with a bar count per candle. Empty buckets are omitted."""
    buckets = [
        struct(
            lit(width).alias("width_minutes"),
            bucket_start("ts", width * MINUTE).alias("bucket_start"),
        )
        for width in widths_minutes
    ]

    def aggregate_candles(bars: DataFrame) -> DataFrame:
        bucketed_df = bars.select("*", inline(array(*buckets)))
        groups = bucketed_df.groupBy("width_minutes", "symbol", "bucket_start")
        return groups.agg(*ohlcv_aggregates(), count("*").alias("n_bars"))

    return series.condense(aggregate_candles)
