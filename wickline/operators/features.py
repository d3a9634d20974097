"""Per-symbol model features and the next-bar label.

Windows are row-based, not time-based, and span gaps, nights and weekends. Returns forward-fill missing closes
unless `fill` is disabled. The label never uses forward-filled closes, since an imputed outcome would be wrong.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lag,
    lead,
    lit,
    nullif,
    shiftleft,
    shiftright,
    sqrt,
    try_add,
    try_divide,
    try_multiply,
    when,
)

from wickline.functions.candles import candle_shape, high_low_range
from wickline.functions.clock import local_date
from wickline.functions.numbers import relative_change, to_indicator
from wickline.operators.series import Rolling, Series, first_non_null

DEFAULT_LAGS = 5
LAG_FAMILIES = ("ret", "range", "vol", "volz")
# Window lengths, in bars.
VOLUME_WINDOW = 60
VOLUME_MIN_VALUES = 10
RELATIVE_VOLUME_WINDOW = 20
BURSTS = {"burst3": 3, "burst5": 5}
SEQUENCE_LENGTH = 60

LABELS = ("fut_ret", "y")
FILLED_CLOSE = "filled_close"
_SPLIT_BASE = 2**32
_SUMS = ("count", "high", "low")
_MOMENTS = (*_SUMS, "high_high", "high_low", "square_high", "square_low")
# Limit on the high part of a frame's sum of squares, so that the sum times the frame length still fits in a bigint.
_MAX_PLAIN_SQUARES = 2**30 // VOLUME_WINDOW


def lag_names_by_family(lags: int = DEFAULT_LAGS) -> list[str]:
    """Return the lag column names ordered by family (returns first), as used by models and prediction files."""
    return [f"{family}_lag{k}" for family in LAG_FAMILIES for k in range(1, lags + 1)]


def lag_names_by_bar(lags: int = DEFAULT_LAGS) -> list[str]:
    """Return the lag column names ordered by lag (previous bar first), as used by feature tables."""
    return [f"{family}_lag{k}" for k in range(1, lags + 1) for family in LAG_FAMILIES]


def feature_table_names(lags: int = DEFAULT_LAGS) -> list[str]:
    """Return the names of the feature columns that `with_all_features` adds, in table order."""
    intraday_columns = ["date", "day_open", "intraday_pct"]
    shape_columns = ["body", "upper_wick", "lower_wick"]
    return [
        *intraday_columns,
        *lag_names_by_bar(lags),
        *shape_columns,
        *BURSTS,
        "rvol20",
    ]


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return a window frame of `length` rows ending at the current row."""
    return window.rowsBetween(1 - length, 0)


def _split_volume() -> dict[str, Column]:
    """Split volume into signed parts (volume = high * 2^32 + low) whose sums and products cannot overflow."""
    volume = col("volume").cast("bigint")
    low = shiftright(shiftleft(volume, 32), 32)
    return {"high": shiftright(volume, 32) - shiftright(low, 63), "low": low}


def _running_volume_totals(
    window: WindowSpec, length: int, *stats: str
) -> dict[str, Column]:
    """Build running volume totals up to the current row and up to `length` rows back, for `_rolling_total` to subtract.

    Spark re-aggregates a sliding frame for every row, whereas a running total costs O(1) per row. The totals are
    integers, so the subtraction is exact and a constant frame has a variance of exactly 0.
    """
    high, low = _split_volume().values()
    totals = {"count": F.count("volume"), "high": F.sum(high), "low": F.sum(low)}
    totals["square_high"] = F.sum(shiftright(low * low, 32))
    totals["square_low"] = F.sum((low * low).bitwiseAND(_SPLIT_BASE - 1))
    # The high part is zero for typical volumes, and skipping nulls is much cheaper than adding decimal zeros.
    nonzero_high = nullif(high, lit(0))
    for stat, product in {
        "high_high": nonzero_high * nonzero_high,
        "high_low": nonzero_high * low,
    }.items():
        totals[stat] = F.sum(product.cast("decimal(28, 0)"))
    frames = {
        offset: window.rowsBetween(Window.unboundedPreceding, -offset)
        for offset in (0, length)
    }
    return {
        f"_{stat}{offset}": totals[stat].over(frame)
        for stat in stats
        for offset, frame in frames.items()
    }


def _rolling_total(stat: str, length: int = VOLUME_WINDOW) -> Column:
    return coalesce(f"_{stat}0", lit(0)) - coalesce(f"_{stat}{length}", lit(0))


def _combine_high_low(high: Column, low: Column) -> Column:
    return high.cast("double") * _SPLIT_BASE + low.cast("double")


def _rolling_volume_sum(length: int) -> Column:
    return _combine_high_low(
        _rolling_total("high", length), _rolling_total("low", length)
    )


def _volume_moments() -> dict[str, Column]:
    count = _rolling_total("count")
    count_or_null = when(count >= VOLUME_MIN_VALUES, count)
    products = {stat: _rolling_total(stat) for stat in ("high_high", "high_low")}
    products["low_low"] = _rolling_total("square_high").cast(
        "decimal(19, 0)"
    ) * _SPLIT_BASE + _rolling_total("square_low")

    def scaled_covariance(left: str, right: str) -> Column:
        return count * products[f"{left}_{right}"] - _rolling_total(left).cast(
            "decimal(19, 0)"
        ) * _rolling_total(right)

    upper = scaled_covariance("high", "high") * _SPLIT_BASE + 2 * scaled_covariance(
        "high", "low"
    )
    lower = scaled_covariance("low", "low")
    # The two terms can cancel only while they fit in a decimal, so falling back to doubles on overflow is safe.
    scaled_variance = coalesce(
        try_add(try_multiply(upper, lit(_SPLIT_BASE)), lower).cast("double"),
        _combine_high_low(upper, lower),
    )
    fits_bigint = isnull("_high_high0") & (
        _rolling_total("square_high") <= _MAX_PLAIN_SQUARES
    )
    bigint_result = count * (
        _rolling_total("square_high") * _SPLIT_BASE + _rolling_total("square_low")
    ) - _rolling_total("low") * _rolling_total("low")
    # Decimal codegen is verbose: a second decimal branch would make the feature table's method too large to JIT.
    scaled_variance = when(fits_bigint, bigint_result.cast("double")).otherwise(
        scaled_variance
    )
    stddev = sqrt(scaled_variance / (count_or_null * (count - 1)))
    demeaned_volume = (
        _combine_high_low(
            *(
                count * value - _rolling_total(part)
                for part, value in _split_volume().items()
            )
        )
        / count_or_null
    )
    mean = _rolling_volume_sum(VOLUME_WINDOW) / count_or_null
    return {
        "vol_mean": mean,
        "vol_std": stddev,
        "vol_z": try_divide(demeaned_volume, stddev),
    }


def volume_zscore() -> Rolling:
    """Compute `vol_mean`, `vol_std` and `vol_z` over the last 60 bars. The z-score is null for constant volume."""

    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        return [
            _running_volume_totals(window, VOLUME_WINDOW, *_MOMENTS),
            _volume_moments(),
        ]

    return Rolling(build_layers, before=VOLUME_WINDOW - 1)


def relative_volume(length: int = RELATIVE_VOLUME_WINDOW) -> Rolling:
    """Compute `rvol<length>`: volume divided by its mean over the last `length` bars; null if any volume is missing."""

    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        mean = when(
            _rolling_total("count", length) == length,
            _rolling_volume_sum(length) / length,
        )
        return [
            _running_volume_totals(window, length, *_SUMS),
            {f"rvol{length}": try_divide("volume", mean)},
        ]

    return Rolling(build_layers, before=length - 1)


def _resolve_close_column(fill: bool) -> tuple[str, dict[str, str]]:
    """Return the close column used to compute returns, and the forward-fill mapping it requires."""
    return (FILLED_CLOSE, {FILLED_CLOSE: "close"}) if fill else ("close", {})


def returns(periods: dict[str, int], fill: bool = True) -> Rolling:
    """Compute trailing returns up to the current close. `periods` maps each output column to its length in bars."""
    close, fills = _resolve_close_column(fill)

    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        return [
            {},
            {},
            {
                f"_{close}{period}": lag(close, period).over(window)
                for period in periods.values()
            },
            {
                name: relative_change(close, f"_{close}{period}")
                for name, period in periods.items()
            },
        ]

    return Rolling(build_layers, before=max(periods.values()), fills=fills)


def lag_features(lags: int = DEFAULT_LAGS, fill: bool = True) -> Rolling:
    """Compute the return, range, volume and volume z-score of each of the previous `lags` bars.

    The current bar is excluded to avoid look-ahead: features use only what was known when the bar opened.
    """
    if lags < 1:
        raise ValueError(f"At least one lag is needed, not {lags}")
    offsets, (close, fills) = range(1, lags + 1), _resolve_close_column(fill)

    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        base_columns = {
            "range": high_low_range(),
            "vol": col("volume").cast("double"),
            "volz": col("_vol_z"),
        }
        lagged = {
            f"{name}_lag{k}": lag(column, k).over(window)
            for name, column in base_columns.items()
            for k in offsets
        }
        closes = {
            f"_{close}{k}": lag(close, k).over(window) for k in range(1, lags + 2)
        }
        lagged_returns = {
            f"ret_lag{k}": relative_change(f"_{close}{k}", f"_{close}{k + 1}")
            for k in offsets
        }
        totals = _running_volume_totals(window, VOLUME_WINDOW, *_MOMENTS)
        return [
            totals,
            {"_vol_z": _volume_moments()["vol_z"]},
            lagged | closes,
            lagged_returns,
        ]

    return Rolling(build_layers, before=VOLUME_WINDOW - 1 + lags, fills=fills)


def volume_interactions(lags: int = DEFAULT_LAGS) -> dict[str, Column]:
    """Multiply each lagged return and range by that bar's volume z-score, for models that cannot learn interactions."""
    return {
        f"{family}_volz_lag{k}": col(f"{family}_lag{k}") * col(f"volz_lag{k}")
        for family in ("ret", "range")
        for k in range(1, lags + 1)
    }


def next_bar_label() -> Rolling:
    """Compute `fut_ret` (return to the next close), `y` (1 if it is positive) and `next_ts` (next bar's timestamp)."""

    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        forward_return = relative_change("_next_close", "close")
        return [
            {
                "_next_close": lead("close").over(window),
                "next_ts": lead("ts").over(window),
            },
            {"fut_ret": forward_return, "y": to_indicator(forward_return > 0)},
        ]

    return Rolling(build_layers, after=1)


def bar_sequences(length: int = SEQUENCE_LENGTH) -> Rolling:
    """Collect the non-null values of the previous `length` bars into `rets`, `ranges` and `volumes`, oldest first."""
    close, fills = _resolve_close_column(fill=True)

    def build_layers(window: WindowSpec) -> list[dict[str, Column]]:
        values = {
            "rets": relative_change(close, "_previous"),
            "ranges": high_low_range(),
            "volumes": col("volume"),
        }
        lookback_window = window.rowsBetween(-length, -1)
        return [
            {},
            {"_previous": lag(close).over(window)},
            {
                name: collect_list(value).over(lookback_window)
                for name, value in values.items()
            },
        ]

    return Rolling(build_layers, before=length + 1, fills=fills)


def _intraday_change() -> dict[str, Column]:
    return {"intraday_pct": relative_change("close", "day_open")}


def bar_price_ratios() -> dict[str, Column]:
    """Return the feature columns derived only from a row's own prices and its `day_open`."""
    return _intraday_change() | candle_shape()


def with_intraday_change(series: Series, timezone: str = "UTC") -> Series:
    """Add the bar's `date` in `timezone`, that day's first non-null open as `day_open`, and the change since then."""
    return (
        series.with_columns({"date": local_date("ts", timezone)})
        .with_overall({"day_open": first_non_null("open")}, within=["date"])
        .with_columns(_intraday_change())
    )


def rolling_features(lags: int = DEFAULT_LAGS) -> tuple[Rolling, ...]:
    """Return the rolling column definitions of the feature table."""
    return lag_features(lags), returns(BURSTS), relative_volume(), next_bar_label()


def with_all_features(series: Series, lags: int = DEFAULT_LAGS) -> Series:
    """Add every column of `feature_table_names`, and the next-bar label."""
    return (
        with_intraday_change(series)
        .with_columns(candle_shape())
        .with_rolling(*rolling_features(lags))
    )
