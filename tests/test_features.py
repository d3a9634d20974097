"""Tests for features and labels against hand-computed results."""

import math
import statistics
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    parse_utc,
    make_bar,
    collect_column,
    collect_records,
    create_table_df,
)
from wickline.operators import features
from wickline.operators.bars import (
    bar_series,
    concat_bars,
    deduplicate_bars,
    overlay_bars,
)
from wickline.operators.datasets import build_full_holdout, build_lag_rows


def approx(values):
    return pytest.approx(values, abs=1e-6)


def collect_all_features(spark, bars: list[dict], lags: int = 5) -> list[dict]:
    return collect_records(
        features.with_all_features(
            bar_series(create_table_df(spark, "bars", bars)), lags
        ).rows(),
        "symbol",
        "ts",
    )


def test_features_across_session_boundary(spark):
    candles = [
        ("2024-03-07 20:58", 100.0, 103.0, 99.0, 102.0),
        ("2024-03-07 20:59", 102.0, 104.0, 101.0, 102.0),
        ("2024-03-08 14:30", 110.0, 112.0, 104.0, 105.0),
        ("2024-03-08 14:31", 105.0, 106.0, 98.0, 100.0),
    ]
    rows = collect_all_features(
        spark,
        [
            make_bar(0, close, ts=parse_utc(ts), open=open_price, high=high, low=low)
            for ts, open_price, high, low, close in candles
        ],
    )
    expected = {
        "day_open": [100, 100, 110, 110],
        "intraday_pct": [0.02, 0.02, -0.045455, -0.090909],
        "ret_lag1": [None, None, 0, 0.029412],
        "range_lag1": [None, 0.039216, 0.029412, 0.076190],
        "body": [0.02, 0, -0.045455, -0.047619],
        "upper_wick": [0.009804, 0.019608, 0.019048, 0.01],
        "lower_wick": [0.009804, 0.009804, 0.009524, 0.02],
        "burst3": [None, None, None, -0.019608],
        "fut_ret": [0, 0.029412, -0.047619, None],
        "y": [0, 1, 0, 0],
    }
    for name, values in expected.items():
        assert [row[name] for row in rows] == approx(values), name


def test_missing_close_is_forward_filled_for_returns_but_not_labels(spark):
    series = bar_series(
        create_table_df(
            spark,
            "bars",
            [make_bar(0, 100.0), make_bar(1, math.nan), make_bar(2, 110.0)],
        )
    )
    filled = features.returns({"ret": 1})
    unfilled = features.returns({"unfilled": 1}, fill=False)
    features_df = series.with_rolling(
        filled, unfilled, features.next_bar_label()
    ).rows()
    assert collect_column(features_df, "unfilled") == [None] * 3
    assert collect_column(features_df, "ret") == approx([None, 0, 0.1])
    assert [(row["fut_ret"], row["y"]) for row in collect_records(features_df)] == [
        (None, 0)
    ] * 3


def test_missing_open_and_zero_close_produce_nulls(spark):
    first, second, _ = collect_all_features(
        spark, [make_bar(0, open=None), make_bar(1, 0.0, open=5.0), make_bar(2)]
    )
    assert (
        first["day_open"],
        first["body"],
        first["upper_wick"],
        first["lower_wick"],
    ) == (5.0, None, None, None)
    assert (second["body"], second["upper_wick"], second["fut_ret"]) == (
        -1.0,
        None,
        None,
    )


def test_volume_statistics_for_linearly_increasing_volume(spark):
    series = bar_series(
        create_table_df(
            spark, "bars", [make_bar(minute, volume=minute) for minute in range(1, 71)]
        )
    )
    rows = collect_records(
        series.with_rolling(
            features.volume_zscore(), features.relative_volume()
        ).rows(),
        "ts",
    )
    selected_rows = [rows[minute - 1] for minute in (9, 10, 19, 20, 60, 70)]
    assert [row["vol_z"] for row in selected_rows] == approx(
        [None, 1.486301, 1.599342, 1.605793, 1.689165, 1.689165]
    )
    assert [row["rvol20"] for row in selected_rows] == approx(
        [None, None, None, 1.904762, 1.188119, 1.157025]
    )


def test_volume_statistics_are_accurate_with_extreme_values_in_window(spark):
    volumes_by_symbol = {
        "SPIKES": [100] * 18 + [2 * 10**17, 9 * 10**17],
        "EXTREMES": [2**63 - 1, -(2**63), 7] * 20 + [2**63 - 1],
        "LONG": [2**63 - 1] * 12_000 + [2**63 - 2],
        "BORDER": [2**31 - 1, 2**31] * 15,
    }
    bars = [
        make_bar(minute, symbol=symbol, volume=volume)
        for symbol, volumes in volumes_by_symbol.items()
        for minute, volume in enumerate(volumes)
    ]
    series = bar_series(create_table_df(spark, "bars", bars)).with_rolling(
        features.volume_zscore(), features.relative_volume()
    )
    for symbol, last_row in {
        row["symbol"]: row for row in collect_records(series.rows(), "ts")
    }.items():
        window = [Fraction(volume) for volume in volumes_by_symbol[symbol][-60:]]
        mean = statistics.mean(window)
        stddev = statistics.stdev(window)
        expected = [
            mean,
            stddev,
            (window[-1] - mean) / stddev,
            window[-1] / statistics.mean(window[-20:]),
        ]
        actual = [
            last_row[statistic]
            for statistic in ("vol_mean", "vol_std", "vol_z", "rvol20")
        ]
        assert actual == pytest.approx(
            [float(value) for value in expected], rel=1e-12
        ), symbol


def test_extreme_volume_does_not_affect_statistics_after_leaving_window(spark):
    bars = [
        make_bar(0, volume=2**63 - 1),
        *(make_bar(minute, volume=10**15 + 1) for minute in range(1, 62)),
    ]
    last_row = collect_records(
        bar_series(create_table_df(spark, "bars", bars))
        .with_rolling(features.volume_zscore())
        .rows(),
        "ts",
    )[-1]
    assert (last_row["vol_std"], last_row["vol_z"]) == (0.0, None)


def test_training_data_excludes_warm_up_rows_and_last_row(spark):
    bars_df = create_table_df(
        spark,
        "bars",
        [make_bar(minute, volume=100_000 + minute) for minute in range(1, 71)],
    )
    assert collect_column(build_lag_rows(bar_series(bars_df)), "vol_lag1") == [
        100_000 + minute - 1 for minute in range(15, 70)
    ]
    assert build_lag_rows(bar_series(bars_df), lags=3).count() == 57

    holdout = build_full_holdout(
        bar_series(bars_df.withColumn("Adj Close", bars_df["close"]))
    )
    assert collect_column(holdout.rows, "volume") == [
        100_000 + minute for minute in range(20, 70)
    ]
    assert len(holdout.features) == 34 and "Adj Close" in holdout.features


def test_lag_features_require_at_least_one_lag():
    with pytest.raises(ValueError, match="At least one lag"):
        features.lag_features(0)


def test_day_boundary_uses_given_time_zone(spark):
    bars_df = create_table_df(
        spark,
        "bars",
        [
            make_bar(0, 1.0, ts=parse_utc("2024-03-07 23:59")),
            make_bar(0, 2.0, ts=parse_utc("2024-03-08 00:01")),
        ],
    )
    for time_zone, expected_opens in {
        "UTC": [1.0, 2.0],
        "America/New_York": [1.0, 1.0],
    }.items():
        assert (
            collect_column(
                features.with_intraday_change(bar_series(bars_df), time_zone).rows(),
                "day_open",
            )
            == expected_opens
        )


def test_revision_replaces_entire_bar_including_nulls(spark):
    bars_df = create_table_df(
        spark,
        "bars",
        [
            make_bar(0, 1.0),
            make_bar(0, None, volume=7),
            make_bar(0, symbol=None),
            make_bar(0, ts=None),
        ],
    )
    for deduplicated_df in (deduplicate_bars(bars_df), bar_series(bars_df).rows()):
        assert [
            (row["close"], row["volume"]) for row in collect_records(deduplicated_df)
        ] == [(None, 7)]


def test_concat_unions_different_schemas_by_name(spark):
    bars_df = create_table_df(spark, "bars", [make_bar(0, 1.0, volume=5)])
    union_df = concat_bars(
        [bars_df.select("ts", "close", "volume"), bars_df.select("close", "ts")]
    )
    assert [(row["close"], row["volume"]) for row in collect_records(union_df)] == [
        (1.0, 5),
        (1.0, None),
    ]


def test_overlay_prefers_bars_from_later_dataset(spark):
    base_df = create_table_df(spark, "bars", [make_bar(0, 1.0), make_bar(1, 1.0)])
    updates_df = create_table_df(spark, "bars", [make_bar(1, 2.0)]).drop("bar_id")
    assert collect_column(
        deduplicate_bars(overlay_bars([base_df, updates_df])), "close"
    ) == [1.0, 2.0]


BAR_VALUES_STRATEGY = st.tuples(
    st.none() | st.floats(0, 1e6), st.none() | st.integers(-1, 10**12)
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    past=st.lists(BAR_VALUES_STRATEGY, min_size=25, max_size=40),
    rest=st.lists(BAR_VALUES_STRATEGY, min_size=3, max_size=10),
)
def test_lags_do_not_leak_from_current_bar_future_bars_or_other_symbols(
    spark, past, rest
):
    def make_history(symbol: str, values: list) -> list[dict]:
        return [
            make_bar(minute, close, symbol=symbol, volume=volume)
            for minute, (close, volume) in enumerate(values)
        ]

    bars = (
        make_history("ALONE", [*past, (1.0, 1)])
        + make_history("OTHER", rest)
        + make_history("TWIN", past + rest)
    )
    lagged = bar_series(create_table_df(spark, "bars", bars[::-1])).with_rolling(
        features.lag_features()
    )
    rows = collect_records(
        lagged.select("symbol", "ts", *features.lag_names_by_bar()), "ts"
    )
    baseline_rows, extended_rows = (
        [row | {"symbol": ""} for row in rows if row["symbol"] == symbol]
        for symbol in ("ALONE", "TWIN")
    )
    assert extended_rows[: len(baseline_rows)] == baseline_rows
