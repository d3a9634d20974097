"""Tests that a micro-batch caches only the data it emits or carries over as state."""

from types import SimpleNamespace

from pyspark.sql.functions import col, lit

from tests.support import (
    MINUTE,
    SESSION_OPEN,
    make_bar,
    collect_column,
    create_table_df,
)
from wickline.sources.tables import SCHEMAS
from wickline.streaming import features
from wickline.streaming.replay import land_rows
from wickline.streaming.runtime import read_table_stream


def test_micro_batch_caches_prices_only_for_bars_kept_in_state(spark, out, monkeypatch):
    price_counts = []
    original_cached = features.cached

    def spy_cached(df):
        price_counts.append(df.dropna(subset="close").count())
        return original_cached(df)

    monkeypatch.setattr(features, "cached", spy_cached)
    land_rows(
        create_table_df(
            spark, "bars", [make_bar(minute, volume=minute) for minute in range(200)]
        ),
        f"{out}/landing",
    )
    features.live_lag_features(
        read_table_stream(spark, f"{out}/landing", SCHEMAS["bars"]), out
    ).run()
    assert collect_column(features.read_lag_features(spark, out), "vol_lag1") == [
        None,
        *range(199),
    ]
    assert price_counts == [65]


def test_live_scoring_caches_only_bars_scored_or_kept_in_state(spark, out, monkeypatch):
    # The stub returns its input lag as the score, so the test can check which value it received.
    stub_model = SimpleNamespace(
        features=["vol_lag1"],
        settings={
            "lags": 5,
            "rth": True,
            "cutoff": (SESSION_OPEN + 219 * MINUTE).isoformat(),
        },
        score=lambda df: df.withColumns({"proba": col("vol_lag1"), "pred": lit(1)}),
    )
    cached_counts = []
    original_cached = features.cached
    monkeypatch.setattr(features.DirectionModel, "load", lambda *_: stub_model)
    monkeypatch.setattr(
        features,
        "cached",
        lambda df: cached_counts.append(df.count()) or original_cached(df),
    )
    land_rows(
        create_table_df(
            spark, "bars", [make_bar(minute, volume=minute) for minute in range(300)]
        ),
        f"{out}/landing",
    )
    features.live_signals(
        read_table_stream(spark, f"{out}/landing", SCHEMAS["bars"]), out, out
    ).run()
    assert collect_column(features.read_signals(spark, out), "proba") == list(
        range(219, 299)
    )
    assert cached_counts == [80]
