"""Alternative direction models that extend the lag feature baseline with a longer horizon or news sentiment."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least

from wickline.functions.candles import BAR_KEY
from wickline.functions.clock import MINUTE, shift_timestamp
from wickline.functions.numbers import to_indicator
from wickline.models.direction import fit_direction_model
from wickline.models.recipes import Logistic, RandomForest
from wickline.models.validation import score_with
from wickline.operators.bars import join_bar_values
from wickline.operators.datasets import COMPRESSION_OPTIONS, Holdout, build_lag_rows
from wickline.operators.features import lag_names_by_family
from wickline.operators.indicators import clock_momentum, rsi
from wickline.operators.metrics import DEFAULT_THRESHOLD
from wickline.operators.series import Series
from wickline.session import run_concurrently
from wickline.sources.scratch import materialize

NEWS_FEATURES = ["n_news", "mean_sentiment"]


def predict_minutes_ahead(series: Series, minutes: int = 5) -> DataFrame:
    """Predict on the holdout set whether the price is higher `minutes` later, using lag features and RSI.

    Training data ends `minutes` before the cutoff, so that holdout prices do not leak into training labels.
    """
    feature_names = lag_names_by_family()
    label = f"y{minutes}"
    labels = clock_momentum(series, minutes=(), ahead=minutes).select(*BAR_KEY, label)
    lags = build_lag_rows(series).select(*BAR_KEY, *feature_names)
    inputs = join_bar_values(lags, [rsi(series), labels], series.cuts.n_rows)
    holdout = Holdout.of_stored(materialize(inputs, COMPRESSION_OPTIONS), feature_names)
    complete_rows = holdout.rows.dropna()
    train = complete_rows.where(
        col("ts") <= shift_timestamp(holdout.cutoff_column, -minutes * MINUTE)
    )
    model = fit_direction_model(
        train, [*holdout.features, "rsi14"], RandomForest(), label=label
    )
    return score_with(
        model, complete_rows.where(col("ts") > holdout.cutoff_column)
    ).select(*BAR_KEY, label, "proba", "pred")


def predict_with_momentum_and_news(
    series: Series, news: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Predict a rise on the holdout set only where a price model and a `sentiment_features` model both predict one."""
    lags = build_lag_rows(series).drop("fut_ret", "next_ts")
    inputs = join_bar_values(
        lags, [news.select(*BAR_KEY, *NEWS_FEATURES)], series.cuts.n_rows
    ).dropna(subset="n_news")
    holdout = Holdout.of(inputs, lag_names_by_family())
    model_specs = {
        "proba_momentum": (holdout.features, RandomForest()),
        "proba_news": (NEWS_FEATURES, Logistic()),
    }
    fit_tasks = (
        partial(fit_direction_model, holdout.train, *spec)
        for spec in model_specs.values()
    )
    scored = holdout.test
    for name, model in zip(
        model_specs, run_concurrently(inputs.sparkSession, fit_tasks)
    ):
        scored = score_with(model, scored).withColumnRenamed("proba", name).drop("pred")
    ensemble_pred = to_indicator(least(*model_specs) >= threshold).alias("pred")
    return scored.select(*BAR_KEY, "y", *NEWS_FEATURES, *model_specs, ensemble_pred)
