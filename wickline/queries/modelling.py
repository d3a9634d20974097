"""Queries for experiments, alternative models and feature diagnostics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.candles import BAR_KEY
from wickline.models import alternatives, diagnostics
from wickline.models.per_symbol import evaluate_per_symbol_forests
from wickline.models.recipes import FeedForward, Logistic
from wickline.models.sequence import sequence_predictions
from wickline.models.validation import (
    holdout_predictions,
    purged_walk_forward,
    walk_forward,
)
from wickline.operators.datasets import (
    Holdout,
    build_full_holdout,
    build_lag_holdout,
    build_lag_rows,
    build_sequence_holdout,
)
from wickline.operators.features import lag_names_by_family
from wickline.plans import experiments
from wickline.plans.chain import run_chain
from wickline.plans.corrections import save_scales
from wickline.plans.scoring import SCORE_SCHEMA, score_bars
from wickline.queries.context import sentiment_features
from wickline.queries.inputs import load_series
from wickline.queries.intake import COLLECTION_END
from wickline.session import create_small_dataframe
from wickline.sources.bar_files import read_bar_table
from wickline.sources.scratch import materialize, scratch_path
from wickline.sources.tables import read_table, table_path

_PREDICTION_COLUMNS = (*BAR_KEY, "y", "proba", "pred")


def _load_validated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_table(spark, table_path(data_dir, "bars"))


def _load_lag_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return build_lag_holdout(load_series(spark, data_dir))


def lag_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lag experiment and report its settings, dataset sizes, classification metrics and long-only proxy."""
    return experiments.run_lag_experiment(
        _load_validated_bars(spark, data_dir), scratch_path(spark, "experiment")
    )


def lag_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lag experiment's row-level test predictions."""
    model, holdout = experiments.fit_lag_model(_load_validated_bars(spark, data_dir))
    return experiments.write_test_predictions(
        model, holdout, scratch_path(spark, "experiment")
    )


def holdout_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the lag model's holdout results by time of day, volatility regime and announcement blackout."""
    bars = _load_validated_bars(spark, data_dir)
    out_dir = scratch_path(spark, "experiment")
    experiments.write_test_predictions(*experiments.fit_lag_model(bars), out_dir)
    return experiments.run_breakdown(
        out_dir, bars, read_table(spark, data_dir, "econ_releases"), out_dir
    )


def context_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full model on the last day, with and without market context features."""
    tables = (
        read_table(spark, data_dir, name) for name in ("symbol_profiles", "market_days")
    )
    return experiments.run_context_experiment(
        _load_validated_bars(spark, data_dir), *tables, scratch_path(spark, "context")
    )


def full_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full experiment and report its last-day metrics and mean walk-forward hit rate."""
    return experiments.run_full_experiment(
        _load_validated_bars(spark, data_dir), scratch_path(spark, "experiment")
    )


def walkforward_cv(
    spark: SparkSession, data_dir: str, horizon_days: int = 1
) -> DataFrame:
    """Compute the full model's hit rate for each walk-forward fold."""
    holdout = build_full_holdout(load_series(spark, data_dir))
    return walk_forward(
        holdout.rows, holdout.features, experiments.FULL_TREES, horizon_days
    )


def purged_walkforward_cv(
    spark: SparkSession, data_dir: str, train_days: int = 5
) -> DataFrame:
    """Evaluate the lag model on rolling folds, with purging and an embargo to prevent train/test leakage."""
    lag_rows = materialize(build_lag_rows(load_series(spark, data_dir)))
    return purged_walk_forward(
        lag_rows, lag_names_by_family(), experiments.LAG_TREES, train_days
    )


def listings_to_model_run(
    spark: SparkSession, data_dir: str, end: datetime = COLLECTION_END
) -> DataFrame:
    """Run the pipeline from raw listings and feed files to a saved, evaluated model and return its summary."""
    listings = read_table(spark, data_dir, "listings")
    feeds = read_table(spark, data_dir, "feed_files")
    return run_chain(listings, feeds, scratch_path(spark, "chain"), end)


def lag_count_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lag experiment for three to six lags, with and without the regular trading hours filter."""
    return experiments.run_lag_search(
        _load_validated_bars(spark, data_dir), scratch_path(spark, "search")
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the lag model, then score all bars, including the latest unlabeled ones."""
    bars = _load_validated_bars(spark, data_dir)
    out_dir = scratch_path(spark, "scoring")
    model, _ = experiments.fit_lag_model(bars)
    if model is None:
        return create_small_dataframe(spark, [], SCORE_SCHEMA)
    model.save(spark, out_dir)
    return score_bars(bars, out_dir, out_dir)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from logistic regression, the baseline for the gradient-boosted trees."""
    return holdout_predictions(_load_lag_holdout(spark, data_dir), Logistic()).select(
        *_PREDICTION_COLUMNS
    )


def neural_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a small feed-forward network trained on the lag features."""
    return holdout_predictions(
        _load_lag_holdout(spark, data_dir), FeedForward()
    ).select(*_PREDICTION_COLUMNS)


def random_forest_five_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random forest's holdout predictions of price direction five minutes ahead."""
    return alternatives.predict_minutes_ahead(load_series(spark, data_dir))


def momentum_sentiment_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout signals on which the momentum and news sentiment models agree."""
    return alternatives.predict_with_momentum_and_news(
        load_series(spark, data_dir), sentiment_features(spark, data_dir)
    )


def per_symbol_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate whether each symbol's own random forest predicts the next bar better than chance."""
    return evaluate_per_symbol_forests(_load_lag_holdout(spark, data_dir))


def sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a convolutional network over each bar's previous 60 bars."""
    return sequence_predictions(build_sequence_holdout(load_series(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the lag features to zero mean and unit variance using saved training set statistics."""
    return save_scales(
        _load_lag_holdout(spark, data_dir), scratch_path(spark, "corrections")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate train and test percentiles of the full model's features to detect outliers and distribution shift."""
    holdout = build_full_holdout(load_series(spark, data_dir))
    return diagnostics.approx_percentiles(holdout.with_split(), holdout.features)


def feature_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mutual information between each lag feature and the label."""
    holdout = _load_lag_holdout(spark, data_dir)
    return diagnostics.mutual_information(holdout.train, holdout.features)


def feature_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the lag features and their explained variance."""
    holdout = _load_lag_holdout(spark, data_dir)
    return diagnostics.principal_components(holdout.train, holdout.features)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the lag model's test AUC when each feature is permuted."""
    return experiments.run_importance_study(
        _load_validated_bars(spark, data_dir), scratch_path(spark, "importance")
    )
