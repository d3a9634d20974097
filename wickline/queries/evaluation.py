"""Queries for the metrics, returns and calibration of saved predictions and a simple rule-based strategy."""

from pyspark.sql import DataFrame, SparkSession

from wickline.models import calibration
from wickline.operators import exits, metrics, trading
from wickline.operators.liquidity import estimated_spreads
from wickline.plans import corrections
from wickline.queries.inputs import load_scored, load_series
from wickline.sources.scratch import scratch_path
from wickline.sources.tables import read_table


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1 at both decision thresholds."""
    signals = metrics.explode_thresholds(load_scored(spark, data_dir))
    return signals.groupBy("model_name", "threshold").agg(
        *metrics.classification_scores()
    )


def long_signal_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, hit rate and returns of each model's long signals at both decision thresholds."""
    signals = metrics.explode_thresholds(load_scored(spark, data_dir))
    return signals.groupBy("model_name", "threshold").agg(*metrics.long_signal_scores())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return metrics.roc_auc(load_scored(spark, data_dir), ["model_name"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC with bounded error, without sorting its scores."""
    return metrics.approx_roc_auc(load_scored(spark, data_dir))


def per_symbol_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and symbol to show which symbols each model is suitable for."""
    signals = metrics.with_signal(
        load_scored(spark, data_dir), metrics.DEFAULT_THRESHOLD
    )
    return metrics.scorecard(signals, ["model_name", "symbol"])


def daily_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily hit rate and its unweighted mean across days."""
    return metrics.daily_hit_rate(load_scored(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's signal count, hit rate and return net of fees across a range of thresholds."""
    return trading.threshold_sweep(load_scored(spark, data_dir))


def long_short_net_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long/short returns per model and symbol, net of estimated spreads and fees."""
    return trading.long_short_returns(
        load_scored(spark, data_dir), estimated_spreads(load_series(spark, data_dir))
    )


def cost_aware_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify long signals whose expected return exceeds the symbol's spread plus the fee."""
    return trading.cost_aware_signals(
        load_scored(spark, data_dir), estimated_spreads(load_series(spark, data_dir))
    )


def strategy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Sharpe ratio, Sortino ratio and maximum drawdown of each model's long signals."""
    return trading.strategy_risk(load_scored(spark, data_dir))


def turnover_holding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute position turnover and holding periods per model and symbol."""
    return trading.turnover_and_holding(load_scored(spark, data_dir))


def kelly_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position size for each long signal using the Kelly criterion."""
    return trading.kelly_sizing(load_scored(spark, data_dir))


def model_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble vote of the models that scored each bar."""
    return trading.model_vote(load_scored(spark, data_dir))


def volume_spike_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, each symbol's price rises after a volume spike."""
    return trading.volume_spike_signal(load_series(spark, data_dir))


def exit_rule_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate volume-spike trades with stop-loss, take-profit and time exits, adjusting position size after losses."""
    return exits.simulate_trades(
        load_series(spark, data_dir), read_table(spark, data_dir, "market_days")
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rate of price increases."""
    return metrics.calibration_table(load_scored(spark, data_dir))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per model on older predictions, validate on the last week and return the saved table."""
    return corrections.save_platt_calibration(
        load_scored(spark, data_dir), scratch_path(spark, "corrections")
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each model's isotonic mapping from raw scores to observed positive rates and return the saved table."""
    return corrections.save_isotonic_calibration(
        load_scored(spark, data_dir), scratch_path(spark, "corrections")
    )


def calibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save Platt and isotonic calibrations on prior weeks, then apply them to the last week's predictions."""
    holdout = calibration.split_for_validation(
        load_scored(spark, data_dir).select("model_name", "symbol", "ts", "y", "proba")
    )
    out_dir = scratch_path(spark, "corrections")
    corrections.save_platt_calibration(holdout.rows, out_dir)
    corrections.save_isotonic_calibration(holdout.train, out_dir)
    return corrections.apply_saved_calibrations(holdout.test, out_dir)
