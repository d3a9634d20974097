"""Backtest return and risk metrics for trading signals. Returns are summed, never compounded."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from wickline.functions.candles import BAR_KEY
from wickline.functions.clock import utc_date
from wickline.functions.numbers import to_indicator, null_if_constant, safe_divide
from wickline.operators.features import next_bar_label, volume_zscore
from wickline.operators.lookups import prepare_lookup_table
from wickline.operators.metrics import (
    CONFIDENT_THRESHOLD,
    DEFAULT_THRESHOLD,
    long_signal_scores,
)
from wickline.operators.series import Series, max_fold, sum_fold
from wickline.sources.scratch import materialize

FEE = 0.0001
LONG_ABOVE = 0.55
SHORT_BELOW = 0.45
TRADING_DAYS_PER_YEAR = 252


def position(
    long_above: float = LONG_ABOVE, short_below: float = SHORT_BELOW
) -> Column:
    """Map the probability to a position: 1 for long, -1 for short and 0 for flat."""
    return (
        when(col("proba") > long_above, 1)
        .when(col("proba") < short_below, -1)
        .otherwise(0)
    )


def volume_spike_signal(series: Series, min_z: float = 1.0) -> DataFrame:
    """Compare buying after a volume spike with the base rate of next-bar price increases, per symbol."""
    labeled_bars = (
        series.with_rolling(volume_zscore(), next_bar_label())
        .rows()
        .dropna(subset=["vol_z", "fut_ret"])
    )
    return (
        labeled_bars.withColumn("pred", to_indicator(col("vol_z") >= min_z))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            avg("y").alias("base_rate"),
            *long_signal_scores(),
        )
    )


def threshold_sweep(
    scored: DataFrame, first_pct: int = 50, last_pct: int = 80, fee: float = FEE
) -> DataFrame:
    """Compute signal count, hit rate and net return per model and integer-percent threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the aggregates are exploded per threshold.
    """
    rounded_pct = rint(col("proba") * 100)
    max_threshold_pct = when(col("proba") >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    buckets = scored.groupBy("model_name", max_threshold_pct.alias("reached")).agg(
        count("*").alias("rows"),
        F.sum("y").alias("hits"),
        F.sum(col("fut_ret") - fee).alias("net"),
    )

    def sum_over_signals(col_name: str) -> Column:
        return F.sum(when(col("reached") >= col("threshold_pct"), col(col_name)))

    n_signals = coalesce(sum_over_signals("rows"), lit(0))
    return (
        buckets.withColumn(
            "threshold_pct", explode(sequence(lit(first_pct), lit(last_pct)))
        )
        .groupBy("model_name", "threshold_pct")
        .agg(
            n_signals.alias("n_signals"),
            (n_signals / F.sum("rows")).alias("coverage"),
            (sum_over_signals("hits") / sum_over_signals("rows")).alias("hit_rate"),
            (sum_over_signals("net") / sum_over_signals("rows")).alias("mean_net_ret"),
            sum_over_signals("net").alias("sum_net_ret"),
        )
    )


def long_short_returns(
    scored: DataFrame, spreads: DataFrame, fee: float = FEE
) -> DataFrame:
    """Compute the return from taking every `position` per model and symbol, gross and net of spread and fees."""
    gross_df = scored.groupBy("model_name", "symbol").agg(
        count_if(position() == 1).alias("n_long"),
        count_if(position() == -1).alias("n_short"),
        F.sum(position() * col("fut_ret")).alias("gross_ret"),
    )
    costs = (col("n_long") + col("n_short")) * (col("spread") + fee)
    net_return = (col("gross_ret") - costs).alias("net_ret")
    return gross_df.join(spreads, "symbol", "left").select(
        *gross_df.columns, "spread", net_return
    )


def strategy_risk(
    scored: DataFrame, threshold: float = CONFIDENT_THRESHOLD
) -> DataFrame:
    """Compute annualized Sharpe and Sortino ratios of daily long-signal returns, and maximum drawdown, per model."""
    signal_return = when(col("proba") >= threshold, col("fut_ret")).otherwise(0.0)
    period_returns = materialize(
        scored.groupBy("model_name", "ts").agg(F.sum(signal_return).alias("earned"))
    )
    equity_curve = (
        Series.of(period_returns, ["model_name"], "ts")
        .with_running({"equity": sum_fold("earned")})
        .with_running({"peak": max_fold("equity")})
        .rows()
    )
    daily_df = equity_curve.groupBy("model_name", utc_date("ts")).agg(
        F.sum("earned").alias("ret"),
        F.max(greatest("peak", lit(0.0)) - col("equity")).alias("drawdown"),
    )

    def annualized_ratio(risk: Column) -> Column:
        return when(
            count("*") > 1,
            math.sqrt(TRADING_DAYS_PER_YEAR) * safe_divide(avg("ret"), risk),
        )

    return daily_df.groupBy("model_name").agg(
        count("*").cast("int").alias("n_days"),
        F.sum("ret").alias("total_ret"),
        annualized_ratio(null_if_constant("ret", stddev_samp)).alias("sharpe"),
        annualized_ratio(sqrt(avg(least("ret", lit(0.0)) ** 2))).alias("sortino"),
        F.max("drawdown").alias("max_drawdown"),
    )


def turnover_and_holding(scored: DataFrame) -> DataFrame:
    """Compute turnover and holding periods in bars per model and symbol. Positions are never held overnight.

    Uses the gaps-and-islands technique: the running count of non-long rows is constant only while a long position
    is held, so it serves as the trade ID. The same applies to shorts.
    """
    keys = ["model_name", "symbol"]
    position_col = col("position")
    positions = materialize(scored.select(*keys, "ts", position().alias("position")))
    running_counts = Series.of(positions, keys, "ts").with_running(
        {
            "not_long": sum_fold(to_indicator(position_col != 1)),
            "not_short": sum_fold(to_indicator(position_col != -1)),
        }
    )
    trade_id = when(position_col == 1, col("not_long")).when(
        position_col == -1, col("not_short")
    )
    position_runs = (
        running_counts.rows()
        .groupBy(*keys, utc_date("ts"), "position", trade_id)
        .count()
    )
    bars_held = when(position_col != 0, col("count"))
    return position_runs.groupBy(*keys).agg(
        (2 * count(bars_held)).alias("turnover"),
        count(bars_held).alias("n_trades"),
        avg(bars_held).alias("mean_holding_bars"),
        F.max(bars_held).alias("max_holding_bars"),
    )


def _signals_with_prior_stats(scored: DataFrame, threshold: float) -> DataFrame:
    """Return long signals with the `mean_win` and absolute `mean_loss` of their model's signals on prior days."""
    signals = scored.where(col("proba") >= threshold).withColumn("date", utc_date("ts"))
    forward_return = col("fut_ret")
    outcomes = {
        "win": when(forward_return > 0, forward_return),
        "loss": when(forward_return < 0, -forward_return),
    }
    daily_df = signals.groupBy("model_name", "date").agg(
        *(
            F.sum(magnitude).alias(f"{side}_sum")
            for side, magnitude in outcomes.items()
        ),
        *(
            count(magnitude).alias(f"{side}_count")
            for side, magnitude in outcomes.items()
        ),
    )
    prior_days_window = (
        Window.partitionBy("model_name")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_means = (
        try_divide(
            F.sum(f"{side}_sum").over(prior_days_window),
            F.sum(f"{side}_count").over(prior_days_window),
        ).alias(f"mean_{side}")
        for side in outcomes
    )
    return signals.join(
        prepare_lookup_table(daily_df.select("model_name", "date", *prior_means)),
        ["model_name", "date"],
    )


def kelly_sizing(
    scored: DataFrame, threshold: float = CONFIDENT_THRESHOLD
) -> DataFrame:
    """Compute each long signal's Kelly `fraction` from the `payoff` ratio of its model's signals on prior UTC days."""
    kelly_fraction = col("proba") - try_divide(1 - col("proba"), "payoff")
    return (
        _signals_with_prior_stats(scored, threshold)
        .select(
            "model_name",
            *BAR_KEY,
            "proba",
            try_divide("mean_win", "mean_loss").alias("payoff"),
        )
        .withColumn("fraction", when(kelly_fraction < 0, 0.0).otherwise(kelly_fraction))
    )


def cost_aware_signals(
    scored: DataFrame,
    spreads: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    fee: float = FEE,
) -> DataFrame:
    """Estimate each long signal's return from its model's prior days and flag whether it exceeds spread plus fee."""
    expected_return = col("proba") * col("mean_win") - (1 - col("proba")) * col(
        "mean_loss"
    )
    return (
        _signals_with_prior_stats(scored, threshold)
        .join(prepare_lookup_table(spreads), "symbol", "left")
        .select(
            "model_name",
            *BAR_KEY,
            "proba",
            expected_return.alias("expected_ret"),
            (col("spread") + fee).alias("cost"),
        )
        .withColumn(
            "worthwhile", coalesce(col("expected_ret") > col("cost"), lit(False))
        )
    )


def model_vote(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flag majority and unanimous long votes for each bar scored by more than one model."""
    votes = scored.groupBy(*BAR_KEY).agg(
        count("*").cast("int").alias("n_models"),
        count_if(col("proba") >= threshold).cast("int").alias("n_long"),
        avg("proba").alias("mean_proba"),
    )
    n_long = col("n_long")
    n_models = col("n_models")
    vote_flags = {
        "majority": to_indicator(2 * n_long > n_models),
        "unanimous": to_indicator(n_long == n_models),
    }
    return votes.where(n_models > 1).withColumns(vote_flags)
