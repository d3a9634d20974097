"""Streaming features, labels and signals, using the same definitions as model training.

Deliveries must arrive in `bar_id` order. A bar is accepted only if its timestamp is later than all previous bars of
its symbol, so duplicates, revisions and out-of-order bars are ignored and an emitted row never changes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import bitwise_not, coalesce, col, lead, lit, when

from wickline.functions.candles import BAR_KEY
from wickline.functions.clock import in_regular_hours
from wickline.models.direction import DirectionModel
from wickline.operators.bars import clean_bars
from wickline.operators.features import (
    DEFAULT_LAGS,
    FILLED_CLOSE,
    lag_features,
    lag_names_by_family,
    next_bar_label,
)
from wickline.operators.series import Rolling, Series, max_fold
from wickline.plans.scoring import is_after_cutoff
from wickline.sources.scratch import cached
from wickline.streaming.runtime import (
    BatchStateStore,
    Job,
    append_batch,
    build_foreach_batch_job,
    read_appended,
)

SIGNAL_SCHEMA = "symbol string, ts timestamp, proba double, pred int"

_LABEL_SCHEMA = "symbol string, ts timestamp, next_ts timestamp, fut_ret double, y int"
# Columns of previous bars that are needed to compute lags and labels.
_STATE_COLUMNS = ("high", "low", "close", "volume", FILLED_CLOSE)
_HISTORY_SCHEMA = f"symbol string, ts timestamp, high double, low double, close double, volume bigint, {FILLED_CLOSE} double"
# Priority (`seniority`) decreases as `bar_id` increases. Bars from earlier batches take priority over new deliveries.
_WARMED_UP_BAR_COUNT = 2**63 - 1


def _merge_with_history(history: DataFrame, deliveries: DataFrame) -> Series:
    """Merge accepted deliveries into the history, flagging them `is_new` and each symbol's latest bar `is_newest`."""
    new_bars = clean_bars(deliveries).withColumns(
        {FILLED_CLOSE: lit(None), "seniority": bitwise_not("bar_id")}
    )
    previous_bars = history.withColumn("seniority", lit(_WARMED_UP_BAR_COUNT))
    priority = col("seniority")
    return (
        Series.of(
            new_bars.select(*previous_bars.columns).unionByName(previous_bars),
            ["symbol"],
            "ts",
        )
        .latest(priority)
        .with_running(
            {"top_seniority": max_fold(priority), "last_ts": max_fold("ts")},
            reverse=True,
        )
        .where(priority == col("top_seniority"))
        .with_columns(
            {
                "is_new": priority < _WARMED_UP_BAR_COUNT,
                "is_newest": col("ts") == col("last_ts"),
            }
        )
        .with_columns({FILLED_CLOSE: coalesce(FILLED_CLOSE, "close")})
    )


def _build_rolling_job(
    deliveries: DataFrame,
    out_dir: str,
    name: str,
    rolling: Rolling,
    should_emit: Column,
    build_output: Callable[[DataFrame], DataFrame],
    rth: bool = False,
) -> Job:
    """Build a job that computes `rolling` over each micro-batch plus the bars in state, and appends to `name`.

    `build_output` receives the bars that match `should_emit` and may read their key and rolling columns. Other bars,
    and all prices and volumes, are retained only if they are part of the next batch's state.
    """
    state_store = BatchStateStore(out_dir, _HISTORY_SCHEMA)
    n_state_bars = rolling.before + 1
    is_eligible = in_regular_hours() if rth else lit(True)
    masked_state_columns = {
        col_name: when(col("is_recent"), col(col_name)) for col_name in _STATE_COLUMNS
    }

    def build_flags(window: WindowSpec) -> list[dict[str, Column]]:
        is_recent = lead("ts", n_state_bars).over(window).isNull()
        return [{"is_recent": is_recent, "next_is_new": lead("is_new").over(window)}]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Keep the latest bar in state even if it is ineligible, since it determines which bars are accepted next.
        # It sorts last, so it is never in another bar's lookback window.
        bars = _merge_with_history(
            state_store.received_by(batch_df.sparkSession, batch_id), batch_df
        ).where(is_eligible | col("is_newest"))
        bars = bars.keep(*_STATE_COLUMNS, "is_new").with_rolling(
            rolling, Rolling(build_flags, after=n_state_bars)
        )
        with cached(
            bars.where(should_emit | col("is_recent"))
            .with_columns(masked_state_columns)
            .rows()
        ) as df:
            append_batch(
                build_output(df.where(is_eligible & should_emit)),
                out_dir,
                name,
                batch_id,
            )
            state_store.hand_on(
                df.where("is_recent").select(*BAR_KEY, *_STATE_COLUMNS), batch_id
            )

    return build_foreach_batch_job(deliveries, out_dir, process_batch)


def live_lag_features(
    deliveries: DataFrame, out_dir: str, lags: int = DEFAULT_LAGS
) -> Job:
    """Append each accepted bar's lag features to `features` in the micro-batch in which it arrives."""

    def select_features(df: DataFrame) -> DataFrame:
        return df.select(*BAR_KEY, *lag_names_by_family(lags))

    return _build_rolling_job(
        deliveries,
        out_dir,
        "features",
        lag_features(lags),
        col("is_new"),
        select_features,
    )


def read_lag_features(
    spark: SparkSession, out_dir: str, lags: int = DEFAULT_LAGS
) -> DataFrame:
    """Read the features written by `live_lag_features`."""
    feature_ddl = ", ".join(f"{name} double" for name in lag_names_by_family(lags))
    return read_appended(
        spark, out_dir, "features", f"symbol string, ts timestamp, {feature_ddl}"
    )


def live_labels(deliveries: DataFrame, out_dir: str) -> Job:
    """Append each accepted bar's label to `labels` as soon as its symbol's next bar is accepted."""

    def select_labels(df: DataFrame) -> DataFrame:
        return df.select(*BAR_KEY, "next_ts", "fut_ret", "y")

    return _build_rolling_job(
        deliveries,
        out_dir,
        "labels",
        next_bar_label(),
        col("next_is_new"),
        select_labels,
    )


def read_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the labels written by `live_labels`."""
    return read_appended(spark, out_dir, "labels", _LABEL_SCHEMA)


def live_signals(deliveries: DataFrame, out_dir: str, model_dir: str) -> Job:
    """Append a saved lag model's predictions to `signals` for accepted bars after its training cutoff."""
    model = DirectionModel.load(deliveries.sparkSession, model_dir)

    def score_bars(df: DataFrame) -> DataFrame:
        return model.score(df.dropna(subset=model.features)).select(
            *BAR_KEY, "proba", "pred"
        )

    rolling = lag_features(model.settings["lags"])
    should_emit = col("is_new") & is_after_cutoff(model)
    return _build_rolling_job(
        deliveries,
        out_dir,
        "signals",
        rolling,
        should_emit,
        score_bars,
        model.settings["rth"],
    )


def read_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the signals written by `live_signals`."""
    return read_appended(spark, out_dir, "signals", SIGNAL_SCHEMA)
