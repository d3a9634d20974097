"""Model monitoring: accuracy and signal returns over a sliding window.

Outcomes can arrive arbitrarily late, so a watermark could never evict Spark's streaming state. Instead, processed
outcome IDs are logged in hourly partitions, and each window is stored as a row of sums. Each batch deduplicates
against the IDs in its own hours only, then adds the new outcomes to the sums.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, window

from wickline.functions.clock import to_interval_string, format_utc_hour
from wickline.functions.numbers import to_indicator
from wickline.operators.metrics import (
    CONFIDENT_THRESHOLD,
    filter_valid_predictions,
    with_signal,
)
from wickline.sources.period_tables import DayTable
from wickline.sources.scratch import cached
from wickline.streaming.runtime import HourPartitionedLog, Job, build_foreach_batch_job

_WINDOW_KEY = ("model_name", "window_start")


def _get_windows_table(spark: SparkSession, out_dir: str) -> DayTable:
    return DayTable(spark, f"{out_dir}/windows", time="window_start")


def _build_sum_terms() -> dict[str, Column]:
    """Build the expressions for one outcome's contribution to each window sum."""
    return {
        "n_rows": lit(1),
        "n_right": to_indicator(col("pred") == col("y")),
        "n_signals": col("pred"),
        "n_hits": col("pred") * col("y"),
        "sum_fut_ret": when(col("pred") == 1, col("fut_ret")),
    }


def _sum_by_window(df: DataFrame) -> DataFrame:
    return df.groupBy(*_WINDOW_KEY).agg(
        *(F.sum(name).alias(name) for name in _build_sum_terms())
    )


def monitor_signals(
    predictions: DataFrame,
    out_dir: str,
    length: timedelta = timedelta(hours=1),
    every: timedelta = timedelta(minutes=15),
    threshold: float = CONFIDENT_THRESHOLD,
) -> Job:
    """Incrementally update the `windows` table as outcomes arrive, in any order. Each `pred_id` is counted once."""
    window_start = window("ts", to_interval_string(length), to_interval_string(every))[
        "start"
    ]
    processed_log = HourPartitionedLog(
        f"{out_dir}/outcomes", "pred_id bigint, ts timestamp"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = _get_windows_table(batch_df.sparkSession, out_dir)
        if windows.notes.get("last_batch") == batch_id:
            return
        hours = [
            hour
            for (hour,) in batch_df.select(format_utc_hour("ts")).distinct().collect()
        ]
        processed_ids = processed_log.read_before(
            batch_df.sparkSession, batch_id, hours
        )
        with cached(
            batch_df.distinct().join(processed_ids, "pred_id", "left_anti")
        ) as new_outcomes:
            processed_log.append(new_outcomes.select("pred_id", "ts"), batch_id)
            increments = _sum_by_window(
                with_signal(new_outcomes, threshold).withColumns(
                    _build_sum_terms() | {"window_start": window_start}
                )
            )
            windows.merge(
                increments,
                lambda existing, incoming: _sum_by_window(
                    existing.unionByName(incoming)
                ),
                {"last_batch": batch_id},
            )

    return build_foreach_batch_job(
        filter_valid_predictions(predictions), out_dir, process_batch
    )


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `monitor_signals`, deriving accuracy and hit rate from its sums."""
    accuracy = try_divide("n_right", "n_rows").alias("accuracy")
    hit_rate = try_divide("n_hits", "n_signals").alias("hit_rate")
    sums = _get_windows_table(spark, out_dir).read()
    return sums.select(
        *_WINDOW_KEY, "n_rows", accuracy, "n_signals", hit_rate, "sum_fut_ret"
    )
