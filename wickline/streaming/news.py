"""Streaming price and volume reactions to headlines. Each stream must be in arrival order.

A stream-stream join would pair every headline of a symbol with every bar in its window, all in a single task.
Instead, bars are written once to hourly partitions, and only pending mentions are kept in state. Each batch merges
them into one timeline with the bars of the relevant hours, so either stream can run ahead or go idle at no cost.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from wickline.functions.candles import ALLOWED_LATENESS, BAR_KEY, is_on_time
from wickline.functions.clock import shift_timestamp, format_utc_hour
from wickline.operators.bars import clean_bars
from wickline.operators.news import REACTION_WINDOW, news_reactions, tagged_symbols
from wickline.operators.versions import latest_per_key
from wickline.sources.period_tables import DayTable
from wickline.sources.scratch import cached
from wickline.streaming.runtime import (
    BatchStateStore,
    HourPartitionedLog,
    Job,
    build_foreach_batch_job,
)

_REACTION_KEY = ("headline_id", "symbol")
_BAR_SCHEMA = "id bigint, symbol string, ts timestamp, close double, volume bigint"
_EVENT_SCHEMA = f"is_bar boolean, received_at timestamp, {_BAR_SCHEMA}"


def _get_reactions_table(spark: SparkSession, out_dir: str) -> DayTable:
    return DayTable(spark, f"{out_dir}/reactions", time="published_at")


def _build_events(headlines: DataFrame, bars: DataFrame) -> DataFrame:
    """Union on-time symbol mentions and on-time bars with a positive close into a common event schema."""
    mentions = headlines.where(is_on_time("published_at")).select(
        lit(False).alias("is_bar"),
        col("headline_id").alias("id"),
        explode(tagged_symbols()).alias("symbol"),
        col("published_at").alias("ts"),
        "received_at",
    )
    valid_bars = clean_bars(bars).where(is_on_time() & (col("close") > 0))
    bar_events = valid_bars.withColumns({"is_bar": lit(True), "id": col("bar_id")})
    return bar_events.select(*mentions.columns, "close", "volume").unionByName(
        mentions, allowMissingColumns=True
    )


def _collect_window_hours(mentions: DataFrame) -> list[str]:
    boundary_hours = array(
        format_utc_hour("published_at"),
        format_utc_hour(shift_timestamp("published_at", REACTION_WINDOW)),
    )
    return [
        hour
        for (hour,) in mentions.select(explode(boundary_hours)).distinct().collect()
    ]


def _get_pending_state(events: DataFrame) -> DataFrame:
    """Return the mentions whose window can still receive an on-time bar, plus a row with the latest bar arrival time."""
    latest_arrival = (
        events.where("is_bar")
        .groupBy("is_bar")
        .agg(F.max("received_at").alias("received_at"))
    )
    eviction_cutoff = shift_timestamp(
        latest_arrival.select("received_at").scalar(),
        -ALLOWED_LATENESS - REACTION_WINDOW,
    )
    mentions = events.where(
        ~col("is_bar") & coalesce(col("ts") >= eviction_cutoff, lit(True))
    )
    return mentions.distinct().unionByName(latest_arrival, allowMissingColumns=True)


def track_news_reactions(headlines: DataFrame, bars: DataFrame, out_dir: str) -> Job:
    """Upsert a row per headline and tagged symbol into `reactions`, from the headline's arrival until its window closes.

    Only rows within the allowed lateness are used. If a bar is revised, its first delivery is used.
    """
    state_store = BatchStateStore(out_dir, _EVENT_SCHEMA)
    bar_log = HourPartitionedLog(f"{out_dir}/bars", _BAR_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        events = batch_df.unionByName(state_store.received_by(spark, batch_id))
        new_bars = batch_df.where("is_bar").drop("is_bar", "received_at")
        bar_log.append(new_bars, batch_id)
        mention_events = (
            events.where("NOT is_bar")
            .select("id", *BAR_KEY)
            .toDF(*_REACTION_KEY, "published_at")
        )
        with cached(mention_events.distinct()) as mentions:
            if hours := _collect_window_hours(mentions):
                candidate_bars = new_bars.unionByName(
                    bar_log.read_before(spark, batch_id, hours)
                )
                first_deliveries = latest_per_key(
                    candidate_bars.join(mentions, "symbol", "left_semi"),
                    BAR_KEY,
                    -col("id"),
                )
                with cached(first_deliveries) as deduplicated_bars, cached(
                    news_reactions(mentions, deduplicated_bars)
                ) as reactions:
                    _get_reactions_table(spark, out_dir).upsert(
                        reactions, _REACTION_KEY
                    )
        state_store.hand_on(_get_pending_state(events), batch_id)

    return build_foreach_batch_job(
        _build_events(headlines, bars), out_dir, process_batch
    )


def read_reactions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `track_news_reactions`."""
    return (
        _get_reactions_table(spark, out_dir)
        .read()
        .select(*_REACTION_KEY, "n_bars", "volume", "reaction")
    )
