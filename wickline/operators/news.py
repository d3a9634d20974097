"""Headline sentiment, point-in-time news features for bars, and market reactions to news."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from wickline.functions.candles import BAR_KEY, has_key
from wickline.functions.clock import shift_timestamp
from wickline.functions.numbers import relative_change, to_indicator
from wickline.functions.symbols import normalize_symbol
from wickline.operators.bars import distinct_bar_keys
from wickline.operators.lookups import broadcast_if_small
from wickline.operators.series import (
    SegmentBoundaries,
    Series,
    first_non_null,
    last_non_null,
    sum_fold,
)
from wickline.sources.scratch import materialize

NEWS_WINDOW = timedelta(hours=1)
REACTION_WINDOW = timedelta(minutes=15)
WORD = r"\p{L}+"


def tagged_symbols() -> Column:
    """Return the distinct, normalized symbols that a headline is tagged with."""
    return array_distinct(transform(array_compact("symbols"), normalize_symbol))


def headline_sentiment(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each headline's `sentiment` as the mean score of all title tokens found in the lexicon."""
    token = explode_outer(regexp_extract_all("title", lit(WORD), 0)).alias("token")
    return (
        headlines.select("headline_id", "title")
        .distinct()
        .select("headline_id", token)
        .join(broadcast_if_small(lexicon), lower("token") == col("word"), "left")
        .groupBy("headline_id")
        .agg(
            count("token").cast("int").alias("n_words"),
            count("score").cast("int").alias("n_matched"),
            coalesce(avg("score"), lit(0.0)).alias("sentiment"),
        )
    )


def sentiment_features(
    bars: DataFrame,
    headlines: DataFrame,
    lexicon: DataFrame,
    window: timedelta = NEWS_WINDOW,
) -> DataFrame:
    """Compute each bar's headline count and mean sentiment over the trailing `window`, and the latest sentiment.

    A headline is added to its symbol's running totals when it is received and subtracted one window later, which
    avoids a range join between bars and headlines. Sentiment is summed as decimals so that additions and
    subtractions cancel exactly, regardless of history length.
    """
    distinct_headlines = headlines.select(
        "headline_id", "received_at", "symbols"
    ).distinct()
    mentions = distinct_headlines.withColumn("symbol", explode(tagged_symbols())).drop(
        "symbols"
    )
    news = materialize(
        mentions.join(headline_sentiment(headlines, lexicon), "headline_id")
    )
    sentiment = col("sentiment").cast("decimal(26, 15)")
    arrivals = news.withColumns(
        {"ts": col("received_at"), "n": lit(1), "tone": sentiment}
    )
    expiries = news.select(
        "symbol", shift_timestamp("received_at", window), lit(-1), -sentiment
    ).toDF(*BAR_KEY, "n", "tone")
    deltas = arrivals.unionByName(expiries, allowMissingColumns=True)
    bar_keys = bars.where(has_key()).select(*BAR_KEY)

    net_deltas = deltas.groupBy(*BAR_KEY).agg(
        F.sum("n").alias("n"),
        F.sum("tone").alias("tone"),
        max_by("sentiment", "headline_id").alias("newest"),
    )
    timeline = distinct_bar_keys(bars).unionByName(net_deltas, allowMissingColumns=True)
    boundaries = SegmentBoundaries.plan(
        bar_keys.unionByName(deltas.select(*BAR_KEY)), ["symbol"], "ts"
    )
    running_aggs = {
        "n_news": sum_fold("n"),
        "tone_sum": sum_fold("tone"),
        "last_sentiment": last_non_null("newest"),
    }
    bar_totals = (
        boundaries.divide(timeline)
        .in_tasks()
        .with_running(running_aggs)
        .where(col("n").isNull())
    )
    return bar_totals.select(
        *BAR_KEY,
        coalesce("n_news", lit(0)).alias("n_news"),
        coalesce(try_divide(col("tone_sum").cast("double"), "n_news"), lit(0.0)).alias(
            "mean_sentiment"
        ),
        "last_sentiment",
    )


def news_reactions(
    mentions: DataFrame, bars: DataFrame, window: timedelta = REACTION_WINDOW
) -> DataFrame:
    """Add the bar count, volume and price change over the `window` after each mention (`symbol`, `published_at`).

    `bars` must have one priced row per symbol and timestamp. Each mention looks up its symbol's running totals at
    both window endpoints, so the cost for a hot symbol scales with mentions + bars rather than mentions * bars.
    """

    def sort_key(timestamp: Column | str, is_bar: bool) -> Column:
        """Build a sort key that orders a window endpoint just before the bar with the same timestamp."""
        return (2 * unix_micros(timestamp) + int(is_bar)).alias("place")

    mention_key = ["symbol", "published_at"]
    endpoints = array(
        struct(lit(-1).alias("sign"), sort_key("published_at", False)),
        struct(
            lit(1).alias("sign"),
            sort_key(shift_timestamp("published_at", window), False),
        ),
    )
    endpoint_rows = (
        mentions.select(*mention_key).distinct().select(*mention_key, inline(endpoints))
    )
    bar_rows = bars.select("symbol", sort_key("ts", True), "volume", "close")
    is_bar_row = col("close").isNotNull()
    running_aggs = {
        "bars": sum_fold(to_indicator(is_bar_row)),
        "shares": sum_fold("volume"),
        "last_close": last_non_null("close", "place"),
    }
    endpoint_totals = (
        Series.of(
            endpoint_rows.unionByName(bar_rows, allowMissingColumns=True),
            ["symbol"],
            "place",
        )
        .with_running(running_aggs)
        .with_running({"next_close": first_non_null("close", "place")}, reverse=True)
        .where(~is_bar_row)
        .rows()
    )
    n_bars = F.sum(col("sign") * col("bars"))
    reactions = endpoint_totals.groupBy(*mention_key).agg(
        n_bars.alias("n_bars"),
        coalesce(F.sum(col("sign") * col("shares")), lit(0)).alias("volume"),
        when(
            n_bars > 0,
            relative_change(max_by("last_close", "sign"), min_by("next_close", "sign")),
        ).alias("reaction"),
    )
    return mentions.join(reactions, mention_key)
