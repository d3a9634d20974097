"""Queries for market, sector, peer and news context features."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.candles import has_key
from wickline.operators import market, news, peers
from wickline.operators.bars import bar_series, distinct_bar_keys
from wickline.queries.inputs import load_series
from wickline.sources.tables import read_table


def index_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index fund's price and recent return, and the volatility index, as of each bar's timestamp."""
    return market.index_context(read_table(spark, data_dir, "bars"))


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and beta of each symbol's minute returns against the index fund."""
    return market.index_beta(load_series(spark, data_dir))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each symbol's next-bar behavior in low, normal and high volatility regimes."""
    return market.volatility_regimes(read_table(spark, data_dir, "bars"))


def _load_returns_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return market.minute_returns(load_series(spark, data_dir)), read_table(
        spark, data_dir, "symbol_profiles"
    )


def sector_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sector return for each symbol and minute, excluding the symbol itself."""
    return market.sector_context(*_load_returns_and_profiles(spark, data_dir))


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's three most correlated peers within its industry."""
    return peers.top_peers(*_load_returns_and_profiles(spark, data_dir))


def peer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-minute returns of each bar's top three peer symbols, selected using prior days only."""
    bars = read_table(spark, data_dir, "bars")
    profiles = read_table(spark, data_dir, "symbol_profiles")
    series = bar_series(bars)
    return peers.peer_returns(
        series, market.minute_returns(series), profiles, at=distinct_bar_keys(bars)
    )


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into the connected components of the peer correlation graph."""
    symbols = (
        read_table(spark, data_dir, "bars").where(has_key()).select("symbol").distinct()
    )
    return peers.peer_clusters(symbols, *_load_returns_and_profiles(spark, data_dir))


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each headline with the sentiment lexicon, from -1 (very negative) to 1 (very positive)."""
    return news.headline_sentiment(
        *(
            read_table(spark, data_dir, name)
            for name in ("headlines", "sentiment_words")
        )
    )


def sentiment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time news volume and sentiment features for each bar's symbol."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bars", "headlines", "sentiment_words")
    )
    return news.sentiment_features(*tables)
