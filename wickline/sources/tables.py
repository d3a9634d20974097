"""Input table schemas, and helpers for reading and writing plain tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "bars": (
        "bar_id bigint, symbol string, ts timestamp, open double, high double, low double, close double, "
        "volume bigint, received_at timestamp"
    ),
    "listings": "listing string, raw_symbol string",
    "feed_files": "file_id bigint, symbol string, fetched_at timestamp, content string",
    "candle_files": "file_id bigint, file_name string, content string",
    "predictions": "pred_id bigint, model_name string, symbol string, ts timestamp, proba double, fut_ret double",
    "headlines": (
        "headline_id bigint, published_at timestamp, received_at timestamp, outlet string, "
        "symbols array<string>, title string"
    ),
    "symbol_profiles": "symbol string, company string, sector string, industry string",
    "market_days": "trade_date date, open_at timestamp, close_at timestamp",
    "econ_releases": "release_id bigint, release_at timestamp, topic string, importance int",
    "sentiment_words": "word string, score double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of the input table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `name` from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_listings(spark: SparkSession, *paths: str) -> DataFrame:
    """Read raw listings from text files (`.txt` or `.csv`) with one entry per line, or from Parquet tables."""
    if all(path.endswith((".txt", ".csv")) for path in paths):
        entries = spark.read.text(list(paths))
        return entries.selectExpr(
            "_metadata.file_name AS listing", "value AS raw_symbol"
        )
    for path in paths:
        require_columns(spark.read.parquet(path).columns, ["raw_symbol"])
    return (
        spark.read.schema(SCHEMAS["listings"])
        .option("ignoreCorruptFiles", "false")
        .parquet(*paths)
    )


def write_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` under `out_dir` with `df`, and read it back."""
    path = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Raise a ValueError listing any missing required columns. Matching is case-sensitive."""
    available = set(available)
    if missing := [name for name in required if name not in available]:
        raise ValueError(f"Required columns are missing: {', '.join(missing)}")
