"""Vendor feed files: one CSV file per fetch of a symbol, stored in a table or a landing directory."""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    raise_error,
    regexp_extract,
    url_decode,
    when,
)

from wickline.functions.candles import BAR_COLUMNS, BAR_KEY
from wickline.operators.versions import latest_per_key
from wickline.session import create_small_dataframe
from wickline.sources.csv_text import (
    TIME_HEADER,
    VALUE_HEADERS,
    csv_blocks,
    csv_fields,
    parsed_bar,
    position_of,
)

# Ordering columns for deduplicating lines of the same bar, highest priority first.
FETCH_ORDER = ("fetched_at", "file_id", "line_no")

_FEED_FILE_NAME = r"\A(-?\d+)_(.*)\.csv\z"


def feed_file_name(file_id: int, symbol: str) -> str:
    """Return the landing file name for a fetch, such as `17_BRK-B.csv`. Special characters are percent-encoded."""
    return f"{file_id}_{quote(symbol, safe='')}.csv"


def _parse_feed_file_name(encoded_name: Column | str) -> tuple[Column, Column]:
    """Extract `file_id` and `symbol` from a URL-encoded file name. An invalid name fails the query."""
    name = url_decode(encoded_name)
    validated_name = when(name.rlike(_FEED_FILE_NAME), name).otherwise(
        raise_error(
            concat(lit("Feed files are named <file_id>_<symbol>.csv, not "), name)
        )
    )
    return (
        regexp_extract(validated_name, _FEED_FILE_NAME, 1)
        .cast("bigint")
        .alias("file_id"),
        url_decode(regexp_extract(name, _FEED_FILE_NAME, 2)).alias("symbol"),
    )


def to_feed_table(whole_files: DataFrame) -> DataFrame:
    """Convert a whole-file text scan of a landing directory to the feed schema. An invalid file name fails the query."""
    fetched_at = col("_metadata.file_modification_time").alias("fetched_at")
    return whole_files.select(
        *_parse_feed_file_name("_metadata.file_name"),
        fetched_at,
        col("value").alias("content"),
    )


def read_landed_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a directory of feed files named by `feed_file_name`, using the modification time as the fetch time.

    Spark's scans skip zero-byte files, so these are recovered from the file listing with null content and fetch time.
    """
    files = spark.read.format("binaryFile").load(landing_dir)
    listed = create_small_dataframe(
        spark,
        ({"name": path.rpartition("/")[2]} for path in files.inputFiles()),
        "name string",
    )
    scanned = files.select(*_parse_feed_file_name("_metadata.file_name"))
    empty_files = listed.select(*_parse_feed_file_name("name")).join(
        scanned, scanned.columns, "left_anti"
    )
    return to_feed_table(spark.read.text(landing_dir, wholetext=True)).unionByName(
        empty_files, allowMissingColumns=True
    )


def parse_feed_lines(feeds: DataFrame) -> DataFrame:
    """Parse each data line into a typed bar with its file's columns. `faults` lists parse errors, or is empty."""
    positions = {
        name: position_of(header)
        for name, header in ({"ts": TIME_HEADER} | VALUE_HEADERS).items()
    }
    presence_flags = {f"has_{name}": col(name).isNotNull() for name in VALUE_HEADERS}
    parse_errors = concat_ws(
        ", ",
        when(isnull("ts"), f"no valid {TIME_HEADER}"),
        *(
            when(col(f"has_{name}") & isnull(name), f"invalid {header}")
            for name, header in VALUE_HEADERS.items()
        ),
    )
    return (
        csv_fields(csv_blocks(feeds), positions)
        .withColumns(presence_flags | parsed_bar())
        .withColumn("faults", parse_errors)
        .withColumn("line", when(col("faults") != "", col("line")))
        .drop(*presence_flags)
    )


def to_quarantine_records(lines: DataFrame) -> DataFrame:
    """Select the columns needed to debug invalid lines from `parse_feed_lines`."""
    return lines.select(
        "file_id", "line_no", "symbol", col("faults").alias("reason"), "line"
    )


def find_empty_feeds(feeds: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the feeds that have no data line in `lines`, the output of `parse_feed_lines`."""
    return feeds.drop("content").join(
        lines.where(col("line_no") == 1), "file_id", "left_anti"
    )


def deduplicate_feed_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate timestamped feed lines by symbol and time, keeping the last line of the latest fetch.

    The result includes the `FETCH_ORDER` columns.
    """
    return latest_per_key(
        lines.select(*BAR_COLUMNS, *FETCH_ORDER), BAR_KEY, *FETCH_ORDER
    )
