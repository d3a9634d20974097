"""Tests for reading bar CSV files. All file contents, including the malformed ones, are synthetic."""

import pytest

from tests.support import (
    parse_utc,
    make_bar,
    collect_column,
    collect_records,
    settings,
    create_table_df,
)
from wickline.plans.acquire import load_candle_files
from wickline.sources.feeds import (
    find_empty_feeds,
    feed_file_name,
    parse_feed_lines,
    read_landed_feeds,
)

COLUMNS = "Open,High,Low,Close,Volume,symbol"
VALUES = "1,2,0.5,1.5,100,NA"
TIMESTAMP_CASES = {
    "2024-03-08": parse_utc("2024-03-08"),
    "2024-03-10 02:30:00": parse_utc("2024-03-10 02:30"),
    "2024-03-08T09:30:00.25-05:00": parse_utc("2024-03-08 14:30:00.25"),
    "1900-01-01 00:00:00Z": parse_utc("1900-01-01"),
    "2024-02-29 18:00:00+18:00": parse_utc("2024-02-29"),
} | dict.fromkeys(
    [
        "2024",
        "20240308",
        "2023-02-29",
        "2100-01-01",
        "2024-03-08 24:00:00",
        "2024-03-08 09:30",
        " 2024-03-08",
    ]
    + [
        "2024-03-08Z",
        "2024-03-08 09:30:00+18:01",
        "2024-03-08 09:30:00.1234567",
        "2024-03-08\n",
    ]
)
PRICE_CASES = {"+1": 1.0, "-0.5": -0.5, "1.5E3": 1500.0}
PRICE_CASES |= dict.fromkeys(["NaN", "inf", "1e999", ".5", "1.", "1d", " 1", "١"])
VOLUME_CASES = {"-7": -7, "+63606.0": 63606, "9" * 15: 10**15 - 1} | dict.fromkeys(
    ["9" * 16, "1.5", "1.00", "1e3"]
)


@pytest.fixture
def candle_files(spark):
    contents = [
        f"Datetime,{COLUMNS},date\r\n\r\nnever,{VALUES},2024-03-09\r\n2024-03-07,{VALUES},2024-03-08,surplus\r\n",
        f"row,{COLUMNS},timestamp\n2024,{VALUES},2024-03-01\n2025,oops,2",
        f",{COLUMNS}\n2024-03-02,1,2,0.5,n/a,100,AAA",
        "Datetime,Open,High,Low,Close\n",
        f"{COLUMNS}\n{VALUES}",
        None,
    ]
    rows = [
        {"file_id": file_id, "file_name": f"{file_id}.csv", "content": text}
        for file_id, text in enumerate(contents)
    ]
    return create_table_df(spark, "candle_files", rows)


def test_strict_loader_sorts_output_by_timestamp_with_nulls_last(
    spark, candle_files, tmp_path
):
    load_candle_files(candle_files, str(tmp_path), strict=True)
    partitions = [
        collect_records(spark.read.parquet(str(path)))
        for path in sorted((tmp_path / "bars").glob("*.parquet"))
    ]
    days = [
        row["ts"] and row["ts"].day for partition in partitions for row in partition
    ]
    assert days == [1, 2, 8, 9, None]
    rejected_files = (
        spark.read.parquet(str(tmp_path / "rejected_files"))
        .orderBy("file_id")
        .collect()
    )
    assert rejected_files == [
        (4, "4.csv", "no valid time column"),
        (5, "5.csv", "no valid time column"),
    ]


def test_lenient_loader_keeps_rows_with_invalid_timestamps_and_reports_rejection_reasons(
    spark, candle_files, out
):
    loaded_df = load_candle_files(candle_files, out, strict=False)
    assert [
        (row["ts"], row["open"], row["symbol"])
        for row in collect_records(loaded_df, "file_id", "line_no")
    ] == [
        (None, 1.0, "NA"),
        (parse_utc("2024-03-07"), 1.0, "NA"),
        (None, 1.0, "NA"),
        (None, None, None),
    ]
    assert collect_column(
        spark.read.parquet(f"{out}/rejected_files"), "reason", "file_id"
    ) == [
        "invalid numbers in: Close",
        "missing columns: Volume,symbol",
        "missing columns: Open",
        f"missing columns: {COLUMNS}",
    ]


def create_feed_files_df(spark, *contents):
    rows = [
        {"file_id": file_id, "symbol": "AAA", "content": text}
        for file_id, text in enumerate(contents)
    ]
    return create_table_df(spark, "feed_files", rows)


def test_finds_feeds_without_data_rows(spark):
    files_df = create_feed_files_df(
        spark, None, "", "Datetime", "\r\nDatetime\r\n\r\n", "\nDatetime\r\n\r\nx"
    )
    assert collect_column(
        find_empty_feeds(files_df, parse_feed_lines(files_df)), "file_id", "file_id"
    ) == [0, 1, 2, 3]


def test_symbols_round_trip_through_landed_file_names(spark, tmp_path):
    symbols = ["BRK-B", "^FEAR", "a_b/c +%é.", ""]
    for file_id, symbol in enumerate(symbols):
        (tmp_path / feed_file_name(file_id, symbol)).write_text("Datetime")
    assert (
        collect_column(read_landed_feeds(spark, str(tmp_path)), "symbol", "file_id")
        == symbols
    )
