"""Helpers for building small test tables and comparing results against reference SQL queries."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from wickline.operators.lookups import BROADCAST_SETTING
from wickline.operators.series import SEGMENT_ROWS_SETTING
from wickline.session import create_small_dataframe
from wickline.sources.tables import SCHEMAS

MINUTE = timedelta(minutes=1)
# Force the large-scale code paths on small tables: keys are split and lookup tables are not broadcast.
LARGE_SCALE_CONF = {
    SEGMENT_ROWS_SETTING: 1,
    BROADCAST_SETTING: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
# A session time zone that observes daylight saving time and differs from both UTC and the exchange time zone.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/Los_Angeles"}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


SESSION_OPEN = parse_utc("2024-03-07 14:30")


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def side_by_side(
    request, param_name: str, run_case: Callable
) -> Iterator[dict[object, Future]]:
    """Run `run_case` concurrently on the `param_name` value of each selected test in the module that uses the calling fixture.

    Small jobs are dominated by scheduling overhead, so running several concurrently takes little longer than running one.
    """
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_tests = [
        item for item in module_tests if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        case: pool.submit(run_case, case)
        for case in (item.callspec.params[param_name] for item in dependent_tests)
    }
    pool.shutdown(cancel_futures=True)


def make_bar(minute: float, close: float | None = 100.0, **values) -> dict:
    """Build a synthetic `AAA` bar that starts `minute` minutes after SESSION_OPEN and is received one minute later."""
    ts = values.get("ts", SESSION_OPEN + minute * MINUTE)
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    return {
        "symbol": "AAA",
        "ts": ts,
        **prices,
        "volume": 100,
        "received_at": (ts or SESSION_OPEN) + MINUTE,
    } | values


def with_bar_ids(bars: list[dict], first_id: int = 1) -> list[dict]:
    return [{"bar_id": bar_id} | row for bar_id, row in enumerate(bars, first_id)]


def create_table_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return create_small_dataframe(
        spark, with_bar_ids(rows) if table_name == "bars" else rows, SCHEMAS[table_name]
    )


def collect_records(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order]) if order else table
    ).to_pylist()


def collect_column(df: DataFrame, column: str, *order: str) -> list:
    return [row[column] for row in collect_records(df, *(order or ("ts",)))]


def get_file_bytes(df: DataFrame) -> int:
    return sum(
        Path(urlparse(file_uri).path).stat().st_size for file_uri in df.inputFiles()
    )


def pairwise_auc(y, proba) -> float:
    y, proba = np.asarray(y), np.asarray(proba)
    positive_scores = proba[y == 1][:, None]
    negative_scores = proba[y == 0]
    return (
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    ).mean()


def run_duckdb_query(input_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance of 1e-9."""
    assert [(f.name, _format_type(f.type)) for f in actual.schema] == [
        (f.name, _format_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null on different rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
