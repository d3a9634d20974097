"""Helpers for lookup-table joins and binary search over sorted arrays."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, get, lit, when

from wickline.session import get_int_setting
from wickline.sources.scratch import materialize

BROADCAST_SETTING = "spark.wickline.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Add a broadcast hint to a materialized table if its row count is within the limit; otherwise joins shuffle.

    `row_weight` is the size of one of its rows relative to a typical narrow row.
    """
    limit = get_int_setting(df.sparkSession, BROADCAST_SETTING, DEFAULT_BROADCAST_ROWS)
    return broadcast(df) if df.count() * row_weight <= limit else df


def prepare_lookup_table(df: DataFrame, row_weight: int = 1) -> DataFrame:
    """Prepare an aggregate for joining back to its large source table.

    Materializing it makes its size known. It also gives it a separate shuffle when it is too large to broadcast,
    which adaptive query execution needs in order to split a skewed key on the other side of the join.
    """
    return broadcast_if_small(materialize(df), row_weight)


def with_bucket_index(
    df: DataFrame, output_col: str, value_col: str, bounds_col: str, max_length: int
) -> DataFrame:
    """Add `output_col`: the number of elements in the sorted array `bounds_col` that are <= `value_col`.

    The array must have at most `max_length` elements. This is a binary search unrolled into projections, so it stays
    in whole-stage codegen.
    """
    rank = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(max_length.bit_length())):
        step = 2**power
        can_advance = get(bounds_col, rank + (step - 1)) <= col(value_col)
        df = df.withColumn(output_col, when(can_advance, rank + step).otherwise(rank))
    return df
