"""Tests for skew handling: hot keys are split across tasks, other keys need one shuffle, and results are unchanged."""

import re

import pandas as pd
import pytest
from pyspark.sql.functions import col, floor, lag, lead, lit, when

from tests.support import (
    SESSION_OPEN,
    collect_column,
    data_dir,
    collect_records,
    settings,
    create_table_df,
)
from wickline.operators import features
from wickline.operators.lookups import (
    BROADCAST_SETTING,
    broadcast_if_small,
    with_bucket_index,
)
from wickline.operators.series import (
    SEGMENT,
    SEGMENT_ROWS_SETTING,
    Rolling,
    Series,
    max_fold,
    sum_fold,
)
from wickline.queries.inputs import load_series


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_unskewed_features_use_one_shuffle_and_no_python_udfs(spark, capsys):
    plan = get_query_plan(
        features.with_all_features(load_series(spark, data_dir("sf0.001"))).rows(),
        capsys,
    )
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "Join" not in plan


def test_hot_key_features_use_bounded_scans_and_shuffles(spark, capsys):
    with settings(spark, {SEGMENT_ROWS_SETTING: 1}):
        series = load_series(spark, data_dir("sf0.001"))
    features_df = features.with_all_features(series).rows()
    features_df.toArrow()
    executed_plan = get_query_plan(features_df, capsys).split("== Initial Plan ==")[0]
    assert (
        series.hot_keys()
        and executed_plan.count("FileScan") <= 3
        and executed_plan.count("- Exchange") <= 9
    )
    # One shuffle partitions the full hot-key rows by segment; a second moves the overlap rows between segments.
    assert len(re.findall("- Exchange .*REPARTITION_BY_NUM", executed_plan)) == 2


def test_label_query_prunes_unused_columns(spark, capsys):
    labelled = load_series(spark, data_dir("sf0.001")).with_rolling(
        features.next_bar_label()
    )
    assert (
        "struct<bar_id:bigint,symbol:string,ts:timestamp,close:double>"
        in get_query_plan(labelled.select("y"), capsys)
    )


def test_time_filter_is_pushed_down_to_scan(spark, capsys):
    load_series(spark, data_dir("sf0.001")).where(
        col("ts") > SESSION_OPEN
    ).rows().explain("formatted")
    assert "GreaterThan(ts," in capsys.readouterr().out


def test_bursty_hot_key_is_split_into_balanced_segments(spark):
    is_hot = col("id") < 100_000
    skewed_df = spark.range(300_000).select(
        when(is_hot, -1).otherwise(floor(col("id") / 1000)).alias("key"),
        when(col("id") < 90_000, col("id")).otherwise(col("id") * 10**6).alias("place"),
    )
    series = Series.of(skewed_df, ["key"], "place")
    segment_sizes = collect_column(
        series.split.groupBy(SEGMENT).count(), "count", SEGMENT
    )
    assert series.hot_keys() == [(-1,)]
    assert sum(segment_sizes) == 100_000 and max(segment_sizes) < 25_000


@pytest.mark.parametrize("keys", [["key"], []])
def test_windows_span_short_and_empty_segments(spark, as_if_huge, keys):
    value = when(col("id").isin(3, 4, 190), col("id"))
    series = Series.of(
        spark.range(200).select(lit("hot").alias("key"), "id", value.alias("value")),
        keys,
        "id",
    )
    expected_ids = [row_id for row_id in range(200) if not 50 <= row_id <= 120]

    def build_layers(window):
        return [
            {"back": lag("id", 20).over(window), "ahead": lead("id", 9).over(window)}
        ]

    result = (
        series.where(~col("id").between(50, 120))
        .with_overall({"top": max_fold("value")})
        .with_running({"to_come": sum_fold("id")}, reverse=True)
        .with_rolling(
            Rolling(build_layers, before=20, after=9, fills={"filled": "value"})
        )
    )
    actual = pd.DataFrame(collect_records(result.rows(), "id"), dtype=object)
    assert series.split is not None
    assert list(actual["back"]) == [None] * 20 + expected_ids[:-20]
    assert list(actual["ahead"]) == expected_ids[9:] + [None] * 9
    assert list(actual["filled"]) == [
        max((v for v in (3, 4, 190) if v <= row_id), default=None)
        for row_id in expected_ids
    ]
    assert list(actual["to_come"]) == [
        sum(expected_ids[i:]) for i in range(len(expected_ids))
    ]
    assert set(actual["top"]) == {190}


def test_bucket_index_is_rank_in_sorted_bounds(spark):
    df = spark.range(9).withColumn("bounds", lit([1, 3, 3, 4, 7]))
    assert collect_column(
        with_bucket_index(df, "rank", "id", "bounds", 5), "rank", "id"
    ) == [0, 1, 1, 3, 4, 4, 4, 5, 5]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_tables_within_row_limit(spark, capsys, limit, is_broadcast):
    with settings(
        spark, {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined_df = spark.range(1000).join(broadcast_if_small(spark.range(10)), "id")
        assert (
            "BroadcastHashJoin" in get_query_plan(joined_df, capsys)
        ) == is_broadcast
