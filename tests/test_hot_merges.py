"""Tests that bars for a skewed symbol are deduplicated with a task count that scales with table size."""

import re

from tests.support import (
    make_bar,
    collect_column,
    with_bar_ids,
    settings,
    create_table_df,
)
from wickline.operators.bars import bar_series
from wickline.operators.series import SEGMENT_ROWS_SETTING
from wickline.session import TASK_ROWS_SETTING

SMALL_TASK_CONF = {TASK_ROWS_SETTING: 50, SEGMENT_ROWS_SETTING: 1}


def test_merges_revisions_in_one_shuffle_sized_by_row_count(spark, capsys):
    raw_bars = with_bar_ids(
        [make_bar(minute, close) for close in (1.0, 2.0) for minute in range(500)]
    )
    with settings(spark, SMALL_TASK_CONF):
        merged_df = bar_series(create_table_df(spark, "bars", raw_bars)).split
        merged_df.explain()
        assert collect_column(merged_df, "close", "ts") == [2.0] * 500
    assert re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\)", capsys.readouterr().out
    ) == ["20"]


def test_heavily_duplicated_bar_is_partially_aggregated_before_shuffle(spark, capsys):
    raw_bars = with_bar_ids([make_bar(min(minute, 500)) for minute in range(1000)])
    with settings(spark, SMALL_TASK_CONF):
        merged_df = bar_series(create_table_df(spark, "bars", raw_bars)).split
        merged_df.explain()
        assert merged_df.count() == 501
    assert (
        "partial_max_by"
        in capsys.readouterr().out.split("Exchange hashpartitioning")[-1]
    )
