"""Tests that small folds train in one job and that the feature table's generated code stays within the JVM JIT limit."""

import re

import pytest
from pyspark import RDD
from pyspark.sql.functions import col

from tests.support import make_bar, collect_column, settings, create_table_df
from wickline.models.direction import fit_direction_model
from wickline.models.recipes import BoostedTrees
from wickline.operators.bars import bar_series
from wickline.operators.datasets import build_full_rows

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def bars(spark):
    return create_table_df(
        spark, "bars", [make_bar(minute, volume=minute) for minute in range(100)]
    )


def test_single_partition_fit_does_not_launch_job_per_tree_level(bars, monkeypatch):
    monkeypatch.setattr(
        RDD, "treeAggregate", lambda *_: pytest.fail("A level was a job of its own")
    )
    train_df = bars.withColumn("y", (col("volume") >= 60).cast("int"))
    model = fit_direction_model(train_df, ["volume"], BoostedTrees(min_leaf_rows=5))
    assert model.n_trees == 100
    assert collect_column(model.score(train_df), "pred", "ts") == [0] * 60 + [1] * 40


def test_full_feature_table_codegen_methods_stay_under_jit_limit(spark, bars, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build_full_rows(bar_series(bars)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_LIMIT_BYTES
    )
