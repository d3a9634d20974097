"""Tests that joining multiple tables to bars takes one shuffle and matches regular left joins."""

from pyspark.sql.functions import col

from tests.support import assert_same_rows, make_bar, settings, create_table_df
from wickline.operators.bars import join_bar_values

KEY = ["symbol", "ts"]


def test_multiple_left_joins_use_one_shuffle(spark, capsys):
    bars_df = create_table_df(
        spark,
        "bars",
        [
            make_bar(0),
            make_bar(0, 5.0),
            make_bar(1, None),
            make_bar(70),
            make_bar(0, symbol="BBB"),
        ],
    )
    other_bars_df = create_table_df(
        spark, "bars", [make_bar(0, 1.0), make_bar(2, 2.0), make_bar(70, None)]
    )
    source_dfs = [
        other_bars_df.select(*KEY, col(name).alias(f"other_{name}"))
        for name in ("close", "volume")
    ]
    joined_df = join_bar_values(bars_df, source_dfs, 5)
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(
        joined_df.toArrow(),
        bars_df.join(source_dfs[0], KEY, "left")
        .join(source_dfs[1], KEY, "left")
        .toArrow(),
    )
