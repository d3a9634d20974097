"""Tests for evaluation metrics against hand-computed and brute-force reference values."""

import numpy as np
import pytest

from tests.support import pairwise_auc, collect_records
from wickline.operators import metrics
from wickline.session import create_small_dataframe

SAMPLE_PREDICTIONS = [
    (1, 0.9, 0.02),
    (0, 0.7, -0.01),
    (1, 0.55, 0.01),
    (0, 0.55, 0.0),
    (1, 0.5, 0.03),
    (0, 0.2, -0.02),
]


def create_scored_df(spark, predictions, model_name="model"):
    records = [
        {"model_name": model_name, "y": y, "proba": proba, "fut_ret": ret}
        for y, proba, ret in predictions
    ]
    return create_small_dataframe(
        spark, records, "model_name string, y int, proba double, fut_ret double"
    )


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        (0.5, [1, 2, 0, 3, 4 / 6, 0.6, 1, 0.75, 5, 0.6, 0.01, 0.05]),
        (0.55, [1, 2, 1, 2, 0.5, 0.5, 2 / 3, 4 / 7, 4, 0.5, 0.005, 0.02]),
        (0.95, [3, 0, 3, 0, 0.5, 0, 0, 0, 0, None, None, None]),
    ],
)
def test_metrics_match_hand_computed_values(spark, threshold, expected):
    actual = metrics.evaluate(
        metrics.with_signal(create_scored_df(spark, SAMPLE_PREDICTIONS), threshold)
    )
    assert list(actual.values()) == pytest.approx([*expected, 5.5 / 9])


def test_auc_is_null_for_single_class(spark):
    scored_df = create_scored_df(spark, [(0, 0.1, 0.0), (0, 0.9, 0.0)], "down").union(
        create_scored_df(spark, [(1, 0.4, 0.1)], "up")
    )
    assert [
        row["roc_auc"]
        for row in collect_records(metrics.roc_auc(scored_df, ["model_name"]))
    ] == [None, None]
    assert [
        tuple(row.values())
        for row in collect_records(metrics.approx_roc_auc(scored_df), "model_name")
    ] == [
        ("down", 0, 2, None, None, None),
        ("up", 1, 0, None, None, None),
    ]


def test_approx_auc_bounds_hold_for_uniform_clustered_and_tied_scores(spark):
    rng = np.random.default_rng(0)
    uniform = rng.random(12_000)
    y = (rng.random(len(uniform)) < uniform).astype(int)
    scores = {
        "even": uniform,
        "crowded": 0.5 + uniform * 1e-9,
        "tied": np.where(uniform < 0.7, 0.5, uniform.round(3)),
    }
    first_df, *other_dfs = (
        create_scored_df(spark, zip(y, proba, proba), name)
        for name, proba in scores.items()
    )
    estimates = collect_records(
        metrics.approx_roc_auc(first_df.union(other_dfs[0]).union(other_dfs[1]))
    )
    assert len(estimates) == len(scores)
    for row in estimates:
        assert (row["n_up"], row["n_down"]) == (y.sum(), len(y) - y.sum())
        assert (
            row["auc_low"] - 1e-9
            <= pairwise_auc(y, scores[row["model_name"]])
            <= row["auc_high"] + 1e-9
        )
        assert (
            row["auc_low"]
            <= row["roc_auc"]
            <= row["auc_high"]
            <= row["auc_low"] + 0.003
        )


def test_approx_auc_is_exact_when_max_gap_is_zero(spark):
    rng = np.random.default_rng(1)
    adjacent_floats = 0.5 + np.spacing(0.5) * np.arange(20)
    proba = np.concatenate(
        [
            [0.0, 0.0, 5e-324, 1.0, 1.0],
            adjacent_floats,
            0.5 + 0.1 ** np.arange(1, 16),
            adjacent_floats,
        ]
    )
    y = rng.integers(0, 2, len(proba))
    scored_df = create_scored_df(
        spark,
        [*zip(y, proba, proba), (1, None, 0.0), (1, np.nan, 0.0)],
        model_name=None,
    )
    (row,) = collect_records(metrics.approx_roc_auc(scored_df, max_gap=0))
    assert list(row.values()) == pytest.approx(
        [None, y.sum(), len(y) - y.sum(), *[pairwise_auc(y, proba)] * 3]
    )
