"""Tests that every model type learns a synthetic signal and generalizes to an unseen holdout period."""

import json
import shutil
import threading
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, length, lit, make_dt_interval

from tests.support import (
    parse_utc,
    make_bar,
    collect_column,
    pairwise_auc,
    collect_records,
    settings,
    side_by_side,
    create_table_df,
)
from wickline.models import sequence
from wickline.models.diagnostics import permutation_importance
from wickline.models.direction import DirectionModel, fit_direction_model
from wickline.models.per_symbol import evaluate_per_symbol_forests
from wickline.models.recipes import BoostedTrees, Logistic, RandomForest
from wickline.operators.datasets import Holdout, build_lag_holdout, build_sequence_rows
from wickline.plans import chain
from wickline.queries import live, modelling
from wickline.queries.inputs import load_series
from wickline.session import CONCURRENT_ROWS_SETTING, run_concurrently
from wickline.sources.scratch import materialize
from wickline.sources.tables import read_table
from wickline.streaming.features import live_signals, read_signals

# Three symbols have 200 bars per day for three days. Each symbol drops 14 warm-up rows and its unlabelled last row.
N_TRAIN, N_TEST = 3 * (400 - 14 - 1), 3 * 200
SMALL_BOOSTED_TREES = BoostedTrees(max_trees=3)


def to_sorted_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(collect_records(df, "symbol", "ts"))


@pytest.fixture(scope="module")
def started(request, spark, learnable_dir):
    def run_query(query) -> pd.DataFrame:
        return pd.DataFrame(collect_records(query(spark, learnable_dir)))

    yield from side_by_side(request, "query", run_query)


@pytest.fixture(scope="module")
def data(spark, learnable_dir) -> Holdout:
    return build_lag_holdout(load_series(spark, learnable_dir))


def test_boosting_predicts_base_rate_with_too_few_rows_to_split(spark):
    bars = create_table_df(
        spark, "bars", [make_bar(minute, volume=minute) for minute in range(100)]
    )
    model = fit_direction_model(
        bars.withColumn("y", expr("int(volume >= 10)")), ["volume"], BoostedTrees()
    )
    assert model.score(bars).first()["proba"] == pytest.approx(0.9, abs=1e-3)


@pytest.mark.parametrize(
    "recipe", [Logistic(), RandomForest(trees=2), SMALL_BOOSTED_TREES]
)
@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(data, recipe, label):
    model = fit_direction_model(
        data.train.withColumn("y", lit(label)), data.features, recipe
    )
    assert set(to_sorted_pandas(model.score(data.test))["proba"]) == {label}


@pytest.mark.parametrize(
    ("query", "label", "proba", "least_auc"),
    [
        (modelling.lag_test_predictions, "y", "proba", 0.85),
        (modelling.neural_direction_model, "y", "proba", 0.8),
        (modelling.sequence_model, "y", "proba", 0.8),
        (modelling.random_forest_five_minute, "y5", "proba", 0.7),
        (modelling.momentum_sentiment_ensemble, "y", "proba_momentum", 0.85),
    ],
)
def test_holdout_predictions_beat_chance(started, query, label, proba, least_auc):
    predictions = started[query].result()
    assert len(predictions) >= N_TEST - 3
    assert list(predictions["pred"]) == list(
        predictions.filter(like="proba").min(axis=1) >= 0.5
    )
    assert pairwise_auc(predictions[label], predictions[proba]) > least_auc


@pytest.mark.parametrize(
    ("query", "n_rows", "holds"),
    [
        (
            modelling.holdout_breakdown,
            1 + 4 + 1 + 1,
            f"roc_auc > 0.8 and n_signals < n_rows <= {N_TEST}",
        ),
        (modelling.walkforward_cv, 2, "hit_rate > 0.85"),
        (modelling.per_symbol_models, 3, "roc_auc > 0.8 and n_test == 200"),
        (
            modelling.permutation_importance,
            20,
            "base_auc > 0.85 and (importance_rank == 1) == (feature == 'ret_lag1')",
        ),
        (
            modelling.score_with_saved_model,
            N_TRAIN + N_TEST + 3,
            "pred == (proba >= 0.5)",
        ),
        (live.stream_live_scoring, N_TEST + 3, "pred == (proba >= 0.5)"),
        (modelling.feature_pca, 20, "abs(variance_share - eigenvalue / 20) < 1e-9"),
        (
            modelling.approx_feature_quantiles,
            2 * 33 * 99,
            "feature != 'volume' or 60000 <= value <= 90000",
        ),
    ],
)
def test_other_model_queries_end_to_end(started, query, n_rows, holds):
    result = started[query].result()
    assert len(result) == n_rows and result.eval(holds).all()


def test_baseline_log_odds_are_linear_in_features(spark, learnable_dir, data):
    predictions = to_sorted_pandas(modelling.logistic_baseline(spark, learnable_dir))
    inputs = to_sorted_pandas(data.test)[data.features].assign(one=1.0)
    log_odds = np.log(predictions["proba"] / (1 - predictions["proba"]))
    np.testing.assert_allclose(
        inputs @ np.linalg.lstsq(inputs, log_odds)[0], log_odds, atol=1e-6
    )
    assert pairwise_auc(predictions["y"], predictions["proba"]) > 0.85


def test_sequence_model_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = sequence.initial_weights().astype(float)
    inputs = rng.normal(size=(6, 12, 3))
    y = np.arange(6) // 3

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        proba = sequence.probability(perturbed_weights, inputs)
        return -np.log(np.where(y == 1, proba, 1 - proba)).mean()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    np.testing.assert_allclose(
        sequence.log_loss_gradient(weights, inputs, y), numerical_gradient, atol=1e-6
    )


def test_sequence_model_is_independent_of_partitioning_and_arrow_batch_size(
    spark, learnable_dir
):
    sequences_df = materialize(build_sequence_rows(load_series(spark, learnable_dir)))
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        repartitioned_weights = sequence.fit_sequence_model(
            sequences_df.repartition(5), epochs=1
        )
    np.testing.assert_allclose(
        repartitioned_weights,
        sequence.fit_sequence_model(sequences_df, epochs=1),
        atol=1e-7,
    )


def test_per_symbol_forest_is_independent_of_block_size_and_other_symbols(data):
    def with_symbol(symbol: str, df):
        return df.withColumn("symbol", lit(symbol))

    single_symbol_df = data.rows.where(col("symbol") == "AAA")
    hot_key_df = with_symbol(
        "HOT",
        data.rows.withColumn("ts", col("ts") - make_dt_interval(secs=length("symbol"))),
    )
    combined_df = (
        with_symbol("CONTRARY", single_symbol_df.withColumn("y", 1 - col("y")))
        .union(hot_key_df)
        .union(
            with_symbol(
                "NEW", single_symbol_df.where(col("ts") > parse_utc("2024-03-12 14:00"))
            )
        )
        .union(with_symbol("FALLING", single_symbol_df.withColumn("y", lit(0))))
    )
    report = collect_records(
        evaluate_per_symbol_forests(replace(data, rows=combined_df), block_rows=100),
        "symbol",
    )
    assert [(row["symbol"], row["n_train"]) for row in report] == [
        ("CONTRARY", N_TRAIN // 3),
        ("HOT", N_TRAIN),
    ]
    assert all(
        row["roc_auc"] > 0.8 and row["accuracy"] > 0.8 > 0.6 > row["majority_accuracy"]
        for row in report
    )
    assert (
        collect_records(evaluate_per_symbol_forests(replace(data, rows=hot_key_df)))
        == report[1:]
    )


def test_large_fits_run_sequentially(spark):
    def job() -> int:
        time.sleep(0.05)
        return threading.get_ident()

    with settings(spark, {CONCURRENT_ROWS_SETTING: 100}):
        assert [
            len(set(run_concurrently(spark, [job] * 4, n_rows))) for n_rows in (50, 500)
        ] == [2, 1]


def test_purged_folds_exclude_rows_spanning_the_split(spark, learnable_dir):
    folds = collect_records(
        modelling.purged_walkforward_cv(spark, learnable_dir, train_days=1), "fold"
    )
    sizes = [
        [fold[f"n_{role}"] // 3 for role in ("train", "purged", "embargoed", "test")]
        for fold in folds
    ]
    assert sizes == [[185, 1, 60, 140], [199, 1, 60, 139]]
    assert all(fold["roc_auc"] > 0.85 for fold in folds)


def test_permutation_importance_is_nonzero_only_for_used_feature(data):
    stump = fit_direction_model(
        data.train, data.features, BoostedTrees(max_trees=1, depth=1)
    )
    top_row, *other_rows = collect_records(
        permutation_importance(stump, data.test), "importance_rank"
    )
    assert (top_row["feature"], top_row["n_test"]) == ("ret_lag1", N_TEST)
    assert top_row["base_auc"] > 0.85 and top_row["permuted_auc"] == pytest.approx(
        0.5, abs=0.08
    )
    assert [(row["feature"], row["importance"]) for row in other_rows] == [
        (name, 0) for name in sorted(data.features[1:])
    ]


def test_chain_resumes_after_failure_without_original_inputs(
    spark, learnable_dir, out, monkeypatch
):
    listings, feeds = (
        read_table(spark, learnable_dir, name) for name in ("listings", "feed_files")
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(chain, "fit_lag_model", lambda *_: 1 / 0)
        chain.run_chain(listings, feeds, out, parse_utc("2024-03-15"))
    (summary,) = collect_records(
        chain.run_chain(listings.limit(0), feeds.limit(0), out, parse_utc("2024-03-15"))
    )
    assert list(summary.values())[:6] == [4, 1900, 1800, N_TRAIN, N_TEST, 3]
    assert summary["roc_auc"] > 0.85 and Path(out, "model/description.json").exists()


@pytest.mark.parametrize(
    "query",
    [
        modelling.lag_experiment,
        modelling.lag_test_predictions,
        modelling.sequence_model,
        live.stream_live_scoring,
    ],
)
def test_empty_training_set_returns_no_results(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_summaries_report_zero_counts_for_empty_input(spark, empty_dir):
    assert modelling.full_experiment(spark, empty_dir).collect() == [
        (0, 0, 0, *[None] * 5, 0, None)
    ]
    assert modelling.listings_to_model_run(spark, empty_dir).collect() == [
        (*[0] * 7, None, None)
    ]
    assert collect_column(
        modelling.lag_count_search(spark, empty_dir).where("best AND rth"),
        "lags",
        "lags",
    ) == [3]
