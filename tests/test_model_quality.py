"""Tests that every model type achieves above-chance holdout AUC on the weak signal in the sample tables."""

import numpy as np
import pytest

from tests.support import data_dir, pairwise_auc, side_by_side
from wickline.queries import modelling


@pytest.fixture(scope="module")
def started(request, spark):
    yield from side_by_side(
        request,
        "query",
        lambda query: query(spark, data_dir("sf0.01")).toArrow().to_pandas(),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (modelling.lag_test_predictions, "y"),
        (modelling.logistic_baseline, "y"),
        (modelling.neural_direction_model, "y"),
        (modelling.sequence_model, "y"),
        (modelling.random_forest_five_minute, "y5"),
    ],
)
def test_pooled_models_beat_chance(started, query, label):
    predictions = started[query].result()
    assert (
        len(predictions) >= 3000
        and pairwise_auc(predictions[label], predictions["proba"]) > 0.55
    )


@pytest.mark.parametrize("query", [modelling.per_symbol_models])
def test_per_symbol_forests_beat_chance(started, query):
    report = started[query].result().dropna()
    assert np.average(report["roc_auc"], weights=report["n_test"]) > 0.52
