"""Tests for Platt and isotonic calibration against their optimality conditions."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support import collect_column, data_dir, collect_records
from wickline.models import calibration
from wickline.queries import evaluation
from wickline.queries.inputs import load_scored
from wickline.session import create_small_dataframe


def create_scored_df(spark, **scores_by_model):
    rows = [
        {"model_name": name, "proba": proba, "y": y}
        for name in scores_by_model
        for proba, y in scores_by_model[name]
    ]
    return create_small_dataframe(spark, rows, "model_name string, proba double, y int")


def sigmoid(logit):
    return 1 / (1 + np.exp(-logit))


def min_max_isotonic(scored_pdf: pd.DataFrame) -> np.ndarray:
    """Fit isotonic regression with the min-max formula: the max over starts of the min over ends of the interval mean."""
    groups = scored_pdf.groupby("proba")["y"]
    cum_positives, cum_counts = (
        np.concatenate([[0], totals.cumsum()])
        for totals in (groups.sum(), groups.size())
    )
    fitted = np.zeros(groups.ngroups)
    for start in range(groups.ngroups):
        means = (cum_positives[start + 1 :] - cum_positives[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted


def test_platt_fit_maximises_likelihood_and_is_evaluated_on_last_week(spark):
    input_dir = data_dir("sf0.01")
    scored_pdf = load_scored(spark, input_dir).toArrow().to_pandas()
    is_test = scored_pdf["ts"] > scored_pdf["ts"].max() - timedelta(days=7)
    fits = collect_records(evaluation.platt_calibration(spark, input_dir))
    assert {fit["model_name"] for fit in fits} == set(
        scored_pdf.loc[scored_pdf["y"] == 1, "model_name"]
    )
    for fit in fits:
        model_mask = scored_pdf["model_name"] == fit["model_name"]
        residual = scored_pdf["y"] - sigmoid(
            fit["slope"] * scored_pdf["proba"] + fit["intercept"]
        )
        train_mask = model_mask & ~is_test
        test_mask = model_mask & is_test
        assert (fit["n_train"], fit["n_test"]) == (train_mask.sum(), test_mask.sum())
        assert [
            residual[train_mask].sum(),
            (residual * scored_pdf["proba"])[train_mask].sum(),
        ] == pytest.approx([0, 0], abs=1e-6)
        assert fit["brier_after"] == pytest.approx((residual[test_mask] ** 2).mean())
        assert fit["brier_before"] == pytest.approx(
            ((scored_pdf["y"] - scored_pdf["proba"])[test_mask] ** 2).mean()
        )


def test_platt_fit_requires_overlapping_classes(spark):
    scored_df = create_scored_df(
        spark,
        separated=[(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1)],
        one_class=[(0.2, 0), (0.8, 0)],
        crowded=[(0.5, y) for y in (0, 0, 0, 1)]
        + [(0.500001, y) for y in (0, 1, 1, 1)],
    )
    fits_df = calibration.fit_platt(scored_df)
    assert collect_column(fits_df, "model_name", "model_name") == ["crowded"]
    calibrated = collect_column(
        calibration.apply_platt(scored_df, fits_df), "calibrated", "model_name", "proba"
    )
    assert calibrated == pytest.approx([0.25] * 4 + [0.75] * 4 + [None] * 6)


def test_isotonic_fit_matches_reference_for_split_and_unsplit_models(
    spark, awkward_dir, as_if_huge
):
    scored_pdf = load_scored(spark, awkward_dir).toArrow().to_pandas()
    mappings_pdf = pd.DataFrame(
        collect_records(evaluation.isotonic_calibration(spark, awkward_dir), "proba")
    )
    for model_name, model_pdf in scored_pdf.groupby("model_name"):
        fitted_pdf = mappings_pdf[mappings_pdf["model_name"] == model_name]
        assert list(fitted_pdf["n_rows"]) == list(model_pdf.groupby("proba").size())
        np.testing.assert_allclose(
            fitted_pdf["calibrated"], min_max_isotonic(model_pdf), atol=1e-12
        )


def test_isotonic_maps_unseen_scores_to_preceding_step(spark):
    mappings_df = calibration.fit_isotonic(
        create_scored_df(spark, known=[(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)])
    )
    new_scores_df = create_scored_df(
        spark,
        known=[(proba, 0) for proba in (0.1, 0.39, 0.4, 0.4, 0.79, 0.9)],
        unknown=[(0.5, 0)],
    )
    assert collect_column(
        calibration.apply_isotonic(new_scores_df, mappings_df),
        "calibrated",
        "model_name",
        "proba",
    ) == [
        *(0, 0, 0.5, 0.5, 0.5, 1),
        None,
    ]


def test_calibrated_predictions_are_fitted_only_on_earlier_weeks(spark, awkward_dir):
    scored_pdf = load_scored(spark, awkward_dir).toArrow().to_pandas()
    is_test = scored_pdf["ts"] > scored_pdf["ts"].max() - timedelta(days=7)
    train_pdf = scored_pdf[~is_test & (scored_pdf["model_name"] == "big")]
    result_pdf = pd.DataFrame(
        collect_records(evaluation.calibrated_predictions(spark, awkward_dir))
    )
    step_indices = np.maximum(
        np.searchsorted(
            np.unique(train_pdf["proba"]), result_pdf["proba"], side="right"
        )
        - 1,
        0,
    )
    assert len(result_pdf) == is_test.sum() and result_pdf["platt"].between(0, 1).all()
    np.testing.assert_allclose(
        result_pdf["isotonic"], min_max_isotonic(train_pdf)[step_indices]
    )
