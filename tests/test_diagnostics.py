"""Tests for feature diagnostics against NumPy reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.support import data_dir, collect_records
from wickline.models import diagnostics
from wickline.operators.datasets import Holdout, build_lag_holdout
from wickline.queries.inputs import load_series


@pytest.fixture(scope="module")
def data(spark) -> Holdout:
    return build_lag_holdout(load_series(spark, data_dir("sf0.01")))


def test_principal_components_reconstruct_correlation_matrix(data):
    train_df = data.train.withColumns(
        {"vol_lag2": lit(0.1), "ret_lag3": col("ret_lag3") * 1e-9}
    )
    corr_matrix = (
        train_df.select(*data.features)
        .toArrow()
        .to_pandas()
        .corr()
        .fillna(0)
        .to_numpy()
    )
    components_pdf = pd.DataFrame(
        collect_records(
            diagnostics.principal_components(train_df, data.features), "component"
        )
    )
    loadings = np.stack(components_pdf["loadings"])
    np.testing.assert_allclose(
        loadings.T @ np.diag(components_pdf["eigenvalue"]) @ loadings,
        corr_matrix,
        atol=1e-9,
    )
    np.testing.assert_allclose(loadings @ loadings.T, np.eye(20), atol=1e-9)
    np.testing.assert_allclose(
        components_pdf["cumulative_share"], components_pdf["eigenvalue"].cumsum() / 19
    )
    assert components_pdf["eigenvalue"].is_monotonic_decreasing


def test_single_row_yields_no_components_and_scales_features_to_zero(data):
    single_row_df = data.train.orderBy("symbol", "ts").limit(1)
    assert diagnostics.principal_components(single_row_df, data.features).count() == 0
    scaled_df = diagnostics.standardize(
        data.test, diagnostics.compute_feature_scales(single_row_df, data.features)
    )
    assert scaled_df.select(*data.features).distinct().collect() == [(0.0,) * 20]


def test_approx_percentiles_are_within_rank_error_bound(data):
    features_pdf = data.with_split().toArrow().to_pandas()
    percentiles_pdf = pd.DataFrame(
        collect_records(
            diagnostics.approx_percentiles(data.with_split(), data.features),
            "percentile",
        )
    )
    assert len(percentiles_pdf) == 2 * 20 * 99
    for (split, feature), group_pdf in percentiles_pdf.groupby(["split", "feature"]):
        values = np.sort(features_pdf.loc[features_pdf["split"] == split, feature])
        quantiles = group_pdf["percentile"] / 100
        n_rows = len(values)
        min_rank = np.floor((quantiles - 0.001) * n_rows).clip(1, n_rows).astype(int)
        max_rank = (
            (np.ceil((quantiles + 0.001) * n_rows) + 1).clip(1, n_rows).astype(int)
        )
        assert (
            group_pdf["value"].between(values[min_rank - 1], values[max_rank - 1]).all()
        )
        assert group_pdf["value"].is_monotonic_increasing and set(
            group_pdf["n_rows"]
        ) == {n_rows}


def test_feature_permutation_is_one_to_one_with_no_fixed_points(data):
    keyed_df = data.test.withColumn("own", xxhash64("ts", "symbol", lit("id")))
    pairs = (
        diagnostics.with_permuted_features(keyed_df, ["own"])
        .select("own", "donor.own")
        .collect()
    )
    recipient_ids, donor_ids = zip(*pairs)
    assert sorted(recipient_ids) == sorted(donor_ids)
    assert not any(recipient_id == donor_id for recipient_id, donor_id in pairs)
