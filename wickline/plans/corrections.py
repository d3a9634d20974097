"""Fit and save feature scaling parameters and probability calibrations for later scoring runs."""

from pyspark.sql import DataFrame

from wickline.functions.candles import BAR_KEY
from wickline.models import calibration, diagnostics
from wickline.operators.datasets import Holdout
from wickline.sources.tables import write_table


def save_scales(holdout: Holdout, out_dir: str) -> DataFrame:
    """Write the training set's means and standard deviations to `scales` and return all rows standardized with them."""
    scales = write_table(
        diagnostics.compute_feature_scales(holdout.train, holdout.features),
        out_dir,
        "scales",
    )
    return diagnostics.standardize(holdout.with_split(), scales).select(
        *BAR_KEY, "split", *holdout.features, "y"
    )


def save_platt_calibration(predictions: DataFrame, out_dir: str) -> DataFrame:
    """Fit Platt scaling per model, validate it on the last week, and write and return the `platt` table."""
    return write_table(
        calibration.fit_and_validate_platt(predictions), out_dir, "platt"
    )


def save_isotonic_calibration(predictions: DataFrame, out_dir: str) -> DataFrame:
    """Fit an isotonic mapping from scores to positive rates per model, and write and return the `isotonic` table."""
    return write_table(calibration.fit_isotonic(predictions), out_dir, "isotonic")


def apply_saved_calibrations(predictions: DataFrame, calibration_dir: str) -> DataFrame:
    """Add calibrated probability columns `platt` and `isotonic` using the matching tables in `calibration_dir`."""
    for method, calibrate in {
        "platt": calibration.apply_platt,
        "isotonic": calibration.apply_isotonic,
    }.items():
        calibration_params = predictions.sparkSession.read.parquet(
            f"{calibration_dir}/{method}"
        )
        predictions = calibrate(predictions, calibration_params).withColumnRenamed(
            "calibrated", method
        )
    return predictions
