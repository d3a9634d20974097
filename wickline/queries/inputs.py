"""Loaders for the cleaned inputs shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.bars import bar_series
from wickline.operators.metrics import get_latest_predictions
from wickline.operators.series import Series
from wickline.sources.tables import read_table


def load_series(spark: SparkSession, data_dir: str) -> Series:
    """Load the `bars` table as one cleaned time series per symbol."""
    return bar_series(read_table(spark, data_dir, "bars"))


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest saved prediction for each model and bar, with its observed outcome."""
    return get_latest_predictions(read_table(spark, data_dir, "predictions"))
