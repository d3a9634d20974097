"""Batch scoring of bars with a previously saved model."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wickline.functions.candles import BAR_KEY
from wickline.models.direction import DirectionModel
from wickline.operators.bars import bar_series
from wickline.operators.datasets import build_lag_inputs
from wickline.sources.tables import write_table

SCORE_SCHEMA = (
    "symbol string, ts timestamp, after_cutoff boolean, proba double, pred int"
)


def is_after_cutoff(model: DirectionModel) -> Column:
    """Return a boolean column that is true for bars after the lag model's training cutoff."""
    return col("ts") > datetime.fromisoformat(model.settings["cutoff"])


def score_bars(bars: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Score every bar with complete features, labeled or not, and write and return the `scores` table.

    Features are built using the settings saved with the model. The model is never retrained.
    """
    model = DirectionModel.load(bars.sparkSession, model_dir)
    predictions = model.score(
        build_lag_inputs(
            bar_series(bars), model.settings["lags"], model.settings["rth"]
        )
    )
    scores = predictions.select(
        *BAR_KEY, is_after_cutoff(model).alias("after_cutoff"), "proba", "pred"
    )
    return write_table(scores, out_dir, "scores")
