"""Tests that models with additional inputs materialize their wide feature rows only once."""

from pyspark.sql import DataFrameWriter

from wickline.models import alternatives
from wickline.queries.inputs import load_series


def test_five_minute_forest_writes_lag_features_once(spark, learnable_dir, monkeypatch):
    written_paths = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: written_paths.append(path) or write_parquet(writer, path),
    )
    monkeypatch.setattr(alternatives, "fit_direction_model", lambda *_, **__: None)
    alternatives.predict_minutes_ahead(load_series(spark, learnable_dir))
    assert (
        sum("ret_lag1" in spark.read.parquet(path).columns for path in written_paths)
        == 1
    )
