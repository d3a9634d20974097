"""Tests that evaluation runs the model only once per row."""

from pyspark.sql.functions import col, udf

from wickline.operators.metrics import evaluate, with_signal


def test_computes_all_metrics_in_single_pass(spark):
    call_count = spark.sparkContext.accumulator(0)
    predict_udf = udf(lambda row_id: call_count.add(1) or row_id / 10, "double")
    columns = {
        "y": (col("id") >= 4).cast("int"),
        "fut_ret": col("id") - 3.5,
        "proba": predict_udf("id"),
    }
    metrics = evaluate(with_signal(spark.range(0, 10, 1, 1).withColumns(columns), 0.5))
    assert (metrics["accuracy"], metrics["roc_auc"], call_count.value) == (0.9, 1.0, 10)
