"""Prediction evaluation metrics. Scored rows have a probability `proba`, a label `y` and a forward return `fut_ret`."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from wickline.functions.clock import utc_date
from wickline.functions.numbers import to_indicator, is_finite, fraction_where
from wickline.operators.lookups import prepare_lookup_table
from wickline.operators.series import Series, sum_fold
from wickline.operators.versions import latest_per_key
from wickline.sources.scratch import materialize, materialize_and_release

# Decision thresholds: the default, and a stricter one that yields fewer, higher-confidence signals.
DEFAULT_THRESHOLD = 0.5
CONFIDENT_THRESHOLD = 0.55

# Approximate AUC settings: the maximum gap between its bounds, and the number of bins per score range.
AUC_MAX_GAP = 0.003
AUC_BINS = 4096


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep predictions with a valid probability and a finite forward return, and add the label `y`."""
    valid_df = predictions.where(col("proba").between(0, 1) & is_finite("fut_ret"))
    return valid_df.withColumn("y", to_indicator(col("fut_ret") > 0))


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction per model and bar, if valid. An invalid rerun still supersedes earlier runs."""
    return filter_valid_predictions(
        latest_per_key(predictions, ["model_name", "symbol", "ts"], "pred_id")
    )


def with_signal(scored: DataFrame, threshold: float | Column) -> DataFrame:
    """Add `pred`, which is 1 when the probability is at or above the threshold."""
    return scored.withColumn("pred", to_indicator(col("proba") >= threshold))


def explode_thresholds(
    scored: DataFrame,
    thresholds: Sequence[float] = (DEFAULT_THRESHOLD, CONFIDENT_THRESHOLD),
) -> DataFrame:
    """Explode each row into one row per `threshold`, with the corresponding `pred`."""
    return with_signal(
        scored.withColumn("threshold", explode(lit(list(thresholds)))), col("threshold")
    )


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions."""
    return fraction_where(col("pred") == col("y"))


def classification_scores() -> list[Column]:
    """Return aggregates for the confusion matrix, accuracy, and positive-class precision/recall/F1 (0 if undefined)."""
    tn, fp, fn, tp = (
        count_if((col("y") == y) & (col("pred") == pred))
        for y in (0, 1)
        for pred in (0, 1)
    )

    def divide_or_zero(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return [
        *(
            count.alias(name)
            for name, count in {"tn": tn, "fp": fp, "fn": fn, "tp": tp}.items()
        ),
        accuracy().alias("accuracy"),
        divide_or_zero(tp, tp + fp).alias("precision"),
        divide_or_zero(tp, tp + fn).alias("recall"),
        divide_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def long_signal_scores() -> list[Column]:
    """Return aggregates for one-bar long trades: count, hit rate, and mean and uncompounded total gross return."""
    is_signal = col("pred") == 1
    signal_return = when(is_signal, col("fut_ret"))
    return [
        count_if(is_signal).alias("n_signals"),
        fraction_where(signal_return > 0).alias("hit_rate"),
        avg(signal_return).alias("mean_fut_ret"),
        F.sum(signal_return).alias("sum_fut_ret"),
    ]


def brier_score(probability_col: str) -> Column:
    """Return an aggregate for the mean squared error between a probability and the label."""
    return avg((col(probability_col) - col("y")) ** 2)


def daily_hit_rate(
    scored: DataFrame, threshold: float = CONFIDENT_THRESHOLD
) -> DataFrame:
    """Compute each model's accuracy per UTC day and its unweighted mean across days."""
    daily_df = (
        with_signal(scored, threshold)
        .groupBy("model_name", utc_date("ts").alias("date"))
        .agg(F.count("*").alias("n_rows"), accuracy().alias("hit_rate"))
    )
    model_window = Window.partitionBy("model_name")
    fold = (row_number().over(model_window.orderBy("date")) - 1).alias("fold")
    mean_hit_rate = avg("hit_rate").over(model_window).alias("mean_hit_rate")
    return daily_df.select(
        "model_name", "date", fold, "n_rows", "hit_rate", mean_hit_rate
    )


def class_counts(
    scored: DataFrame, group_cols: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Count positives (`n_up`) and negatives (`n_down`) per group, and compute any `extra_aggs`."""
    is_up = col("y") == 1
    return scored.groupBy(*group_cols).agg(
        count_if(is_up).alias("n_up"), count_if(~is_up).alias("n_down"), *extra_aggs
    )


def _concordant_pair_fraction(negatives_below: Column) -> Column:
    """Aggregate class counts into the fraction of concordant pairs, given the negatives ranked below each positive."""
    positives = col("n_up").cast("double")
    return try_divide(
        F.sum(positives * negatives_below), F.sum(positives) * F.sum("n_down")
    )


def _auc_columns() -> list[Column]:
    auc = _concordant_pair_fraction(col("downs_so_far") - col("n_down") / 2)
    return [
        F.sum("n_up").alias("n_up"),
        F.sum("n_down").alias("n_down"),
        auc.alias("roc_auc"),
    ]


def roc_auc(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. The AUC is null if either class is absent."""
    score_counts = materialize(class_counts(scored, [*group_cols, "proba"]))
    ranked = Series.of(score_counts, group_cols, "proba").with_running(
        {"downs_so_far": sum_fold("n_down")}
    )
    return ranked.rows().groupBy(*group_cols).agg(*_auc_columns())


def _unresolved_negatives() -> Column:
    """Count a bin's negatives whose rank against its positives is unknown. Single-score bins have only exact ties."""
    return when(col("low") < col("high"), col("n_down")).otherwise(0.0)


def _find_oversized_bins(bins: DataFrame, max_gap: float) -> DataFrame:
    """Find unresolved bins with over `max_gap` of the positives, in groups with over `max_gap` of pairs unresolved."""
    group_window = Window.partitionBy("group")
    unresolved_pairs = col("n_up") * _unresolved_negatives()
    max_positives = max_gap * F.sum("n_up").over(group_window)
    exceeds_max_gap = F.sum(unresolved_pairs).over(
        group_window
    ) > max_positives * F.sum("n_down").over(group_window)
    is_oversized = (
        exceeds_max_gap & (unresolved_pairs > 0) & (col("n_up") > max_positives)
    )
    return (
        bins.withColumn("is_crowded", is_oversized)
        .where("is_crowded")
        .select("group", "bin", "low", "high")
    )


def _build_score_bins(
    scored: DataFrame, group_cols: Sequence[str], max_gap: float
) -> DataFrame:
    """Count classes per `group` in disjoint score bins (`low` to `high`), subdividing until no bin is oversized."""

    def aggregate_bins(df: DataFrame) -> DataFrame:
        return class_counts(
            df, bin_key, F.min("proba").alias("low"), F.max("proba").alias("high")
        )

    proba, bin_key = col("proba"), ["group", "bin"]
    log_odds_bin = floor(AUC_BINS * log(proba / (1 - proba)))
    initial_bin = (
        when(proba == 0, -math.inf).when(proba == 1, math.inf).otherwise(log_odds_bin)
    )
    sub_bin = floor(
        AUC_BINS * ((proba - col("low")) / (col("high") - col("low")))
    ).cast("double")
    df = scored.where(proba.between(0, 1)).select(
        struct(*group_cols).alias("group"), "proba", "y"
    )
    df = df.withColumn("bin", array(initial_bin))
    bins = materialize(aggregate_bins(df))
    while not (oversized_bins := _find_oversized_bins(bins, max_gap)).isEmpty():
        oversized_bins = prepare_lookup_table(oversized_bins)
        df = (
            df.join(oversized_bins, bin_key)
            .withColumn("bin", array_append("bin", sub_bin))
            .drop("low", "high")
        )
        bins = materialize_and_release(
            bins,
            bins.join(oversized_bins, bin_key, "left_anti").unionByName(
                aggregate_bins(df)
            ),
        )
    return bins


def approx_roc_auc(
    scored: DataFrame,
    group_cols: Sequence[str] = ("model_name",),
    max_gap: float = AUC_MAX_GAP,
) -> DataFrame:
    """Estimate `roc_auc` with guaranteed bounds `auc_low` and `auc_high` that are at most `max_gap` apart.

    One pass counts rows in narrow log-odds bins, so input rows are never materialized or sorted. Only pairs within
    the same bin are unresolved. If clustered scores leave too many of those, another pass subdivides the oversized
    bins; a few passes exhaust the precision of any score. Rows without a probability in [0, 1] are excluded.
    """
    cumulative_negatives = F.sum("n_down").over(
        Window.partitionBy("group").orderBy("low")
    )
    midpoint = col("downs_so_far") - col("n_down") / 2
    margin = _unresolved_negatives() / 2
    bounds = [
        _concordant_pair_fraction(midpoint - margin).alias("auc_low"),
        _concordant_pair_fraction(midpoint + margin).alias("auc_high"),
    ]
    auc_by_group = (
        _build_score_bins(scored, group_cols, max_gap)
        .withColumn("downs_so_far", cumulative_negatives)
        .groupBy("group")
    )
    auc_by_group = auc_by_group.agg(*_auc_columns(), *bounds)
    return auc_by_group.select("group.*", *auc_by_group.columns[1:])


def calibration_table(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed positive rate per model and probability bin."""
    bin_index = (
        least(floor(col("proba") * n_bins), lit(n_bins - 1)).cast("int").alias("bin")
    )
    return scored.groupBy("model_name", bin_index).agg(
        F.count("*").alias("n_rows"),
        avg("proba").alias("mean_proba"),
        avg("y").alias("share_up"),
        brier_score("proba").alias("brier"),
    )


def scorecard(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row count, positive rate, accuracy, AUC and long-signal metrics per group. Requires `pred`."""
    scores = scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        avg("y").alias("share_up"),
        accuracy().alias("accuracy"),
        *long_signal_scores(),
    )
    return scores.join(
        roc_auc(scored, group_cols).select(*group_cols, "roc_auc"), list(group_cols)
    )


def evaluate(scored: DataFrame) -> dict[str, float | int | None]:
    """Return classification, long-signal and AUC metrics as a dict. Requires `pred`; the input is computed once."""
    scored = materialize(scored.select("y", "pred", "proba", "fut_ret"))
    scores = (
        scored.agg(*classification_scores(), *long_signal_scores()).first().asDict()
    )
    return scores | {"roc_auc": roc_auc(scored).first()["roc_auc"]}
