"""Probability calibration with Platt scaling and isotonic regression. All models are fitted in the same passes."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    hypot,
    isnull,
    lit,
    log,
    log1p,
    try_divide,
    var_pop,
    when,
)

from wickline.operators.datasets import Holdout
from wickline.operators.lookups import broadcast_if_small, prepare_lookup_table
from wickline.operators.metrics import brier_score, class_counts
from wickline.operators.series import SEGMENT, Series, max_fold
from wickline.sources.scratch import materialize, materialize_and_release

VALIDATION_DAYS = 7
# The final step is still applied, so the remaining error is roughly the square of that step.
NEWTON_TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 100


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _log_loss(logit: Column, n_up: Column, n_rows: Column) -> Column:
    softplus = greatest(logit, lit(0.0)) + log1p(exp(-F.abs(logit)))
    return n_rows * softplus - n_up * logit


def fit_platt(scored: DataFrame) -> DataFrame:
    """Fit Platt scaling per model: the maximum likelihood `slope` and `intercept` of a sigmoid of `proba`.

    Models whose scores separate the classes have no finite solution and are omitted. Each Newton iteration is one
    aggregation over the distinct scores.
    """
    counts = materialize(class_counts(scored, ["model_name", "proba"]))
    state = materialize(_init_newton_state(counts))
    not_converged = hypot("slope_step", "level_step") > NEWTON_TOLERANCE * (
        1 + F.abs("slope")
    )
    for _ in range(MAX_NEWTON_STEPS):
        next_state = _newton_step(
            counts.join(broadcast_if_small(state), "model_name"), state.columns
        )
        state = materialize_and_release(state, next_state)
        if state.where(not_converged).isEmpty():
            slope = _apply_step("slope")
            level = _apply_step("level")
            intercept = level - slope * col("centre")
            return state.select(
                "model_name",
                "n_train",
                slope.alias("slope"),
                intercept.alias("intercept"),
            )
    raise RuntimeError(
        f"The sigmoid fit did not settle within {MAX_NEWTON_STEPS} steps"
    )


def _apply_step(parameter: str) -> Column:
    return col(parameter) + col(f"{parameter}_step")


def _init_newton_state(counts: DataFrame) -> DataFrame:
    """Initialize each model whose classes overlap with zero slope and a pending step to roughly the least-squares fit.

    The logit is `level + slope * (proba - centre)`; centring keeps the steps accurate for tightly clustered scores.
    """
    proba = col("proba")
    n_up = col("n_up")
    n_down = col("n_down")
    up_score = when(n_up > 0, proba)
    down_score = when(n_down > 0, proba)
    log_odds = log(try_divide(F.sum(n_up), F.sum(n_down)))

    def mean_score(weight: Column) -> Column:
        return try_divide(F.sum(proba * weight), F.sum(weight))

    initial_state = counts.groupBy("model_name").agg(
        (
            (F.max(up_score) > F.min(down_score))
            & (F.max(down_score) > F.min(up_score))
        ).alias("overlap"),
        F.sum(n_up + n_down).alias("n_train"),
        mean_score(n_up + n_down).alias("centre"),
        try_divide(mean_score(n_up) - mean_score(n_down), var_pop(proba)).alias(
            "slope_step"
        ),
        log_odds.alias("level"),
        _log_loss(log_odds, F.sum(n_up), F.sum(n_up + n_down)).alias("loss"),
    )
    return (
        initial_state.where("overlap")
        .drop("overlap")
        .withColumns({"slope": lit(0.0), "level_step": lit(0.0)})
    )


def _newton_step(counts: DataFrame, state_columns: list[str]) -> DataFrame:
    """Accept each model's pending step and compute the next if the loss does not increase; otherwise halve the step."""
    x = col("x")
    n_rows = col("n_up") + col("n_down")
    logit = col("logit")
    residual = col("n_up") - n_rows * _sigmoid(logit)
    curvature = n_rows * _sigmoid(logit) * _sigmoid(-logit)
    sums = (
        counts.withColumn("x", col("proba") - col("centre"))
        .withColumn("logit", _apply_step("level") + _apply_step("slope") * x)
        .groupBy(*state_columns)
        .agg(
            F.sum(_log_loss(logit, col("n_up"), n_rows)).alias("tried_loss"),
            *(F.sum(residual * x**power).alias(f"g{power}") for power in (0, 1)),
            *(F.sum(curvature * x**power).alias(f"h{power}") for power in (0, 1, 2)),
        )
    )
    g0, g1, h0, h1, h2 = (col(name) for name in ("g0", "g1", "h0", "h1", "h2"))
    determinant = h0 * h2 - h1 * h1
    is_accepted = (col("tried_loss") <= col("loss") * (1 + 1e-12)) & (determinant > 0)
    candidates = {
        "slope": (_apply_step("slope"), col("slope")),
        "level": (_apply_step("level"), col("level")),
        "loss": (col("tried_loss"), col("loss")),
        "slope_step": ((h0 * g1 - h1 * g0) / determinant, col("slope_step") / 2),
        "level_step": ((h2 * g0 - h1 * g1) / determinant, col("level_step") / 2),
    }
    updates = {
        name: when(is_accepted, on_accept).otherwise(on_reject)
        for name, (on_accept, on_reject) in candidates.items()
    }
    return sums.withColumns(updates).select(*state_columns)


def apply_platt(scored: DataFrame, fits: DataFrame) -> DataFrame:
    """Add a `calibrated` column using stored `fit_platt` results. It is null for models without a fit."""
    joined = scored.join(
        broadcast_if_small(fits.select("model_name", "slope", "intercept")),
        "model_name",
        "left",
    )
    calibrated = _sigmoid(col("slope") * col("proba") + col("intercept"))
    return joined.select(*scored.columns, calibrated.alias("calibrated"))


def split_for_validation(
    scored: DataFrame, validation_days: float = VALIDATION_DAYS
) -> Holdout:
    """Split scored rows into a calibration training set and a validation set of the last `validation_days` days."""
    return Holdout.of(scored, ["proba"], validation_days)


def fit_and_validate_platt(
    scored: DataFrame, validation_days: float = VALIDATION_DAYS
) -> DataFrame:
    """Run `fit_platt` on the training split and report the validation Brier score before and after calibration."""
    holdout = split_for_validation(
        scored.select("model_name", "ts", "proba", "y"), validation_days
    )
    fits = fit_platt(holdout.train)
    metrics = (
        apply_platt(holdout.test, fits)
        .groupBy("model_name")
        .agg(
            count("*").alias("n_test"),
            brier_score("proba").alias("brier_before"),
            brier_score("calibrated").alias("brier_after"),
        )
    )
    report = fits.join(metrics, "model_name", "left").fillna(0, ["n_test"])
    return report.select(
        "model_name",
        "n_train",
        "n_test",
        "slope",
        "intercept",
        "brier_before",
        "brier_after",
    )


def _pool_adjacent_violators(scores: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent scores until the positive rate strictly increases. Each `pool` is keyed by its minimum score."""
    scores = scores.sort_values("proba", ignore_index=True)
    pools: list[tuple[int, int, int]] = []
    for start, (n_up, n_rows) in enumerate(
        zip(scores["n_up"].tolist(), scores["n_rows"].tolist())
    ):
        while pools and pools[-1][1] * n_rows >= n_up * pools[-1][2]:
            start, prev_n_up, prev_n_rows = pools.pop()
            n_up = n_up + prev_n_up
            n_rows = n_rows + prev_n_rows
        pools.append((start, n_up, n_rows))
    starts, up_counts, row_counts = np.array(pools).T
    pool_lengths = np.diff(starts, append=len(scores))
    min_scores = scores["proba"].to_numpy()[starts]
    return scores.assign(
        pool=min_scores.repeat(pool_lengths),
        calibrated=(up_counts / row_counts).repeat(pool_lengths),
    )


def _pool_by_group(scores: DataFrame, *group_columns: str) -> DataFrame:
    schema = f"{scores.schema.toNullable().toDDL()}, pool double, calibrated double"
    return scores.groupBy(*group_columns).applyInPandas(
        _pool_adjacent_violators, schema
    )


def fit_isotonic(scored: DataFrame) -> DataFrame:
    """Fit isotonic regression per model, returning a non-decreasing `calibrated` value for each distinct score.

    Pooling is order-independent, so a model with many scores is pooled within each segment first, then globally.
    The first stage leaves few pools per segment because their positive rates must all differ.
    """
    columns = ["model_name", "proba", "n_rows", "calibrated"]
    counts = scored.groupBy("model_name", "proba").agg(
        count("*").alias("n_rows"), F.sum("y").alias("n_up")
    )

    def fit_unsegmented(scores: DataFrame) -> DataFrame:
        return _pool_by_group(scores, "model_name").select(*columns)

    def fit_segmented(scores: DataFrame) -> DataFrame:
        local_fits = materialize(
            _pool_by_group(scores, "model_name", SEGMENT).drop("calibrated")
        )
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_up"))
        pools = (
            local_fits.groupBy("model_name", "pool")
            .agg(*sums)
            .withColumnRenamed("pool", "proba")
        )
        global_fits = fit_unsegmented(pools).select(
            "model_name", col("proba").alias("pool"), "calibrated"
        )
        return local_fits.join(global_fits, ["model_name", "pool"]).select(*columns)

    return Series.of(materialize(counts), ["model_name"], "proba").unite(
        fit_unsegmented, fit_segmented
    )


def apply_isotonic(scored: DataFrame, maps: DataFrame) -> DataFrame:
    """Add a `calibrated` column using stored `fit_isotonic` maps. It is null for models without a map.

    Each score takes the value of the nearest fitted score at or below it, or the map's minimum if there is none.
    """
    breakpoints = maps.groupBy("model_name", "calibrated").agg(
        F.min("proba").alias("proba")
    )
    lower_bounds = maps.groupBy("model_name").agg(
        F.min("calibrated").alias("calibrated"), lit(-math.inf).alias("proba")
    )
    distinct_scores = scored.select("model_name", "proba").distinct()
    combined = materialize(
        distinct_scores.unionByName(
            breakpoints.unionByName(lower_bounds), allowMissingColumns=True
        )
    )
    forward_filled = Series.of(combined, ["model_name"], "proba").with_running(
        {"value": max_fold("calibrated")}
    )
    lookup = forward_filled.where(isnull("calibrated")).select(
        "model_name", "proba", col("value").alias("calibrated")
    )
    return scored.join(
        prepare_lookup_table(lookup), ["model_name", "proba"], "left"
    ).select(*scored.columns, "calibrated")
