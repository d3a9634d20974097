"""Feature distribution statistics and feature importance measures."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    floor,
    get,
    lead,
    lit,
    log,
    percentile_approx,
    posexplode,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wickline.functions.numbers import null_if_constant
from wickline.models.direction import (
    DRAW,
    DirectionModel,
    build_assembler,
    with_random_draw,
)
from wickline.operators.lookups import with_bucket_index
from wickline.operators.metrics import roc_auc
from wickline.operators.series import Series, sum_fold
from wickline.session import create_small_dataframe
from wickline.sources.scratch import cached, materialize

COMPONENT_SCHEMA = "component int, eigenvalue double, variance_share double, cumulative_share double, loadings array<double>"
IMPORTANCE_SCHEMA = "feature string, n_test bigint, base_auc double, permuted_auc double, importance double, importance_rank int"
INFORMATION_SCHEMA = "feature string, n_bins int, mutual_information double"
QUANTILE_RANK_ERROR = 0.0005
SHUFFLE_GROUP_ROWS = 1_000


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per feature `value`, with the feature's index in `position`."""
    return rows.select(
        *id_cols,
        posexplode(array(*features).cast("array<double>")).alias("position", "value"),
    )


def _feature_name(features: Sequence[str]) -> Column:
    return get(lit(list(features)), col("position")).alias("feature")


def compute_feature_scales(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean and population standard deviation. Returns no rows for empty input."""
    stddev = coalesce(null_if_constant("value", stddev_pop), lit(0.0)).alias(
        "deviation"
    )
    moments = (
        _unpivot_features(train, features)
        .groupBy("position")
        .agg(avg("value").alias("mean"), stddev)
    )
    return moments.select(_feature_name(features), "mean", "deviation")


def standardize(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """Standardize features using the output of `compute_feature_scales`, which has one row per feature.

    Constant features become 0. Returns no rows if `scales` is empty.
    """
    scaled_cols = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scales.collect()
    }
    return rows.withColumns(scaled_cols) if scaled_cols else rows.limit(0)


def principal_components(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the eigenvalues and eigenvectors of the feature correlation matrix, by descending eigenvalue.

    The matrix is aggregated on the cluster, so only one value per feature pair reaches the driver for decomposition.
    Entries for constant features are zero. Returns no components if all features are constant.
    """
    spark = train.sparkSession
    scales = materialize(compute_feature_scales(train, features))
    varying_features = [scale.feature for scale in scales.collect() if scale.deviation]
    if not varying_features:
        return create_small_dataframe(spark, [], COMPONENT_SCHEMA)
    varying_indices = [features.index(name) for name in varying_features]
    matrix = np.zeros((len(features), len(features)))
    # Standardize first: the variance of one-minute returns can be so small that MLlib treats it as zero.
    with cached(
        build_assembler(varying_features)
        .transform(standardize(train, scales))
        .select("features")
    ) as vectors:
        matrix[np.ix_(varying_indices, varying_indices)] = (
            Correlation.corr(vectors, "features").first()[0].toArray()
        )
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    eigenvalues, loadings = np.maximum(eigenvalues[::-1], 0), eigenvectors.T[::-1]
    variance_ratios = eigenvalues / eigenvalues.sum()
    components = (
        {
            "component": rank + 1,
            "eigenvalue": eigenvalues[rank],
            "variance_share": variance_ratios[rank],
            "cumulative_share": min(variance_ratios[: rank + 1].sum(), 1.0),
            "loadings": vector * np.sign(vector[np.abs(vector).argmax()]),
        }
        for rank, vector in enumerate(loadings)
    )
    return create_small_dataframe(spark, components, COMPONENT_SCHEMA)


def _counts_near_quantiles(
    rows: DataFrame, n_rows: int, features: Sequence[str], n_bins: int, decimals: int
) -> DataFrame:
    """Count classes by feature `position` and rounded `value`, keeping distinct values only near bin boundaries.

    A quantile sketch gives an interval guaranteed to contain each quantile. All values between two intervals fall in
    the same bin, so they are aggregated under their minimum. Only a few percent of the rows then need to be shuffled
    and ranked exactly.
    """
    margin = 2 * QUANTILE_RANK_ERROR + 2 / n_rows
    probabilities = np.clip(
        np.arange(1, n_bins)[:, None] / n_bins + [-margin, margin], 0, 1
    ).ravel()
    directions = np.tile([-1.0, 1.0], n_bins - 1)
    edges = [
        np.maximum.accumulate(
            np.nextafter(quantiles + directions * 2 / 10**decimals, directions * np.inf)
        ).tolist()
        for quantiles in rows.approxQuantile(
            list(features), probabilities.tolist(), QUANTILE_RANK_ERROR
        )
    ]
    with_edges = _unpivot_features(rows, features, "y").withColumn(
        "edges", get(lit(edges), col("position"))
    )
    near_quantile = col("stretch").bitwiseAND(1) == 1
    return (
        with_bucket_index(with_edges, "stretch", "value", "edges", len(probabilities))
        .groupBy(
            "position",
            "stretch",
            when(near_quantile, F.round("value", decimals)).alias("rounded"),
        )
        .agg(
            F.min("value").alias("value"),
            F.sum("y").alias("n_up"),
            F.sum(1 - col("y")).alias("n_down"),
        )
    )


def mutual_information(
    train: DataFrame, features: Sequence[str], n_bins: int = 10, decimals: int = 9
) -> DataFrame:
    """Compute each feature's mutual information with `y`, in nats, using equal-frequency bins based on exact ranks.

    Expects materialized input. Values equal to `decimals` places share a bin, so floating-point noise cannot split
    ties.
    """
    n_rows, n_up = train.agg(count("*"), count_if(col("y") == 1)).first()
    if not n_rows:
        return create_small_dataframe(train.sparkSession, [], INFORMATION_SCHEMA)
    counts = materialize(
        _counts_near_quantiles(train, n_rows, features, n_bins, decimals)
    )
    size = col("n_up") + col("n_down")
    ranked = (
        Series.of(counts, ["position"], "value")
        .with_running({"rank": sum_fold(size)})
        .rows()
    )
    bin_counts = ranked.groupBy(
        "position", floor(n_bins * (col("rank") - size) / n_rows)
    ).agg(F.sum("n_up").alias("n_up"), F.sum("n_down").alias("n_down"))

    def mi_term(joint_count: Column, class_size: int) -> Column:
        lift = try_divide(joint_count / size * n_rows, lit(class_size))
        return coalesce(joint_count * log(lift), lit(0.0))

    mutual_info = F.sum(
        mi_term(col("n_up"), n_up) + mi_term(col("n_down"), n_rows - n_up)
    ) / F.sum(size)
    return bin_counts.groupBy(_feature_name(features)).agg(
        count("*").cast("int").alias("n_bins"), mutual_info.alias("mutual_information")
    )


def approx_percentiles(
    rows: DataFrame, features: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 per `split` and feature in one pass, with at most `rank_error` in relative rank."""
    fractions = lit([percentile / 100 for percentile in range(1, 100)])
    sketches = (
        percentile_approx(col(name).cast("double"), fractions, round(1 / rank_error))
        for name in features
    )
    return (
        rows.groupBy("split")
        .agg(count("*").alias("n_rows"), array(*sketches).alias("sketches"))
        .select("split", "n_rows", posexplode("sketches").alias("position", "values"))
        .select(
            "split",
            "n_rows",
            _feature_name(features),
            posexplode("values").alias("step", "value"),
        )
        .select(
            "split", "feature", (col("step") + 1).alias("percentile"), "n_rows", "value"
        )
    )


def with_permuted_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a `donor` struct with the features of another random row, using each row's features exactly once.

    Rows are randomly assigned to small groups and cyclically shifted by one within each, which avoids a global sort.
    """
    n_rows = rows.count()
    window = Window.partitionBy(
        floor(col(DRAW) * max(n_rows // SHUFFLE_GROUP_ROWS, 1))
    ).orderBy(DRAW)
    values = struct(*features)
    return with_random_draw(rows).withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )


def permutation_importance(model: DirectionModel, test: DataFrame) -> DataFrame:
    """Compute the drop in AUC on materialized `test` rows when each feature is permuted.

    The baseline and all permuted variants are scored in one pass. Returns no rows if `test` has only one class.
    """
    features, base_position = model.features, -1
    variant_position = explode(sequence(lit(base_position), lit(len(features) - 1)))
    permuted_cols = {
        name: when(col("position") == position, col("donor")[name]).otherwise(col(name))
        for position, name in enumerate(features)
    }
    variants = (
        with_permuted_features(test, features)
        .withColumn("position", variant_position)
        .withColumns(permuted_cols)
    )
    auc_rows = {
        row.position: row
        for row in roc_auc(model.score(variants), ["position"]).dropna().collect()
    }
    base = auc_rows.pop(base_position, None)
    ranked = sorted(
        auc_rows.values(),
        key=lambda row: (row.roc_auc - base.roc_auc, features[row.position]),
    )
    importances = (
        {
            "feature": features[row.position],
            "n_test": base.n_up + base.n_down,
            "base_auc": base.roc_auc,
            "permuted_auc": row.roc_auc,
            "importance": base.roc_auc - row.roc_auc,
            "importance_rank": rank,
        }
        for rank, row in enumerate(ranked, start=1)
    )
    return create_small_dataframe(test.sparkSession, importances, IMPORTANCE_SCHEMA)
