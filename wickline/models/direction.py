"""The fitted direction classifier, its scoring metadata, and the training logic shared by all model types."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, xxhash64

from wickline.functions.candles import BAR_KEY
from wickline.functions.clock import HOUR, bucket_start
from wickline.operators.metrics import DEFAULT_THRESHOLD, with_signal
from wickline.sources.files import Folder, require_not_superseded
from wickline.sources.scratch import cached, checkpoint_root
from wickline.sources.tables import require_columns

# Training makes many short passes over cached rows, so with too many tasks the scheduling overhead dominates.
MIN_ROWS_PER_TASK = 75_000
MAX_ROWS_PER_TASK = 2_000_000
TARGET_TASKS = 256
DRAW = "draw"
# The features as a plain array, which is much cheaper to build and serialize to Python than an MLlib vector.
FEATURE_ARRAY = "feature_array"
# Sentinel for null features. It is below every real value, so a tree split can isolate the nulls.
MISSING = -1e30

_METADATA_FILE = "description.json"
_ONLY_CLASS = "only_class"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Fits the pipeline stages that map a `features` vector to a probability. Input rows have the bar key, `features`,
# `FEATURE_ARRAY`, `label` and `DRAW` columns.
# A recipe whose result is independent of partitioning and row order sets `needs_layout = False`.
Recipe = Callable[[DataFrame], list[Transformer]]


@dataclass(frozen=True)
class DirectionModel:
    """An MLlib model with its feature columns, decision threshold and the settings used to build its training data."""

    stages: PipelineModel
    features: list[str]
    threshold: float = DEFAULT_THRESHOLD
    settings: dict = field(default_factory=dict)

    @property
    def n_trees(self) -> int:
        """The number of trees, or 0 if the model is not a tree ensemble."""
        return getattr(self.stages.stages[-1], "getNumTrees", 0)

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the up-move probability `proba` and the signal `pred`. Raises ValueError for missing features."""
        require_columns(rows.columns, self.features)
        output = self.stages.transform(rows)
        proba = (
            col(_ONLY_CLASS)
            if _ONLY_CLASS in output.columns
            else vector_to_array(col("probability"))[1]
        )
        return with_signal(
            output.select(*rows.columns, proba.alias("proba")), self.threshold
        )

    def save(self, spark: SparkSession, out_dir: str) -> None:
        """Save the model to a job's output directory. Metadata is written last, so a partial write cannot be loaded."""
        path = f"{out_dir}/model"
        self.stages.write().overwrite().save(path)
        metadata = {
            "features": self.features,
            "threshold": self.threshold,
            "settings": self.settings,
        }
        Folder(spark, path).add_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, spark: SparkSession, out_dir: str) -> DirectionModel:
        """Load the model saved in `out_dir`. Raises ValueError if a later run has superseded it."""
        path = f"{out_dir}/model"
        require_not_superseded(spark, path)
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        return cls(PipelineModel.load(path), **metadata)


def build_assembler(features: Sequence[str]) -> VectorAssembler:
    """Build the stage that assembles feature columns into MLlib's `features` vector."""
    return VectorAssembler(inputCols=list(features), outputCol="features")


def with_random_draw(rows: DataFrame) -> DataFrame:
    """Add `DRAW`, a pseudorandom number from 0 to 1, hashed from the row key so it is deterministic across retries."""
    return rows.withColumn(DRAW, xxhash64(*BAR_KEY) / 2.0**64 + 0.5)


def repartition_by_symbol_hour(rows: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by symbol and hour and add `DRAW`. Partitioning depends only on the data and its size, `n_rows`."""
    n_tasks = max(
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), TARGET_TASKS),
        1,
    )
    return with_random_draw(
        rows.repartition(n_tasks, "symbol", bucket_start("ts", HOUR))
    )


def cache_training_rows(
    rows: DataFrame, columns: Sequence[str], recipe: Recipe | None = None
) -> AbstractContextManager[DataFrame]:
    """Cache the key, `DRAW` and `columns` of materialized rows for repeated fits on subsets of them.

    Rows are shuffled once by symbol and hour, then sorted by `DRAW` within partitions. This mitigates skew from hot
    symbols, and the lag values shared by adjacent rows compress well. The layout depends only on the data, so fits
    are reproducible regardless of input partitioning, core count and task retries.
    If `recipe` sets `needs_layout = False`, rows are read directly from storage without repartitioning or caching.
    """
    if not getattr(recipe, "needs_layout", True):
        return nullcontext(with_random_draw(rows).select(*BAR_KEY, DRAW, *columns))
    return cached(
        repartition_by_symbol_hour(rows, rows.count())
        .sortWithinPartitions(DRAW)
        .select(*BAR_KEY, DRAW, *columns)
    )


def _build_feature_stages(
    features: Sequence[str], nullable_features: Sequence[str]
) -> list[Transformer]:
    aliases = {name: f"filled_{name}" for name in nullable_features}
    assembler = build_assembler([aliases.get(name, name) for name in features])
    fill_sql = "".join(
        f", coalesce(double(`{name}`), {MISSING}D) AS `{alias}`"
        for name, alias in aliases.items()
    )
    return (
        [SQLTransformer(statement=f"SELECT *{fill_sql} FROM __THIS__"), assembler]
        if aliases
        else [assembler]
    )


def fit_laid_out(
    train: DataFrame,
    features: Sequence[str],
    recipe: Recipe,
    threshold: float = DEFAULT_THRESHOLD,
    label: str = "y",
    nullable_features: Sequence[str] = (),
) -> DirectionModel | None:
    """Fit one model across all symbols on rows from `cache_training_rows`. Only `nullable_features` may be null.

    Returns None for empty input. If only one class is present, the model always predicts that class.
    """
    features = list(features)
    (positive_rate,) = train.agg(avg(label)).first()
    if positive_rate is None:
        return None
    if positive_rate in (0, 1):
        constant_stage = SQLTransformer(
            statement=f"SELECT *, {positive_rate}D AS {_ONLY_CLASS} FROM __THIS__"
        )
        return DirectionModel(PipelineModel([constant_stage]), features, threshold)
    # MLlib truncates the lineage of long fits automatically, but only if a checkpoint directory is set.
    checkpoint_root(train.sparkSession)
    target = col(label).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    stages = _build_feature_stages(features, nullable_features)
    array_col = array(
        *(col(f"`{name}`").cast("double") for name in stages[-1].getInputCols())
    ).alias(FEATURE_ARRAY)
    vectors = (
        PipelineModel(stages)
        .transform(train)
        .select(*BAR_KEY, "features", array_col, target, DRAW)
    )
    return DirectionModel(
        PipelineModel([*stages, *recipe(vectors)]), features, threshold
    )


def fit_direction_model(
    train: DataFrame,
    features: Sequence[str],
    recipe: Recipe,
    threshold: float = DEFAULT_THRESHOLD,
    label: str = "y",
) -> DirectionModel | None:
    """Prepare materialized rows with `cache_training_rows` and fit a single model with `fit_laid_out`."""
    with cache_training_rows(train, [*features, label], recipe) as rows:
        return fit_laid_out(rows, features, recipe, threshold, label)
