"""Build training tables of complete, labelled feature rows and split them by time into train and test sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    size,
    unix_micros,
    when,
)
from pyspark.sql.types import NumericType

from wickline.functions.candles import BAR_COLUMNS, BAR_KEY
from wickline.functions.clock import in_regular_hours, from_epoch_micros
from wickline.operators import features
from wickline.operators.bars import DELIVERY_COLUMNS
from wickline.operators.features import DEFAULT_LAGS, LABELS, SEQUENCE_LENGTH
from wickline.operators.liquidity import MIN_MEDIAN_VOLUME, MIN_PRICE, only_liquid
from wickline.operators.series import Series
from wickline.sources.scratch import materialize

DEFAULT_TEST_DAYS = 1.0
SEQUENCES = ("rets", "ranges", "volumes")
# Training tables are by far the largest that a job materializes, so they are worth the stronger compression.
COMPRESSION_OPTIONS = {"compression": "zstd"}
_LAGS = "_lags"


def _build_lag_table(series: Series, lags: int, rth: bool) -> DataFrame:
    filtered = series.where(in_regular_hours()) if rth else series
    feature_series = filtered.with_rolling(
        features.lag_features(lags), features.next_bar_label()
    )
    return feature_series.select(
        *BAR_KEY, *features.lag_names_by_family(lags), *LABELS, "next_ts"
    )


def build_lag_inputs(
    series: Series, lags: int = DEFAULT_LAGS, rth: bool = True
) -> DataFrame:
    """Return the bars with no null lag features, including the label where available.

    `rth` keeps only regular trading hours. That filter is applied first, so lags and labels skip the other hours too.
    """
    return _build_lag_table(series, lags, rth).dropna(
        subset=features.lag_names_by_family(lags)
    )


def build_lag_rows(
    series: Series, lags: int = DEFAULT_LAGS, rth: bool = True
) -> DataFrame:
    """Return the labelled rows of `build_lag_inputs`, for training lag models."""
    return build_lag_inputs(series, lags, rth).where(col("fut_ret").isNotNull())


def build_full_rows(
    series: Series,
    lags: int = DEFAULT_LAGS,
    min_median_volume: float = MIN_MEDIAN_VOLUME,
    min_price: float = MIN_PRICE,
) -> DataFrame:
    """Build all features and the label for liquid symbols across all hours, dropping rows with any null."""
    derived_columns = [*features.feature_table_names(lags), *LABELS]
    extra_columns = [
        name
        for name in series.rows().columns
        if name.lower() not in (*BAR_COLUMNS, *DELIVERY_COLUMNS, *derived_columns)
    ]
    liquid_series = only_liquid(series, min_median_volume, min_price)
    return (
        features.with_all_features(liquid_series, lags)
        .select(*BAR_COLUMNS, *extra_columns, *derived_columns)
        .dropna()
    )


def build_sequence_rows(series: Series, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Return the labelled bars whose previous `length` bars are all complete, with that history as arrays."""
    feature_series = series.with_rolling(
        features.bar_sequences(length), features.next_bar_label()
    )
    is_complete = least(*(size(name) for name in SEQUENCES)) == length
    return feature_series.where(col("fut_ret").isNotNull() & is_complete).select(
        *BAR_KEY, *SEQUENCES, "y"
    )


def numeric_feature_names(df: DataFrame) -> list[str]:
    """Return the default feature names: every numeric column except the labels."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in LABELS
    ]


def materialize_training_rows(df: DataFrame) -> DataFrame:
    """Materialize a training table so that lag values repeated across adjacent rows compress well.

    A value shifts by one lag column with each row. Parquet compresses each column independently, so it can exploit
    this redundancy only if the lags are stored in a single array column with dictionary encoding disabled.
    """
    prefixes = tuple(f"{family}_lag" for family in features.LAG_FAMILIES)
    lag_names = [
        name
        for name, dtype in df.dtypes
        if dtype == "double" and name.startswith(prefixes)
    ]
    if not lag_names:
        return materialize(df, COMPRESSION_OPTIONS)
    columns = {name: col(f"`{name}`") for name in df.columns}
    packed_df = df.withColumn(
        _LAGS, array(*(columns[name] for name in lag_names))
    ).drop(*lag_names)
    materialized_df = materialize(
        packed_df,
        COMPRESSION_OPTIONS
        | {f"parquet.enable.dictionary#{_LAGS}.list.element": "false"},
    )
    columns |= {
        name: col(_LAGS)[position].alias(name)
        for position, name in enumerate(lag_names)
    }
    return materialized_df.select(*columns.values())


def split_name(cutoff: Column) -> Column:
    """Return the `split` column: `train` up to and including the cutoff, `test` after it."""
    return when(col("ts") <= cutoff, "train").otherwise("test").alias("split")


@dataclass(frozen=True)
class Holdout:
    """A time-based train/test split: materialized labelled rows, their feature names and the cutoff timestamp."""

    rows: DataFrame
    features: list[str]
    cutoff: datetime | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_names: Sequence[str],
        test_days: float = DEFAULT_TEST_DAYS,
    ) -> Holdout:
        """Materialize `df` and hold out the `test_days` * 24 hours up to the latest timestamp across all symbols."""
        return cls.of_stored(materialize_training_rows(df), feature_names, test_days)

    @classmethod
    def of_stored(
        cls,
        df: DataFrame,
        feature_names: Sequence[str],
        test_days: float = DEFAULT_TEST_DAYS,
    ) -> Holdout:
        """Like `of`, for a DataFrame that is already materialized or otherwise cheap to rescan."""
        max_ts = from_epoch_micros(df.agg(unix_micros(F.max("ts"))).first()[0])
        return cls(
            df, list(feature_names), max_ts and max_ts - timedelta(days=test_days)
        )

    @property
    def cutoff_column(self) -> Column:
        """The cutoff as a timestamp literal; null when there are no rows."""
        return lit(self.cutoff).cast("timestamp")

    @property
    def train(self) -> DataFrame:
        """The rows up to and including the cutoff."""
        return self.rows.where(col("ts") <= self.cutoff_column)

    @property
    def test(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.where(col("ts") > self.cutoff_column)

    def with_split(self) -> DataFrame:
        """Return all rows with a `split` column of `train` or `test`."""
        return self.rows.select("*", split_name(self.cutoff_column))

    def sizes(self) -> dict[str, int]:
        """Count the train rows, test rows, positive test rows and distinct test symbols."""
        is_test = col("ts") > self.cutoff_column
        counts = self.rows.agg(
            count_if(~is_test).alias("n_train"),
            count_if(is_test).alias("n_test"),
            count_if(is_test & (col("y") == 1)).alias("n_test_up"),
            count_distinct(when(is_test, col("symbol"))).alias("n_test_symbols"),
        )
        return counts.first().asDict()


def build_lag_holdout(
    series: Series,
    lags: int = DEFAULT_LAGS,
    rth: bool = True,
    test_days: float = DEFAULT_TEST_DAYS,
) -> Holdout:
    """Build the lag experiment's holdout from `build_lag_rows`, with the lag columns as the only features."""
    return Holdout.of(
        build_lag_rows(series, lags, rth).drop("next_ts"),
        features.lag_names_by_family(lags),
        test_days,
    )


def build_sequence_holdout(series: Series, length: int = SEQUENCE_LENGTH) -> Holdout:
    """Build the sequence model's holdout from `build_sequence_rows`, stored so overlapping sequences compress well."""
    # Consecutive sequences overlap almost entirely; dictionary encoding would hide that from the compression codec.
    options = COMPRESSION_OPTIONS | {"parquet.enable.dictionary": "false"}
    return Holdout.of_stored(
        materialize(build_sequence_rows(series, length), options), SEQUENCES
    )


def build_labelled_lags(series: Series, lags: int, rth: bool) -> DataFrame:
    """Return the labelled bars with `lags` nullable lags: a superset of `build_lag_rows` for any smaller lag count."""
    return _build_lag_table(series, lags, rth).drop("next_ts").dropna(subset="fut_ret")


def build_full_holdout(
    series: Series,
    lags: int = DEFAULT_LAGS,
    test_days: float = DEFAULT_TEST_DAYS,
    min_median_volume: float = MIN_MEDIAN_VOLUME,
    min_price: float = MIN_PRICE,
) -> Holdout:
    """Build the full experiment's holdout from `build_full_rows`, with raw and extra numeric columns as features too.

    Ratios compress poorly, so those derived from a row's own prices are recomputed on read instead of stored.
    """
    df = build_full_rows(series, lags, min_median_volume, min_price)
    ratios = features.bar_price_ratios()
    materialized_df = materialize_training_rows(df.drop(*ratios)).withColumns(ratios)
    return Holdout.of_stored(
        materialized_df.select(*(f"`{name}`" for name in df.columns)),
        numeric_feature_names(df),
        test_days,
    )
