"""Skew-aware window operations that spread each hot key across multiple tasks.

A plain `Window.partitionBy("symbol")` sends a symbol's entire history to one task, and an index fund can account
for a third of all rows. A `Series` therefore keeps a table in two parts:

* `whole`: keys that fit in one task. They use a plain window, and all steps share one shuffle.
* `split`: hot keys, range-partitioned on the order column into evenly sized segments. Each step runs within a
  segment and reads only what it needs from the others: boundary rows for a rolling window, or one total per
  segment for a running sum.

Both paths produce the same results, so the segment boundaries affect only performance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import zip_longest
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    struct,
)

from wickline.functions.numbers import first_present, last_present
from wickline.operators.lookups import with_bucket_index
from wickline.operators.versions import latest_per_key
from wickline.session import (
    SHUFFLE_PARTITIONS,
    get_int_setting,
    needs_more_partitions,
    repartition_by_size,
    estimate_task_count,
)

SEGMENT = "_segment"
SEGMENT_ROWS_SETTING = "spark.wickline.minSegmentRows"
DEFAULT_SEGMENT_ROWS = 12_500
SEGMENTS_PER_PARTITION = 8
MAX_SEGMENTS = 500_000
HOT_KEY_MIN_SEGMENTS = 4
SAMPLES_PER_SEGMENT = 32

_TOTALS = "_totals"

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Rolling:
    """Columns computed over a bounded window of neighbouring rows.

    `layers` builds the columns for a given window. A layer may reference columns from earlier layers, and names
    that start with an underscore are dropped afterwards. `before` and `after` are the total lookback and lookahead
    across all layers, in rows. `fills` maps each new column to the source column it forward-fills, with unbounded
    lookback. Filled columns are available from the second layer onward.
    """

    layers: Callable[[WindowSpec], Sequence[dict[str, Column]]]
    before: int = 0
    after: int = 0
    fills: Mapping[str, str] = field(default_factory=dict)


class Fold(NamedTuple):
    """A mergeable aggregate of `value`. `combine` merges an earlier partial result with a later one."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_fold(value: Column | str) -> Fold:
    """Return a fold for the sum of the non-null values."""
    return Fold(value, F.sum, lambda left, right: coalesce(left + right, left, right))


def max_fold(value: Column | str) -> Fold:
    """Return a fold for the maximum non-null value."""
    return Fold(value, F.max, greatest)


def first_non_null(value: str, order: str = "ts") -> Fold:
    """Return a fold for the first non-null value of a series sorted by `order`."""
    return Fold(value, partial(first_present, order=order), coalesce)


def last_non_null(value: str, order: str = "ts") -> Fold:
    """Return a fold for the last non-null value of a series sorted by `order`."""
    return Fold(
        value,
        partial(last_present, order=order),
        lambda earlier, later: coalesce(later, earlier),
    )


def repartition_by_segment(df: DataFrame, boundaries: SegmentBoundaries) -> DataFrame:
    """Repartition by key and segment.

    The partition count is fixed, including for downstream joins. Adaptive query execution uses compressed size
    and would otherwise coalesce a hot key's highly compressible rows back into a few tasks.
    """
    return df.repartition(
        _shuffle_partitions(df.sparkSession, boundaries.n_rows),
        *boundaries.keys,
        SEGMENT,
    )


def _shuffle_partitions(spark: SparkSession, n_rows: int) -> int:
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), estimate_task_count(spark, n_rows)
    )


def _segment_rows(spark: SparkSession, n_rows: int) -> int:
    n_segments = min(
        SEGMENTS_PER_PARTITION * _shuffle_partitions(spark, n_rows), MAX_SEGMENTS
    )
    min_rows = get_int_setting(spark, SEGMENT_ROWS_SETTING, DEFAULT_SEGMENT_ROWS)
    return max(min_rows, math.ceil(n_rows / n_segments))


@dataclass(frozen=True)
class SegmentBoundaries:
    """The hot keys and the `order` values at which each is split into segments.

    `hot` has one row per hot key with its sorted boundaries. There is about one boundary per segment, and at most
    MAX_SEGMENTS segments across all keys regardless of data size, so it is safe to broadcast.
    `n_rows`, the row count of the table used for planning, determines the number of tasks. `crowded` indicates that
    a single `order` value has more rows than the target segment size.
    """

    keys: tuple[str, ...]
    order: str
    n_rows: int
    hot: DataFrame | None = None
    most_per_key: int = 0
    crowded: bool = False

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], order: str) -> SegmentBoundaries:
        """Count rows per key and compute boundaries for any hot keys. Reads only the key and order columns."""
        spark, keys = df.sparkSession, tuple(keys)
        n_rows, max_key_rows = (
            df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        n_rows = n_rows or 0
        segment_size = _segment_rows(spark, n_rows)
        if (max_key_rows or 0) <= HOT_KEY_MIN_SEGMENTS * segment_size:
            return cls(keys, order, n_rows)

        # As in Spark's range partitioning, boundaries come from a small sample; every row is still processed.
        samples_per_segment = min(SAMPLES_PER_SEGMENT, segment_size)
        segment_index = floor(
            (row_number().over(Window.partitionBy(*keys).orderBy(order)) - 1)
            / samples_per_segment
        )
        boundary_table = (
            df.select(*keys, order)
            .sample(samples_per_segment / segment_size, seed=0)
            .withColumn("_piece", segment_index)
            .where(col("_piece") > 0)
            .groupBy(*keys, "_piece")
            .agg(F.min(order).alias(order))
            .groupBy(*keys)
            .agg(
                sort_array(collect_set(order)).alias("_cuts"),
                count("*").alias("_pieces"),
            )
            .where(col("_pieces") >= HOT_KEY_MIN_SEGMENTS - 1)
            .toArrow()
        )
        if not boundary_table.num_rows:
            return cls(keys, order, n_rows)
        boundary_counts = [len(boundaries) for boundaries in boundary_table["_cuts"]]
        hot_keys_df = spark.createDataFrame(boundary_table.drop_columns("_pieces"))
        return cls(
            keys,
            order,
            n_rows,
            hot_keys_df,
            max(boundary_counts),
            boundary_counts != boundary_table["_pieces"].to_pylist(),
        )

    def divide(self, df: DataFrame) -> Series:
        """Segment `df` into a series. It need not be the DataFrame the boundaries were planned on."""
        if self.hot is None:
            return Series(self, df, None)
        if self.keys:
            whole = df.join(
                broadcast(self.hot.select(*self.keys)), list(self.keys), "left_anti"
            )
            split = df.join(broadcast(self.hot), list(self.keys))
        else:
            whole = None
            split = df.withColumn("_cuts", self.hot.scalar())
        return Series(
            self,
            whole,
            with_bucket_index(
                split, SEGMENT, self.order, "_cuts", self.most_per_key
            ).drop("_cuts"),
        )


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series per key. `whole` or `split` is None when no key belongs to that part."""

    cuts: SegmentBoundaries
    whole: DataFrame | None
    split: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: str) -> Series:
        """Build a series from `df`, which is scanned once to detect hot keys and so should be cheap to read.

        Rows with the same key and order value cannot be split: pre-aggregate them if there may be very many.
        """
        return SegmentBoundaries.plan(df, keys, order).divide(df)

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify each series."""
        return self.cuts.keys

    @property
    def order(self) -> str:
        """The column that orders each series."""
        return self.cuts.order

    def hot_keys(self) -> list[tuple]:
        """Collect the hot keys to the driver. The result size is bounded by the number of segments."""
        return (
            [] if self.cuts.hot is None else self.cuts.hot.select(*self.keys).collect()
        )

    def rows(self) -> DataFrame:
        """Return all rows as a single DataFrame."""
        return self.unite(lambda whole: whole, lambda split: split.drop(SEGMENT))

    def select(self, *columns: Column | str) -> DataFrame:
        """Return the given columns of all rows as a single DataFrame."""
        return self.rows().select(*columns)

    def by_part(self, transform_whole: Step, transform_split: Step) -> Series:
        """Apply a separate transform to each part. `transform_split` must preserve the SEGMENT column."""
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            split=None if self.split is None else transform_split(self.split),
        )

    def unite(self, transform_whole: Step, transform_split: Step) -> DataFrame:
        """Apply a separate transform to each part and union the results."""
        results = [
            step(part)
            for part, step in (
                (self.whole, transform_whole),
                (self.split, transform_split),
            )
            if part is not None
        ]
        return reduce(lambda left, right: left.unionByName(right), results)

    def condense(self, step: Step) -> DataFrame:
        """Apply an aggregation that groups by key and short ranges of the order column, and return the result.

        Hot keys are repartitioned by segment first, so each task holds only the groups in its own segments.
        """
        return self.unite(
            step, lambda split: step(repartition_by_segment(split, self.cuts))
        )

    def map(self, step: Step) -> Series:
        """Apply a row-wise transform, which must pass through any columns it does not use."""
        return self.by_part(step, step)

    def where(self, condition: Column) -> Series:
        """Filter rows by the condition; subsequent windows see only the matching rows."""
        return self.map(lambda df: df.where(condition))

    def with_columns(self, columns: dict[str, Column]) -> Series:
        """Add or replace columns using row-wise expressions."""
        return self.map(lambda df: df.withColumns(columns))

    def keep(self, *columns: str) -> Series:
        """Select only the key columns, the order column and the given columns."""
        selected_cols = (*self.keys, self.order, *columns)
        return self.by_part(
            lambda whole: whole.select(*selected_cols),
            lambda split: split.select(*selected_cols, SEGMENT),
        )

    def in_tasks(self) -> Series:
        """Repartition `whole` by key, sized by row count. Later per-key steps need no further shuffle."""
        if not self.keys:
            return self
        return self.by_part(
            lambda whole: repartition_by_size(whole, self.cuts.n_rows, *self.keys),
            lambda split: split,
        )

    def latest(self, version: Column) -> Series:
        """Deduplicate by key and order value, keeping the row with the highest `version`.

        In a large table, hot keys are deduplicated per segment so that parallelism scales with the row count. Only
        when the boundaries are `crowded` must duplicates be reduced map-side, before any shuffle.
        """
        # Partitioning the window by the order column lets Spark push later filters on it down to the scan.
        is_last = (
            lead(version)
            .over(Window.partitionBy(*self.keys, self.order).orderBy(version))
            .isNull()
        )

        def deduplicate_by_window(whole: DataFrame) -> DataFrame:
            return (
                whole.withColumn("_is_last", is_last).where("_is_last").drop("_is_last")
            )

        def deduplicate_by_aggregation(split: DataFrame) -> DataFrame:
            if (
                needs_more_partitions(split.sparkSession, self.cuts.n_rows)
                and not self.cuts.crowded
            ):
                split = repartition_by_segment(split, self.cuts)
            return latest_per_key(split, (*self.keys, SEGMENT, self.order), version)

        return self.in_tasks().by_part(
            deduplicate_by_window, deduplicate_by_aggregation
        )

    def with_rolling(self, *features: Rolling) -> Series:
        """Add rolling columns, computing all `features` in shared passes. Order values must be unique per key."""
        fills = {
            name: source
            for feature in features
            for name, source in feature.fills.items()
        }
        lookback = max(f.before for f in features)
        lookahead = max(f.after for f in features)

        def init_fill_columns(df: DataFrame) -> DataFrame:
            # Preserve existing filled values when resuming from an earlier computation.
            return df.withColumns(
                {name: col(fills[name]) for name in fills if name not in df.columns}
            )

        def apply_layers(df: DataFrame, window: WindowSpec) -> DataFrame:
            feature_layers = [
                [_forward_fills(fills, window)],
                *(feature.layers(window) for feature in features),
            ]
            layers = [
                reduce(or_, level)
                for level in zip_longest(*feature_layers, fillvalue={})
            ]
            for layer in layers:
                df = df.withColumns(layer)
            return df.drop(
                *(name for layer in layers for name in layer if name.startswith("_"))
            )

        def transform_split(split: DataFrame) -> DataFrame:
            padded = self._padded(init_fill_columns(split), lookback, lookahead, fills)
            return (
                apply_layers(padded, self._window(SEGMENT)).where("_own").drop("_own")
            )

        return self.by_part(
            lambda whole: apply_layers(init_fill_columns(whole), self._window()),
            transform_split,
        )

    def with_running(
        self,
        folds: dict[str, Fold],
        *,
        within: Sequence[str] = (),
        reverse: bool = False,
    ) -> Series:
        """Add running aggregates up to the current row, ties included, or from the current row onward if `reverse`.

        Aggregates are computed separately for each value of the `within` columns, which must not be null.
        """
        direction = desc if reverse else asc
        group_cols = (*self.keys, *within)

        def build_running_columns(*partition_cols: str) -> dict[str, Column]:
            return _fold_columns(
                folds,
                Window.partitionBy(*partition_cols).orderBy(direction(self.order)),
            )

        def combine_with_prior(name: str, local_agg: Column) -> Column:
            prior_agg = col(_TOTALS)[name]
            return (
                folds[name].combine(local_agg, prior_agg)
                if reverse
                else folds[name].combine(prior_agg, local_agg)
            )

        def transform_split(split: DataFrame) -> DataFrame:
            prior_segments_window = (
                Window.partitionBy(*group_cols)
                .orderBy(direction(SEGMENT))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            combined = {
                name: combine_with_prior(name, local_agg)
                for name, local_agg in build_running_columns(
                    *group_cols, SEGMENT
                ).items()
            }
            return (
                self._with_totals(split, within, folds, prior_segments_window)
                .withColumns(combined)
                .drop(_TOTALS)
            )

        return self.by_part(
            lambda whole: whole.withColumns(build_running_columns(*group_cols)),
            transform_split,
        )

    def with_overall(
        self, folds: dict[str, Fold], *, within: Sequence[str] = ()
    ) -> Series:
        """Add aggregates over each entire series, optionally grouped by the non-null columns in `within`."""
        group_window = Window.partitionBy(*self.keys, *within)

        def transform_split(split: DataFrame) -> DataFrame:
            overall_aggs = {name: col(_TOTALS)[name] for name in folds}
            if within:
                local_aggs = _fold_columns(
                    folds, Window.partitionBy(*self.keys, SEGMENT, *within)
                )
                overall_aggs = {
                    name: coalesce(overall_aggs[name], local_aggs[name])
                    for name in folds
                }
            return (
                self._with_totals(split, within, folds, group_window)
                .withColumns(overall_aggs)
                .drop(_TOTALS)
            )

        return self.by_part(
            lambda whole: whole.withColumns(_fold_columns(folds, group_window)),
            transform_split,
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _with_totals(
        self,
        split: DataFrame,
        within: Sequence[str],
        folds: dict[str, Fold],
        totals_window: WindowSpec,
    ) -> DataFrame:
        """Add the `_TOTALS` struct to each row: its group's folds over the segments in `totals_window`.

        A `within` group contained in a single segment gets null. Each segment then keeps only the few groups that
        cross its boundaries, so the join can reuse the same partitioning by segment as the other steps.
        """
        group_cols = (*self.keys, *within)
        segment_key = [*self.keys, SEGMENT]
        partial_aggs = (
            fold.aggregate(fold.value).alias(name) for name, fold in folds.items()
        )
        totals_struct = struct(
            *(
                fold.aggregate(name).over(totals_window).alias(name)
                for name, fold in folds.items()
            )
        )
        partials = split.groupBy(*group_cols, SEGMENT).agg(
            F.min(self.order).alias(self.order), *partial_aggs
        )
        totals = partials.select(*group_cols, SEGMENT, totals_struct.alias(_TOTALS))
        totals_col = col(_TOTALS)
        if within:
            multi_segment_groups = totals.withColumn(
                "_parts", count("*").over(Window.partitionBy(*group_cols))
            ).where("_parts > 1")
            totals_by_group = map_from_entries(
                collect_list(struct(struct(*within), _TOTALS))
            )
            totals = multi_segment_groups.groupBy(segment_key).agg(
                totals_by_group.alias(_TOTALS)
            )
            totals_col = totals_col[struct(*within)]
        # Spark overestimates the size of the totals and would pick a sort-merge join or even broadcast the hot rows.
        lookup = repartition_by_segment(totals, self.cuts).hint("shuffle_hash")
        return (
            repartition_by_segment(split, self.cuts)
            .join(lookup, segment_key, "left")
            .withColumn(_TOTALS, totals_col)
        )

    def _padded(
        self, split: DataFrame, lookback: int, lookahead: int, fills: Mapping[str, str]
    ) -> DataFrame:
        """Pad each segment with copies of the rows immediately before and after it.

        Only rows near segment boundaries are shuffled by key. Among those, the `lookback` rows preceding a segment
        are exactly the ones preceding it in the full series, even if they span several short segments.
        """
        segment_window = self._window(SEGMENT)
        key_window = self._window()
        lookback = max(lookback, 1)
        segmented_df = repartition_by_segment(split, self.cuts)
        is_near_boundary = (
            lead(self.order, lookback).over(segment_window).isNull()
            | lag(self.order, lookahead).over(segment_window).isNull()
        )
        boundary_df = segmented_df.withColumns(
            _forward_fills(fills, segment_window) | {"_near_end": is_near_boundary}
        ).where("_near_end")
        target_segments = array_except(
            collect_set(SEGMENT).over(key_window.rowsBetween(-lookahead, lookback)),
            array(SEGMENT),
        )
        tagged_df = boundary_df.withColumns(
            _forward_fills(fills, key_window) | {"_readers": target_segments}
        )
        padding_df = repartition_by_segment(
            tagged_df.withColumn(SEGMENT, explode("_readers")).select(
                *segmented_df.columns
            ),
            self.cuts,
        )
        return segmented_df.withColumn("_own", lit(True)).unionByName(
            padding_df.withColumn("_own", lit(False))
        )


def _forward_fills(fills: Mapping[str, str], window: WindowSpec) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {name: last(name, ignorenulls=True).over(running_window) for name in fills}


def _fold_columns(folds: dict[str, Fold], window: WindowSpec) -> dict[str, Column]:
    return {
        name: fold.aggregate(fold.value).over(window) for name, fold in folds.items()
    }
