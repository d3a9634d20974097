"""Replay historical data through a streaming job, to backfill its output or simulate its behavior.

Rows are written to the landing directories unchanged and in order, one batch at a time. The job is restarted for each
batch, so every replay also exercises checkpoint recovery.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from wickline.sources.feeds import feed_file_name
from wickline.sources.files import Folder
from wickline.streaming.runtime import Job

DEFAULT_BATCHES = 3


def land_rows(rows: DataFrame, landing: str) -> None:
    """Append rows to a landing directory as Parquet files."""
    rows.write.mode("append").parquet(landing)


def land_feeds(feeds: DataFrame, landing: str) -> None:
    """Write stored feeds to a landing directory as their original CSV files, in parallel on the executors."""
    landing_uri = Folder(feeds.sparkSession, landing).uri.replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, landing_path = FileSystem.from_uri(landing_uri)
        for batch in batches:
            for feed in batch.to_pylist():
                with fs.open_output_stream(
                    f"{landing_path}/{feed_file_name(feed['file_id'], feed['symbol'])}"
                ) as file:
                    file.write((feed["content"] or "").encode())
            yield batch.select(["file_id"])

    feeds.select("file_id", "symbol", "content").mapInArrow(
        write_partition, "file_id bigint"
    ).count()


def replay(
    job: Job,
    inputs: Mapping[str, DataFrame],
    order: str,
    n_batches: int = DEFAULT_BATCHES,
    land: Callable[[DataFrame, str], None] = land_rows,
    max_partitions: int | None = None,
) -> None:
    """Replay `inputs`, keyed by landing directory, through `job` in roughly equal batches.

    Batches are split on the `order` column, which must be non-null.
    """
    order_values = reduce(
        lambda left, right: left.union(right),
        (rows.select(order) for rows in inputs.values()),
    )
    (upper_bounds,) = order_values.agg(
        percentile_approx(order, [step / n_batches for step in range(1, n_batches + 1)])
    ).first()
    cumulative_filters = [
        lit(False),
        *(col(order) <= bound for bound in sorted(set(upper_bounds or ()))[:-1]),
        lit(True),
    ]
    for previous_filter, current_filter in pairwise(cumulative_filters):
        for landing, rows in inputs.items():
            land(rows.where(current_filter & ~previous_filter), landing)
        job.run(max_partitions=max_partitions)
