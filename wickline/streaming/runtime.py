"""Shared streaming utilities: file sources, query execution and idempotent micro-batch writes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from wickline.functions.clock import format_utc_hour
from wickline.session import SHUFFLE_PARTITIONS, create_small_dataframe
from wickline.sources.feeds import to_feed_table
from wickline.sources.files import Folder

_start_lock = Lock()


@dataclass(frozen=True)
class Job:
    """A group of related streaming queries that are started and stopped together."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]

    def run(
        self, interval_seconds: float | None = None, max_partitions: int | None = None
    ) -> None:
        """Process all available data and return, or trigger every `interval_seconds`, if set, until a query fails.

        Spark does not coalesce small streaming partitions and writes state files for each one in every batch, so a
        low-volume stream runs much faster with `max_partitions` below the session's shuffle partition count.
        """
        trigger = (
            {"processingTime": f"{interval_seconds} seconds"}
            if interval_seconds
            else {"availableNow": True}
        )
        queries = []
        try:
            with (
                self._with_at_most(max_partitions) if max_partitions else nullcontext()
            ):
                for writer in self.writers:
                    queries.append(writer.trigger(**trigger).start())
            # Poll each query with a timeout so that any failure is raised while the others are still running.
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    @contextmanager
    def _with_at_most(self, max_partitions: int) -> Iterator[None]:
        """Temporarily cap the session's shuffle partitions. Queries copy the config at startup, so keep the cap."""
        with _start_lock:
            original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS)
            self.spark.conf.set(
                SHUFFLE_PARTITIONS, min(max_partitions, int(original_partitions))
            )
            try:
                yield
            finally:
                self.spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def _build_stream_reader(
    spark: SparkSession, landing_dir: str, max_files: int | None
) -> DataStreamReader:
    Folder(spark, landing_dir).create()
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def read_table_stream(
    spark: SparkSession, landing_dir: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Read the Parquet files in a landing directory as a stream.

    With `max_files`, a backlog is processed that many files per batch, oldest first. Order-dependent jobs then
    require the data to be ordered across individual files, not just across multi-file deliveries.
    """
    return (
        _build_stream_reader(spark, landing_dir, max_files)
        .schema(schema)
        .parquet(landing_dir)
    )


def read_feed_stream(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream feed files from a landing directory, with one row per file and at most `max_files` per batch."""
    return to_feed_table(
        _build_stream_reader(spark, landing_dir, max_files).text(
            landing_dir, wholetext=True
        )
    )


def build_foreach_batch_job(
    stream: DataFrame, out_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> Job:
    """Build a job that calls `process_batch` on every micro-batch. The last batch may be replayed on restart."""
    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    return Job(stream.sparkSession, [writer.foreachBatch(process_batch)])


def append_batch(df: DataFrame, out_dir: str, table_name: str, batch_id: int) -> None:
    """Append a batch to a table idempotently. Each batch has its own partition, which is overwritten on replay."""
    df.write.mode("overwrite").parquet(f"{out_dir}/{table_name}/batch={batch_id}")


def read_appended(
    spark: SparkSession, out_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Read all rows that a streaming job has appended to a table so far."""
    if not Folder(spark, out_dir).has(table_name):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(f"{out_dir}/{table_name}").drop("batch")


@dataclass(frozen=True)
class HourPartitionedLog:
    """An append-only log of micro-batch rows, partitioned by the hour of `ts` for selective lookups."""

    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Each batch has its own partition within an hour, which is overwritten on replay."""
        log_df = df.withColumns(
            {"hour": format_utc_hour("ts"), "batch": lit(batch_id)}
        ).hint("rebalance", "hour")
        writer = log_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("hour", "batch").parquet(self.path)

    def read_before(
        self, spark: SparkSession, batch_id: int, hours: Iterable[str]
    ) -> DataFrame:
        """Read rows from batches before `batch_id` for the given `hours`, as formatted by `format_utc_hour`."""
        folder = Folder(spark, self.path)
        paths = [
            f"{self.path}/hour={hour}" for hour in hours if folder.has(f"hour={hour}")
        ]
        if not paths:
            return create_small_dataframe(spark, [], self.schema)
        log_df = (
            spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        )
        return log_df.where(col("batch") < batch_id).drop("hour", "batch")


@dataclass(frozen=True)
class BatchStateStore:
    """Parquet-backed state passed from one micro-batch to the next.

    Keyed streaming state would send all of a hot symbol's new rows to one task. This state is instead combined with
    the next batch as a table, so the batch operators and their skew handling apply. Writes alternate between two
    directories: a batch never overwrites the one it reads, so it sees the same state on replay.
    """

    out_dir: str
    schema: str

    def _folder(self, batch_id: int) -> str:
        return f"{self.out_dir}/carry/{'odd' if batch_id & 1 else 'even'}"

    def received_by(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state written by the batch before `batch_id`."""
        if batch_id == 0:
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def hand_on(self, state_df: DataFrame, batch_id: int) -> None:
        """Write the state for the batch after `batch_id` to read."""
        state_df.write.mode("overwrite").parquet(self._folder(batch_id))
