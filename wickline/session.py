"""Spark session setup for the CLI, and utilities that work with any session."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# These settings do not affect results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default, this type has statistics, so time filters can skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed partitions in joins whose other side is too large to broadcast.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Folds, refresh days and micro-batches repeat wide plans, which should be cheap to build and compiled once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With many lags, whole-stage codegen exceeds the JVM's JIT method size limit, and the fallback is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CONCURRENCY_SETTING = "spark.wickline.concurrentFits"
DEFAULT_CONCURRENCY = 8
CONCURRENT_ROWS_SETTING = "spark.wickline.concurrentFitRows"
DEFAULT_CONCURRENT_ROWS = 50_000_000
TASK_ROWS_SETTING = "spark.wickline.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

_concurrent_jobs = ContextVar("side_by_side", default=1)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master, memory and partition counts come from spark-submit."""
    return (
        SparkSession.builder.appName("wickline")
        .config(map=SESSION_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return a session config value as an integer."""
    return int(spark.conf.get(name, str(default)))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort or group `n_rows` rows with low memory use and no spill."""
    return math.ceil(
        n_rows / get_int_setting(spark, TASK_ROWS_SETTING, DEFAULT_TASK_ROWS)
    )


def needs_more_partitions(spark: SparkSession, n_rows: int) -> bool:
    """Return whether `n_rows` rows need more partitions than Spark's defaults guarantee."""
    default_partitions = min(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    return estimate_task_count(spark, n_rows) > default_partitions


def repartition_by_size(df: DataFrame, n_rows: int, *keys: Column | str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated row count `n_rows`.

    Small tables use Spark's default. For large ones, that default would be capped at the session's shuffle partitions.
    """
    spark = df.sparkSession
    n_tasks = estimate_task_count(spark, n_rows)
    return (
        df.repartition(n_tasks, *keys)
        if needs_more_partitions(spark, n_rows)
        else df.repartition(*keys)
    )


def arrow_schema(schema: str | StructType) -> pa.Schema:
    """Convert a Spark schema to an Arrow schema with UTC timestamps."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as one per fold. Missing fields are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), arrow_schema(schema)), schema
    )


def get_concurrent_job_count() -> int:
    """Return how many `run_concurrently` jobs share the cluster, including the caller, or 1 outside such a job."""
    return _concurrent_jobs.get()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], rows_per_job: int = 0
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that short stages do not leave the cluster idle.

    If each job holds up to `rows_per_job` rows in memory, as a model fit does, concurrency is reduced to fit the row
    budget, down to one job at a time.
    """
    max_jobs_by_memory = get_int_setting(
        spark, CONCURRENT_ROWS_SETTING, DEFAULT_CONCURRENT_ROWS
    ) // max(rows_per_job, 1)
    max_workers = min(
        get_int_setting(spark, CONCURRENCY_SETTING, DEFAULT_CONCURRENCY),
        max(max_jobs_by_memory, 1),
    )
    jobs = list(jobs)
    with ThreadPoolExecutor(
        max_workers,
        initializer=_concurrent_jobs.set,
        initargs=[min(max_workers, len(jobs))],
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
