"""Scratch storage in the cluster's shared checkpoint directory, where it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wickline.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="wickline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up on application exit."""
    root = checkpoint_root(spark)
    if root not in _run_folders:
        _run_folders[root] = Folder(spark, root).create_private_child("wickline")
    return f"{_run_folders[root]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to a scratch table, with any extra Parquet `options`, and read it back.

    This truncates the lineage and survives executor loss. Later passes read only the columns they need.
    """
    path = scratch_path(rows.sparkSession, "table")
    # Most scratch columns are high-cardinality ratios, for which dictionary encoding is wasted work.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    rows.write.options(**encoding_options, **(options or {})).parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_and_release(previous_table: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize the next iteration's `rows`, then delete `previous_table`, which must come from `materialize`."""
    table = materialize(rows)
    Folder(previous_table.sparkSession, _table_paths.pop(previous_table)).remove()
    return table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
