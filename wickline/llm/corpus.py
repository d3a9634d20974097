"""Corpus table loading, document keys and training data sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    crc32,
    greatest,
    lit,
    row_number,
    struct,
    xxhash64,
)

from wickline.operators.lookups import prepare_lookup_table
from wickline.sources.scratch import materialize
from wickline.sources.tables import table_path

DOC_KEY_COLUMN = "doc_key"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `benchmark` or `embeddings` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def document_key() -> Column:
    """Build a composite key of id and text hash that identifies documents even when ids are null or duplicated."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias(DOC_KEY_COLUMN)


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose document key is not in `excluded_docs`."""
    key_column = get_unique_column_name(docs, DOC_KEY_COLUMN)
    return docs.join(
        prepare_lookup_table(
            excluded_docs.select(col(DOC_KEY_COLUMN).alias(key_column))
        ),
        document_key() == col(key_column),
        "left_anti",
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row belongs to `fold`. Folds are assigned by the CRC32 of the id string modulo `n_folds`."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def get_binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `doc_id` and `label` row per document labelled 0 or 1. Conflicting labels resolve to 1."""
    binary_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).where(col("label").isin(0, 1))
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Materialize a stratified sample (`doc_id`, `text`, `label`) of at most `max_per_label` documents per label.

    Sampling uses a hash of the id, so it is deterministic. `rank` is the sampling order within each label, and
    `weight` is the number of labelled documents that each sampled document represents.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = prepare_lookup_table(
        valid_labels.groupBy("label").agg(count_distinct("doc_id").alias("size"))
    )
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    # Downsample first so the window sorts only about twice the target row count, however frequent a label is.
    sampled_ids = (
        valid_labels.join(label_counts, "label")
        .where(uniform_hash * col("size") <= 2 * max_per_label)
        .distinct()
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
            ),
        )
        .where(col("rank") <= max_per_label)
        .select(
            "doc_id",
            "label",
            "rank",
            greatest(col("size") / max_per_label, lit(1.0)).alias("weight"),
        )
    )
    sampled_docs = docs.select("doc_id", "text").join(
        prepare_lookup_table(sampled_ids), "doc_id"
    )
    return materialize(
        sampled_docs.groupBy(*sampled_ids.columns).agg(F.max("text").alias("text"))
    )
