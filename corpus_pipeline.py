"""Turn raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`.

Each stage takes the session, the previous stage's output, and the data directory containing the labels and benchmark
tables. Every stage except the last preserves its input columns, regardless of their names. All stages handle null ids
and texts, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from wickline.llm.corpus import in_fold, read_corpus_table
from wickline.llm.decontamination import drop_contaminated
from wickline.llm.packing import pack_documents
from wickline.llm.quality import drop_low_quality, fit_quality_model
from wickline.llm.queries import QUALITY_HOLDOUT
from wickline.llm.secret_scan import redact_secrets
from wickline.llm.simhash import drop_near_duplicates
from wickline.session import get_session
from wickline.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty; without labels, all rows are kept."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~in_fold(*QUALITY_HOLDOUT)
    )
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate each near-duplicate group to one row with the lowest id. Texts without words form one group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with placeholders and update `n_chars` on redacted rows. No rows are dropped."""
    return redact_secrets(docs, length="n_chars" if "n_chars" in docs.columns else None)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents, returning one row per chunk with its token ids and checksum. Null text counts as empty."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each stage's output as Parquet for the next to read."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the packed chunks. The output directory must not already exist."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("out_dir", help="where to write the packed pieces")
    args = parser.parse_args()
    run(get_session(), args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
