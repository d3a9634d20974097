"""Queries that run each operator on the full tables in a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    unhex,
)

from wickline.llm import quality, toxicity
from wickline.llm.corpus import in_fold, read_corpus_table
from wickline.llm.decontamination import benchmark_overlap
from wickline.llm.language import fit_language_model
from wickline.llm.neighbours import build_index, search_index
from wickline.llm.packing import pack_documents
from wickline.llm.secret_scan import BASE_PATTERNS, secret_spans
from wickline.llm.sharding import assign_shards, build_group_edges
from wickline.llm.simhash import find_near_duplicates
from wickline.llm.text import encode_utf8
from wickline.sources.scratch import materialize

# The fold held out from each model's training data, as (fold index, number of folds).
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)
LANGUAGE_HOLDOUT = (2, 4)
QUERY_ID_STEP = 20
N_NEIGHBOURS = 20


def _score_documents(
    docs: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scores = docs.select(
        "doc_id", in_fold(*holdout).alias("held_out"), score.alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one of four folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_toxicity_model(docs, labels.where(~in_fold(*TOXICITY_HOLDOUT)))
    return _score_documents(docs, model.score(), toxicity.THRESHOLD, TOXICITY_HOLDOUT)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language family, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    model = fit_language_model(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict().alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.family",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_ID_STEP == 0)
    return search_index(materialize(build_index(vectors)), queries, N_NEIGHBOURS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, linking identical texts to co-locate them."""
    doc_metadata = materialize(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id",
            (octet_length(encode_utf8()).cast("bigint") + 1).alias("size"),
            crc32(encode_utf8()).alias("text_crc32"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    assignments = assign_shards(
        doc_metadata.drop("digest"), build_group_edges(doc_metadata, "digest")
    )
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by kind, a hash of their spans, and counts of live and example values."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_spans(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        "n_live",
        "n_examples",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    groups = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels.where(~in_fold(*QUALITY_HOLDOUT)))
    return _score_documents(docs, model.score(), quality.THRESHOLD, QUALITY_HOLDOUT)
