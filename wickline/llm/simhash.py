"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
)

from wickline.llm.corpus import (
    DOC_KEY_COLUMN,
    document_key,
    get_unique_column_name,
    exclude_documents,
)
from wickline.llm.gray_index import find_spanning_edges
from wickline.llm.text import map_text_blocks
from wickline.operators.components import connected_components
from wickline.operators.lookups import broadcast_if_small, prepare_lookup_table
from wickline.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of a text's shingles, including duplicates.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with fewer than `shingle_words` words
    forms a single shingle. Null texts and texts without words get the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return map_text_blocks(
        lambda texts: pa.array(
            [_compute_fingerprint(t, shingle_words) for t in texts], pa.int64()
        ),
        "bigint",
        text,
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints within Hamming distance `max_distance`.

    Returns one row per row of `docs` with its key, `doc_id`, `fingerprint`, `component_id` (the component's minimum
    id) and `is_first` (true for one document per component). Null and empty texts share the fingerprint 0 and are
    matched like any other. Null ids sort last, so `component_id` is null only if all ids in the component are null.
    The search is exact. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    fingerprints = materialize(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = struct(
        isnull(f"{DOC_KEY_COLUMN}.doc_id").alias("lacks_id"), DOC_KEY_COLUMN
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )

    components = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    members = components.select(
        explode(array("node", "other")).alias("fingerprint"),
        col("other").alias("group"),
    )
    duplicates = materialize(
        distinct_fingerprints.join(
            prepare_lookup_table(members.distinct()), "fingerprint", "left"
        )
        .where(isnotnull("group") | (col("n_rows") > 1))
        .select("fingerprint", coalesce("group", "fingerprint").alias("group"), "first")
    )
    canonical_keys = prepare_lookup_table(
        duplicates.groupBy("group").agg(F.min("first")[DOC_KEY_COLUMN].alias("leader"))
    )
    canonical_lookup = broadcast_if_small(
        materialize(
            duplicates.join(canonical_keys, "group").select("fingerprint", "leader")
        )
    )

    canonical_key = coalesce("leader", DOC_KEY_COLUMN)
    return fingerprints.join(canonical_lookup, "fingerprint", "left").select(
        DOC_KEY_COLUMN,
        f"{DOC_KEY_COLUMN}.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col(DOC_KEY_COLUMN)).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified copy of the row with the minimum id in each `find_near_duplicates` component."""
    key_counts = (
        find_near_duplicates(docs, shingle_words, max_distance)
        .groupBy(DOC_KEY_COLUMN, "is_first")
        .count()
    )
    duplicates = materialize(key_counts.where(~col("is_first") | (col("count") > 1)))
    unique_docs = exclude_documents(docs, duplicates)
    repeated_keys = duplicates.where("is_first").select(DOC_KEY_COLUMN)
    if repeated_keys.isEmpty():
        return unique_docs
    join_key = get_unique_column_name(docs, DOC_KEY_COLUMN)
    repeated_docs = docs.join(
        broadcast_if_small(repeated_keys.toDF(join_key)),
        document_key() == col(join_key),
    )
    return unique_docs.union(repeated_docs.dropDuplicates([join_key]).drop(join_key))
