"""Benchmark contamination detection in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window is a sequence of consecutive words, and its fingerprint is the minimum hash of its k-grams. Identical windows
have the same fingerprint and adjacent windows usually share one, so joining on a fraction of all k-grams is guaranteed
to find every shared span at least one window long. Each match is then expanded to its surrounding windows, which are
compared word for word. Hash collisions and short common phrases therefore never produce false positives.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from wickline.llm.corpus import DOC_KEY_COLUMN, document_key, exclude_documents
from wickline.llm.text import (
    TextBlock,
    WordSpans,
    iter_blocks,
    hash_ngrams,
    offsets,
    concat_ranges,
    encode_utf8,
)
from wickline.operators.lookups import prepare_lookup_table
from wickline.sources.scratch import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 6
# Minimum and maximum size of the benchmark fingerprint Bloom filter, in 64-bit blocks (0.5 to 32 MB).
BLOOM_FILTER_SIZE_RANGE = (2**16, 2**22)

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_FINGERPRINT_FIELDS = "n_words bigint, length int, fingerprint bigint, position bigint, context array<string>"

# Takes fingerprints, their window size and the word count of each one's text, and returns a mask of those to keep.
FingerprintFilter = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def winnow(
    word_hashes: np.ndarray, text_indices: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the winnowing fingerprints, the start of each one's first window and the number of windows it covers.

    Windows never cross the text boundaries given by `text_indices`. Ties within a window go to the rightmost hash.
    """
    ngram_size = min(ngram_size, window_size)
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    ngram_hashes = hash_ngrams(word_hashes, ngram_size)
    min_hashes = ngram_hashes[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int16)
    for shift in range(1, window_size - ngram_size + 1):
        candidates = ngram_hashes[shift : shift + n_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int16(shift), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = np.flatnonzero(text_indices[:n_windows] == text_indices[window_size - 1 :])
    change_indices = np.flatnonzero(np.diff(starts + min_offsets[starts], prepend=-1))
    return (
        min_hashes[starts[change_indices]],
        starts[change_indices],
        np.diff(change_indices, append=len(starts)),
    )


def _extract_word_lists(
    block: TextBlock, words: WordSpans, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    boundaries = np.append(
        np.column_stack([words.starts, words.ends]), len(block.units)
    ).astype(np.int32)
    words_and_separators = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(block.units)
    )
    return pa.ListArray.from_arrays(
        offsets(lengths), words_and_separators.take(2 * concat_ranges(starts, lengths))
    )


def _build_bloom_filter(
    fingerprints: DataFrame, n_fingerprints: int
) -> FingerprintFilter:
    """Build and broadcast a Bloom filter of `fingerprints`. Exceeding its capacity only sends more rows to the join."""
    n_blocks = int(np.clip(2 ** n_fingerprints.bit_length(), *BLOOM_FILTER_SIZE_RANGE))
    bitmask = expr(
        "shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(shiftright(fingerprint, 6) & 63))"
    )
    block_masks = fingerprints.groupBy(
        shiftright("fingerprint", 12).bitwiseAND(n_blocks - 1)
    ).agg(bit_or(bitmask))
    blocks = np.zeros(n_blocks, np.int64)
    blocks.put(*(column.to_numpy() for column in block_masks.toArrow().columns))
    broadcast_blocks = fingerprints.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(candidates: np.ndarray, *_: object) -> np.ndarray:
        hashes = candidates.view(np.int64)
        block = broadcast_blocks.value[(hashes >> 12) & (n_blocks - 1)]
        return ((block >> (hashes & 63)) & (block >> ((hashes >> 6) & 63)) & 1).astype(
            bool
        )

    return might_contain


def _compute_fingerprints(
    texts: DataFrame,
    window_sizes: Sequence[int],
    ngram_size: int,
    fingerprint_filter: FingerprintFilter,
) -> DataFrame:
    """Winnow an (id, text) DataFrame once per window size, keeping the fingerprints that pass `fingerprint_filter`.

    `context` holds the words of all windows that a fingerprint covers, starting at `position`. Each text also emits a
    row with a null fingerprint, so the same scan provides `n_words` for every text.
    """
    id_column, id_type = texts.dtypes[0]

    def fingerprint_block(ids: pa.Array, block_texts: list[bytes]) -> pa.Table:
        block = TextBlock.of_bytes([text.lower() for text in block_texts])
        words = block.words(_IS_WORD_BYTE.take(block.units))
        word_hashes = block.hashes(words)
        text_indices = words.texts
        word_counts = pa.table({id_column: ids, "n_words": words.counts})
        tables = []
        for window_size in window_sizes:
            fingerprints, starts, n_windows = winnow(
                word_hashes, text_indices, window_size, ngram_size
            )
            mask = fingerprint_filter(
                fingerprints, window_size, words.counts[text_indices[starts]]
            )
            fingerprints = fingerprints[mask]
            starts = starts[mask]
            n_windows = n_windows[mask]
            columns = dict(
                zip(
                    word_counts.column_names,
                    word_counts.take(text_indices[starts]).columns,
                )
            ) | {
                "length": np.full(len(starts), window_size, np.int32),
                "fingerprint": fingerprints.view(np.int64),
                "position": starts - words.firsts[text_indices[starts]],
                "context": _extract_word_lists(
                    block, words, starts, n_windows + window_size - 1
                ),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(
            [*tables, word_counts], promote_options="default"
        ).combine_chunks()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block_texts in iter_blocks(batch["text"]):
                yield from fingerprint_block(
                    batch[id_column].slice(start, len(block_texts)), block_texts
                ).to_batches()

    return texts.select(id_column, encode_utf8().alias("text")).mapInArrow(
        fingerprint_batches, f"{id_column} {id_type}, {_FINGERPRINT_FIELDS}"
    )


def _explode_windows(fingerprints: DataFrame, id_column: str) -> DataFrame:
    """Explode each fingerprint into one row per window it covers, with the window's text in `words`."""
    exploded = fingerprints.withColumn(
        "shift", explode(sequence(lit(0), size("context") - col("length")))
    )
    words = array_join(F.slice("context", col("shift") + 1, col("length")), " ").alias(
        "words"
    )
    return exploded.select(
        id_column, "length", (col("position") + col("shift")).alias("start"), words
    )


def _find_consecutive_runs(array_column: str) -> Column:
    """Return the runs of consecutive integers in a sorted array as structs of `start` and exclusive `end`."""
    run_starts = F.filter(
        array_column, lambda x, i: ~get(array_column, i - 1).eqNullSafe(x - 1)
    )
    run_ends = F.filter(
        array_column, lambda x, i: ~get(array_column, i + 1).eqNullSafe(x + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in each document that match a window of a benchmark item (`item_id`, `text`).

    An item's windows are all its sequences of `window_size` consecutive words; a shorter item is a single window. A-Z
    are lowercased, and non-alphanumeric ASCII characters separate words. `ngram_size` affects performance only.

    Returns the document key, `doc_id`, `n_words`, `n_hit`, the sorted `item_ids` of the matching items, the matched
    `spans` as word offsets, and `contaminated`. Null and empty texts have no words and never match on either side. Rows
    with the same id and text are deduplicated, even if the id is null. An item with a null id still counts as
    contamination but is omitted from `item_ids`. If the benchmark is empty, no document is contaminated.
    """
    if min(window_size, ngram_size) < 1:
        raise ValueError("Windows and k-grams need at least one word")

    def matches_item_window_size(
        _: np.ndarray, length: int, n_words: np.ndarray
    ) -> np.ndarray:
        return np.minimum(n_words, window_size) == length

    item_fingerprints = _compute_fingerprints(
        benchmark.select("item_id", "text"),
        range(1, window_size + 1),
        ngram_size,
        matches_item_window_size,
    )
    item_fingerprints = materialize(item_fingerprints.dropna(subset="fingerprint"))
    n_fingerprints, window_sizes = item_fingerprints.agg(
        count("*"), collect_set("length")
    ).first()
    bloom_filter = _build_bloom_filter(item_fingerprints, n_fingerprints)
    doc_fingerprints = materialize(
        _compute_fingerprints(
            docs.select(document_key(), "text"),
            window_sizes or [window_size],
            ngram_size,
            bloom_filter,
        )
    )

    join_keys = ["length", "fingerprint"]
    candidates = doc_fingerprints.dropna(subset=join_keys).join(
        prepare_lookup_table(item_fingerprints.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    item_windows = prepare_lookup_table(
        _explode_windows(item_fingerprints, "item_id")
        .select("item_id", "words")
        .distinct(),
        row_weight=4,
    )
    matched_windows = collect_set(struct("start", "length"))
    matched_positions = flatten(
        transform(
            matched_windows,
            lambda hit: sequence(hit["start"], hit["start"] + hit["length"] - 1),
        )
    )
    overlaps = (
        _explode_windows(candidates, DOC_KEY_COLUMN)
        .join(item_windows, "words")
        .groupBy(DOC_KEY_COLUMN)
        .agg(
            sort_array(array_distinct(matched_positions)).alias("hit"),
            sort_array(collect_set("item_id")).alias("ids"),
        )
    )
    word_counts = (
        doc_fingerprints.where(isnull("length"))
        .select(DOC_KEY_COLUMN, "n_words")
        .distinct()
    )
    return word_counts.join(overlaps, DOC_KEY_COLUMN, "left").select(
        DOC_KEY_COLUMN,
        f"{DOC_KEY_COLUMN}.doc_id",
        "n_words",
        coalesce(array_size("hit"), lit(0)).cast("bigint").alias("n_hit"),
        coalesce("ids", array()).alias("item_ids"),
        coalesce(_find_consecutive_runs("hit"), array()).alias("spans"),
        isnotnull("hit").alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that `benchmark_overlap` flags as contaminated, leaving the rest unchanged."""
    return exclude_documents(
        docs, benchmark_overlap(docs, benchmark, window_size).where("contaminated")
    )
