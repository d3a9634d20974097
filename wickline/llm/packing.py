"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway partitioning.

Each task packs its own partition in bounded batches. Thousands of chunks balance as well as millions, so batching
does not reduce packing efficiency, and neither texts nor tokens need to be shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from wickline.llm.text import iter_blocks, encode_utf8
from wickline.llm.tokens import ID_BYTES, get_default_vocabulary_path, broadcast_encoder
from wickline.session import arrow_schema

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
MAX_PADDING_RATIO = 0.01
BATCH_SEQUENCES = 2048
CHUNKS_PER_BATCH = 50_000
CHUNK_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary, length bigint, sequence_id bigint, offset bigint"


class Chunk(NamedTuple):
    """A contiguous slice of a document's tokens, beginning at token index `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, length: int) -> Self:
        """Return a slice of up to `length` tokens, beginning at offset `start` in this chunk."""
        return self._replace(
            start=self.start + start,
            ids=self.ids[start * ID_BYTES : (start + length) * ID_BYTES],
        )


def karmarkar_karp_partition(sizes: Sequence[int], n_bins: int) -> np.ndarray:
    """Assign items to at most `n_bins` bins with near-equal totals, and return each item's bin id.

    A bin's id is the index of one of its items. Each item starts as its own partial partition. The two partitions with
    the largest spread are merged, pairing the fullest bins with the emptiest, until one remains. A partition stores
    only its non-empty bins, in a heap ordered by total size.
    """
    parents = np.arange(len(sizes))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        smaller, (_, partition_id, max_total, bins) = sorted(
            (heappop(partitions), heappop(partitions)), key=_count_filled_bins
        )
        incoming = sorted(smaller[-1])
        # Pair bins with empty ones where possible, then merge the smallest bins of the two partitions.
        for i in reversed(range(len(bins) + len(incoming) - n_bins)):
            (total, item), (other_total, other_item) = heappop(bins), incoming[i]
            parents[other_item], incoming[i] = item, (total + other_total, item)
        for entry in incoming:
            heappush(bins, entry)
        max_total = max(max_total, max(incoming)[0])
        min_total = bins[0][0] if len(bins) == n_bins else 0
        heappush(partitions, (min_total - max_total, partition_id, max_total, bins))
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _count_filled_bins(partition: tuple) -> int:
    return len(partition[-1])


def pack_balanced_bins(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Group the indices of `sizes` into balanced bins, adding bins until none exceeds `capacity`."""
    if not sizes:
        return []
    if max(sizes) > capacity:
        raise ValueError(f"A size of {max(sizes)} fits no window of {capacity}")
    n_bins = max(
        math.ceil(sum(sizes) / capacity), sum(2 * size > capacity for size in sizes)
    )
    for attempt in count():
        bin_ids = karmarkar_karp_partition(sizes, n_bins)
        overflow = np.bincount(bin_ids, sizes).max() / capacity - 1
        if overflow <= 0:
            break
        # Add half the bins the overflow suggests. The minimum step grows exponentially in case the overflow stalls.
        n_bins += max(math.ceil(n_bins * overflow / 2), 2 ** (attempt // 3))
    bins: dict[int, list[int]] = {}
    for item, bin_id in enumerate(bin_ids.tolist()):
        bins.setdefault(bin_id, []).append(item)
    return list(bins.values())


def _count_tokens(window: Iterable[Chunk]) -> int:
    return sum(chunk.length for chunk in window)


def pack_batch(
    chunks: Sequence[Chunk], capacity: int, max_padding: float
) -> list[list[Chunk]]:
    """Pack chunks of at most `capacity` tokens into sequences.

    If packing whole chunks gives a padding ratio above `max_padding`, split the shortest sequences to fill the
    largest gaps in the others, as long as this reduces the sequence count.
    """
    short_chunks = [chunk for chunk in chunks if chunk.length < capacity]
    bins = pack_balanced_bins([chunk.length for chunk in short_chunks], capacity)
    sequences = sorted(
        ([short_chunks[i] for i in indices] for indices in bins), key=_count_tokens
    )
    sequences += [[chunk] for chunk in chunks if chunk.length == capacity]

    min_sequences = _count_tokens(chunks) / capacity
    max_sequences = (
        max(math.ceil(min_sequences), math.floor(min_sequences / (1 - max_padding)))
        if max_padding < 1
        else len(sequences)
    )
    n_excess = max(len(sequences) - max_sequences, 0)
    pending, sequences = [
        chunk for sequence in sequences[:n_excess] for chunk in sequence
    ], sequences[n_excess:]
    for sequence in sequences:
        free_space = capacity - _count_tokens(sequence) if pending else 0
        while pending and free_space:
            chunk = pending.pop()
            sequence.append(chunk.part(0, free_space))
            if chunk.length > free_space:
                pending.append(chunk.part(free_space, capacity))
            free_space -= sequence[-1].length
    return sequences


def _iter_chunk_batches(
    documents: Iterable[Chunk], capacity: int
) -> Iterator[list[Chunk]]:
    batch, n_tokens = [], 0
    for document in documents:
        for start in range(0, document.length, capacity):
            batch.append(document.part(start, capacity))
            n_tokens += batch[-1].length
            if n_tokens >= BATCH_SEQUENCES * capacity or len(batch) >= CHUNKS_PER_BATCH:
                yield batch
                batch, n_tokens = [], 0
    if batch:
        yield batch


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
    max_padding: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenise each document with the `tokenizers` file at `vocabulary_path`, append `end_id`, and pack into sequences.

    Returns one row per chunk: `doc_id`, `start` within the document, `doc_tokens`, `ids` as little-endian uint32
    values, `length` in tokens, `sequence_id`, and `offset` within the sequence. Offsets are contiguous; sequence ids
    are not. Documents longer than `capacity` are split, and a few others are split to keep each batch's padding within
    `max_padding` or one sequence. Set `max_padding` to 1 to avoid splitting any document that fits.

    Rows with null or duplicate ids are packed too. Null or empty text becomes the single token `end_id`. Rows are
    sorted within each partition, so task retries are deterministic.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")
    encode = broadcast_encoder(
        docs.sparkSession, vocabulary_path or get_default_vocabulary_path()
    )
    end_bytes, schema = end_id.to_bytes(ID_BYTES, "little"), arrow_schema(CHUNK_SCHEMA)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = None

        def tokenise_documents() -> Iterator[Chunk]:
            nonlocal sequence_ids
            for batch in batches:
                sequence_ids = sequence_ids or count(batch["part"][0].as_py() << 32)
                encoded = (
                    ids + end_bytes
                    for _, texts in iter_blocks(batch["text"], scale=4)
                    for ids in encode(texts)
                )
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                    yield Chunk(doc_id, 0, len(ids) // ID_BYTES, ids)

        for chunks in _iter_chunk_batches(tokenise_documents(), capacity):
            rows = []
            for sequence, sequence_id in zip(
                pack_batch(chunks, capacity, max_padding), sequence_ids
            ):
                offset = 0
                for chunk in sequence:
                    rows.append((*chunk, chunk.length, sequence_id, offset))
                    offset += chunk.length
            yield pa.record_batch(list(zip(*rows)), schema)

    texts = docs.select(
        col("doc_id").cast("bigint"), encode_utf8().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return texts.withColumn("part", spark_partition_id()).mapInArrow(
        pack_partition, CHUNK_SCHEMA
    )


def build_training_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks from `pack_documents` into rows of `sequence_id`, `n_tokens`, chunk `offsets` and `ids`.

    The ids are padded to `capacity` unless the token count is a power of two, which is already a usable length.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    length = (
        when(bit_count(F.sum("length")) == 1, F.sum("length"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(ids, length * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    columns = (
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("offsets"),
        padded.alias("ids"),
    )
    return chunks.groupBy("sequence_id").agg(*columns)
