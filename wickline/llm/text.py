"""Vectorized helpers for processing blocks of texts inside a Spark task."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

BLOCK_BYTES = 2**20
BLOCK_TEXTS = 512

_HASH_BASE = 0x9E3779B97F4A7C15


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def decode_texts(texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def iter_blocks(texts: pa.Array, scale: int = 1) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start index, block) pairs of consecutive texts. `scale` multiplies the default block size limits."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_index = np.searchsorted(
            end_offsets, end_offsets[start] + scale * BLOCK_BYTES
        )
        block = texts[
            start : min(byte_limit_index, start + scale * BLOCK_TEXTS)
        ].to_pylist()
        yield start, block
        start += len(block)


def map_text_blocks(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply `func` to blocks of texts in an Arrow UDF. It must return one `return_type` value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for _, block in iter_blocks(texts)])

    return arrow_udf(process_batch, return_type)(encode_utf8(text))


class WordSpans(NamedTuple):
    """Word start and end offsets in a block. `firsts` holds each text's first word index, then the total word count."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return lengths_to_run_ids(self.counts)


class TextBlock(NamedTuple):
    """Newline-terminated texts concatenated into one array of bytes or code points, with their offsets."""

    units: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> Self:
        """Build a block whose units are bytes."""
        return cls(
            np.frombuffer(b"\n".join([*texts, b""]), np.uint8),
            offsets([len(text) + 1 for text in texts]),
        )

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> Self:
        """Build a block whose units are code points."""
        return cls(
            to_code_points("\n".join([*texts, ""])),
            offsets([len(text) + 1 for text in texts]),
        )

    def test(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Evaluate a predicate such as `np.char.isalpha` on every character using a lookup table."""
        characters = np.arange(
            int(self.units.max(initial=0)) + 1, dtype=np.uint32
        ).view("U1")
        return predicate(characters).take(self.units)

    def among(self, characters: str) -> np.ndarray:
        """Return a boolean mask of the units that are in `characters`."""
        return self.test(lambda table: np.isin(table, list(characters)))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the true values of `mask` in each text, including its trailing newline."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)

    def words(self, word_mask: np.ndarray) -> WordSpans:
        """Return the spans of maximal runs of true values in `word_mask`, which must be false at newlines."""
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        return WordSpans(
            boundaries[::2],
            boundaries[1::2],
            np.searchsorted(boundaries[::2], self.bounds),
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a position-independent 64-bit polynomial hash of each word."""
        n_units = len(self.units)
        powers = np.cumprod(np.broadcast_to(np.uint64(_HASH_BASE), n_units + 1))
        prefix_sums = np.zeros(n_units + 1, np.uint64)
        np.cumsum(self.units * powers[:-1], out=prefix_sums[1:])
        aligned = (prefix_sums[words.ends] - prefix_sums[words.starts]) * powers[
            n_units - words.starts
        ]
        return mix_hashes(aligned * np.uint64(pow(_HASH_BASE, -n_units, 2**64)))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche mix to 64-bit hashes so that each bit depends on the others."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return mixed ^ (mixed >> np.uint64(29))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` consecutive values. The result is indexed by start position."""
    n_grams = max(len(hashes) - length + 1, 0)
    ngram_hashes = np.full(n_grams, length, np.uint64)
    for shift in range(length):
        ngram_hashes *= np.uint64(_HASH_BASE)
        ngram_hashes += hashes[shift : shift + n_grams]
    return mix_hashes(ngram_hashes)


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
