"""Tokenization with a `tokenizers` vocabulary. Token ids are packed as little-endian unsigned 32-bit integers."""

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Size limit of the word-to-token-ids cache in each Python worker.
CACHE_BYTES = 32 * 2**20

_PROBE_TEXT = (
    "One two  three,\tfour's\n\nFIVE 67 (é) \u0301x. Ærøskøbing, þíþ.,\r\n".encode()
)
# Matches most words: lowercase Latin-1 letters with optional trailing periods and commas.
_PLAIN_WORD_PATTERN = re.compile("([a-zß-öø-ÿ]+)([.,]*)")
# Byte-level vocabularies map space and non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def get_default_vocabulary_path() -> str:
    """Return the path of `DEFAULT_VOCABULARY` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """A caching wrapper around a tokenizer loaded from its JSON definition.

    Lowercase vocabularies that use an end-of-word suffix and drop whitespace encode each word independently. For
    these, the encoder caches token ids per word and passes uncached plain words directly to the tokenizer's model,
    which saves most of the work. A probe text validates this fast path; if the check fails, texts are encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._stop_ids = lru_cache()(
            lambda punctuation: self._whole(punctuation.encode())
        )
        self._known_words = self._known_ids = pa.array([], pa.binary())
        has_word_suffix = bool(getattr(self._model, "end_of_word_suffix", None))
        self._is_wordwise = has_word_suffix and self._by_words([_PROBE_TEXT]) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text, without adding special tokens."""
        return (
            self._by_words(texts)
            if self._is_wordwise
            else list(map(self._whole, texts))
        )

    def _whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def _new_word(self, word: bytes) -> bytes:
        plain_match = _PLAIN_WORD_PATTERN.fullmatch(
            word.decode(errors="replace").lower()
        )
        if not plain_match:
            return self._whole(word)
        letters, punctuation = plain_match.groups()
        byte_level_word = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return _pack_ids(
            [token.id for token in self._model.tokenize(byte_level_word)]
        ) + self._stop_ids(punctuation)

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words. Cache misses are encoded, and cached if they fit `CACHE_BYTES`."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        ids = pa.concat_arrays(
            [
                self._known_ids,
                pa.array(map(self._new_word, new_words.to_numpy(False)), pa.binary()),
            ]
        )
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._looked_up(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()


def broadcast_encoder(
    spark: SparkSession, path: str
) -> Callable[[list[bytes]], list[bytes]]:
    """Wrap `Encoder.encode` for use in tasks. The vocabulary is broadcast, so executors do not need the file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: list[bytes]) -> list[bytes]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        ids = worker_state["encoder"].encode(texts)
        pa.default_memory_pool().release_unused()
        return ids

    return encode
