"""Test that packing round-trips token ids exactly and that Karmarkar-Karp matches a reference implementation."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.made_up_corpus import (
    create_documents_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_records
from wickline.llm import packing, tokens
from wickline.llm.packing import (
    Chunk,
    pack_balanced_bins,
    karmarkar_karp_partition,
    pack_batch,
    pack_documents,
    build_training_sequences,
)
from wickline.llm.tokens import Encoder, get_default_vocabulary_path

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
EDGE_CASE_FRAGMENTS = [
    *"aZíÉßΣİ1.,'s   \n\x0b\x1c\xa0\u0301\u2003\u212a",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both_encoders(request) -> tuple[Tokenizer, Encoder]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )
    return tokenizer, Encoder(tokenizer.to_str())


def numbers(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def reference_bin_totals(sizes: list[int], n_bins: int) -> list[int]:
    partitions = [[0] * (n_bins - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda totals: totals[-1] - totals[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    return [total for total in partitions[0] if total]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS)
        | st.characters(max_codepoint=0x17F)
        | st.text(max_size=2)
    )
)
def test_cached_encoder_matches_tokenizer(both_encoders, fragments):
    (tokenizer, encoder), text = both_encoders, "".join(fragments)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert list(map(numbers, encoder.encode([text.encode(), b"", text.encode()]))) == [
        expected,
        [],
        expected,
    ]


def test_encoder_matches_tokenizer_when_cache_is_full(both_encoders, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    (tokenizer, encoder), text = both_encoders, "One " + prose(random.Random(1), 500)
    assert (
        numbers(*encoder.encode([text.encode()]))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("seed", range(20))
def test_karmarkar_karp_matches_reference(seed):
    rng = random.Random(seed)
    sizes = [rng.randrange(1, 10**12) for _ in range(rng.randint(1, 40))]
    n_bins = rng.randint(2, 9)
    totals = np.bincount(karmarkar_karp_partition(sizes, n_bins), sizes)
    assert sorted(totals[totals > 0]) == reference_bin_totals(sizes, n_bins)


def test_bin_count_increases_when_capacity_is_exceeded():
    def get_bin_totals(capacity: int) -> list[int]:
        return sorted(
            sum(8 - i for i in indices)
            for indices in pack_balanced_bins([8, 7, 6, 5, 4], capacity)
        )

    assert (get_bin_totals(16), get_bin_totals(15)) == ([14, 16], [8, 11, 11])


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([0.0, 0.1, 1.0]))
def test_pack_batch_preserves_tokens_and_respects_padding_limit(lengths, max_padding):
    chunks = [
        Chunk(i, 0, length, np.arange(length, dtype="<u4").tobytes())
        for i, length in enumerate(lengths)
    ]
    sequences = pack_batch(chunks, 16, max_padding)
    packed_chunks = [chunk for sequence in sequences for chunk in sequence]
    assert all(
        0 < sum(chunk.length for chunk in sequence) <= 16 for sequence in sequences
    )
    assert all(numbers(chunk.ids)[0] == chunk.start for chunk in packed_chunks)
    packed_tokens = sorted(
        (chunk.doc_id, token) for chunk in packed_chunks for token in numbers(chunk.ids)
    )
    assert packed_tokens == [
        (doc_id, token)
        for doc_id, length in enumerate(lengths)
        for token in range(length)
    ]
    assert 16 * len(sequences) - sum(lengths) <= max(
        15, max_padding * 16 * len(sequences)
    )
    assert max_padding < 1 or len(packed_chunks) == len(chunks)


def test_sequences_round_trip_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_SEQUENCES", 100)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    texts = [
        None,
        "",
        prose(rng, 60_000),
        *(prose(rng, rng.randint(1, 200)) for _ in range(300)),
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, texts)), capacity=256
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(build_training_sequences(chunks_df, 256, pad_id=7))
    }
    chunks_by_doc = groupby(
        collect_records(chunks_df, "doc_id", "start"), lambda chunk: chunk["doc_id"]
    )
    for text, (_, doc_chunks) in zip(texts, chunks_by_doc, strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        ids = []
        for chunk in doc_chunks:
            assert (chunk["start"], chunk["doc_tokens"]) == (len(ids), len(expected))
            ids += numbers(sequences[chunk["sequence_id"]]["ids"])[chunk["offset"] :][
                : chunk["length"]
            ]
        assert ids == expected
    for n_tokens, ids in (
        (row["n_tokens"], numbers(row["ids"])) for row in sequences.values()
    ):
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (256 - n_tokens)
        )
    assert sum(row["n_tokens"] for row in sequences.values()) > 0.98 * 256 * len(
        sequences
    )


def test_packs_all_edge_case_rows_regardless_of_input_order(spark):
    rows = make_edge_case_rows("one two")
    forward_result, reversed_result = (
        collect_records(pack_documents(create_documents_df(spark, input_rows, 1)))
        for input_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result
    assert sorted(chunk["length"] for chunk in forward_result) == [
        1,
        1,
        1,
        1,
        3,
        3,
        3,
        3,
    ]
    assert (
        len(
            numbers(
                build_training_sequences(
                    pack_documents(create_documents_df(spark, rows, 1))
                ).first()["ids"]
            )
        )
        == 16
    )
    assert pack_documents(create_documents_df(spark, [])).count() == 0
