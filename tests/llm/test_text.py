"""Test the helpers shared by the corpus operators."""

import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up_corpus import create_documents_df
from tests.support import collect_column, collect_records
from wickline.llm.corpus import in_fold, sample_training_data
from wickline.llm.text import BLOCK_BYTES, BLOCK_TEXTS, TextBlock, iter_blocks


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab é\n𝄞", max_size=12), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    block = TextBlock.of_characters(texts)
    word_spans = block.words(~block.test(np.char.isspace))
    expected = [word for text in texts for word in text.split()]
    assert word_spans.counts.tolist() == [len(text.split()) for text in texts]
    hashes = block.hashes(word_spans).tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_blocks_respect_size_limits_and_preserve_all_texts():
    texts = [b""] * 700 + [b"x" * (2 * BLOCK_BYTES)] + [b"y" * 5000] * 500
    blocks = list(iter_blocks(pa.array(texts)))
    assert [text for _, block in blocks for text in block] == texts
    assert all(texts[start : start + len(block)] == block for start, block in blocks)
    assert all(
        len(block) <= BLOCK_TEXTS and sum(map(len, block[1:])) <= BLOCK_BYTES
        for _, block in blocks
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    docs = create_documents_df(
        spark, [""] * 30 + [{"doc_id": None, "text": ""}]
    ).withColumn("inside", in_fold(2, 4))
    assert collect_column(docs, "inside", "doc_id") == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(30)
    ] + [False]


def test_training_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    rows = (
        [{"text": "t", "lang": "common"}] * 300
        + [{"doc_id": 1000, "text": "t", "lang": "rare"}] * 50
        + ["t"]
    )
    single_partition_sample, multi_partition_sample = (
        collect_records(
            sample_training_data(docs, docs.withColumnRenamed("lang", "label"), 20),
            "label",
            "rank",
        )
        for docs in (
            create_documents_df(spark, rows, 1),
            create_documents_df(spark, rows, 5),
        )
    )
    assert single_partition_sample == multi_partition_sample
    assert [(row["label"], row["weight"]) for row in single_partition_sample] == [
        ("common", 15.0)
    ] * 20 + [("rare", 1.0)]
