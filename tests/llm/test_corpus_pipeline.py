"""End-to-end pipeline tests on a small corpus. The texts, junk documents and credential are all synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.made_up_corpus import (
    create_documents_df,
    create_labels_df,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_records
from wickline.llm.tokens import get_default_vocabulary_path
from wickline.session import create_small_dataframe
from wickline.sources.scratch import materialize

N_GOOD, N_JUNK = 60, 15
COPY, NEAR_COPY, LEAKED, WITH_SECRET, UNLABELLED_JUNK = range(
    N_GOOD + N_JUNK, N_GOOD + N_JUNK + 5
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    item_text = prose(rng, 30)
    good_texts = [prose(rng, rng.randint(200, 900)) for _ in range(N_GOOD)]
    junk_texts = [f"BUY{i}!!! " * 200 for i in range(N_JUNK + 1)]
    injected_texts = [
        good_texts[0],
        f"{good_texts[1]} More.",
        f"{prose(rng, 300)} {item_text}",
        f"{prose(rng, 500)} token=q7w9z3x5k1j8",
    ]
    tables = {
        "documents": create_documents_df(
            spark, [*good_texts, *junk_texts[1:], *injected_texts, junk_texts[0]]
        ),
        "labels": create_labels_df(spark, "quality", [1] * N_GOOD + [0] * N_JUNK),
        "benchmark": create_small_dataframe(
            spark, [{"item_id": 1, "text": item_text}], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packed_output_reflects_every_stage(spark, folder):
    chunks = collect_records(corpus_pipeline.run(spark, folder), "doc_id", "start")
    assert {chunk["doc_id"] for chunk in chunks} == {*range(N_GOOD), WITH_SECRET}
    ids = np.frombuffer(
        b"".join(chunk["ids"] for chunk in chunks if chunk["doc_id"] == WITH_SECRET),
        "<u4",
    ).tolist()
    expected_suffix = [
        *Tokenizer.from_file(get_default_vocabulary_path())
        .encode("token=[SECRET]")
        .ids,
        1,
    ]
    assert ids[-len(expected_suffix) :] == expected_suffix


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows("a text"), []], ids=["odd rows", "no rows"]
)
def test_stages_preserve_input_schema(spark, folder, rows):
    docs = input_df = with_conflicting_columns(create_documents_df(spark, rows))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    assert pack(spark, docs, folder).count() == docs.count() == (3 if rows else 0)
