"""Test the corpus queries on the sample tables against brute-force results or held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm import test_decontamination, test_neighbours, test_simhash
from tests.support import data_dir, pairwise_auc, side_by_side
from wickline.llm import queries
from wickline.llm.tokens import get_default_vocabulary_path


def sample(table_name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir('sf0.01')}/{table_name}.parquet")
    return pdf.set_index(pdf.columns[0]).sort_index()


def digest(parts) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def started(request, spark):
    def run_query(query) -> pd.DataFrame:
        pdf = query(spark, data_dir("sf0.01")).toArrow().to_pandas()
        return pdf.set_index(pdf.columns[0]).sort_index()

    yield from side_by_side(request, "query", run_query)


@pytest.fixture
def result(started, query) -> pd.DataFrame:
    return started[query].result()


@pytest.mark.parametrize("query", [queries.benchmark_contamination])
def test_contamination_matches_brute_force(result):
    expected = test_decontamination.brute_force_overlap(
        sample("documents")["text"], sample("benchmark")["text"].to_dict()
    )
    assert result.values.tolist() == [
        [
            n_words,
            len(hits),
            len(item_ids),
            digest(sorted(map(str, item_ids))),
            bool(hits),
        ]
        for n_words, hits, item_ids in expected
    ]
    assert result["contaminated"].any()


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_scores_predict_held_out_labels(result, label, fold, n_folds):
    assert list(result["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % n_folds == fold
        for doc_id in sample("documents").index
    ]
    assert result["score"].between(0, 1).all() and list(result["predicted"]) == list(
        result["score"] >= 0.3
    )
    holdout = result[result["held_out"]].join(sample("labels"), how="inner")
    assert (
        pairwise_auc(holdout[label], holdout["score"]) > 0.95
        and (holdout[label] == holdout["predicted"]).mean() > 0.95
    )


@pytest.mark.parametrize("query", [queries.document_languages])
def test_language_accuracy_on_held_out_documents(result):
    assert (result["lang_pred"] == sample("documents")["lang"])[
        result["held_out"]
    ].mean() > 0.98


@pytest.mark.parametrize("query", [queries.nearest_embeddings])
def test_neighbour_recall_for_every_twentieth_vector(result):
    embeddings = np.stack(sample("embeddings")["embedding"])
    neighbours = result.groupby("query_id")["vec_id"].agg(set)
    assert list(neighbours.index) == list(range(0, len(embeddings), 20)) and len(
        result
    ) == 20 * len(neighbours)
    assert (
        np.mean(
            [
                len(
                    ids & set(test_neighbours.brute_force_knn(embeddings, query_id, 20))
                )
                for query_id, ids in neighbours.items()
            ]
        )
        > 19.5
    )


@pytest.mark.parametrize("query", [queries.document_shards])
def test_shards_are_balanced_and_colocate_duplicates(result):
    texts = sample("documents")["text"].str.encode("utf-8")
    assert result[["size", "text_crc32"]].values.tolist() == [
        [len(text) + 1, zlib.crc32(text)] for text in texts
    ]
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.03 * shard_sizes.min()
    )
    assert result.groupby(texts)["shard"].nunique().max() == 1


@pytest.mark.parametrize("query", [queries.packed_pieces])
def test_packed_chunks_match_tokenizer_and_fill_sequences(result):
    tokenizer = Tokenizer.from_file(get_default_vocabulary_path())
    ids = sample("documents")["text"].map(
        lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    )
    assert list(result.groupby("doc_id")["length"].sum()) == list(ids.map(len))
    for chunk in result.itertuples():
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(ids[chunk.Index][chunk.start :][: chunk.length], "<u4")
        )
    sequence_lengths = result.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.985 * 2048


@pytest.mark.parametrize("query", [queries.near_duplicate_groups])
def test_near_duplicate_groups_match_brute_force(result):
    fingerprints = [
        test_simhash.reference_simhash(text) for text in sample("documents")["text"]
    ]
    components = test_simhash.reference_connected_components(
        range(len(fingerprints)), test_simhash.brute_force_edges(fingerprints)
    )
    assert result.values.tolist() == [
        [f"{fingerprint:016x}", components[doc_id]]
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
