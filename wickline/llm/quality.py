"""Classify document quality with regularised quadratic discriminant analysis (Friedman, 1989) on text statistics.

Good prose falls within a narrow range of each feature, while junk deviates in many directions. One Gaussian per class,
each with its own covariance, captures this where a linear decision boundary cannot.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode_outer

from wickline.llm.corpus import get_binary_labels
from wickline.llm.text import (
    BLOCK_TEXTS,
    TextBlock,
    decode_texts,
    hash_ngrams,
    map_text_blocks,
    sigmoid,
)

THRESHOLD = 0.3
# Sizes are log-transformed and ratios are square-root-transformed to bring both closer to a Gaussian.
SIZE_FEATURES = ("words", "word_length", "line_words")
RATIO_FEATURES = (
    "letters",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "short_words",
    "top_word",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)
N_STATISTICS = len(SIZE_FEATURES) + len(RATIO_FEATURES)
SHORT_WORD_LENGTH = 3
# Added to the repetition ratios' denominators, so a header and footer do not make a short text look repetitive.
SPARE_WORDS, SPARE_LINES = 40, 8

_PUNCTUATION = ".,;:?'\"()-"
_TEXT_BITS = np.uint64(BLOCK_TEXTS.bit_length())


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total hash repeats and the repeats of its most frequent hash, excluding first occurrences."""
    keys = text_indices.astype(np.uint64) << (64 - _TEXT_BITS) | hashes >> _TEXT_BITS
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_text_indices = (unique_keys >> (64 - _TEXT_BITS)).astype(np.int64)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, key_text_indices, counts - 1)
    return np.bincount(key_text_indices, counts - 1, n_texts), max_repeats


def compute_text_statistics(texts: list[bytes]) -> np.ndarray:
    """Return one row of transformed `SIZE_FEATURES` and `RATIO_FEATURES` per text. Empty texts give all zeros."""
    block = TextBlock.of_characters(decode_texts(texts))
    n_texts = len(texts)
    non_space = ~block.test(np.char.isspace)
    words = block.words(non_space)
    lines = block.words(block.units != ord("\n"))
    hashes = block.hashes(words)
    text_indices = words.texts
    n_non_space = block.count(non_space)
    char_counts = {
        "letters": block.count(block.test(np.char.isalpha)),
        "capitals": block.count(block.test(np.char.isupper)),
        "digits": block.count(block.test(np.char.isdigit)),
        "punctuation": block.count(block.among(_PUNCTUATION)),
    }
    char_counts["symbols"] = (
        n_non_space
        - char_counts["letters"]
        - char_counts["digits"]
        - char_counts["punctuation"]
    )
    repeats, top_repeats = _count_repeats(hashes, text_indices, n_texts)
    in_same_text = text_indices[:-2] == text_indices[2:]
    repeat_counts = {
        "top_word": top_repeats,
        "repeated_words": repeats,
        "repeated_trigrams": _count_repeats(
            hash_ngrams(hashes, 3)[in_same_text],
            text_indices[2:][in_same_text],
            n_texts,
        )[0],
    }
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    ratios = (
        {
            name: count / np.maximum(n_non_space, 1)
            for name, count in char_counts.items()
        }
        | {
            "short_words": np.bincount(
                text_indices, words.ends - words.starts <= SHORT_WORD_LENGTH, n_texts
            )
            / n_words
        }
        | {
            name: count / (n_words + SPARE_WORDS)
            for name, count in repeat_counts.items()
        }
        | {
            "repeated_lines": _count_repeats(block.hashes(lines), lines.texts, n_texts)[
                0
            ]
            / (n_lines + SPARE_LINES)
        }
    )
    sizes = {
        "words": words.counts,
        "word_length": n_non_space / n_words,
        "line_words": words.counts / n_lines,
    }
    return np.column_stack(
        [
            *(np.log1p(sizes[name]) for name in SIZE_FEATURES),
            *(np.sqrt(ratios[name]) for name in RATIO_FEATURES),
        ]
    )


class Gaussian(NamedTuple):
    """A class-conditional Gaussian. `whitener` is the covariance's inverse Cholesky factor, precomputed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to an additive constant."""
        # Unlike a matrix product, einsum gives each row the same result regardless of the other rows in the batch.
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitener)
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """The fitted class distributions for junk and good documents."""

    junk: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row from `compute_text_statistics`."""
        return sigmoid(
            self.good.log_density(features) - self.junk.log_density(features)
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is good. Rows are scored independently, and null is treated as empty."""
        return map_text_blocks(
            lambda texts: pa.array(self.probability(compute_text_statistics(texts))),
            "double",
            text,
        )


def aggregate_moment_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum the outer products of (1, features) by `label` and matrix `row`, giving counts, sums and cross-products."""

    def compute_features_with_intercept(texts: list[bytes]) -> pa.Array:
        return pa.array(
            list(np.insert(compute_text_statistics(texts), 0, 1, axis=1)),
            pa.list_(pa.float64()),
        )

    # Compute features before the join to avoid shuffling the text.
    features = docs.select(
        "doc_id",
        map_text_blocks(compute_features_with_intercept, "array<double>", "text").alias(
            "x"
        ),
    )
    # With a non-outer explode, Spark infers a filter on `x` and recomputes it in a second Python worker.
    factors = features.join(labels, "doc_id").select(
        "label", "x", posexplode_outer("x").alias("row", "factor")
    )
    sums = array(
        *(F.sum(col("factor") * col("x")[column]) for column in range(N_STATISTICS + 1))
    )
    return factors.groupBy("label", "row").agg(sums.alias("totals"))


def _collect_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    moments = np.zeros((2, N_STATISTICS + 1, N_STATISTICS + 1))
    for label, row, totals in aggregate_moment_rows(docs, labels).collect():
        moments[label, row] = totals
    return moments


def fit_discriminant(moments: np.ndarray, pooling: float, ridge: float) -> QualityModel:
    """Fit a model from class moments. If either class is empty, it always predicts the smoothed good-class prior."""
    counts = moments[:, 0, 0]
    identity = np.eye(moments.shape[1] - 1)
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(np.zeros(len(identity)), identity, prior)
                for prior in log_priors
            )
        )
    means = moments[:, 0, 1:] / counts[:, None]
    scatters = (
        moments[:, 1:, 1:]
        - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    )
    pooled = scatters.sum(axis=0) / counts.sum()
    covariances = (
        (1 - pooling) * scatters / counts[:, None, None]
        + pooling * pooled
        + ridge * identity
    )
    return QualityModel(
        *map(
            Gaussian, means, np.linalg.inv(np.linalg.cholesky(covariances)), log_priors
        )
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.3,
    ridge: float = 0.003,
) -> QualityModel:
    """Fit on all documents labelled 1 (good) or 0 (junk), collecting only two small matrices to the driver.

    Each class covariance is shrunk towards the pooled covariance with weight `pooling`, and `ridge` is added to its
    diagonal, so the fit is stable with constant features and tiny classes. Rows with a null id or label are ignored,
    and duplicate documents count once per occurrence. With no labelled rows, every text scores 0.5.
    """
    return fit_discriminant(
        _collect_class_moments(docs, get_binary_labels(labels, label_col)),
        pooling,
        ridge,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows whose text scores at least `threshold`."""
    return docs.where(model.score("text") >= threshold)
