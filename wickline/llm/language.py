"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use voting among one-vs-one linear support vector machines (SVMs) over hashed character n-grams. The SVM for
two closely related languages is trained on only that pair, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from wickline.llm.corpus import sample_training_data
from wickline.llm.text import (
    TextBlock,
    decode_texts,
    lengths_to_run_ids,
    map_text_blocks,
    sigmoid,
)
from wickline.session import create_small_dataframe

UNDETERMINED = "und"
# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"),
}
MAX_LANGUAGES = 100
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 12
# Each training text is augmented with an excerpt of up to this many words, so the model also handles very short texts.
EXCERPT_WORDS = 6

_N_FEATURES = 2**FEATURE_BITS
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MARGIN_TO_LOG_ODDS = 4.0


def extract_ngram_features(texts: Sequence[str]) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies: a unit vector, or zeros if it has no letters."""
    block = TextBlock.of_characters([f" {text.lower()}" for text in texts])
    is_letter = block.test(np.char.isalpha)
    letters = np.where(is_letter, block.units, np.uint32(ord(" ")))
    row_offsets = lengths_to_run_ids(np.diff(block.bounds)) * _N_FEATURES
    hashes = np.zeros(len(letters) + 1, np.uint32)
    has_letter = np.zeros(len(letters) + 1, bool)
    counts = np.zeros(len(texts) * _N_FEATURES, np.int64)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ letters[shift:]
        ) * _NGRAM_HASH_MULTIPLIER
        has_letter = has_letter[:-1] | is_letter[shift:]
        is_valid = has_letter & (row_offsets[shift:] == row_offsets[: len(hashes)])
        counts += np.bincount(
            (row_offsets[shift:] + (hashes >> (32 - FEATURE_BITS)))[is_valid],
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 20
) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss, using dual coordinate descent (Hsieh et al., 2008).

    `labels` are 1 or -1. Class weights are balanced, so both classes contribute equally regardless of their row counts.
    """
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    regularization = class_sizes / (cost * len(labels))
    step_sizes = 1 / (np.einsum("ij,ij->i", features, features) + regularization)
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (features[row] @ weights)
                - 1
                + regularization[row] * duals[row]
            )
            if delta := max(-gradient * step_sizes[row], -duals[row]):
                duals[row] += delta
                weights += np.float32(delta * labels[row]) * features[row]
    return weights


class OneVsOneClassifier(NamedTuple):
    """Class labels and one weight vector per class pair. A positive margin favours the first class of the pair."""

    rivals: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted class index and a confidence derived from that class's minimum margin.

        The class with the most votes is predicted, with ties broken by the largest minimum margin.
        """
        margins = np.full((len(features), len(self.rivals), len(self.rivals)), np.inf)
        first, second = np.triu_indices(len(self.rivals), 1)
        margins[:, first, second] = np.einsum("ij,kj->ik", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(_MARGIN_TO_LOG_ODDS * margins.min(axis=2))
        predictions = (2 * (margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier and one language classifier per family, in the order of the family labels."""

    families: OneVsOneClassifier
    members: tuple[OneVsOneClassifier, ...]

    def identify(self, texts: list[bytes]) -> pa.Array:
        """Predict the `family`, `lang` and `score` of each text in a block."""
        features = extract_ngram_features(decode_texts(texts))
        labels = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.members:
            valid_rows = np.flatnonzero(features.any(axis=1))
            families, scores[valid_rows] = self.families.decide(features[valid_rows])
            for family in np.unique(families):
                rows = valid_rows[families == family]
                classifier = self.members[family]
                languages, confidence = classifier.decide(features[rows])
                labels[0, rows] = self.families.rivals[family]
                labels[1, rows] = np.array(classifier.rivals, object)[languages]
                scores[rows] *= confidence
        return pa.StructArray.from_arrays(
            [*labels, scores], ["family", "lang", "score"]
        )

    def predict(self, text: Column | str = "text") -> Column:
        """Return a struct column of `family`, `lang` and a `score` from 0 to 1, computed independently for each text.

        A text that is null or has no letters is labelled `und` with a score of 0.
        """
        return map_text_blocks(
            self.identify, "struct<family: string, lang: string, score: double>", text
        )


def _extract_training_features(texts: list[bytes]) -> pa.Array:
    """Return the serialized features of each full text and of a short excerpt from its middle."""
    full_texts = decode_texts(texts)
    middle_words = (
        words[len(words) // 2 :][: 1 + len(words) % EXCERPT_WORDS]
        for words in map(str.split, full_texts)
    )
    excerpts = [" ".join(words) for words in middle_words]
    pairs = np.stack(
        [extract_ngram_features(full_texts), extract_ngram_features(excerpts)], axis=1
    ).astype(np.float16)
    return pa.array([pair.tobytes() for pair in pairs], pa.binary())


def _fit_pairwise_classifiers(
    sample: DataFrame, class_pairs: Sequence[Sequence[Sequence[str]]], per_class: int
) -> np.ndarray:
    """Fit one weight vector per pair of language groups. Each pair is trained independently on its own subset of rows."""

    def fit_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
        features = np.frombuffer(
            b"".join(rows["features"].to_pylist()), np.float16
        ).reshape(-1, _N_FEATURES)
        weights = fit_svm(
            features.astype(np.float32), rows["side"].to_numpy().repeat(2)
        )
        return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})

    assignments = (
        {
            "duel": pair_id,
            "side": sign,
            "label": language,
            "quota": max(per_class // len(group), 1),
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    )
    # Safe to broadcast: there are fewer than MAX_LANGUAGES ** 2 assignments.
    assignments_df = broadcast(
        create_small_dataframe(
            sample.sparkSession,
            assignments,
            "duel int, side int, label string, quota int",
        )
    )
    features_df = sample.select(
        "label",
        "rank",
        map_text_blocks(_extract_training_features, "binary", "text").alias("features"),
    )
    training_df = features_df.join(assignments_df, "label").where(
        col("rank") <= col("quota")
    )
    weights = np.zeros((len(class_pairs), _N_FEATURES))
    for pair_id, weight_bytes in (
        training_df.groupBy("duel")
        .applyInArrow(fit_pair, "duel int, weights binary")
        .collect()
    ):
        weights[pair_id] = np.frombuffer(weight_bytes, np.float32)
    return weights


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language: int = 1000,
) -> LanguageModel:
    """Train a model on at most `per_language` documents for each language in `label_col`.

    Rows with a null id or language are ignored, and duplicate ids count once. A model trained on a single language
    predicts it for every text containing a letter; one trained on no languages always predicts `und`. Raises
    ValueError if there are more than `MAX_LANGUAGES` languages.
    """
    sample = sample_training_data(
        docs, docs.select("doc_id", col(label_col).alias("label")), per_language
    )
    languages = sorted(
        row.label
        for row in sample.select("label").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label_col} has more than {MAX_LANGUAGES} languages"
        )
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    groups: dict[str, list[str]] = {}
    for language in languages:
        groups.setdefault(family_by_language.get(language, language), []).append(
            language
        )

    class_maps = [
        groups,
        *(
            {language: [language] for language in members}
            for members in groups.values()
        ),
    ]
    class_pairs = [list(combinations(classes.values(), 2)) for classes in class_maps]
    weights = _fit_pairwise_classifiers(sample, sum(class_pairs, []), per_language)
    weight_matrices = np.split(
        weights, np.cumsum([len(pairs) for pairs in class_pairs])[:-1]
    )
    family_clf, *language_clfs = (
        OneVsOneClassifier(tuple(classes), matrix)
        for classes, matrix in zip(class_maps, weight_matrices)
    )
    return LanguageModel(family_clf, tuple(language_clfs))
