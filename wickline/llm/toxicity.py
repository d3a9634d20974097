"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

The lexicon is learned from labelled documents, so no language-specific word list is required. Each hit is weighted by
the confidence in its term at that edit distance (a "cell"), times a context factor: lower in quoted or reported speech,
higher in direct address. Logistic regression maps the maximum hit weight and the hit density to a probability.
Its feature coefficients are non-negative, so an additional hit or a more hostile context never lowers a score.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline_outer,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    substr,
    tanh,
    transform,
    when,
    xxhash64,
)

from wickline.llm.corpus import get_binary_labels, sample_training_data
from wickline.llm.lexicon import SUFFIX_WILDCARD, Lexicon
from wickline.llm.text import (
    TextBlock,
    WordSpans,
    decode_texts,
    offsets,
    map_text_blocks,
    sigmoid,
)
from wickline.operators.lookups import prepare_lookup_table
from wickline.sources.scratch import materialize

THRESHOLD = 0.3
MAX_TERM_LENGTH = 30
# Minimum length of a stem, and minimum number of distinct words in toxic documents that must start with it.
MIN_STEM_LENGTH = 3
MIN_STEM_FORMS = 3

# Cue words for reported speech or word mentions, and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = tuple(
    "said says called calling wrote quote quoted word term slur "
    "sagte nannte schrieb zitat wort "
    "dit appelé écrit citation mot "
    "dijo llamó escribió cita palabra".split()
)
ADDRESSING_WORDS = tuple(
    "you your yourself du dich dein tu toi vous tú eres usted".split()
)

# Prior log odds of being abusive for any word and for a misspelling of an abusive word. The lift is the assumed
# ratio of an abusive word's frequency in toxic documents to its frequency in clean ones.
_TERM_PRIOR = -7.0
_MISSPELLING_PRIOR = 2.0
_LIFT = 50.0
_MIN_LOG_ODDS = -4.0
_SKETCH_WORDS = 6
# One coefficient per `_build_logistic_features` column. Used when there are no labels and as the regularization target.
_PRIOR_COEFFICIENTS = np.array([-5.0, 1.0, 4.0, 0.0])
# Characters used to mask a letter inside a word.
_MASK_CHARS = "*@$!#"
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]{1,400}"|[“„][^“”„\n]{1,400}[”“]|«[^«»\n]{1,400}»|^>.*', re.MULTILINE
)
_HITS_SCHEMA = "struct<n_words: bigint, hits: array<struct<cell: bigint, mass: double, peak: double, n_forms: bigint>>>"


def _tokenise(texts: Sequence[str]) -> tuple[TextBlock, WordSpans]:
    block = TextBlock.of_characters(texts)
    is_word_char = block.test(np.char.isalnum)
    is_word_char[1:-1] |= (
        block.among(_MASK_CHARS)[1:-1] & is_word_char[:-2] & is_word_char[2:]
    )
    return block, block.words(is_word_char)


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return TextBlock.hashes(*_tokenise(words))


@dataclass(frozen=True)
class ContextWeights:
    """Weight multipliers for hits inside a quotation or, if unquoted, near a reporting or addressing word."""

    window: int = 4
    quoted: float = 0.1
    reported: float = 0.4
    addressed: float = 1.5
    reporting_words: tuple[str, ...] = REPORTING_WORDS
    addressing_words: tuple[str, ...] = ADDRESSING_WORDS

    def factors(
        self,
        hit_indices: np.ndarray,
        is_quoted: np.ndarray,
        hashes: np.ndarray,
        text_ids: np.ndarray,
    ) -> np.ndarray:
        """Compute each hit's context factor from the `window` words on either side of it in the same text."""
        window_indices = np.clip(
            hit_indices[:, None] + np.arange(-self.window, self.window + 1),
            0,
            len(hashes) - 1,
        )
        same_text = text_ids[window_indices] == text_ids[hit_indices, None]
        is_reported, is_addressed = (
            (np.isin(hashes[window_indices], _hash_words(cues)) & same_text).any(axis=1)
            for cues in (self.reporting_words, self.addressing_words)
        )
        unquoted_factors = np.where(is_reported, self.reported, 1.0) * np.where(
            is_addressed, self.addressed, 1.0
        )
        return np.where(is_quoted, self.quoted, unquoted_factors)


class Hits(NamedTuple):
    """Word counts per text, plus each hit's text index, cell (term and edit distance), word hash and context factor."""

    n_words: np.ndarray
    texts: np.ndarray
    cells: np.ndarray
    forms: np.ndarray
    factors: np.ndarray


def find_hits(texts: list[bytes], lexicon: Lexicon, context: ContextWeights) -> Hits:
    """Find case-insensitive lexicon matches in a block of texts, looking up each distinct word once."""
    lowercased = [text.lower() for text in decode_texts(texts)]
    block, words = _tokenise(lowercased)
    hashes = block.hashes(words)
    text_ids = words.texts
    word_ids, unique_hashes = pd.factorize(hashes)
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    terms, distances = lexicon.nearest(
        block.units, words.starts[unique_indices], words.ends[unique_indices]
    )

    hit_indices = np.flatnonzero(terms[word_ids] >= 0)
    quotation_bounds = [
        block.bounds[text_id] + offset
        for text_id in np.intersect1d(
            text_ids[hit_indices], np.flatnonzero(block.count(block.among('"“„«>')))
        )
        for quotation in _QUOTATION_PATTERN.finditer(lowercased[text_id])
        for offset in quotation.span()
    ]
    is_quoted = (
        np.searchsorted(quotation_bounds, words.starts[hit_indices], side="right") % 2
        == 1
    )
    cells = (terms * (lexicon.max_edits + 1) + distances)[word_ids[hit_indices]]
    return Hits(
        words.counts,
        text_ids[hit_indices],
        cells,
        hashes[hit_indices],
        context.factors(hit_indices, is_quoted, hashes, text_ids),
    )


def _build_logistic_features(
    n_words: np.ndarray, max_weights: np.ndarray, total_weights: np.ndarray
) -> np.ndarray:
    """Build the feature matrix: intercept, maximum hit weight and hit density. No feature grows with text length.

    Density is the total weight per 100 words, smoothed for short texts. It enters through two transforms, one steep
    and one flat near zero, so the labels determine how much an isolated hit matters.
    """
    density = 100 * total_weights / (n_words + 100)
    return np.column_stack(
        [np.ones(len(n_words)), max_weights, np.sqrt(density), np.log2(1 + density**2)]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with per-cell confidence (`trust`), context weights and logistic regression coefficients (`curve`)."""

    lexicon: Lexicon
    trust: np.ndarray
    context: ContextWeights
    curve: np.ndarray

    def probability(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability that each text in a block is toxic."""
        hits = find_hits(texts, self.lexicon, self.context)
        weights = self.trust[hits.cells] * hits.factors
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, hits.texts, weights)
        features = _build_logistic_features(
            hits.n_words, max_weights, np.bincount(hits.texts, weights, len(texts))
        )
        return sigmoid((features * self.curve).sum(axis=1))

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity probability column. Texts are scored independently; null and empty texts have no hits."""
        return map_text_blocks(
            lambda texts: pa.array(self.probability(texts)), "double", text
        )


class _LogOddsWeights(NamedTuple):
    """The contribution of each toxic or clean document containing a word to the log odds that the word is abusive."""

    toxic: float
    clean: float

    def of(self, n_toxic: Column, n_clean: Column) -> Column:
        return n_toxic * self.toxic + n_clean * self.clean


def _class_counts(n_forms: Column | int) -> tuple[Column, Column]:
    return F.sum(n_forms * col("label")).alias("n_toxic"), F.sum(
        n_forms * (1 - col("label"))
    ).alias("n_clean")


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Drop documents whose MinHash sketch differs by at most one word from a same-label document with a lower id.

    Otherwise every word of a heavily duplicated text would appear predictive of its label.
    """
    hashes = array_distinct(transform(split("text", " "), lambda word: xxhash64(word)))
    sketches = sample.select(
        "doc_id", "label", F.slice(sort_array(hashes), 1, _SKETCH_WORDS).alias("sketch")
    )
    leave_one_out = transform(
        "sketch", lambda word_hash: array_remove("sketch", word_hash)
    )
    blocking_keys = when(size("sketch") == _SKETCH_WORDS, leave_one_out).otherwise(
        array("sketch")
    )
    keyed_docs = materialize(
        sketches.select("doc_id", "label", explode(blocking_keys).alias("part"))
    )
    min_doc_ids = materialize(
        keyed_docs.groupBy("label", "part").agg(F.min("doc_id").alias("first"))
    )
    duplicates = keyed_docs.join(min_doc_ids, ["label", "part"]).where(
        col("first") < col("doc_id")
    )
    return sample.join(
        prepare_lookup_table(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _count_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate class counts by stem: a prefix after which words in toxic documents diverge, as inflected forms do."""
    prefix_length = col("size")
    in_toxic = col("n_toxic") > 0
    next_letter = when(in_toxic, F.ascii(substr("word", prefix_length + 1, lit(1))))
    is_stem = (count_if(in_toxic) >= MIN_STEM_FORMS) & (
        F.min(next_letter) < F.max(next_letter)
    )
    return (
        word_counts.where(length("word") >= MIN_STEM_LENGTH)
        .withColumn("size", explode(sequence(lit(MIN_STEM_LENGTH), length("word"))))
        .groupBy(
            concat(left("word", prefix_length), lit(SUFFIX_WILDCARD)).alias("word")
        )
        .agg(
            F.sum("n_toxic").alias("n_toxic"),
            F.sum("n_clean").alias("n_clean"),
            is_stem.alias("is_fork"),
        )
        .where("is_fork")
        .drop("is_fork")
    )


def _learn_terms(
    sample: DataFrame, max_terms: int
) -> tuple[list[str], _LogOddsWeights]:
    """Return the words and stems most likely to be abusive, in descending order, and the log odds weights."""
    distinct_words = array_distinct(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    )
    words = sample.select("label", explode(distinct_words).alias("word")).where(
        length("word") <= MAX_TERM_LENGTH
    )
    word_counts = materialize(words.groupBy("word").agg(*_class_counts(1)))
    toxic_total, clean_total = (
        (total or 0) + 1
        for total in word_counts.agg(F.sum("n_toxic"), F.sum("n_clean")).first()
    )
    clean_weight = math.log(
        (toxic_total + clean_total) / (_LIFT * toxic_total + clean_total)
    )
    log_odds_weights = _LogOddsWeights(clean_weight + math.log(_LIFT), clean_weight)
    # Discount one clean document, so a word excluded by that document alone is available for its leave-one-out score.
    log_odds = _TERM_PRIOR + log_odds_weights.of(
        col("n_toxic"), greatest(col("n_clean") - 1, lit(0))
    )
    candidates = word_counts.unionByName(_count_stems(word_counts)).where(
        log_odds >= _MIN_LOG_ODDS
    )
    return [
        row.word
        for row in candidates.orderBy(log_odds.desc(), "word")
        .limit(max_terms)
        .collect()
    ], log_odds_weights


def _aggregate_document_hits(
    sample: DataFrame, lexicon: Lexicon, context: ContextWeights
) -> DataFrame:
    """Compute the context factor sum and maximum and the distinct word count per document and `cell`.

    A document without hits gets one row with a null `cell`.
    """

    def aggregate_block(texts: list[bytes]) -> pa.Array:
        hits = find_hits(texts, lexicon, context)
        keys, group_ids = np.unique(hits.texts << 32 | hits.cells, return_inverse=True)
        factor_sums = np.bincount(group_ids, hits.factors).astype(float)
        max_factors = np.zeros(len(keys))
        np.maximum.at(max_factors, group_ids, hits.factors)
        n_forms = np.bincount(
            np.unique(np.column_stack([group_ids, hits.forms.view(np.int64)]), axis=0)[
                :, 0
            ]
        )
        cells = pa.StructArray.from_arrays(
            [keys % 2**32, factor_sums, max_factors, n_forms],
            ["cell", "mass", "peak", "n_forms"],
        )
        cells_by_text = pa.ListArray.from_arrays(
            offsets(np.bincount(keys >> 32, minlength=len(texts))), cells
        )
        return pa.StructArray.from_arrays(
            [hits.n_words, cells_by_text], ["n_words", "hits"]
        )

    doc_hits = sample.select(
        "doc_id",
        "label",
        "weight",
        map_text_blocks(aggregate_block, _HITS_SCHEMA, "text").alias("found"),
    )
    return doc_hits.select(
        "doc_id", "label", "weight", "found.n_words", inline_outer("found.hits")
    )


def _compute_cell_log_odds(
    hits: DataFrame, log_odds_weights: _LogOddsWeights, n_distances: int, n_known: int
) -> DataFrame:
    """For each cell with hits, compute the log odds contributed by its own hits and by its term's exact matches."""
    term_id = floor(col("cell") / n_distances)
    is_exact = col("cell") % n_distances == 0
    cell_log_odds = log_odds_weights.of(col("n_toxic"), col("n_clean"))
    exact_log_odds = coalesce(
        F.max(when(is_exact, cell_log_odds)).over(Window.partitionBy(term_id)), lit(0.0)
    )
    derived_columns = {
        "is_known": term_id < n_known,
        "is_exact": is_exact,
        "own_odds": cell_log_odds,
        "exact_odds": exact_log_odds,
    }
    return (
        hits.dropna(subset="cell")
        .groupBy("cell")
        .agg(*_class_counts(col("n_forms")))
        .withColumns(derived_columns)
    )


def _hit_confidence(held_out_log_odds: Column) -> Column:
    """Return the probability that a hit in a `_compute_cell_log_odds` row is abusive, excluding `held_out_log_odds`."""

    def to_probability(log_odds: Column) -> Column:
        return (1 + tanh(log_odds / 2)) / 2

    term_proba = to_probability(
        _TERM_PRIOR
        + col("exact_odds")
        - when(col("is_exact"), held_out_log_odds).otherwise(0)
    )
    misspelling_proba = to_probability(
        _MISSPELLING_PRIOR + col("own_odds") - held_out_log_odds
    )
    return when(col("is_known"), 1.0).otherwise(term_proba) * when(
        col("is_exact"), 1.0
    ).otherwise(misspelling_proba)


def _build_confidence_table(
    cells: DataFrame, lexicon: Lexicon, n_known: int
) -> np.ndarray:
    """Build the per-cell confidence lookup table. Unseen misspellings get slightly less confidence than their term."""
    table = np.full((len(lexicon.terms), lexicon.max_edits + 1), np.nan)
    for cell, confidence in cells.select("cell", _hit_confidence(lit(0.0))).collect():
        table.flat[cell] = confidence
    table[:, 0], table[:n_known, 0] = np.nan_to_num(table[:, 0]), 1.0
    return np.where(
        np.isnan(table), table[:, :1] * sigmoid(_MISSPELLING_PRIOR), table
    ).ravel()


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    reg_param: float = 0.1,
) -> np.ndarray:
    """Fit logistic regression by Newton's method with bounded steps and L2 regularization towards the prior.

    Only the intercept may be negative. A coefficient that reaches 0 stays there until its gradient turns negative.
    """
    coefficients = _PRIOR_COEFFICIENTS.copy()
    lower_bounds = np.append(-np.inf, np.zeros(len(_PRIOR_COEFFICIENTS) - 1))
    for _ in range(100):
        proba = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (proba - labels)) + reg_param * (
            coefficients - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * weights * proba * (1 - proba)
        ) @ features + reg_param * np.eye(len(coefficients))
        is_free = (coefficients > lower_bounds) | (gradient < 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefficients[is_free] = np.maximum(
            coefficients[is_free] - step / max(1.0, np.abs(step).max()),
            lower_bounds[is_free],
        )
    return coefficients


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    known_terms: Sequence[str] = (),
    max_edits: int = 1,
    max_terms: int = 1000,
    max_docs_per_label: int = 10_000,
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_docs_per_label` documents of each class in `labels` (1 toxic, 0 clean).

    The lexicon contains the `max_terms` terms most predictive of toxicity, plus `known_terms`, which get full
    confidence regardless of the labels. Misspellings that turn out to be ordinary words lose confidence. The logistic
    regression is fitted on leave-one-out features that exclude each document's own label, to avoid target leakage.

    Rows with a null id or label are ignored, and duplicate texts count once. Without labelled rows only the known
    terms are used; with an empty lexicon every text gets the same low score.
    """
    sample = _deduplicate_by_minhash(
        sample_training_data(docs, get_binary_labels(labels, label), max_docs_per_label)
    )
    seed_terms = dict.fromkeys(term.lower() for term in known_terms if term)
    learned_terms, log_odds_weights = _learn_terms(sample, max_terms)
    lexicon = Lexicon(list(seed_terms | dict.fromkeys(learned_terms)), max_edits)
    hits = materialize(_aggregate_document_hits(sample, lexicon, context))
    cells = prepare_lookup_table(
        _compute_cell_log_odds(hits, log_odds_weights, max_edits + 1, len(seed_terms))
    )

    loo_confidence = _hit_confidence(
        col("n_forms") * log_odds_weights.of(col("label"), 1 - col("label"))
    )
    train = (
        hits.join(cells, "cell", "left")
        .groupBy("doc_id", "label", "weight", "n_words")
        .agg(
            F.max(col("peak") * loo_confidence).alias("strongest"),
            F.sum(col("mass") * loo_confidence).alias("total"),
        )
        .fillna(0.0)
    )
    _, targets, weights, *hit_stats = (
        column.to_numpy() for column in train.toArrow().sort_by("doc_id").columns
    )
    coefficients = _fit_logistic_regression(
        _build_logistic_features(*hit_stats), targets, weights
    )
    return ToxicityModel(
        lexicon,
        _build_confidence_table(cells, lexicon, len(seed_terms)),
        context,
        coefficients,
    )
