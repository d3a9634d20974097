"""Detect each file's licence from its own text, falling back to the nearest ancestor directory with a licence file.

Headers and licence files are matched to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors.
Document frequencies come from the templates, since the weights must distinguish between licences; a file's match is
therefore independent of the rest of the corpus. Licence inheritance is resolved by joining on directory paths.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from wickline.llm.license_templates import DEFAULT_TEMPLATES
from wickline.llm.text import (
    TextBlock,
    WordSpans,
    decode_texts,
    hash_ngrams,
    offsets,
    lengths_to_run_ids,
    map_text_blocks,
    concat_ranges,
)
from wickline.operators.lookups import prepare_lookup_table
from wickline.sources.scratch import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"
# Matches the names of files that declare a directory's licence.
LICENSE_FILE_PATTERN = (
    r"(?i)\A(licen[sc]e|copying|unlicense)([-_][\w.-]+?)?(\.(txt|md|rst|lesser))?\z"
)
# Maximum distance, in words, between consecutive template bigrams within one header.
HEADER_GAP = 8
# Matches of at least this many words count as licence text; shorter ones may only mention a licence.
MIN_LICENSE_TEXT_WORDS = 25

_PREFIX_GROWTH_FACTOR = 1.15
_PASSAGE_BATCH_SIZE = 2048


def _extract_terms(
    texts: Sequence[str],
) -> tuple[TextBlock, WordSpans, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the text block, word spans, unigram hashes and bigram hashes."""
    block = TextBlock.of_characters(
        [text.lower().replace("licenc", "licens") for text in texts]
    )
    words = block.words(block.test(np.char.isalnum))
    unigrams = block.hashes(words)
    return block, words, unigrams, hash_ngrams(unigrams, 2)


def _count_terms(
    unigrams: np.ndarray, bigrams: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the passage index, hash and count of each distinct term in each (start word, word count) passage."""
    starts, lengths = passages.T
    term_ids, hashes = pd.factorize(
        np.concatenate(
            [
                unigrams[concat_ranges(starts, lengths)],
                bigrams[concat_ranges(starts, lengths - 1)],
            ]
        )
    )
    keys, counts = np.unique(
        np.concatenate([lengths_to_run_ids(lengths), lengths_to_run_ids(lengths - 1)])
        << 32
        | term_ids,
        return_counts=True,
    )
    return keys >> 32, hashes[keys & 0xFFFFFFFF], counts


class _Match(NamedTuple):
    """A passage's best template match, with its similarity, shared TF-IDF weight and word span."""

    license: str
    similarity: float
    shared: float
    start: int
    end: int


def _select_primary_match(matches: Sequence[_Match]) -> _Match:
    """Return the most similar licence-text match that overlaps the first one, given `matches` ordered by position.

    If no match is long enough to count as licence text, return the one with the highest shared weight.
    """
    long_matches = [
        match for match in matches if match.end - match.start >= MIN_LICENSE_TEXT_WORDS
    ]
    if not long_matches:
        return max(matches, key=lambda match: match.shared)
    return max(
        (match for match in long_matches if match.start < long_matches[0].end),
        key=lambda match: match.similarity,
    )


class LicenseMatcher:
    """Matches texts against an inverted index of (licence name, licence text) templates."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES,
        min_similarity: float = MIN_SIMILARITY,
    ):
        self.names = [name for name, _ in templates]
        self.min_similarity = min_similarity
        _, words, unigrams, bigrams = _extract_terms([text for _, text in templates])
        if not templates or words.counts.min() < 3:
            raise ValueError(
                "There must be templates, and each must have at least three words"
            )
        template_ids, hashes, counts = _count_terms(
            unigrams, bigrams, np.column_stack([words.firsts[:-1], words.counts])
        )
        vocabulary, term_ids, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        self._vocabulary = pd.Index(vocabulary)
        # The last entry is the IDF for out-of-vocabulary terms.
        self._idf = 1 + np.log((1 + len(templates)) / (1 + np.append(doc_freqs, 0)))
        log_lengths = np.arange(
            np.log(MIN_LICENSE_TEXT_WORDS),
            np.log(_PREFIX_GROWTH_FACTOR * words.counts.max()),
            np.log(_PREFIX_GROWTH_FACTOR),
        )
        self._opening_lengths = np.exp(log_lengths).round().astype(np.int64)
        term_order = np.argsort(term_ids, kind="stable")
        self._first_posting = offsets(doc_freqs)
        self._postings = (
            template_ids[term_order],
            self._unit_weights(template_ids, term_ids, counts)[0][term_order],
        )

    def _unit_weights(
        self, passage_ids: np.ndarray, term_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        norms = np.sqrt(np.bincount(passage_ids, weights**2))
        return weights / norms[passage_ids], norms

    def _cosines(
        self, unigrams: np.ndarray, bigrams: np.ndarray, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return passage-template cosine similarities and passage norms, reading only the passage terms' postings."""
        passage_ids, hashes, counts = _count_terms(unigrams, bigrams, passages)
        term_ids = self._vocabulary.get_indexer(hashes)
        weights, norms = self._unit_weights(passage_ids, term_ids, counts)
        n_postings = np.where(term_ids >= 0, np.diff(self._first_posting)[term_ids], 0)
        template_ids, template_weights = (
            part[concat_ranges(self._first_posting[term_ids], n_postings)]
            for part in self._postings
        )
        flat_indices = passage_ids.repeat(n_postings) * len(self.names) + template_ids
        dot_products = np.bincount(
            flat_indices,
            weights.repeat(n_postings) * template_weights,
            len(passages) * len(self.names),
        )
        return dot_products.reshape(len(passages), -1), norms

    def _headers(
        self, block: TextBlock, words: WordSpans, bigrams: np.ndarray
    ) -> np.ndarray:
        """Find spans with at least two template bigrams anywhere in a text, at text, paragraph and line level."""
        text_ids = words.texts
        hits = np.flatnonzero(self._vocabulary.get_indexer(bigrams) >= 0)
        line_ids = np.searchsorted(
            np.flatnonzero(block.units == ord("\n")), words.starts
        )
        paragraph_ids = text_ids + np.cumsum(np.diff(line_ids, prepend=0) > 1)
        spans = []
        for segment_ids, max_gap in (
            (text_ids, HEADER_GAP),
            (paragraph_ids, HEADER_GAP),
            (line_ids, HEADER_GAP),
            (line_ids, 1),
        ):
            positions = hits[segment_ids[hits] == segment_ids[hits + 1]]
            follows_gap = np.diff(positions, prepend=-max_gap - 1) > max_gap
            starts = np.flatnonzero(
                follows_gap | (np.diff(segment_ids[positions], prepend=-1) > 0)
            )
            n_bigrams = np.diff(starts, append=len(positions))
            spans.append(
                np.column_stack(
                    [
                        positions[starts],
                        positions[starts + n_bigrams - 1] - positions[starts] + 2,
                    ]
                )[n_bigrams > 1]
            )
        return np.unique(np.concatenate([*spans, self._openings(spans[0])]), axis=0)

    def _openings(self, spans: np.ndarray) -> np.ndarray:
        """Return template-sized prefixes of `spans`, since a span may extend into additional terms or licences."""
        span_idx, length_idx = np.nonzero(spans[:, 1:] > self._opening_lengths)
        return np.column_stack([spans[span_idx, 0], self._opening_lengths[length_idx]])

    def best_matches(self, texts: list[bytes]) -> pa.Array:
        """Return the `license` and `similarity` of each text in a block, or nulls where nothing matches."""
        block, words, unigrams, bigrams = _extract_terms(decode_texts(texts))
        headers = self._headers(block, words, bigrams)
        text_ids = words.texts
        matches = [[] for _ in texts]
        for batch_start in range(0, len(headers), _PASSAGE_BATCH_SIZE):
            passages = headers[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
            cosines, norms = self._cosines(unigrams, bigrams, passages)
            for passage_id in np.flatnonzero(
                cosines.max(axis=1) >= self.min_similarity
            ):
                (start, length), template_id = (
                    passages[passage_id],
                    cosines[passage_id].round(9).argmax(),
                )
                similarity = round(cosines[passage_id, template_id], 9)
                shared_weight = round(similarity * norms[passage_id], 6)
                matches[text_ids[start]].append(
                    _Match(
                        self.names[template_id],
                        similarity,
                        shared_weight,
                        start,
                        start + length,
                    )
                )
        primary_matches = [
            _select_primary_match(candidates)[:2] if candidates else (None, None)
            for candidates in matches
        ]
        return pa.array(
            primary_matches,
            pa.struct({"license": pa.string(), "similarity": pa.float64()}),
        )

    def match(self, text: Column | str = "text") -> Column:
        """Return a struct column of the detected `license` and its `similarity`; both are null if none is detected.

        Headers may appear anywhere in a text, and a licence file is treated as one long header. Each header is matched
        to its most similar template, subject to `min_similarity`. The first licence text takes precedence over both a
        preceding "All rights reserved" and any later licences of bundled components. If there are only short notices,
        the one with the highest shared weight is used.
        """
        return map_text_blocks(
            self.best_matches, "struct<license: string, similarity: double>", text
        )


def scan_licenses(
    files: DataFrame, matcher: LicenseMatcher | None = None, path_col: str = "path"
) -> DataFrame:
    """Return `doc_id`, `path`, `license`, `similarity`, `basis` and `license_path` for each row of `files`.

    `basis` is `header` or `license_file` if the file declares its own licence, and `inherited` if it comes from the
    nearest ancestor directory's licence file. A licence file that matches no template is reported as `UNRECOGNISED`,
    which blocks inheritance from higher directories. If a directory has several licence files, the best match is used.

    Paths are split on `/` and compared exactly; in a multi-repository corpus they must be prefixed with the repository.
    Files with a null or empty path are excluded from inheritance in both directions. If no licence applies, e.g. for a
    null text with no ancestor licence file, the last four columns are null.
    """
    path_parts = F.filter(split(path_col, "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN), lit(False)
    )
    scanned_df = materialize(
        files.select(
            "doc_id",
            col(path_col).alias("path"),
            when(
                size(path_parts) > 0,
                array_join(F.slice(path_parts, 1, size(path_parts) - 1), "/"),
            ).alias("directory"),
            is_license_file.alias("is_license_file"),
            (matcher or LicenseMatcher()).match("text").alias("match"),
        )
    )
    license_name = coalesce("match.license", when(col("is_license_file"), UNRECOGNISED))
    declared_license = when(
        license_name.isNotNull(),
        struct("match.similarity", license_name.alias("license"), "path"),
    )
    dir_licenses_df = (
        scanned_df.where("is_license_file")
        .groupBy("directory")
        .agg(F.max(declared_license))
        .toDF("above", "grant")
    )

    depths = sequence(lit(0), size(split("directory", "/")))
    inherited_df = (
        scanned_df.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", explode(depths))
        .withColumn("above", expr("substring_index(directory, '/', depth)"))
        .join(prepare_lookup_table(dir_licenses_df, row_weight=4), "above")
        .groupBy("directory")
        .agg(max_by("grant", "depth").alias("inherited"))
    )
    effective_license = coalesce(declared_license, "inherited")
    basis = when(col("is_license_file"), "license_file").when(
        declared_license.isNotNull(), "header"
    )
    return scanned_df.join(
        prepare_lookup_table(inherited_df, row_weight=4), "directory", "left"
    ).select(
        "doc_id",
        "path",
        effective_license["license"].alias("license"),
        effective_license["similarity"].alias("similarity"),
        basis.when(effective_license.isNotNull(), "inherited").alias("basis"),
        effective_license["path"].alias("license_path"),
    )
