"""Fuzzy term matching by intersecting a trie with Levenshtein automata."""

from collections.abc import Sequence

import numpy as np

from wickline.llm.text import offsets, lengths_to_run_ids, concat_ranges

# One edit is allowed per this many letters after a term's first, so short terms require an exact match.
LETTERS_PER_EDIT = 3
# A term ending in this wildcard is a prefix term. It matches any word that starts with that exact prefix.
SUFFIX_WILDCARD = "*"

_DEAD, _ROOT = 0, 1
_WORD_BATCH_SIZE = 2048


def allowed_edits(term: str, max_edits: int) -> int:
    """Return the maximum edit distance at which a word still matches `term`."""
    return min(max_edits, (len(term) - 1) // LETTERS_PER_EDIT)


class Lexicon:
    """A trie of distinct, non-empty terms. An edit is a deletion, insertion, substitution or adjacent transposition.

    A word's automaton has states (letters read, edits used), and pairing each with a trie node gives the states of the
    intersection. States for a batch of words are stored as the columns (word, position, node) of an array and advance
    together in order of increasing edit count. Only paths present in the trie are traversed.
    """

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        self.terms = tuple(terms)
        self.max_edits = max_edits
        literals = [term.removesuffix(SUFFIX_WILDCARD) for term in terms]
        alphabet = sorted(set(map(ord, "".join(literals))))
        # Letter 0 represents any character outside the alphabet and always transitions to the dead state.
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)

        prefixes = sorted(
            {term[:length] for term in literals for length in range(len(term) + 1)}
            | {""}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes, _ROOT)}
        self._next = np.full((len(nodes) + 1, len(alphabet) + 1), _DEAD, np.int32)
        for prefix in prefixes[1:]:
            self._next[nodes[prefix[:-1]], self._letters[ord(prefix[-1])]] = nodes[
                prefix
            ]
        self._children = self._next[self._next != _DEAD]
        self._first_child = offsets((self._next != _DEAD).sum(axis=1))

        # Per node: the prefix term and full term ending there, that full term's edit limit, and the subtree's max limit.
        self._stem, self._term, self._allowed, self._budget = np.full(
            (4, len(self._next)), -1, np.int32
        )
        for term_id, (term, literal) in enumerate(zip(terms, literals)):
            path = [nodes[literal[:length]] for length in range(len(literal) + 1)]
            if term == literal:
                self._term[path[-1]], self._allowed[path[-1]] = term_id, allowed_edits(
                    term, max_edits
                )
                self._budget[path] = np.maximum(
                    self._budget[path], self._allowed[path[-1]]
                )
            else:
                self._stem[path[-1]] = term_id

    def nearest(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest term's index (-1 if none matches) and edit distance for each word span in `code_points`.

        Ties are broken by the lowest term index.
        """
        ranks = np.full(len(starts), (self.max_edits + 1) * len(self.terms))
        for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
            sizes = ends[batch] - starts[batch] + 1
            bounds = offsets(sizes)
            letters = self._letters.take(
                code_points.take(concat_ranges(starts[batch], sizes), mode="clip"),
                mode="clip",
            )
            word_ends = bounds[1:] - 1
            letters[word_ends] = 0
            states = np.array(
                [np.arange(len(sizes)), bounds[:-1], np.full(len(sizes), _ROOT)],
                np.int32,
            )
            for edits in range(self.max_edits + 1):
                word, position, node = states = self._matched(states, letters)
                accepting = np.flatnonzero(self._allowed[node] >= edits)
                accepting = accepting[position[accepting] == word_ends[word[accepting]]]
                np.minimum.at(
                    ranks[batch],
                    word[accepting],
                    edits * len(self.terms) + self._term[node[accepting]],
                )
                if edits == 0:
                    is_prefix_match = self._stem[node] >= 0
                    np.minimum.at(
                        ranks[batch],
                        word[is_prefix_match],
                        self._stem[node[is_prefix_match]],
                    )
                if edits < self.max_edits:
                    states = self._edited(
                        states.compress(self._budget[node] > edits, axis=1),
                        letters,
                        word_ends,
                    )
        distances, term_ids = np.divmod(ranks, max(len(self.terms), 1))
        return (
            np.where(ranks < (self.max_edits + 1) * len(self.terms), term_ids, -1),
            distances,
        )

    def _matched(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Return `states` and all states reachable from them through exact character matches."""
        reached = [states]
        while states.size:
            node = self._next[states[2], letters[states[1]]]
            active = np.flatnonzero(node)
            states = np.array([states[0, active], states[1, active] + 1, node[active]])
            reached.append(states)
        return np.hstack(reached)

    def _edited(
        self, states: np.ndarray, letters: np.ndarray, word_ends: np.ndarray
    ) -> np.ndarray:
        """Return the states reachable from `states` with one edit."""
        n_children = np.diff(self._first_child)[states[2]]
        deleted = states.take(lengths_to_run_ids(n_children), axis=1)
        deleted[2] = self._children[
            concat_ranges(self._first_child[states[2]], n_children)
        ]
        inserted_or_replaced = np.hstack([states, deleted])
        inserted_or_replaced = inserted_or_replaced.compress(
            inserted_or_replaced[1] < word_ends[inserted_or_replaced[0]], axis=1
        )
        inserted_or_replaced[1] += 1
        word, position, node = states.compress(
            states[1] + 1 < word_ends[states[0]], axis=1
        )
        transposed = np.array(
            [
                word,
                position + 2,
                self._next[self._next[node, letters[position + 1]], letters[position]],
            ]
        )
        return np.hstack([deleted, inserted_or_replaced, transposed])
