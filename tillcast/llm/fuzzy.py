"""Fuzzy matching of words against a lexicon within a bounded edit distance."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import expand_ranges, flatten_bytes, counts_to_offsets

MAX_EDITS = 2
# Automaton states are stored in a 32-bit mask, with one bit per prefix of the word.
MAX_TERM_LETTERS = 31 - MAX_EDITS

_NO_MATCH = np.iinfo(np.int64).max
_MAX_FRONTIER = 200_000


def allowed_edits(term: str) -> int:
    """Return the term's maximum edit distance. Short terms must match exactly to avoid false positives."""
    return (len(term) >= 5) + (len(term) >= 9)


class LexiconTrie:
    """An array-backed trie, stored in breadth-first order, for vectorized fuzzy matching.

    Each word's Levenshtein automaton consumes the characters along the trie's edges. A branch is pruned as
    soon as the automaton has no active state within the edit budget of the terms in that subtree.
    """

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"Terms must have 1 to {MAX_TERM_LETTERS} letters")
        self.terms = list(terms)
        prefixes = {term[:size] for term in terms for size in range(1, len(term) + 1)}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        alphabet = sorted({ord(letter) for term in terms for letter in term})

        self._letter_ids = np.zeros(max(alphabet, default=0) + 2, np.int64)
        self._letter_ids[alphabet] = np.arange(1, len(alphabet) + 1)
        self._letter = np.array(
            [self._letter_ids[ord(prefix[-1])] if prefix else 0 for prefix in prefixes]
        )
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._n_children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = counts_to_offsets(self._n_children) + 1
        self._widest_level = int(
            np.bincount([len(prefix) for prefix in prefixes]).max()
        )
        self._term = np.full(len(prefixes), -1)
        self._allowed = np.array([allowed_edits(term) for term in terms], np.int64)
        # Indexed by (node, word length): the subtree's maximum allowed edits, or -1 if no term can match that length.
        self._budget = np.full((len(prefixes), 32), -1, np.int8)
        for term_idx, term in enumerate(terms):
            self._term[prefix_to_node[term]] = term_idx
            max_edits = allowed_edits(term)
            for size in range(len(term) + 1):
                budgets = self._budget[
                    prefix_to_node[term[:size]],
                    len(term) - max_edits : len(term) + max_edits + 1,
                ]
                np.maximum(budgets, max_edits, out=budgets)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest matching term for each word.

        The index is -1 if no term matches within its allowed edits. Ties are broken by lexicon order.
        """
        lengths = pc.utf8_length(words).to_numpy()
        candidates = np.flatnonzero(
            (lengths < 32) & (self._budget[0, np.minimum(lengths, 31)] >= 0)
        )
        best = np.full(len(words), _NO_MATCH)
        batch_size = max(1, _MAX_FRONTIER // min(self._widest_level, 100))
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            best[batch] = self._walk(
                self._letter_masks(words.take(batch), lengths[batch]), lengths[batch]
            )
        has_match = best != _NO_MATCH
        return np.where(has_match, best & 0xFFFFFFFF, -1), np.where(
            has_match, best >> 32, 0
        )

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per (word, letter) of the states reachable by consuming that letter."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        letter_ids = self._letter_ids[
            np.minimum(code_points, len(self._letter_ids) - 1)
        ]
        masks = np.zeros((len(words), self._letter_ids.max() + 1), np.uint32)
        states = expand_ranges(np.ones(len(words), np.int64), lengths).astype(np.uint32)
        flat_idx = (
            np.repeat(np.arange(len(words)) * masks.shape[1], lengths) + letter_ids
        )
        np.add.at(masks.reshape(-1), flat_idx, np.uint32(1) << states)
        return masks

    def _walk(self, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Intersect the automata with the trie breadth-first. Return ``(distance << 32) | term_idx`` per word."""
        best = np.full(len(lengths), _NO_MATCH)
        word_idx, node = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
        # Bit i of states[d] is set if the current trie path is within d edits of the word's first i letters.
        states = [
            np.full(len(word_idx), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        while len(word_idx):
            num_children = self._n_children[node]
            word_idx, node = np.repeat(word_idx, num_children), expand_ranges(
                self._first_child[node], num_children
            )
            prev_states = [np.repeat(state, num_children) for state in states]
            letter_mask = masks.take(word_idx * masks.shape[1] + self._letter[node])
            states = [(state << 1) & letter_mask for state in prev_states]
            for edits in range(1, MAX_EDITS + 1):
                states[edits] |= prev_states[edits - 1] | (
                    (prev_states[edits - 1] | states[edits - 1]) << 1
                )

            budget = self._budget.take(node * 32 + lengths[word_idx])
            is_active = np.logical_or.reduce(
                [(state != 0) & (budget >= d) for d, state in enumerate(states)]
            )
            active = np.flatnonzero(is_active)
            word_idx, node, states = (
                word_idx[active],
                node[active],
                [state[active] for state in states],
            )

            terminal = np.flatnonzero(self._term[node] >= 0)
            candidates, term_idx = word_idx[terminal], self._term[node[terminal]]
            distance = (
                MAX_EDITS
                + 1
                - sum(
                    (s[terminal].astype(np.int64) >> lengths[candidates]) & 1
                    for s in states
                )
            )
            is_match = distance <= self._allowed[term_idx]
            np.minimum.at(
                best, candidates[is_match], ((distance << 32) | term_idx)[is_match]
            )
        return best
