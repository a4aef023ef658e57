"""Vectorized word tokenization and rolling hashes for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    isin_bytes,
    scramble,
)

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(
    value for value in range(128) if not chr(value).isalnum()
)

# An odd base is invertible modulo 2**64. The inverse shifts a window's hash back to position zero.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are indexed across the batch, and ``offsets`` delimits each text's words.

    ``starts`` and ``ends`` are byte offsets into ``data``, which holds the concatenated texts. Each text
    begins at its ``text_starts`` offset and is followed by a newline.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return all words as a binary array."""
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1).ravel(), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return their IDs and the vocabulary."""
        encoded = self.values().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each n-gram. N-grams never cross text boundaries."""
        return self._runs(np.maximum(self.counts - ngram_size + 1, 0))

    def shingles(
        self, ngram_size: int, lanes: int = 1
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each shingle's text index and hashes. A non-empty text shorter than ``ngram_size`` is one shingle."""
        text_indices, window_starts = self._runs(
            np.maximum(self.counts - ngram_size + 1, self.counts > 0)
        )
        return text_indices, self.hashes(
            window_starts,
            np.minimum(window_starts + ngram_size, self.offsets[text_indices + 1]),
            lanes,
        )

    def hashes(
        self, window_starts: np.ndarray, window_ends: np.ndarray, lanes: int = 1
    ) -> list[np.ndarray]:
        """Compute one or two independent 64-bit Rabin-Karp hashes of each word window, in constant time per window."""
        word_ids, vocabulary = self.encoded()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
        )
        weights, inverse_weights = rolling_hash_weights(len(word_ids))
        inverse_weights = inverse_weights[window_starts]
        prefix_sums = np.zeros(len(word_ids) + 1, np.uint64)
        hashes = []
        for word_hashes in np.frombuffer(digests, np.uint64).reshape(-1, 2).T[:lanes]:
            np.cumsum(word_hashes.take(word_ids) * weights, out=prefix_sums[1:])
            hashes.append(
                scramble(
                    (prefix_sums[window_ends] - prefix_sums[window_starts])
                    * inverse_weights
                )
            )
        return hashes

    def _runs(self, window_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(window_counts)), window_counts), expand_ranges(
            self.offsets[:-1], window_counts
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts into words on the separator bytes, which must include newline. ``lower`` lowercases ASCII only."""
    texts = texts.cast(pa.string()).fill_null("")
    data, text_starts = flatten_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts) if lower else texts, "", "\n")
    )
    boundaries = np.flatnonzero(np.diff(isin_bytes(data, separators), prepend=True))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def rolling_hash_weights(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positional weights of a polynomial hash modulo 2**64 and their modular inverses."""
    return np.cumprod(np.full(count, _HASH_BASE, np.uint64)), np.cumprod(
        np.full(count, _HASH_BASE_INVERSE, np.uint64)
    )
