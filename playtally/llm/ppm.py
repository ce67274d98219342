"""Exact code lengths under a static prediction by partial matching (PPM) model.

An n-gram is a byte and its context packed into one integer: a sentinel 1 bit, followed by the bytes
in text order. Right-shifting an n-gram by a byte gives its context, its parent in the tree.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd

from playtally.llm.batches import chunk_by_size

MAX_ORDER = 6

_ROOT = 1
# Texts are left-padded with newlines so that their first bytes have a full context.
_START_PADDING = b"\n" * 7
_MAX_BATCH_CELLS = 1 << 20
_MAX_LOOKUP_CELLS = 1 << 20


def iter_ngrams(text: bytes, order: int, batch_size: int) -> Iterator[np.ndarray]:
    """Yield batches of n-grams, each a byte of ``text`` with the ``order`` bytes before it."""
    windows = np.ndarray(len(text), ">i8", _START_PADDING + text, strides=(1,))
    for start in range(0, len(text), batch_size):
        yield _ngram_suffix(windows[start : start + batch_size], order + 1)


def _ngram_suffix(ngrams: np.ndarray, length: int) -> np.ndarray:
    sentinel = 1 << 8 * length
    return ngrams & (sentinel - 1) | sentinel


def _search_sorted(
    keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``targets`` in the sorted ``keys``, and a mask of those found."""
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return indices, keys[indices] == targets


class ContextTree:
    """One language's byte contexts up to ``order``, with escape method C and full exclusion.

    Within a context, a byte is weighted by its count and the escape by the number of distinct
    bytes. After an escape, the shorter context excludes the bytes seen in the longer one. Escaping
    from the root falls back to a uniform distribution over the remaining bytes. Every suffix of an
    n-gram must also be in ``ngrams``.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        sort_indices = np.argsort(ngrams)
        self.order = order
        self.grams = ngrams[sort_indices]
        counts = counts[sort_indices]
        self.contexts, parent = np.unique(self.grams >> 8, return_inverse=True)
        n_distinct = np.bincount(parent)
        totals = np.bincount(parent, counts) + n_distinct
        self.gram_bits = np.log2(totals[parent] / counts)
        self.escape_bits = np.log2(totals / n_distinct)
        self.escape_bits[self.contexts == _ROOT] += np.log2(max(256 - n_distinct[0], 1))

        # Exclusion rescales all probabilities in the shorter context by the same factor, so it can
        # be included in the escape cost.
        for length in range(1, order + 1):
            level = np.flatnonzero(self.grams >> 8 * (length + 1) == 1)
            suffix_indices = np.searchsorted(
                self.grams, _ngram_suffix(self.grams[level], length)
            )
            excluded_probs = counts[suffix_indices] / totals[parent[suffix_indices]]
            self.escape_bits += np.log2(
                1 - np.bincount(parent[level], excluded_probs, len(totals))
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each full-length n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            suffixes = _ngram_suffix(ngrams[pending], length)
            indices, found = _search_sorted(self.grams, suffixes)
            bits[pending[found]] += self.gram_bits[indices[found]]
            pending = pending[~found]
            indices, found = _search_sorted(self.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += self.escape_bits[indices[found]]
        return bits


class ContextForest:
    """Context trees for several languages, with precomputed code lengths for frequent n-grams."""

    def __init__(self, trees: Sequence[ContextTree], ngrams_by_frequency: np.ndarray):
        self.trees, self.order = trees, trees[0].order
        full_ngrams = ngrams_by_frequency[
            ngrams_by_frequency >> 8 * (self.order + 1) == 1
        ]
        self._frequent = pd.unique(full_ngrams)[: _MAX_LOOKUP_CELLS // len(trees)]
        self._frequent_bits = np.vstack(
            [self._bits(self._frequent), np.zeros(len(trees))]
        )

    def coder(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """Return a function that maps texts to a text-by-tree matrix of code lengths in bits."""
        cache_index = pd.Index(self._frequent)
        batch_size = _MAX_BATCH_CELLS // len(self.trees)

        def compute_code_lengths(texts: Sequence[bytes]) -> np.ndarray:
            lengths = np.zeros((len(texts), len(self.trees)))
            segments = (
                (text_index, ngrams)
                for text_index, text in enumerate(texts)
                for ngrams in iter_ngrams(text, self.order, batch_size)
            )
            for chunk in chunk_by_size(
                segments, lambda segment: len(segment[1]), batch_size
            ):
                text_indices, ngram_arrays = zip(*chunk)
                ngrams = np.concatenate(ngram_arrays)
                indices = cache_index.get_indexer(ngrams)
                bits = self._frequent_bits.take(indices, axis=0)
                cache_misses = np.flatnonzero(indices < 0)
                bits[cache_misses] = self._bits(ngrams[cache_misses])
                starts = np.cumsum([0, *map(len, ngram_arrays[:-1])])
                np.add.at(lengths, list(text_indices), np.add.reduceat(bits, starts))
            return lengths

        return compute_code_lengths

    def _bits(self, ngrams: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        return np.column_stack([tree.bits(distinct) for tree in self.trees])[inverse]
