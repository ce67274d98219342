"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_ELEMENT_BATCH_SIZE = 1 << 14
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BITS_MASK = (1 << 32) - 1


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of ``shingle_words`` words.

    Text is ASCII-lowercased and split on ASCII whitespace. A non-empty text with fewer than
    ``shingle_words`` words produces a single shingle.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    shingles = hashes[: len(words) - width + 1] + np.uint64(width)
    for offset in range(1, width):
        shingles *= _MIX_1
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def random_bits(seeds: np.ndarray, step: int) -> np.ndarray:
    """Return the 64-bit SplitMix64 output at index ``step`` for each seed."""
    state = seeds + np.uint64((step + 1) * _GAMMA % (1 << 64))
    state ^= state >> 30
    state *= _MIX_1
    state ^= state >> 27
    state *= _MIX_2
    state ^= state >> 31
    return state


def compute_signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute one signature per set. The fraction of matching slots estimates Jaccard similarity.

    Each element visits the slots in its own random order and hashes to n plus a random fraction in
    the n-th slot; each slot keeps the minimum. Since no element visits two slots first, the minima
    are spread over the elements more evenly than with independent hashes. A set stops early once
    all its slots are below any later value, which for a long text takes one step.
    """
    signatures = np.full((len(sets), n_slots), n_slots << 32, np.uint64)
    set_sizes = np.array([len(elements) for elements in sets])
    # Batch sets of similar size together, since they finish in a similar number of steps.
    order = np.argsort(set_sizes)
    elements = np.concatenate([sets[index] for index in order])
    set_ids = np.repeat(order, set_sizes[order])
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = slice(start, start + _ELEMENT_BATCH_SIZE)
        _update_min_hashes(signatures, elements[batch], set_ids[batch])
    return signatures


def _update_min_hashes(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``signatures`` in place, vectorising each Fisher-Yates step across all elements."""
    n_slots = signatures.shape[1]
    n_elements = len(elements)
    permutations = np.repeat(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), n_elements
    )
    columns = np.arange(n_elements)
    active_sets = np.zeros(len(signatures), bool)
    active_sets[set_ids] = True
    for step in range(n_slots):
        bits = random_bits(elements, step)
        swap_indices = (
            ((bits >> 32) * (n_slots - step) >> 32).view(np.int64) + step
        ) * n_elements + columns
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[step * n_elements + columns]
        np.minimum.at(
            signatures.ravel(),
            set_ids * n_slots + slots,
            bits & _LOW_BITS_MASK | step << 32,
        )

        still_active = signatures[active_sets].max(axis=1) >> 32 > step
        if not still_active.any():
            return
        if not still_active.all():
            active_sets[active_sets] = still_active
            active = active_sets[set_ids]
            elements = elements[active]
            set_ids = set_ids[active]
            columns = columns[active]


def hash_bands(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and return one hash per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    hashes = random_bits(np.arange(n_bands, dtype=np.uint64), 0)
    for slot in range(bands.shape[2]):
        hashes = random_bits(hashes ^ bands[:, :, slot], slot)
    return hashes.view(np.int64)
