"""Train Zstandard dictionaries on toxic and ordinary text, and measure the compression gain."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

WINDOW_BYTES = 250
_WINDOW_STRIDE = 240

_DICTIONARY_BYTES = 64 << 10
_STEM_LENGTHS = range(4, 17)

# A toxic stem's minimum count in toxic text, and its minimum toxic-to-ordinary frequency ratio.
_FEWEST_USES, _LEAST_RATIO = 3, 12
# Topic and language differences between the classes can give a harmless stem this frequency ratio.
# A toxic stem must reach this log-likelihood ratio against that baseline.
_HARMLESS_RATIO, _LEAST_SURPRISE = 2, 7

_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 18,
    "hash_log": 18,
    "chain_log": 17,
    "search_log": 6,
    "min_match": 4,
    "write_content_size": 0,
}

# Zstandard leaves a block uncompressed if it would shrink by only a few bytes, which hides the
# differences measured here. Prefixing a run of identical bytes ensures every window is compressed.
_PRIMER = b"\x01" * 24


@dataclass(frozen=True)
class Dictionaries:
    """The contents of two Zstandard dictionaries, each trained on one class of text."""

    toxic: bytes
    ordinary: bytes

    def gain_meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that maps single-space-separated words to the bytes saved per window.

        Most words in toxic text are ordinary, so the gain is conditional: a window's compressed
        size with the ordinary dictionary, minus its size with both dictionaries loaded.
        """
        compress_base = _make_compressor(self.ordinary)
        compress_both = _make_compressor(self.toxic + self.ordinary)

        def compute_gains(words: bytes) -> np.ndarray:
            data = _encode_prefix_sums(words)
            starts = range(
                0, max(1, len(data) - WINDOW_BYTES + _WINDOW_STRIDE), _WINDOW_STRIDE
            )
            windows = (_PRIMER + data[start : start + WINDOW_BYTES] for start in starts)
            return np.array(
                [
                    len(compress_base(window)) - len(compress_both(window))
                    for window in windows
                ]
            )

        return compute_gains


def train_dictionaries(
    words: Sequence[bytes], toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> Dictionaries:
    """Build each class's dictionary from the words that save the most bytes, given their counts.

    The ordinary dictionary holds the most frequent ordinary words. Zstandard's built-in trainer
    considers only frequency, so it would put the same words in the toxic dictionary. Here that is
    limited to words whose stem is far more frequent in toxic text. Insults occasionally quoted in
    ordinary text are excluded from the ordinary dictionary, since a word in both yields no gain.
    """
    toxic_only_counts = np.where(
        _has_toxic_stem(words, toxic_counts, ordinary_counts), toxic_counts, 0
    )
    class_ratio = toxic_counts.sum() / max(ordinary_counts.sum(), 1)
    is_mostly_toxic = toxic_only_counts > _LEAST_RATIO * class_ratio * ordinary_counts
    return Dictionaries(
        toxic=_build_dictionary_content(
            b"  ", _most_frequent_words(words, toxic_only_counts)
        ),
        ordinary=_build_dictionary_content(
            b" ",
            _most_frequent_words(words, np.where(is_mostly_toxic, 0, ordinary_counts)),
        ),
    )


def _has_toxic_stem(
    words: Sequence[bytes], toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    is_toxic = np.zeros(len(words), bool)
    if not toxic_counts.any() or not ordinary_counts.any():
        return is_toxic
    class_ratio = toxic_counts.sum() / ordinary_counts.sum()
    prefixes = np.array(words, f"S{max(_STEM_LENGTHS)}")
    order = np.argsort(prefixes)
    for stem_length in _STEM_LENGTHS:
        stems = prefixes[order].astype(f"S{stem_length}")
        stem_ids = np.concatenate([[0], np.cumsum(stems[1:] != stems[:-1])])
        n_toxic = np.bincount(stem_ids, toxic_counts[order])
        n_ordinary = np.bincount(stem_ids, ordinary_counts[order])
        is_frequent = n_toxic >= np.maximum(
            _FEWEST_USES, _LEAST_RATIO * (n_ordinary + 0.5) * class_ratio
        )
        is_significant = (
            _log_likelihood_ratio(n_toxic, n_ordinary, _HARMLESS_RATIO * class_ratio)
            >= _LEAST_SURPRISE
        )
        is_toxic[order] |= (is_frequent & is_significant)[stem_ids]
    return is_toxic


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_ordinary: np.ndarray, odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each pair of counts against null-hypothesis ``odds``."""
    expected_ordinary = np.maximum(n_toxic + n_ordinary, 1) / (1 + odds)
    count_pairs = (n_toxic, odds * expected_ordinary), (n_ordinary, expected_ordinary)
    return sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in count_pairs
    )


def _most_frequent_words(words: Sequence[bytes], counts: np.ndarray) -> list[bytes]:
    order = np.argsort(-counts, kind="stable")[
        : min(np.count_nonzero(counts), _DICTIONARY_BYTES)
    ]
    return [words[index] for index in order]


def _build_dictionary_content(separator: bytes, words: Iterable[bytes]) -> bytes:
    return _encode_prefix_sums(separator.join(words))[:_DICTIONARY_BYTES]


def _encode_prefix_sums(words: bytes) -> bytes:
    """Encode each byte as the prefix sum within its word, and each space as zero.

    The encoding is lossless, but matching byte sequences now indicate matching word prefixes. A
    suffix that a toxic word shares with harmless words no longer compresses.
    """
    data = np.frombuffer(b" %b " % words, np.uint8)
    sums = np.cumsum(data, dtype=np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    sums[:-1] -= np.repeat(sums[spaces[:-1]], spaces[1:] - spaces[:-1])
    sums[-1] = 0
    return sums.tobytes()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
