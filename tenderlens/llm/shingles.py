"""Word shingles of texts and their one-permutation MinHash signatures.

Words are runs of anything but ASCII white space, compared with A-Z lower-cased.
A text's set is its distinct shingles of ``SHINGLE_WORDS`` consecutive words,
each kept as a 64-bit hash; a shorter text is one shingle, an empty text none.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
BANDS = 32
ROWS = 4
BINS = BANDS * ROWS

_ODD = np.random.default_rng(11).integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# For each bin, the order in which it looks for a filled bin to copy when it is empty.
_LOOK = np.stack([np.random.default_rng(100 + i).permutation(BINS) for i in range(BINS)])
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_BAND_SALT = np.random.default_rng(12).integers(1, 2**63, BANDS, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(h: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words, given the words' hashes."""
    n = len(h) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, k, np.uint64)
    for i in range(k):
        out = mix(out + h[i:i + n] * _ODD[i % 8])
    return out


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(gram_hashes(word_hashes(words), min(len(words), SHINGLE_WORDS)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """One minimum per bin from a single hash of each shingle; empty bins copy a filled one.

    The high bits of a hash choose the bin.  The set is sorted, so a bin's minimum is
    its first element.  An empty bin takes the value of the first filled bin in an order
    of its own, which keeps every position's chance of agreement equal to the similarity.
    """
    first = np.searchsorted(shingles, _EDGES)
    filled = np.diff(np.append(first, len(shingles))) > 0
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _LOOK[empty]
        source[empty] = order[np.arange(len(empty)), filled[order].argmax(axis=1)]
    return shingles[first[source]]


def band_keys(sig: np.ndarray) -> np.ndarray:
    """One bucket key per band of ``ROWS`` signature positions."""
    rows = sig.reshape(BANDS, ROWS)
    key = _BAND_SALT.copy()
    for i in range(ROWS):
        key = mix(key + rows[:, i] * _ODD[i])
    return key.view(np.int64)
