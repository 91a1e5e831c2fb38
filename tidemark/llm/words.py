"""Words of a text as hashes, and hashes of runs of words.

A word is a run of bytes other than ASCII white space (space and 0x09-0x0D).
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_FINAL = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combined(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Hash of the ordered pair (left, right), element by element."""
    with np.errstate(over="ignore"):
        x = (left ^ (right * _ODD + (right >> np.uint64(31)))) * _FINAL
        x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


def rehashed(hashes: np.ndarray, seed: int) -> np.ndarray:
    """A second, independent hash of the same items."""
    return combined(hashes, np.uint64(seed * 2 + 1))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` items.

    Runs of length n are joined in pairs into runs of length 2n; the last step joins
    two overlapping runs, so any width works.  Fewer items than ``width`` give none.
    """
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    size = 1
    while size < width:
        step = min(size, width - size)
        hashes = combined(hashes[:-step], hashes[step:])
        size += step
    return hashes


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return hashes.view(np.int64)
