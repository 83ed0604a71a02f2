"""Word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5


def shingle_hashes(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words, with A-Z in lower case.

    Words end at blanks and the characters 09 to 0D.  A text of fewer words is one run; without
    words there is none.
    """
    words = (text or "").encode().lower().split()  # of bytes: ASCII rules for both
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for shift in range(width):
        runs = (runs ^ hashes[shift : shift + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)
