"""Word shingles of a text as 64-bit hashes, for set similarity in tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_digest

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
# One odd multiplier per place in a shingle, so that word order counts.
_PLACES = np.array([pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i in range(64)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit value."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a UTF-8 text.

    Letters A-Z are lower-cased and words are split at ASCII white space. A
    text of fewer words gives its whole word sequence as one shingle; a text
    without words gives none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxh3_64_digest, words)), np.uint64)
    size = min(size, len(words))
    last = len(words) - size + 1
    total = np.zeros(last, np.uint64)
    for i in range(size):
        total += hashes[i : i + last] * _PLACES[i]
    total = np.sort(mix64(total))
    return total[np.append(True, total[1:] != total[:-1])]
