"""Fast exact word splitting and hashing shared by the text operators.

Texts are handled as UTF-8 bytes: ``bytes.translate`` and ``bytes.split`` run at memory
speed, and everything after the words' hashes is array arithmetic.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: A-Z become a-z; every other byte stays.
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

#: As LOWER_ASCII, and every ASCII character other than a letter or digit becomes a space.
LOWER_WORD_CHARS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER_ASCII)

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def word_codes(words: list[bytes]) -> np.ndarray:
    """64-bit code of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def combine(*codes: np.ndarray) -> np.ndarray:
    """One well-mixed code for each row of equally long code columns, order included."""
    with np.errstate(over="ignore"):
        mixed = codes[0] * _MULTIPLIERS[0]
        for k, column in enumerate(codes[1:], 1):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * _MULTIPLIERS[k % 5] + column
        mixed ^= mixed >> np.uint64(32)
        mixed *= _MULTIPLIERS[1]
        return mixed ^ (mixed >> np.uint64(29))


def shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct codes of the ``width``-word windows; a shorter text is one window."""
    if len(codes) == 0:
        return codes
    width = min(width, len(codes))
    return np.unique(combine(*(codes[k:len(codes) - width + k + 1] for k in range(width))))
