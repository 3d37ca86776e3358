"""Hashes of all words of many texts at once, and of runs of words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_ODD = 0x9E3779B97F4A7C15
#: Text bytes hashed at once.
_BYTES = 1 << 19


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(letters_only: bool) -> np.ndarray:
    """A number for each byte, the same for A-Z as for a-z; 0 for bytes between words."""
    byte = np.arange(256)
    values = mixed(np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64) + np.uint64(1))
    between = (byte == 32) | ((byte >= 9) & (byte <= 13))
    if letters_only:
        between = (byte < 128) & ~np.array([chr(b).isalnum() for b in byte])
    values[between] = 0
    return values


@lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number from 0 on, and those of its inverse, all modulo 2 ** 64."""
    inverse = np.uint64(pow(_ODD, -1, 1 << 64))
    return tuple(
        np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)])) for base in (np.uint64(_ODD), inverse)
    )


def word_hashes(texts: list[str], letters_only: bool = False) -> list[np.ndarray]:
    """A 64-bit hash of each word of each text, A-Z taken as a-z.

    Words stand between blanks, tabs and line breaks, or with ``letters_only``
    between all ASCII characters other than letters and digits.
    """
    out: list[np.ndarray] = []
    group: list[bytes] = []
    held = 0
    for text in texts:
        raw = text.encode("utf-8") + b"\n"
        if group and held + len(raw) > _BYTES:
            out += _hashed(group, letters_only)
            group, held = [], 0
        group.append(raw)
        held += len(raw)
    return out + (_hashed(group, letters_only) if group else [])


def _hashed(group: list[bytes], letters_only: bool) -> list[np.ndarray]:
    values = _byte_values(letters_only)[np.frombuffer(b"".join(group), np.uint8)]
    inside = np.concatenate([[False], values != 0]).astype(np.int8)
    change = np.diff(inside)
    first, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    powers, inverse = _powers(max(_BYTES, 1 << (len(values) - 1).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers[: len(values)])])
    hashes = mixed((sums[end] - sums[first]) * inverse[first])
    return np.split(hashes, np.searchsorted(first, np.cumsum([len(raw) for raw in group])[:-1]))


def shingle_set(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The distinct hashes, in order, of all runs of ``size`` words; of the whole text if it has fewer."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    runs = np.full(count, np.uint64(min(size, len(words))))
    for i in range(min(size, len(words))):
        runs = runs * np.uint64(_ODD) + words[i : i + count]
    return np.unique(mixed(runs))
