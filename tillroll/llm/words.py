"""Hashing the words of many texts at once, from their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: ASCII capitals in lower case.
LOWER = (_BYTES + 32 * _UPPER).astype(np.uint8)
#: Letters, digits and every byte of a non-ASCII character.
WORD_BYTE = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

#: Every byte but ASCII white space.
SPACED_BYTE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mixed(_BYTES.astype(np.uint64) + np.uint64(1))
_powers: dict[str, np.ndarray] = {}


def _powers_upto(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 20)
        _powers["up"] = np.cumprod(np.full(size, _STEP))
        _powers["down"] = np.cumprod(np.full(size, _STEP_INVERSE))
    return _powers["up"], _powers["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes hash alike wherever they stand."""
    return sequence_hashes(_BYTE_VALUE[data], starts, ends)


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of evenly spread 64-bit values; equal spans hash alike wherever they stand."""
    return sums_hashes(sequence_sums(values), starts, ends)


def sequence_sums(values: np.ndarray) -> np.ndarray:
    """What ``sums_hashes`` needs of a sequence, to hash its spans again and again."""
    up, _ = _powers_upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return sums


def sums_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    _, down = _powers_upto(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, bounds: np.ndarray,
               word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and the words before each bound.

    A word is a run of ``word_byte`` (letters, digits and non-ASCII characters
    unless told otherwise) that no bound between rows cuts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_byte[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word on either side of the bound
    first[cuts] = last[cuts] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, bounds)
