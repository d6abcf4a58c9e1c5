"""64-bit hashes of byte spans and word sequences, for whole arrays at once.

A span's hash is a polynomial over its bytes, so that prefix sums give the
hash of any span of a buffer in constant time.  Equal spans have equal hashes
in every process; different ones agree with a chance of about 2**-60.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters the bits of each number; one-to-one."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


# A random-looking odd number for each byte value.
_BYTES = mix(np.arange(1, 257, dtype=U)) | U(1)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64; kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, U)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


class Spans:
    """Hashes of the spans of one buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.back = powers(_INVERSE, n + 1)
        self.sums = np.zeros(n + 1, U)
        np.cumsum(_BYTES[data] * powers(_BASE, n), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Of the bytes from each start up to its end; length takes part."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(U))

    def grams(self, length: int) -> np.ndarray:
        """Of the ``length`` bytes from each position at which so many are left."""
        if len(self.sums) <= length:
            return np.zeros(0, U)
        return mix((self.sums[length:] - self.sums[:-length]) * self.back[: len(self.sums) - length] + U(length))


# ASCII white space: 0x20 and 0x09 to 0x0D.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words of texts that lie end to end, and the offsets of each text's words."""
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)
