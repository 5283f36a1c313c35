"""Word-level helpers that run on whole texts inside tasks.

A word is a run of bytes other than ASCII white space, after lower-casing A-Z;
other letters keep their case.  Words and word windows are represented by
64-bit hashes, which are the same in every process.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
BLOCK = 1 << 18

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> U(30))
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=U))
_BYTE_VALUE[_IS_SPACE] = 0


def _position_factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor for ``n`` byte positions, and their inverses."""
    if len(_powers.get("up", ())) < n:
        for name, f in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            _powers[name] = np.multiply.accumulate(np.full(max(n, BLOCK), f, U))
    return _powers["up"], _powers["down"]


def _block_hashes(data: np.ndarray) -> np.ndarray:
    """Per word, the sum of its byte values times a factor for their place in it."""
    space = _IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] > space[1:]) + 1
    if not space[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, U)
    up, down = _position_factors(len(data))
    value = _BYTE_VALUE[data]
    value *= up[: len(data)]
    return mix(np.add.reduceat(value, starts) * down[starts])


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """The hashes of a text's words, in order; none for a missing text."""
    if not text:
        return np.empty(0, U)
    raw = text.encode("utf-8", "surrogatepass")
    raw = raw.lower() if lower else raw
    data = np.frombuffer(raw, np.uint8)
    if len(data) <= BLOCK:
        return _block_hashes(data)
    parts, at = [], 0
    while at < len(data):  # long texts go through in blocks that end between words
        end = min(at + BLOCK, len(data))
        while end < len(data) and not _IS_SPACE[data[end - 1]]:
            end += 1
        parts.append(_block_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    h = np.full(n, U(size))
    for k in range(size):
        h = mix(h + words[k : k + n])
    return h


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct word windows of a text, sorted."""
    return distinct(windows(word_hashes(text), size))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]
