"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
# Powers of the base are kept for texts of this many bytes at a time.
REACH = 1 << 20


def _powers(base: int) -> np.ndarray:
    steps = np.full(REACH, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS:
        _POWERS[base] = _powers(base)
    if n > REACH:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return _POWERS[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def joined_texts(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, ASCII letters lower-cased and each text
    followed by a line end, and where each starts (with one more: the end)."""
    data = [(t or "").encode() for t in texts]
    starts = np.cumsum([0, *(len(d) + 1 for d in data)])
    return FOLD[np.frombuffer(b"\n".join([*data, b""]), np.uint8)], starts


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``run_hashes`` gets the hash of any run of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from ``starts`` up to ``ends``, wherever they lie."""
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of anything but ASCII white space."""
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def slices(texts: Sequence[str | None], size: int = REACH // 2) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` characters each."""
    start, seen = 0, 0
    for i, text in enumerate(texts):
        seen += len(text or "")
        if seen >= size:
            yield start, i + 1
            start, seen = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
