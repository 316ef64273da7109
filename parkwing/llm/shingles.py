"""Word shingles as 64-bit hashes, computed for a whole Arrow batch at once.

Words are runs of bytes other than space and the controls 0x09 to 0x0D, with
A-Z lower-cased.  A text of fewer words than a shingle needs gives one shingle
of all its words; a text without words, or null, gives none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
# Byte values spread over 64 bits, so that words made of similar bytes don't collide.
_BYTE_CODE = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, from 0 to n."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, 1 << 16)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]).cumprod(dtype=np.uint64)
                        for b in (_BASE, inverse))
    return _powers


def word_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of every word of one text, in order; ``data`` holds its UTF-8 bytes."""
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _base_powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[_LOWER[data]] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(data: np.ndarray, words: int) -> np.ndarray:
    """The distinct shingle hashes of one text, ascending."""
    h = word_hashes(data)
    if not len(h):
        return h
    width = min(words, len(h))
    out = np.zeros(len(h) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + h[k: len(h) - width + 1 + k]
    out = mix(out + np.uint64(width))
    out.sort()
    return out[np.diff(out, prepend=~out[:1]) != 0]


def texts_of(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copying; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else []
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return [data[offsets[i]: offsets[i + 1]] for i in range(len(column))]
