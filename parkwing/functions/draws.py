"""Reproducible random draws keyed by row, independent of partitioning.

``uniform(seed, salt, key)`` hashes the seed, a per-purpose salt and the row
key with 64-bit xxHash and keeps 53 bits, giving a double in [0, 1).  The
same seed and key always give the same draw; different salts give
independent draws for different columns of the same row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A draw in [0, 1) from the seed, a salt naming its purpose and the row key."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), F.lit(salt), *keys)
    return (h.bitwiseAND(F.lit(_MASK53))).cast("double") / float(1 << 53)


def choice(seed: int, salt: str, options: list[str], *keys: Column) -> Column:
    """One element of ``options``, each equally likely."""
    if not options:
        raise ValueError("options must not be empty")
    idx = F.floor(uniform(seed, salt, *keys) * len(options)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)


def between(seed: int, salt: str, lo: float, hi: float, *keys: Column) -> Column:
    """Uniform in [lo, hi)."""
    return F.lit(float(lo)) + uniform(seed, salt, *keys) * F.lit(float(hi) - float(lo))
