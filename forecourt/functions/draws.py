"""Seeded, layout-independent random draws.

``rand(seed)`` depends on how rows are split into partitions, so the same seed
gives different data on a different cluster.  Here every draw is a hash of the
seed, the row's natural key and the draw's name, which is the same wherever
the row is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, name: str, *keys: Column | str) -> Column:
    """A double uniform in [0, 1) determined by (seed, name, keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(name), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_between(seed: int, name: str, low: float, high: float, *keys: Column | str) -> Column:
    """A double uniform in [low, high)."""
    return F.lit(low) + uniform(seed, name, *keys) * F.lit(high - low)


def uniform_int(seed: int, name: str, low: int, high: int, *keys: Column | str) -> Column:
    """An integer uniform in [low, high], both ends included."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, name, *keys) * F.lit(span))).cast("int")


def pick(options: list[str], seed: int, name: str, *keys: Column | str) -> Column:
    """One of ``options``, each equally likely."""
    idx = uniform_int(seed, name, 1, len(options), *keys)
    return F.element_at(F.array(*[F.lit(o) for o in options]), idx)
