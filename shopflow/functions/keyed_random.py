"""Repeatable random draws keyed by row identity.

``F.rand(seed)`` depends on how rows fall into partitions.  A draw here is a hash of the seed,
a salt naming the draw, and the row's key columns, so the same row gets the same value however
the data is partitioned, and adding rows never changes the draws of existing ones.  The hash is
Spark's built-in 64-bit xxHash, evaluated inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52
_MASK = (1 << _BITS) - 1
_SCALE = float(1 << _BITS)


def keyed_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by ``seed``, ``salt`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(_SCALE)


def keyed_int(seed: int, salt: str, low: int, high: int, *keys: Column | str) -> Column:
    """A uniform integer in ``low..high`` (both included)."""
    u = keyed_uniform(seed, salt, *keys)
    return (F.floor(u * F.lit(high - low + 1)) + F.lit(low)).cast("long")


def keyed_hex(seed: int, salt: str, length: int, *keys: Column | str) -> Column:
    """``length`` lower-case hex characters (at most 32) drawn from the keys."""
    cols = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    return F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *cols)), 1, length)
