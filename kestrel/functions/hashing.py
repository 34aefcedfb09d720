"""Term hashing into a fixed number of buckets with the standard 32-bit
MurmurHash3 (x86 variant, seed 42) of the term's UTF-8 bytes, the same
function ``pyspark.ml.feature.HashingTF`` uses.

Spark SQL's own ``hash()`` is a different Murmur3 variant (it mixes the
last 1-3 bytes one by one), so rows-form jobs use the small helper below.
It runs in Arrow batches on the executors and hashes each term of a batch once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_M32 = 0xFFFFFFFF
_C1 = 0xCC9E2D51
_C2 = 0x1B873593


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & _M32


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, returned as a signed 32-bit int."""
    h = seed & _M32
    n = len(data)
    full = n - n % 4
    for off in range(0, full, 4):
        k = int.from_bytes(data[off:off + 4], "little")
        k = _rotl((k * _C1) & _M32, 15) * _C2 & _M32
        h = (_rotl(h ^ k, 13) * 5 + 0xE6546B64) & _M32
    if n > full:
        k = int.from_bytes(data[full:], "little")
        h ^= _rotl((k * _C1) & _M32, 15) * _C2 & _M32
    h ^= n
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & _M32
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & _M32
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def term_bucket(term: str, buckets: int = 5000, seed: int = 42) -> int:
    """Non-negative remainder of the term's hash modulo ``buckets``."""
    return murmur3_32(term.encode("utf-8"), seed) % buckets


def bucket_column(term: Column, buckets: int = 5000, seed: int = 42) -> Column:
    """Vectorized UDF: bucket of each term (null stays null)."""
    def fn(s: pd.Series) -> pd.Series:
        codes, terms = pd.factorize(s)  # null has code -1, which takes the last entry
        found = pd.array([*(term_bucket(t, buckets, seed) for t in terms), None], "Int32")
        return pd.Series(found.take(codes))
    return F.pandas_udf(fn, "int")(term)
