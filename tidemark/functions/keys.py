"""Message keys: the log's default partitioner (32-bit murmur2 of the key bytes)."""

from __future__ import annotations

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Constants of the 32-bit murmur2 hash as the log's client partitioner uses it.
MURMUR2_SEED = 0x9747B28C
MURMUR2_M = 0x5BD1E995
MURMUR2_R = 24
_MASK = np.uint64(0xFFFFFFFF)


def _mul(a, b):
    return (a * np.uint64(b)) & _MASK


def murmur2_many(keys: list[bytes]) -> np.ndarray:
    """murmur2 of many byte strings, vectorised over strings of equal length."""
    out = np.zeros(len(keys), dtype=np.uint64)
    lengths = np.fromiter((len(k) for k in keys), dtype=np.int64, count=len(keys))
    for length in np.unique(lengths):
        idx = np.nonzero(lengths == length)[0]
        n = int(length)
        if n:
            data = np.frombuffer(b"".join(keys[i] for i in idx), dtype=np.uint8).reshape(len(idx), n).astype(np.uint64)
        else:
            data = np.zeros((len(idx), 0), dtype=np.uint64)
        h = np.full(len(idx), (MURMUR2_SEED ^ n) & 0xFFFFFFFF, dtype=np.uint64)
        for i in range(n // 4):
            k = data[:, 4 * i] | (data[:, 4 * i + 1] << np.uint64(8)) | (data[:, 4 * i + 2] << np.uint64(16)) \
                | (data[:, 4 * i + 3] << np.uint64(24))
            k = _mul(k, MURMUR2_M)
            k ^= k >> np.uint64(MURMUR2_R)
            k = _mul(k, MURMUR2_M)
            h = _mul(h, MURMUR2_M)
            h ^= k
        tail = n & ~3
        rem = n % 4
        if rem == 3:
            h ^= data[:, tail + 2] << np.uint64(16)
        if rem >= 2:
            h ^= data[:, tail + 1] << np.uint64(8)
        if rem >= 1:
            h ^= data[:, tail]
            h = _mul(h, MURMUR2_M)
        h ^= h >> np.uint64(13)
        h = _mul(h, MURMUR2_M)
        h ^= h >> np.uint64(15)
        out[idx] = h
    return out


@pandas_udf(T.LongType())
def _murmur2_udf(keys: pd.Series) -> pd.Series:
    present = keys.notna().to_numpy()
    values = [bytes(k) for k in keys[present]]
    result = np.zeros(len(keys), dtype=np.int64)
    result[present] = murmur2_many(values).astype(np.int64)
    return pd.Series(result).where(present, None).astype("Int64")


def murmur2(key_bytes: Column) -> Column:
    """Unsigned 32-bit murmur2 of a binary column (null for null keys)."""
    return _murmur2_udf(key_bytes)


def key_partition(key_bytes: Column, partitions: int) -> Column:
    """Partition of a keyed message: murmur2 with the sign bit cleared, modulo ``partitions``."""
    return (murmur2(key_bytes).bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(partitions)).cast("int")

# Ship this module's task functions by value, so executors need not have the
# package installed to run them.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
