"""Deterministic random values derived from a seed and a row id.

Unlike ``rand()``, the results are stable across repartitioning and task retries.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, column, columns

# P(X <= k) for X ~ Poisson(1), truncated where it becomes indistinguishable from 1 in double precision.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(17)))
# The CDF mapped to thresholds in the signed 64-bit integer range.
POISSON_LIMITS = [int((probability - 0.5) * 2**64) for probability in POISSON_CDF]
# Prime constants 1, 2, 3 and 5 of the XXH64 hash.
PRIME_1 = 0x9E3779B185EBCA87
PRIME_2 = 0xC2B2AE3D27D4EB4F
PRIME_3 = 0x165667B19E3779F9
PRIME_5 = 0x27D4EB2F165667C5


def random_key(seed: int, *ids: ColumnOrName) -> Column:
    """Hash the seed and ids to a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(seed).cast("long"), *columns(ids))


def md5_digest(seed: int, *ids: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the string '<seed>:<id>[:<id>...]'."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *[id_col.cast("string") for id_col in columns(ids)]
        )
    )


def md5_key(seed: int, *ids: ColumnOrName) -> Column:
    """Return the first 60 bits of :func:`md5_digest`. Slower than :func:`random_key`, but reproducible outside Spark."""
    return F.conv(F.substring(md5_digest(seed, *ids), 1, 15), 16, 10).cast("long")


def uniform(seed: int, *ids: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(seed, *ids), 11) * 2.0**-53


def poisson_sample_count(key_col: str) -> Column:
    """Map a :func:`random_key` to a Poisson(1) count of how many times the row appears in a bootstrap sample."""
    key = column(key_col)
    sample_count = F.when(key < POISSON_LIMITS[0], 0)
    for count, threshold in enumerate(POISSON_LIMITS[1:], start=1):
        sample_count = sample_count.when(key < threshold, count)
    return sample_count.otherwise(len(POISSON_LIMITS))


def bootstrap_sample_counts(keys: np.ndarray, replicate: int) -> np.ndarray:
    """Compute :func:`poisson_sample_count` of ``random_key(seed, *ids, replicate)`` from ``random_key(seed, *ids)``.

    Spark chains hashes by using the running hash as the seed for the next value. Reproducing the last step in NumPy
    lets a task generate every bootstrap sample from a single copy of the rows.
    """
    hashes = (keys.view(np.uint64) + (PRIME_5 + 4)) ^ (replicate * PRIME_1 % 2**64)
    hashes = (hashes << 23 | hashes >> 41) * PRIME_2 + PRIME_3
    hashes = (hashes ^ hashes >> 33) * PRIME_2
    hashes = (hashes ^ hashes >> 29) * PRIME_3
    return np.searchsorted(
        POISSON_LIMITS, (hashes ^ hashes >> 32).view(np.int64), side="right"
    )
