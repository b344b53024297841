"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike `rand`, the values are stable across row ordering, partitioning and task retries. Different
salts produce independent values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def choice(
    num_options: Column | int, key: Column | str, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed integer in [0, `num_options`)."""
    return floor(uniform(key, salt, seed) * num_options)
