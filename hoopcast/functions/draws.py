"""Deterministic pseudo-random values computed by hashing a row's columns.

Unlike `rand`, the results do not depend on row order or partitioning, and are stable across task
retries.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_int64(salt: str, seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *columns)


def random_uniform(salt: str, seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_int64(salt, seed, *columns), 11) / float(2**53)


def random_bit(salt: str, seed: int, *columns: Column | str) -> Column:
    """Return 0 or 1 with equal probability."""
    return (random_int64(salt, seed, *columns) < 0).cast("int")
