"""Deterministic random values derived from a seed and key columns.

Values are hash-based, so they are unaffected by row order, partitioning or task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform 64-bit integer. Different salts produce independent values."""
    return F.xxhash64(F.xxhash64(F.lit(f"{salt}:{seed}")), *keys)


def random_below(
    bound: int | Column, salt: str, seed: int, *keys: Column | str
) -> Column:
    """Return a uniform integer in ``[0, bound)``."""
    return F.pmod(random_bits(salt, seed, *keys), F.lit(bound))


def random_fraction(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform double in ``[0, 1)``."""
    return _bits_to_fraction(random_bits(salt, seed, *keys))


def random_vector(
    length: int | Column, salt: str, seed: int, *keys: Column | str, limit: float = 1.0
) -> Column:
    """Return an array of independent uniform doubles in ``[0, limit)``."""
    row_bits = F.array_repeat(random_bits(salt, seed, *keys), length)
    return F.transform(
        row_bits, lambda bits, i: _bits_to_fraction(F.xxhash64(bits, i)) * limit
    )


def random_noise(
    length: int | Column, salt: str, seed: int, *keys: Column | str
) -> Column:
    """Return an array of independent uniform doubles between -0.5 and 0.5."""
    row_bits = F.array_repeat(random_bits(salt, seed, *keys), length)
    return F.transform(row_bits, lambda bits, i: F.xxhash64(bits, i) * 2.0**-64)


def _bits_to_fraction(bits: Column) -> Column:
    return F.shiftrightunsigned(bits, 11) * 2.0**-53
