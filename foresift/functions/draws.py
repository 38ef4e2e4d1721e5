"""Deterministic random values derived by hashing row keys, stable across task retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    pi,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from foresift.functions import ColumnOrName

MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return 64 pseudorandom bits per key. Different seeds or salts produce independent values."""
    return xxhash64(lit(f"{seed}/{salt}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Sample a double uniformly from [0, 1)."""
    return shiftrightunsigned(
        random_bits(seed, salt, *key_cols), 64 - MANTISSA_BITS
    ) / float(2**MANTISSA_BITS)


def uniform_below(
    bound: Column | int, seed: int, salt: str, *key_cols: ColumnOrName
) -> Column:
    """Sample an integer uniformly from 0 to ``bound - 1``, inclusive."""
    return pmod(random_bits(seed, salt, *key_cols), lit(bound))


def standard_normal(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    u1, u2 = (
        uniform(seed, f"{salt}/{suffix}", *key_cols) for suffix in ("radius", "turn")
    )
    return sqrt(-2 * log(1 - u1)) * cos(2 * pi() * u2)
