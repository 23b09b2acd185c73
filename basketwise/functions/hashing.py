"""Deterministic hashing. Values depend only on a row's keys, so they are stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def fingerprint(*columns: Column | str) -> tuple[Column, Column]:
    """Return a 128-bit hash as two 64-bit columns, to replace values that are expensive to sort or compare."""
    return xxhash64(lit(1), *columns), xxhash64(lit(2), *columns)


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket id in [0, ``n_buckets``)."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def every_bucket(n_buckets: Column | int) -> Column:
    """Explode a row into one copy per bucket id in [0, ``n_buckets``), to join rows salted with ``hash_bucket``."""
    return explode(sequence(lit(0), lit(n_buckets).cast("int") - 1))
