"""Seeded hashing: repeatable pseudo-random choices that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 30


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given values."""
    return F.xxhash64(F.lit(seed), *cols)


def seeded_fraction(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) that is a fixed function of the seed and the values, uniform over keys."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(_RESOLUTION)) / F.lit(float(_RESOLUTION))
