"""Repeatable per-request sampling that gives the same rows in batch and stream."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def sample_fraction(seed: int, key: Column) -> Column:
    """The first 8 hex digits of md5('seed:key') as an integer, divided by 2^32; in [0, 1)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(_TWO_32)


def keep_sample(seed: int, key: Column, rate: float) -> Column:
    """True when the key falls in the sample; rows of one key are kept or dropped together."""
    if rate >= 1.0:
        return F.lit(True)
    return sample_fraction(seed, key) < F.lit(float(rate))
