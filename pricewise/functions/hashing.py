"""Seeded, order-independent hashes of the product key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(key: Column, seed: int = 42) -> Column:
    """MD5 of ``'<seed>:' + key`` as 32 lower-case hex digits."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def split_label(key: Column, seed: int = 42, test_share: float = 0.2) -> Column:
    """``'test'`` when the first 8 hex digits of the key hash, mod 10000, fall below the share.

    The split depends only on the key, never on row order or partitioning.
    """
    bucket = F.conv(F.substring(sample_hash(key, seed), 1, 8), 16, 10).cast("bigint") % F.lit(10000)
    return F.when(bucket < F.lit(int(round(test_share * 10000))), F.lit("test")).otherwise(F.lit("train"))
