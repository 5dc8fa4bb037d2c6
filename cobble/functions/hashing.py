"""Layout-independent randomness from MD5 of a seeded key.

A row's fate in a sample or split depends only on its key and the seed, never
on partitioning, file order or executor, so a retried task or a re-run job
makes the same choice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed, *keys) -> Column:
    """``md5('<seed>:<key1>[:<key2>...]')`` as lower-case hex text."""
    parts = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append((F.col(k) if isinstance(k, str) else k).cast("string"))
    return F.md5(F.concat(*parts))


def hash_prefix_below(seed, keys, bound_hex: str) -> Column:
    """True when the first ``len(bound_hex)`` hex digits sort below ``bound_hex``."""
    if isinstance(keys, str):
        keys = [keys]
    return F.substring(seeded_md5(seed, *keys), 1, len(bound_hex)) < F.lit(bound_hex)


def hash_unit(seed, keys) -> Column:
    """A number in [0, 1): the first eight hex digits read as an integer / 16^8."""
    if isinstance(keys, str):
        keys = [keys]
    head = F.substring(seeded_md5(seed, *keys), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(float(16 ** 8))


def bound_for_fraction(fraction: float, digits: int = 4) -> str:
    """Hex bound whose ``digits``-long prefixes below it make up ``fraction`` of all.

    0.8 gives ``'cccd'`` and 0.7 gives ``'b333'``.
    """
    n = round(fraction * 16 ** digits)
    return format(n, f"0{digits}x") if n < 16 ** digits else "g" * digits


def hash_bucket(seed, keys, buckets: int) -> Column:
    """A bucket 0..buckets-1 from the first eight hex digits of the seeded hash."""
    if isinstance(keys, str):
        keys = [keys]
    head = F.conv(F.substring(seeded_md5(seed, *keys), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(buckets)).cast("int")
