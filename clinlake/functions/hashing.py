"""Keyed pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the partition layout, so a rerun on another
cluster would release a different permutation or noise draw.  Instead every
random choice is a hash of (seed, purpose, row key): the first 13 hex digits of
an MD5 digest give 52 uniform bits, and ``u = (bits + 0.5) / 2**52`` lies
strictly inside (0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)


def keyed_bits(seed: str | int, purpose: str, *keys: Column | str) -> Column:
    """52 uniform bits as a bigint, from the seed, a purpose tag and row keys."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("\u001f", *[F.coalesce(p, F.lit("\u0000")) for p in parts]))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")


def keyed_uniform(seed: str | int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in (0, 1) fixed by seed, purpose and row keys."""
    return (keyed_bits(seed, purpose, *keys).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_52)


def keyed_uniform_sql(seed: str, purpose: str, *parts: str) -> str:
    """Reference SQL (DuckDB) for :func:`keyed_uniform` over SQL expressions ``parts``."""
    args = ", ".join([f"'{seed}'", f"'{purpose}'", *[f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts]])
    return f"((CAST(('0x' || substr(md5(concat_ws(chr(31), {args})), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0)"
