"""Seeded, partition-independent pseudo-random numbers as column expressions.

A value depends only on the seed and the row's key, so a re-run, a retry after a
lost executor or a different partitioning gives the same draw.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_hash(seed: int, *keys) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5('seed:key...') over 2^32."""
    parts = [F.lit(str(seed))]
    for k in keys:
        parts.append(F.lit(":"))
        parts.append(F.coalesce((k if isinstance(k, Column) else F.col(k)).cast("string"), F.lit("")))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def uniform_hash_sql(seed: int, key_sql: str) -> str:
    """The same draw as ``uniform_hash(seed, key)`` written in DuckDB SQL."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
