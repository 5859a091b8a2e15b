"""Repeatable pseudo-random buckets computed from row content.

A bucket depends only on a salt and the hashed values, never on partitioning,
file layout or row order, so splits and folds built on it are identical across
reruns and cluster sizes, and a key keeps its side when other keys come or go.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def key_bucket(key: Column | str, salt: str | int, buckets: int = BUCKETS) -> Column:
    """Bucket in [0, buckets) of one key: the first 8 hex digits of
    md5('<salt>:<key>') read as an unsigned integer, modulo ``buckets``.

    Being plain md5 over text, the same bucket can be computed in any SQL
    engine, which lets a split be checked from outside Spark.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def content_bucket(columns: list[str], salt: str | int, buckets: int = BUCKETS) -> Column:
    """Bucket in [0, buckets) of a whole row's content, for tables without a key.

    Uses xxhash64 over the salt and the given columns, which stays inside
    whole-stage code generation. Identical rows share a bucket.
    """
    return F.pmod(F.xxhash64(F.lit(str(salt)), *[F.col(c) for c in columns]), F.lit(buckets))
