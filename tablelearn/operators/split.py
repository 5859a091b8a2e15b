"""Repeatable train / held-out splits and cross-validation folds.

``DataFrame.randomSplit`` samples each partition with a seed, so the same rows
in another partitioning land on other sides. These splits hash row content
instead (see :mod:`tablelearn.functions.hashing`): a filter, with no sort and
no shuffle, that gives the same answer on every run and cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import BUCKETS, content_bucket, key_bucket

SPLIT_SEED = 1
FOLD_SEED = "fold"


def held_out_flag(key: str, seed: str | int = SPLIT_SEED, held_out_share: float = 0.1) -> Column:
    """True when ``key`` falls in the held-out share of hash buckets."""
    cut = int(round(BUCKETS * (1.0 - held_out_share)))
    return key_bucket(key, seed) >= F.lit(cut)


def keyed_split(df: DataFrame, key: str, seed: str | int = SPLIT_SEED,
                held_out_share: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) by hashing ``key``; all rows of a key share a side."""
    flag = held_out_flag(key, seed, held_out_share)
    return df.where(~flag), df.where(flag)


def content_split(df: DataFrame, columns: list[str], seed: str | int = SPLIT_SEED,
                  held_out_share: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) for a table without a key, hashing whole rows.

    Repeated identical rows are all kept and fall on the same side.
    """
    cut = int(round(BUCKETS * (1.0 - held_out_share)))
    bucket = content_bucket(columns, seed)
    return df.where(bucket < F.lit(cut)), df.where(bucket >= F.lit(cut))


def with_fold(df: DataFrame, columns: list[str], num_folds: int = 3,
              seed: str | int = FOLD_SEED, name: str = "fold") -> DataFrame:
    """Add an int fold index in [0, num_folds) from a hash of row content.

    Used as ``CrossValidator``'s ``foldCol``, so folds do not depend on
    partitioning either. The salt differs from the split's.
    """
    return df.withColumn(name, F.pmod(F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in columns]),
                                      F.lit(num_folds)).cast("int"))
