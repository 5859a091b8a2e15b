"""Consecutive row numbers over a whole table without a single-task window.

``row_number()`` over a window with no partitioning pulls every row into one
task. Here the table is range-partitioned and sorted by the ordering keys,
each row takes its position inside its partition, and a tiny per-partition
count table (one row per partition) supplies the offsets. The sorted rows are
written once with their places, so counts and result see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.session import fresh_path

_PART = "__tl_part"
_POS = "__tl_pos"
_OFFSET = "__tl_offset"
_SIZE = "__tl_size"


def with_row_numbers(df: DataFrame, order_by: list[str | Column], name: str = "row_id") -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order_by`` order.

    ``order_by`` must be a total order (unique keys). Then the numbering is the
    same on every run, and a recomputed partition after an executor loss gets
    the same numbers. Ranks run from 1 to the row count without gaps.
    """
    ordered = df.orderBy(*order_by)
    # Within one task the rows arrive in sorted order; monotonically_increasing_id
    # packs (partition index << 33) + position in partition.
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_POS),
    ).withColumn(_POS, F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33))
    path = fresh_path(df.sparkSession, "numbered")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(
        _PART,
        (F.sum(_SIZE).over(Window.orderBy(_PART)) - F.col(_SIZE)).alias(_OFFSET),
    )
    return tagged.join(F.broadcast(offsets), _PART).select(
        *[F.col(c) for c in df.columns],
        (F.col(_POS) + F.col(_OFFSET) + F.lit(1)).alias(name),
    )


def rank_within_groups(
    df: DataFrame, group_col: str, order_by: list[str | Column], name: str = "rank"
) -> DataFrame:
    """0-based rank of each row inside its ``group_col`` group, in ``order_by`` order.

    One global numbering over (group, order) keys, minus the group's first
    number. A large group is spread over many range partitions instead of one
    task. ``(group_col, *order_by)`` must be a total order, and the groups must
    be few (such as the columns of a table): their first numbers are broadcast.
    """
    numbered = with_row_numbers(df, [F.col(group_col), *order_by], "__tl_global")
    firsts = numbered.groupBy(group_col).agg(F.min("__tl_global").alias("__tl_first"))
    return numbered.join(F.broadcast(firsts), group_col).select(
        *[F.col(c) for c in df.columns],
        (F.col("__tl_global") - F.col("__tl_first")).cast("int").alias(name),
    )
