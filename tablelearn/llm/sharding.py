"""Shuffle documents uniformly into shards of exact size.

Every assignment of rows to places in the shards is equally likely, and shard
sizes differ by one row at most. The rows are not sorted for it. Each partition
draws how many of its rows go to each part of each shard, from the distribution
that a uniform shuffle would give (multivariate hypergeometric). It deals that
many labels to its rows at random, the rows move, and each part is put in random
order. No partition needs to see the draws of another one: the draws form a tree
over the partitions, whose nodes are seeded by their place, so every task walks
down to its own row of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

#: A shard is put together from at least so many parts, and from more when they would pass PART_ROWS.
PARTS = 16
PART_ROWS = 1 << 20

#: So few rows are drawn one by one.
FEW = 4096


def draw_counts(room: np.ndarray, n: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows come from each group, when they are drawn at random without putting back.

    ``room`` has the groups' sizes, of any magnitude. A coin for each row comes
    close to ``n``; the few rows that are missing or too many are drawn again in
    the same way, which keeps every choice of ``n`` rows equally likely.
    """
    total = int(room.sum())
    if 2 * n > total:
        return room - draw_counts(room, total - n, random)
    if n <= FEW:
        rows = random.choice(total, n, replace=False, shuffle=False) if n else np.zeros(0, np.int64)
        return np.bincount(np.searchsorted(np.cumsum(room), rows, side="right"), minlength=len(room))
    drawn = random.binomial(room, n / total)
    missing = n - int(drawn.sum())
    if missing >= 0:
        return drawn + draw_counts(room - drawn, missing, random)
    return drawn - draw_counts(drawn, -missing, random)


def partition_counts(partition: int, ends: np.ndarray, room: np.ndarray, seed: int) -> np.ndarray:
    """One partition's row of the matrix: how many of its rows go to each part.

    ``ends`` has 0 and then the running total of the partitions' sizes, ``room``
    the parts' sizes. Both have the same sum.
    """
    low, high = 0, len(ends) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_counts(room, int(ends[middle] - ends[low]), np.random.default_rng([seed, 0, low, high]))
        if partition < middle:
            room, high = left, middle
        else:
            room, low = room - left, middle
    return room


def _near_equal(total: int, groups: int) -> np.ndarray:
    return total // groups + (np.arange(groups) < total % groups)


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to all rows.

    Rows may have any columns, nulls and repeated rows included; a column named
    shard or slot is replaced. The rows are written once in the checkpoint folder
    with their places, so a repeated task deals them out as before. An empty
    table gives an empty one. The same files read in the same splits are dealt
    alike for the same ``seed``.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    # The id holds the partition's number above bit 33 and the row's place in it below.
    placed = stored(docs.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("place")), "places")
    sizes = placed.groupBy(F.shiftright("place", 33).alias("partition")).count().orderBy("partition").collect()
    ends = np.concatenate([[0], np.cumsum([r["count"] for r in sizes], dtype=np.int64)]).astype(np.int64)
    numbers = {r["partition"]: i for i, r in enumerate(sizes)}

    shard_sizes = _near_equal(int(ends[-1]), shards)
    parts = max(PARTS, -(-int(shard_sizes[0]) // PART_ROWS))
    room = np.concatenate([_near_equal(int(size), parts) for size in shard_sizes])
    begins = np.concatenate([np.cumsum(r) - r for r in room.reshape(shards, parts)])

    @F.pandas_udf("part int, shard int, begin long")
    def deal(places: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, labels = None, None
        for batch in places:
            place = batch.to_numpy()
            part = np.empty(len(place), dtype=np.int32)
            partitions = place >> 33
            for partition in np.unique(partitions):
                if partition != known:
                    number = numbers[int(partition)]
                    counts = partition_counts(number, ends, room, seed)
                    labels = np.random.default_rng([seed, 1, number]).permutation(np.repeat(np.arange(len(room), dtype=np.int32), counts))
                    known = partition
                rows = partitions == partition
                part[rows] = labels[place[rows] & ((1 << 33) - 1)]
            yield pd.DataFrame({"part": part, "shard": part // parts, "begin": begins[part]})

    inside = Window.partitionBy("to.part").orderBy(F.xxhash64("place", F.lit(seed)), "place")
    return placed.withColumn("to", deal("place")).select(
        "row.*", F.col("to.shard").alias("shard"), (F.col("to.begin") + F.row_number().over(inside) - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write the shuffled documents as Parquet, one folder for each shard, in the order of their slots."""
    shuffle_into_shards(docs, shards, seed).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 16 shards whose row counts are at most one apart."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
