"""Mix document sources to target weights along a training run.

A source has a weight schedule: weights at times between 0 (start of the run)
and 1 (its end), joined by straight lines. The integral of the schedule is the
source's weight; together the sources share a budget of words by these weights,
where no source is read more than ``MAX_REPEATS`` times and what it leaves is
shared among the others. Within a source, documents follow each other in a
random but repeatable order, again and again. The schedule's running integral
says how many of the source's words are due by any time; inverting it at the
place where a document begins gives its position in the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

MAX_REPEATS = 3

#: Parts that each source is dealt into; their running sums are taken side by side.
SLICES = 1024

#: Schedules given to the sources in turn, as (time, weight) points. Their
#: integrals are 5, 2 and 1: a steady base, a source that comes in late and one
#: that fades out.
CURRICULUM = [
    [(0.0, 5.0), (1.0, 5.0)],
    [(0.0, 1.0), (0.5, 2.0), (1.0, 3.0)],
    [(0.0, 1.5), (1.0, 0.5)],
]

#: Columns that tell when a document is read: position in the run, and how often it was read before.
ORDER = ("train_position", "train_copy")

WORD = r"[^\x20\x09-\x0D]+"


def schedule_segments(points: list[tuple[float, float]]) -> list[tuple[float, float, float, float]]:
    """(start, weight there, slope, integral before) of each piece of a schedule.

    Times must rise from 0 to 1 and weights must not be negative or all 0.
    """
    times = [t for t, _ in points]
    if times[0] != 0 or times[-1] != 1 or any(a >= b for a, b in zip(times, times[1:])):
        raise ValueError("schedule times must rise from 0 to 1")
    if min(w for _, w in points) < 0 or max(w for _, w in points) == 0:
        raise ValueError("schedule weights must not be negative or all 0")
    pieces, before = [], 0.0
    for (t0, w0), (t1, w1) in zip(points, points[1:]):
        pieces.append((t0, w0, (w1 - w0) / (t1 - t0), before))
        before += (t1 - t0) * (w0 + w1) / 2
    return pieces


def schedule_integral(points: list[tuple[float, float]]) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(points, points[1:]))


def _position(pieces: Column, due: Column) -> Column:
    """The time by which the schedule's integral reaches ``due``."""
    piece = F.element_at(F.filter(pieces, lambda p: p["before"] <= due), -1)
    left = due - piece["before"]
    root = F.sqrt(F.greatest(F.lit(0.0), piece["weight"] ** 2 + 2 * piece["slope"] * left))
    step = F.when(left <= 0, 0.0).otherwise(2 * left / (piece["weight"] + root))
    return F.least(F.lit(1.0), piece["start"] + step)


def source_targets(sizes: DataFrame, curriculum: list[list[tuple[float, float]]], max_repeats: int) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size, one row for each source. Sources in
    code point order, null last, take the schedules in turn. Adds weight, pieces
    (of the schedule) and target. Targets sum to all words; a source at its
    limit of ``max_repeats`` times its size leaves the rest to the others.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    schedules = F.array(
        *[
            F.struct(
                F.lit(schedule_integral(points)).alias("weight"),
                F.array(
                    *[F.struct(*[F.lit(v).alias(k) for k, v in zip(("start", "weight", "slope", "before"), piece)]) for piece in schedule_segments(points)]
                ).alias("pieces"),
            )
            for points in curriculum
        ]
    )
    turn = (F.row_number().over(ordered) - 1) % len(curriculum)
    weighed = sizes.withColumn("schedule", F.get(schedules, turn)).select(
        "source", "source_size", "schedule.weight", "schedule.pieces", (F.lit(float(max_repeats)) * F.col("source_size")).alias("most")
    )
    # Sources reach their limits in the order of limit over weight. Those before
    # a source are at their limits when the level that is left stays above them.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, onwards = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    free = weighed.withColumn("level", level).withColumn("free", F.col("level") * F.col("weight") <= F.col("most"))
    share = F.max(F.when(F.col("free"), F.col("level"))).over(everything)
    return free.withColumn("share", share).select(
        "source", "source_size", "weight", "pieces", F.least("most", F.col("share") * F.col("weight")).alias("target")
    )


def plan_mix(
    docs: DataFrame, curriculum: list[list[tuple[float, float]]] = CURRICULUM,
    max_repeats: int = MAX_REPEATS, whole_documents: bool = False, seed: int = 0,
) -> DataFrame:
    """Decide for each document how often and when it is read.

    ``docs`` needs doc_id (unique), text and source. Returns doc_id, source,
    size (words), source_size, target, taken (words read, repeats counted) and
    takes, an array of (copy, words, position) in order. The last document of a
    source is read only up to the target; with ``whole_documents`` it is read
    whole if at least half of it is due, else not at all. Documents without
    words are never read, and an empty table gives an empty plan.
    """
    counted = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("place", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("slice", F.pmod("place", F.lit(SLICES)).cast("int")),
        "sizes",
    )
    slices = counted.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sources = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), curriculum, max_repeats)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("begin"))
    # At most SLICES rows for each source, which carry all that is known of it.
    known = begins.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    known = known.withColumnsRenamed({"source": "of", "slice": "part"})

    inside = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        counted.withColumn("ahead", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(known, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
        .withColumn("offset", F.col("begin") + F.col("ahead"))
    )

    def take(copy: Column) -> Column:
        start = copy * F.col("source_size") + F.col("offset")
        due = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        words = F.when(2 * due >= F.col("size"), F.col("size")).otherwise(F.lit(0)) if whole_documents else due
        integral = F.col("weight") * F.least(F.lit(1.0), start / F.greatest("target", F.lit(1.0)))
        return F.struct(copy.alias("copy"), words.cast("long").alias("words"), _position(F.col("pieces"), integral).alias("position"))

    takes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), take), lambda t: t["words"] > 0)
    return placed.withColumn("takes", takes).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("takes", F.lit(0).cast("long"), lambda a, t: a + t["words"]).alias("taken"), "takes",
    )


def mix_documents(
    docs: DataFrame, curriculum: list[list[tuple[float, float]]] = CURRICULUM,
    max_repeats: int = MAX_REPEATS, with_order: bool = False,
) -> DataFrame:
    """The documents in training order, whole, each as often as it is read.

    Rows have the columns of ``docs`` and are range-sorted by position. Files
    do not keep that order when they are read again; ``with_order`` adds the
    columns ``ORDER``, by which (then by doc_id) it can be restored; they replace
    columns of ``docs`` with the same names.
    """
    plan = plan_mix(docs, curriculum, max_repeats, whole_documents=True)
    reads = plan.select(F.col("doc_id").alias("__read"), F.explode("takes").alias("__take"))
    order = [F.col("__take")[field].alias(name) for field, name in zip(("position", "copy"), ORDER)] if with_order else []
    return docs.join(reads, F.col("doc_id") == F.col("__read")).orderBy("__take.position", "__take.copy", "__read").select(
        *[docs[c] for c in docs.columns if not order or c.lower() not in ORDER], *order
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: how many words it takes of each, in training order."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    first = F.get("takes.position", F.lit(0))
    return plan.withColumn("position", first).orderBy(F.col("position").asc_nulls_last(), "doc_id").select(
        "doc_id", "source", "size", "source_size", "target", "taken", "position"
    )
