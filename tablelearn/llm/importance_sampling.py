"""Draw documents that resemble a target collection, by importance resampling.

A text's features are its runs of one or more neighbouring words, hashed into
buckets. A bucket's gain says how much more often its features occur in the
target than in the documents; a document weighs the mean gain of its features.
Random noise of the Gumbel distribution is added to the weights, so taking the
highest scores is the same as drawing without replacement by importance.
"""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.numbering import with_row_numbers
from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7

#: Digits, small letters and all bytes of other alphabets stay; A-Z turn small, the rest separates words.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def run_pattern(longest: int) -> regex.Pattern:
    """Matches up to ``longest`` neighbouring words, each a group, in words between single spaces.

    Scanned with overlaps, it matches once at every word.
    """
    return regex.compile(rb"(?<= )([^ ]+)" + rb"( [^ ]+)?" * (longest - 1) + rb"(?= )")


def run_checksums(text: str | None, pattern: regex.Pattern) -> tuple[int, array]:
    """Number of words, and the CRC-32 of every run of words; a null text has none."""
    words = (text or "").encode().translate(_LETTERS).split()
    found = array("I")
    for match in pattern.finditer(b" %b " % b" ".join(words), overlapped=True):
        checksum = 0
        for piece in match.groups():
            if piece is None:
                break
            checksum = zlib.crc32(piece, checksum)
            found.append(checksum)
    return len(words), found


def hashed_runs(texts: DataFrame, key: str | None = None, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """(key, n_words, runs) of each text; runs holds the buckets as 32-bit integers, repeats kept."""
    keys = [F.col(key).cast("long").alias("key")] if key else [F.lit(0).cast("long").alias("key")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = run_pattern(longest)
        for batch in batches:
            counts, runs = [], []
            for text in batch["text"]:
                n, found = run_checksums(text.as_py(), pattern)
                counts.append(n)
                runs.append((np.frombuffer(found, dtype=np.uint32) % buckets).astype("<u4" if buckets > 1 << 16 else "<u2").tobytes())
            yield pa.record_batch({"key": batch["key"], "n_words": pa.array(counts, pa.int64()), "runs": pa.array(runs, pa.binary())})

    return texts.select(*keys, F.col("text").cast("string").alias("text")).mapInArrow(scan, "key long, n_words long, runs binary")


def _flat(runs: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch in one array, and where each row's begin and end in it."""
    width = 4 if buckets > 1 << 16 else 2
    rows = runs.to_pylist()
    ends = np.concatenate([[0], np.cumsum([len(r) // width for r in rows], dtype=np.int64)])
    return np.frombuffer(b"".join(rows), dtype=f"<u{width}"), ends


def bucket_counts(hashed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket. Only these totals reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_flat(batch["runs"], buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in hashed.select("runs").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1.0) * (all_corpus + size) / ((s + 1.0) * (all_target + size)))) for s, t in zip(corpus.tolist(), target.tolist())],
        dtype=np.int64,
    )


def score_importance(
    docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS,
    buckets: int = BUCKETS, longest: int = LONGEST_RUN, seed: int = SEED,
) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw a share of them.

    ``docs`` needs doc_id (unique) and text, ``target`` text; other columns are
    not looked at. Returns doc_id, n_features, weight, score and rank: 1 for the
    first document drawn, null for those not drawn. ``share_percent`` of the
    documents with ``min_words`` words or more are drawn; ties go to the smaller
    doc_id. Null and empty texts weigh 0 and are never drawn (unless ``min_words``
    is 0). Without documents the result is empty; an empty target is like one in
    which all buckets are equally rare.
    """
    hashed = stored(hashed_runs(docs, "doc_id", buckets, longest), "word-runs")
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_runs(target, None, buckets, longest), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = _flat(batch["runs"], buckets)
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            n = np.diff(ends)
            weights = (sums[ends[1:]] - sums[ends[:-1]]) // np.maximum(n, 1)
            yield pa.record_batch({"doc_id": batch["key"], "n_words": batch["n_words"], "n_features": pa.array(n), "weight": pa.array(weights)})

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = stored(
        hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").withColumn("score", F.col("weight") + noise),
        "weights",
    )
    drawn = scored.where(F.col("n_words") >= min_words).count() * share_percent // 100
    numbered = with_row_numbers(scored, [F.col("n_words") < min_words, F.col("score").desc(), F.col("doc_id")], "place")
    return numbered.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).cast("long").alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """The drawn documents with all their columns."""
    chosen = score_importance(docs, target, share_percent, min_words, seed=seed).where("rank is not null")
    return docs.join(chosen.select(F.col("doc_id").alias("__drawn")), F.col("doc_id") == F.col("__drawn"), "left_semi")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every document for a set that resembles ``benchmark``, and the quarter drawn for it."""
    return score_importance(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
