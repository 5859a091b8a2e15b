"""Text quality by a factorisation machine.

A document is a sparse vector: its hashed words, bins of structure statistics
(length, capitals, digits, symbols, repetition, line length) and bins of numeric
metadata columns. The machine scores

    w0 + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j

and the pair term is computed in linear time as half of
``|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2``. It is fitted on a bounded sample of
labelled documents; every document is scored where it lies, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.text import text_chunks, word_hashes, word_spans
from tablelearn.sources.tables import read_table

#: Hash buckets for words; the bins of statistics and metadata follow them.
WORD_BUCKETS = 1 << 16
BINS = 32
FACTORS = 8

#: At most so many labelled documents are used to fit the machine.
TRAINING_ROWS = 8_000

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
STATISTICS = 8


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, linear weights and factors over the hashed features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """Probability of the good class for each row of sparse (row, feature, value) entries."""
        total = np.bincount(row, self.weights[feature] * value, minlength=rows) + self.bias
        for k in range(self.factors.shape[1]):
            part = self.factors[feature, k] * value
            total += 0.5 * (np.bincount(row, part, minlength=rows) ** 2 - np.bincount(row, part * part, minlength=rows))
        return 1 / (1 + np.exp(-np.clip(total, -40, 40)))


def _bin(share: np.ndarray) -> np.ndarray:
    """Bins of shares between 0 and 1, finer near 0."""
    return np.minimum(np.sqrt(np.clip(share, 0, 1)) * BINS, BINS - 1).astype(np.int64)


def features(texts: pa.Array, metadata: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, row, feature, value), entries sorted by row."""
    for begin, end, data, offsets in text_chunks(texts):
        rows = end - begin
        starts, ends, first = word_spans(data, offsets)
        hashes = word_hashes(data, starts, ends)
        owner = np.repeat(np.arange(rows), np.diff(first))
        keys, counts = np.unique(
            owner * WORD_BUCKETS + (hashes >> np.uint64(20)).astype(np.int64) % WORD_BUCKETS, return_counts=True
        )
        row, word = keys // WORD_BUCKETS, keys % WORD_BUCKETS
        weight = np.log1p(counts)
        norm = np.sqrt(np.bincount(row, weight**2, minlength=rows))
        value = weight / norm[row] if len(row) else weight

        def per_row(table: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
            return np.diff(sums[offsets])

        words = np.diff(first)
        size = np.maximum(np.diff(offsets), 1)
        lines = per_row(np.arange(256) == 10) + 1
        again = np.zeros(len(hashes), dtype=bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        distinct = np.bincount(row, minlength=rows)
        many = np.maximum(words, 1)
        statistics = [
            np.minimum(2 * np.log2(1 + words), BINS - 1).astype(np.int64),
            np.minimum(size / many, BINS - 1).astype(np.int64),
            _bin(per_row(_UPPER) / size),
            _bin(per_row(_DIGIT) / size),
            _bin(per_row(_SYMBOL) / size),
            _bin(distinct / many),
            _bin(np.bincount(owner, again, minlength=rows) / many),
            np.minimum(2 * np.log2(1 + words / lines), BINS - 1).astype(np.int64),
        ]
        for column in metadata:
            known = np.nan_to_num(column[begin:end].astype(float), nan=-1.0, posinf=0.0, neginf=0.0)
            statistics.append(np.where(known < 0, BINS - 1, np.minimum(np.log2(1 + np.maximum(known, 0)), BINS - 2)).astype(np.int64))
        extra = np.stack([WORD_BUCKETS + k * BINS + b for k, b in enumerate(statistics)], axis=1)
        row = np.concatenate([row, np.repeat(np.arange(rows), len(statistics))])
        feature = np.concatenate([word, extra.ravel()])
        value = np.concatenate([value, np.full(extra.size, 0.5)])
        order = np.argsort(row, kind="stable")
        yield begin, end, row[order], feature[order], value[order]


def _metadata_arrays(batch: pa.RecordBatch, names: list[str]) -> list[np.ndarray]:
    return [batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in names]


def fit_machine(
    indices: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, size: int,
    epochs: int = 6, batch: int = 128, rate: float = 0.08, decay: float = 1e-5, seed: int = 7,
) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss, classes weighted equally.

    Without rows of both classes there is nothing to tell apart, and every
    document gets the score 0.5 plus a bias towards the class that was seen.
    """
    random = np.random.default_rng(seed)
    weights, factors, bias = np.zeros(size), random.normal(0, 0.02, (size, FACTORS)), 0.0
    n, positive = len(good), int(good.sum())
    if n == 0 or positive in (0, n):
        return FactorisationMachine(0.0 if n == 0 else (1.0 if positive else -1.0), weights.astype(np.float32), np.zeros((size, FACTORS), np.float32))
    share = np.where(good == 1, n / (2 * positive), n / (2 * (n - positive)))
    seen_w, seen_v, seen_b = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(epochs):
        order = random.permutation(n)
        for at in range(0, n, batch):
            rows = order[at : at + batch]
            lengths = [len(indices[r]) for r in rows]
            feature, value = np.concatenate([indices[r] for r in rows]), np.concatenate([values[r] for r in rows])
            row = np.repeat(np.arange(len(rows)), lengths)
            parts = factors[feature] * value[:, None]
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            sums = np.add.reduceat(parts, starts)
            margin = bias + np.bincount(row, weights[feature] * value, minlength=len(rows))
            margin += 0.5 * (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1)
            slope = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - good[rows]) * share[rows] / len(rows)
            used, back = np.unique(feature, return_inverse=True)
            step = np.bincount(back, slope[row] * value) + decay * weights[used]
            seen_w[used] += step**2
            weights[used] -= rate * step / np.sqrt(seen_w[used])
            for k in range(FACTORS):
                step = np.bincount(back, slope[row] * value * (sums[row, k] - parts[:, k])) + decay * factors[used, k]
                seen_v[used, k] += step**2
                factors[used, k] -= 0.5 * rate * step / np.sqrt(seen_v[used, k])
            seen_b += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(seen_b)
    return FactorisationMachine(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",), max_rows: int = TRAINING_ROWS
) -> FactorisationMachine:
    """Fit the machine on labelled documents.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either teach
    nothing. Of more than ``max_rows`` of them, those with the smallest hash of
    their doc_id are used.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .where("doc_id is not null and quality in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    names = list(metadata)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *names)
    # At most max_rows pairs of numbers: small enough for every task.
    picked = rows.join(F.broadcast(chosen), "doc_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list] = [[], []]
            for begin, end, row, feature, value in features(batch.column("text"), _metadata_arrays(batch, names)):
                cuts = np.searchsorted(row, np.arange(1, end - begin))
                found[0] += np.split(feature.astype(np.int32), cuts)
                found[1] += np.split(value.astype(np.float32), cuts)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                    "feature": pa.array(found[0], pa.list_(pa.int32())), "value": pa.array(found[1], pa.list_(pa.float32())),
                }
            )

    table = picked.mapInArrow(work, "doc_id long, quality int, feature array<int>, value array<float>").toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    split = [[x.values.to_numpy(zero_copy_only=False) for x in table[c]] for c in ("feature", "value")]
    return fit_machine(*split, table["quality"].to_numpy(), WORD_BUCKETS + BINS * (STATISTICS + len(names)))


def _batch_scores(batch: pa.RecordBatch, model: FactorisationMachine, metadata: list[str]) -> np.ndarray:
    scores = np.zeros(batch.num_rows)
    columns = _metadata_arrays(batch, metadata)
    for begin, end, row, feature, value in features(batch.column("text"), columns):
        scores[begin:end] = model.scores(row, feature, value, end - begin)
    return scores


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """(doc_id, score) of every document; empty and null texts get a score too."""
    names = list(metadata)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _batch_scores(batch, shared.value, names)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores)})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *names)
    return rows.mapInArrow(work, "doc_id long, score double")


def held_out(doc_id: Column | str) -> Column:
    """Whether a document's labels are kept for evaluation: a third, by CRC-32 of the id's text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``; a third of the labels is held out."""
    docs = read_table(spark, data_dir, "documents")
    return predict_quality(docs, read_table(spark, data_dir, "labels"))


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted), learned from the labels that aren't held out."""
    model = train_quality_model(docs, labels.where(~held_out("doc_id")))
    return score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """The documents that score 0.5 or more, with all their columns, filtered in place."""
    names = list(metadata)
    model = train_quality_model(docs, labels.where(~held_out("doc_id")), metadata)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(batch, shared.value, names) >= 0.5))

    return docs.mapInArrow(work, docs.schema)
