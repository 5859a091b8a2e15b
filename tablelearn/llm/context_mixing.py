"""Text likelihood by logistic context mixing.

The model spells words in bits: the bytes of a word and its closing blank, each
byte by a Huffman code. Several predictors look up how often a bit was 1 after
the same hashed context, the last one to six bytes of the word, and a mixer
combines them (:mod:`tablelearn.llm.bit_mixer`). Words met in training keep most of
their share of all words; what is taken off every count (``DISCOUNT``) goes to the
speller, so

    P(word) = (count - discount + discount * distinct words * P(spelling)) / all words

In running text the words before a word move its chance. A second mixer predicts the
class of the next word, and within a class words keep their shares:

    P(word after two others) = P(word) * P(class after their classes) / P(class)

Everything is learned from all training documents: word counts by a grouped sum,
context counts in tables of fixed size that tasks fill and add up. A word's own
probability is worked out once for each distinct word and joined to the documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.bit_mixer import Mixer
from tablelearn.llm.counters import count_hashes
from tablelearn.llm.storage import stored
from tablelearn.llm.text import mix, text_chunks, word_hashes, word_spans
from tablelearn.llm.word_order import CLASSES, END, class_chances, class_runs, class_table, count_runs
from tablelearn.sources.tables import read_table

#: Bytes of context of each predictor.
ORDERS = (1, 2, 3, 4, 6)
TABLE_BITS = 22

#: What the speller gets of each word's count.
DISCOUNT = 0.75

#: The most frequent words, which tasks look up on the spot; the others are joined.
COMMON_WORDS = 200_000

#: Parts in which the mixer learns; their weights are averaged.
LEARNERS = 32

_CLOSE = 32


def huffman_codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code and length of each byte, with one added to each count."""
    heap = [(int(c) + 1, b, (b,)) for b, c in enumerate(counts)]
    heapq.heapify(heap)
    code, length = [0] * len(counts), [0] * len(counts)
    while len(heap) > 1:
        one, other = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (_, _, members) in enumerate((one, other)):
            for b in members:
                code[b] |= bit << length[b]
                length[b] += 1
        heapq.heappush(heap, (one[0] + other[0], min(one[1], other[1]), one[2] + other[2]))
    return np.array(code, dtype=np.uint64), np.array(length, dtype=np.int64)


def spelled_bits(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
    """(word, bit, slots) of each bit that spells the words; one slot for each predictor."""
    sizes = np.diff(offsets)
    ends = offsets[1:] + np.arange(1, len(sizes) + 1)
    text = np.full(len(data) + len(sizes), _CLOSE, dtype=np.uint8)
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = data
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(text)) - (ends - sizes - 1)[owner]
    contexts, rolled = [], np.zeros(len(text), dtype=np.uint64)
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros(len(text), dtype=np.uint64)
        before[back:] = text[:-back]
        before[place < back] = 0
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + before + np.uint64(1))
        if back in ORDERS:
            contexts.append(mix(rolled + np.uint64(back)))
    widths = lengths[text]
    byte = np.repeat(np.arange(len(text)), widths)
    digit = (widths[byte] - 1 - (np.arange(len(byte)) - np.repeat(np.cumsum(widths) - widths, widths))).astype(np.uint64)
    code = codes[text][byte]
    bit = ((code >> digit) & np.uint64(1)).astype(np.int64)
    node = (code >> (digit + np.uint64(1))) + (np.uint64(1) << (widths[byte].astype(np.uint64) - digit))
    node = mix(node)
    slots = [((c[byte] ^ node) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - TABLE_BITS)).astype(np.int64) for c in contexts]
    return owner[byte], bit, slots


@dataclass
class Speller:
    """A byte code and a mixer that predicts its bits."""

    codes: np.ndarray
    lengths: np.ndarray
    mixer: Mixer

    def word_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 of each word's probability."""
        word, bit, slots = spelled_bits(data, offsets, self.codes, self.lengths)
        p = self.mixer.chance(slots)
        return np.bincount(word, np.log10(np.where(bit == 1, p, 1 - p)), minlength=len(offsets) - 1)


def _word_batches(column: pa.Array, size: int = 20_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Words of an Arrow column as bytes and offsets, some at a time."""
    for first in range(0, len(column), size):
        for begin, end, data, offsets in text_chunks(column.slice(first, size)):
            yield first + begin, first + end, data, offsets


def distinct_words(docs: DataFrame) -> DataFrame:
    """(hash, word, n) of every word, in small letters; n counts it in training documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learned = batch.column("learned").to_numpy(zero_copy_only=False)
            parts: list[list] = [[], [], []]
            for begin, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, first = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends)
                found, at, back = np.unique(hashes, return_index=True, return_inverse=True)
                parts[0].append(found)
                parts[1].append(np.bincount(back, np.repeat(learned[begin:end], np.diff(first)), minlength=len(found)).astype(np.int64))
                raw = data.tobytes()
                parts[2] += [raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            if not parts[2]:
                continue
            found, at, back = np.unique(np.concatenate(parts[0]), return_index=True, return_inverse=True)
            yield pa.record_batch(
                {
                    "hash": pa.array(found.view(np.int64)),
                    "word": pa.array([parts[2][i].lower().decode("utf-8") for i in at.tolist()]),
                    "n": pa.array(np.bincount(back, np.concatenate(parts[1]), minlength=len(found)).astype(np.int64)),
                }
            )

    return docs.mapInArrow(work, "hash long, word string, n long").groupBy("hash", "word").agg(F.sum("n").alias("n"))


def fit_speller(words: DataFrame) -> Speller:
    """Learn to spell new words from those of ``words`` (hash, word, n) with a count, each once."""
    context = words.sparkSession.sparkContext
    words = words.where("n > 0")

    def letters(batch: pa.RecordBatch):
        for begin, end, data, _ in _word_batches(batch.column("word")):
            yield data.astype(np.uint64)
            yield np.full(end - begin, _CLOSE, dtype=np.uint64)

    codes, lengths = huffman_codes(count_hashes(words, letters, 8, lambda n: n))

    def contexts(batch: pa.RecordBatch):
        for _, _, data, offsets in _word_batches(batch.column("word")):
            _, bit, slots = spelled_bits(data, offsets, codes, lengths)
            for slot in slots:
                yield (2 * slot + bit).astype(np.uint64)

    counts = count_hashes(words, contexts, TABLE_BITS + 1, lambda n: n.astype(np.float32))
    model = Speller(codes, lengths, Mixer.start(counts, len(ORDERS)))
    shared = context.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value.mixer.copy()
        total, moved = 0.0, np.full(own.weights.shape, 1e-3)
        for batch in batches:
            for _, _, data, offsets in _word_batches(batch.column("word"), 250):
                _, bit, slots = spelled_bits(data, offsets, codes, lengths)
                own.learn(bit, slots, moved)
                total += len(bit)
        if total:
            yield pa.record_batch({"total": [total], "weights": [own.weights.astype(np.float64).tobytes()], "hits": [own.hits.tobytes()]})

    parts = (
        words.repartition(LEARNERS, "hash").sortWithinPartitions("hash", "word")
        .mapInArrow(learn, "total double, weights binary, hits binary").collect()
    )
    shared.destroy()
    if parts:
        shares = np.array([r["total"] for r in parts])
        learned = np.stack([np.frombuffer(r["weights"]) for r in parts]).reshape(-1, *model.mixer.weights.shape)
        model.mixer.weights = np.average(learned, axis=0, weights=shares).astype(np.float32)
        model.mixer.hits = np.sum([np.frombuffer(r["hits"]) for r in parts], axis=0).reshape(model.mixer.hits.shape)
    return model


def _class_shares(scored: DataFrame, table: np.ndarray, more: float, stop: float) -> np.ndarray:
    """Probability of each class without context: that of its known words, and its part of what is left for new ones."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES)
        for batch in batches:
            known = batch.column("n").to_numpy() > 0
            own = table[batch.column("hash").to_numpy().view(np.uint64)[known] >> np.uint64(48)]
            total += np.bincount(own, 10.0 ** batch.column("score").to_numpy()[known], minlength=CLASSES)
        yield pa.record_batch({"class": pa.array(np.arange(CLASSES), pa.int32()), "share": pa.array(total)})

    shares = np.zeros(CLASSES)
    for row in scored.mapInArrow(add, "class int, share double").groupBy("class").agg(F.sum("share").alias("share")).collect():
        shares[row["class"]] = row["share"]
    shares += max(0.0, 1 - shares.sum()) * np.bincount(table, minlength=CLASSES) / len(table)
    shares *= 10.0**more
    shares[END] = 10.0**stop
    return shares


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every whole text by what the documents where ``learned`` holds teach.

    ``docs`` needs doc_id (unique) and text; other columns are not looked at. A text
    is its words and an end mark. Returns doc_id, n_tokens, n_known (tokens met in
    training), train_tokens, base_score (log10 probability by word counts, one added
    to each), score (that of the mixing model) and bits_per_byte. An empty or null
    text is only an end mark, a very long one is scored whole. With nothing to learn
    from, all contexts are unknown; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    words = stored(distinct_words(docs), "words")
    model = spark.sparkContext.broadcast(fit_speller(words))

    ends = docs.where("learned").count()
    total, known = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    spelled = np.log10(DISCOUNT * known / total) if total else 0.0  # share of the speller

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.value.word_scores(data, offsets) for _, _, data, offsets in _word_batches(batch.column("word"))]
            if scores:
                score, times = np.concatenate(scores) + spelled, batch.column("n").to_numpy()
                met = times > 0
                score[met] = np.log10((times[met] - DISCOUNT) / max(total, 1) + 10.0 ** score[met])
                yield pa.record_batch({"hash": batch.column("hash"), "n": batch.column("n"), "score": pa.array(score)})

    scored = stored(words.mapInArrow(score, "hash long, n long, score double"), "word-scores")
    model.destroy()
    total, known = total + ends, known + (ends > 0)
    more = float(np.log10((total - ends + 1) / (total + 2)))  # another word follows
    stop = float(np.log10((ends + 1) / (total + 2)))
    common = scored.orderBy(F.desc("n"), "hash").limit(COMMON_WORDS).toArrow()
    classes = class_table(common["hash"].to_numpy()[common["n"].to_numpy() > 0].view(np.uint64))
    common = common.sort_by("hash")
    # How much the two words before change the chance of a class, for every run of three.
    runs = count_runs(docs.where("learned"), classes)
    order = class_chances(runs)
    # A class without known words still turns up; taking the larger chance keeps the sum over all words below 1.
    met = runs.sum(axis=2).reshape(-1) + 1e-6
    order -= np.log10(np.maximum(_class_shares(scored, classes, more, stop), met / met.sum() @ 10.0**order))
    lookup = spark.sparkContext.broadcast([*[common[c].to_numpy() for c in ("hash", "n", "score")], order.astype(np.float32).reshape(-1)])
    del common, order, runs, met
    scale = float(np.log10(total + known + 1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, times, scores, order = lookup.value
        logs = np.log10(times + 1.0)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for begin, end, data, offsets in text_chunks(batch.column("text")):
                rows = end - begin
                starts, ends_, first = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends_)
                text, runs = class_runs(hashes, first, classes)
                moved = np.bincount(text, order[runs], minlength=rows)
                hashes = hashes.view(np.int64)
                found, back = np.unique(hashes, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
                hit = keys[at] == found if len(keys) else np.zeros(len(found), dtype=bool)
                owner = np.repeat(np.arange(rows), np.diff(first))
                if len(keys):
                    value = [np.where(hit, x[at], 0)[back] for x in (times > 0, logs, scores)]
                else:
                    value = [np.zeros(len(hashes))] * 3
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(ids[begin:end]), "hash": pa.array(mix(ids[begin:end].view(np.uint64)).view(np.int64)),
                        "rare": pa.array(np.zeros(rows, dtype=bool)), "tokens": pa.array(np.diff(first).astype(np.int64)),
                        "bytes": pa.array(np.diff(offsets)), "known": pa.array(np.bincount(owner, value[0], minlength=rows).astype(np.int64)),
                        "base": pa.array(np.bincount(owner, value[1], minlength=rows)), "score": pa.array(np.bincount(owner, value[2], minlength=rows) + moved),
                    }
                )
                rest = np.flatnonzero(~hit[back])
                if len(rest):
                    zeros = np.zeros(len(rest))
                    whole = pa.array(zeros.astype(np.int64))
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(ids[begin + owner[rest]]), "hash": pa.array(hashes[rest]), "rare": pa.array(np.ones(len(rest), dtype=bool)),
                            "tokens": whole, "bytes": whole, "known": whole, "base": pa.array(zeros), "score": pa.array(zeros),
                        }
                    )

    parts = docs.mapInArrow(add, "doc_id long, hash long, rare boolean, tokens long, bytes long, known long, base double, score double")
    rare = scored.select(F.col("hash").alias("of"), "n", F.col("score").alias("own"))
    joined = parts.join(rare, F.col("rare") & (F.col("hash") == F.col("of")), "left")
    sums = joined.groupBy("doc_id").agg(
        F.sum("tokens").alias("words"), F.sum("bytes").alias("bytes"),
        F.sum(F.col("known") + F.when(F.col("n") > 0, 1).otherwise(0)).alias("known"),
        F.sum(F.col("base") + F.coalesce(F.log10(F.col("n") + 1.0), F.lit(0.0))).alias("base"),
        F.sum(F.col("score") + F.coalesce("own", F.lit(0.0))).alias("score"),
    )
    score_ = F.col("score") + F.col("words") * more + F.lit(stop)
    return sums.select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (F.col("known") + F.lit(int(ends > 0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.lit(float(np.log10(ends + 1.0))) - (F.col("words") + 1) * scale).alias("base_score"),
        score_.alias("score"), (-score_ / float(np.log10(2)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )


def held_out(doc_id: Column | str) -> Column:
    """Whether a document only tests the model: a seventh, by CRC-32 of the id's text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every row of ``documents``; a seventh teaches nothing."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, ~held_out("doc_id")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )
