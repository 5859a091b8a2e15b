"""Exact Jaccard join of documents on their word n-grams.

Two documents link when their sets of n-grams (shingles) have a Jaccard
similarity of at least the threshold. The join compares only documents that
share a rare shingle:

1. Shingles are ordered rare first, by a counter table of fixed size, ties by
   hash. Two sets that link must share a shingle among the first
   ``size - need + 1`` of each; these prefixes are joined on the shingle.
   Documents with equal sets are one entry, so exact copies are never paired.
2. Entries that meet are filtered by length, by the shingle's position in both
   prefixes, and by a 512-bit parity map of each set: the maps differ in at
   most as many bits as the sets differ in shingles. Longer maps, which grow with
   the sets, then sort out long texts that only share a passage.
3. What is left is verified on the whole sets, once for each pair. A first pass
   verifies one or two partners for each posting and joins the linked documents
   to components; the second verifies every remaining pair between components.
   So a large group of near copies costs few verifications, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.counters import count_hashes
from tablelearn.llm.storage import stored
from tablelearn.llm.text import mix, shingle_hashes, text_chunks, word_hashes, word_spans
from tablelearn.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

#: log2 of the entries of the shingle counter table, and of the candidate filter.
COUNTER_BITS = 20
FILTER_BITS = 22

#: 64-bit words of a set's parity map.
MAP_WORDS = 8

#: Postings of one shingle that are compared in one piece; more are dealt into blocks.
BLOCK = 4096


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's distinct shingles in order of their hash."""
    for begin, end, data, offsets in text_chunks(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = shingle_hashes(words, size)
        for i in range(end - begin):
            lo, hi = first[i], first[i + 1]
            if hi - lo >= size:
                found = np.unique(runs[lo : hi - size + 1])
            elif hi > lo:
                found = mix(shingle_hashes(words[lo:hi], int(hi - lo)) + np.uint64(hi - lo))
            else:
                found = words[:0]
            yield begin + i, found


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set must share with any set it links to."""
    return -((-percent * sizes) // 100)


def _folded(parity: bytes, size: int) -> np.ndarray:
    """A parity map cut down to ``size`` bytes, as if it had been made with them."""
    return np.bitwise_xor.reduce(np.frombuffer(parity, dtype=np.uint8).reshape(-1, size), axis=0)


def _prefixes(docs: DataFrame, size: int, percent: int, counts) -> DataFrame:
    """(doc_id, n_shingles, set_id, map, wide, prefix); the last three only for the first of equal sets in a task.

    ``map`` is the parity map of fixed size, ``wide`` that of at least one bit for each shingle.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = counts.value
        mask = np.uint64(len(rarity) - 1)
        seen: set[int] = set()
        for batch in batches:
            sizes, keys, maps, wides, prefixes = [], [], [], [], []
            for _, found in _sets(batch.column("text"), size):
                n = len(found)
                key = int(mix(np.array([found.sum(dtype=np.uint64) + np.uint64(n)]))[0]) if n else 0
                prefix = parity = wide = None
                if n and key not in seen:
                    seen.add(key)
                    bits = max(64 * MAP_WORDS, 1 << (n - 1).bit_length())
                    odd = np.bincount((found >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
                    wide = np.packbits(odd.astype(np.uint8)).tobytes()
                    parity = _folded(wide, 8 * MAP_WORDS).tobytes()
                    order = np.argsort(rarity[found & mask], kind="stable")
                    prefix = found[order[: n - int(_needed(n, percent)) + 1]].view(np.int64)
                sizes.append(n)
                keys.append(key)
                maps.append(parity)
                wides.append(wide)
                prefixes.append(prefix)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(np.array(keys, dtype=np.uint64).view(np.int64)),
                    "map": pa.array(maps, pa.binary()),
                    "wide": pa.array(wides, pa.binary()),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id long, n_shingles long, set_id long, map binary, wide binary, prefix array<long>"
    return docs.mapInArrow(work, schema)


def _candidate_sets(docs: DataFrame, size: int, wanted) -> DataFrame:
    """(node, shingles) of the documents that the candidate filter lets through."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed = wanted.value
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            slots = mix(ids.astype(np.int64).view(np.uint64)) & np.uint64((1 << FILTER_BITS) - 1)
            hit = (allowed[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1
            rows = np.flatnonzero(hit)
            if len(rows):
                sets = [found.view(np.int64) for _, found in _sets(batch.column("text").take(pa.array(rows)), size)]
                yield pa.record_batch(
                    {"node": pa.array(ids[rows], pa.int64()), "shingles": pa.array(sets, pa.list_(pa.int64()))}
                )

    return docs.mapInArrow(work, "node long, shingles array<long>")


def _mixed(postings: DataFrame, label: str) -> DataFrame:
    """Postings of the tokens whose postings have more than one value of ``label``, with their number m.

    The tokens are counted before the shuffle and joined back, so the postings of
    a frequent one may be split over tasks.
    """
    ends = postings.groupBy("token").agg(F.min(label).alias("low"), F.max(label).alias("high"), F.count(F.lit(1)).alias("m"))
    return postings.join(ends.where("low <> high").select("token", "m"), "token")


def _filtered_pairs(postings: DataFrame, percent: int, one_each: bool) -> DataFrame:
    """Pairs (a, b) of entries that share a prefix shingle and pass the filters.

    ``postings`` has token, at, node, n, map, component and m (postings of the
    token). With ``one_each``, each posting gets one partner at most.
    """
    parts = F.ceil(F.col("m") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    cells = postings.withColumn("own", own).withColumn("cell", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "token", "at", "node", "n", "map", "component",
        F.least("own", "cell").alias("row"), F.greatest("own", "cell").alias("column"), (F.col("own") <= F.col("cell")).alias("left"),
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            token, row, column = (table[c].to_numpy() for c in ("token", "row", "column"))
            same = (token == token[-1]) & (row == row[-1]) & (column == column[-1])
            keep = int(np.argmax(same))  # the last run may go on in the next batch
            if keep:
                yield from compare(table.slice(0, keep))
            rest = table.slice(keep)
        if rest is not None and len(rest):
            yield from compare(rest)

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        token, row, column, at, node, n, component = (
            table[c].to_numpy() for c in ("token", "row", "column", "at", "node", "n", "component")
        )
        left = table["left"].to_numpy()
        maps = np.frombuffer(b"".join(table["map"].to_pylist()), dtype=np.uint64).reshape(len(table), MAP_WORDS)
        i, step, paired = np.arange(len(table)), 0, np.zeros(len(table), dtype=bool)
        while True:
            step += 1
            i = i[i + step < len(table)]
            j = i + step
            together = (token[i] == token[j]) & (row[i] == row[j]) & (column[i] == column[j])
            # Sets rise in size within a cell: once one is too large, so are all after it.
            together &= 100 * n[i] >= percent * n[j]
            i, j = i[together], j[together]
            if not len(i):
                return
            need = -((-percent * (n[i] + n[j])) // (100 + percent))
            good = (component[i] != component[j]) & ((row[i] == column[i]) | (left[i] != left[j]))
            good &= np.minimum(n[i], n[j]) >= need
            good &= np.minimum(at[i], at[j]) + np.minimum(n[i] - at[i], n[j] - at[j]) >= need
            a, b = i[good], j[good]
            apart = np.bitwise_count(maps[a] ^ maps[b]).sum(axis=1, dtype=np.int64)
            close = apart <= n[a] + n[b] - 2 * need[good]
            a, b = a[close], b[close]
            if one_each:
                new = ~(paired[a] & paired[b])
                a, b = a[new], b[new]
                paired[a] = paired[b] = True
            if len(a):
                yield pa.record_batch(
                    {"a": pa.array(np.minimum(node[a], node[b])), "b": pa.array(np.maximum(node[a], node[b]))}
                )

    dealt = cells.repartition("token", "row", "column").sortWithinPartitions("token", "row", "column", "n", "node")
    return dealt.mapInArrow(work, "a long, b long").distinct()


def _close_pairs(pairs: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """The pairs whose wide parity maps allow the similarity."""
    one = first.select(F.col("node").alias("a"), F.col("n_shingles").alias("n"), F.col("wide").alias("x"))
    other = first.select(F.col("node").alias("b"), F.col("n_shingles").alias("k"), F.col("wide").alias("y"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.zeros(len(batch), dtype=np.int64)
            for i, (x, y) in enumerate(zip(batch["x"].to_pylist(), batch["y"].to_pylist())):
                size = min(len(x), len(y))
                apart[i] = np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum(dtype=np.int64)
            total = batch["n"].to_numpy() + batch["k"].to_numpy()
            need = -((-percent * total) // (100 + percent))
            yield batch.select(["a", "b"]).filter(pa.array(apart <= total - 2 * need))

    return pairs.join(one, "a").join(other, "b").mapInArrow(work, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the similarity."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(one, "a").join(other, "b")
        .select("a", "b", (F.size("x") + F.size("y")).alias("total"), shared.alias("shared"))
        .where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Group documents that are linked by similar texts.

    ``docs`` needs doc_id (unique, not null) and text; other columns are left
    aside. Returns one row for each document: doc_id, n_shingles (size of its
    set) and component_id (the smallest doc_id that it reaches over links,
    itself included). A text with fewer words than a shingle has is one shingle;
    a null, empty or blank text has none and links with nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        group, held = [], 0
        for _, found in _sets(batch.column("text"), shingle_words):
            group.append(found)
            held += len(found)
            if held > 1 << 20:
                yield np.concatenate(group)
                group, held = [], 0
        if group:
            yield np.concatenate(group)

    rarity = spark.sparkContext.broadcast(
        count_hashes(
            docs.select("text"), shingles, COUNTER_BITS, lambda n: np.minimum(n, np.iinfo(np.int32).max).astype(np.int32)
        )
    )
    entries = stored(_prefixes(docs, shingle_words, percent, rarity), "prefixes")
    first = stored(
        entries.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
            F.min("doc_id").alias("node"), F.max("map").alias("map"), F.max("wide").alias("wide")
        ),
        "sets",
    )

    postings = entries.where("prefix is not null").select("set_id", F.posexplode("prefix").alias("at", "token"))
    # Written before equal sets of several tasks become one: a split token would be put together again for that.
    met = stored(stored(_mixed(postings, "set_id"), "shared").distinct(), "postings")
    sized = first.select("set_id", "node", F.col("n_shingles").alias("n"), "map")

    def nodes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield mix(batch.column("node").to_numpy().view(np.uint64))

    def linked(pairs: DataFrame) -> DataFrame:
        paired = pairs.select(F.explode(F.array("a", "b")).alias("node"))
        wanted = spark.sparkContext.broadcast(
            count_hashes(paired, nodes, FILTER_BITS, lambda n: np.packbits(n > 0, bitorder="little"))
        )
        sets = stored(_candidate_sets(docs, shingle_words, wanted), "shingles")
        return stored(_verified(pairs, sets, percent), "links")

    detailed = met.join(sized, "set_id").withColumn("component", F.col("node"))
    pairs = stored(_close_pairs(_filtered_pairs(detailed, percent, one_each=True), first, percent), "pairs")
    links = linked(pairs)
    parts = stored(connected_components(links), "components")
    labels = first.join(parts, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    apart = _mixed(met.drop("m").join(labels, "set_id"), "component")
    rest = _close_pairs(_filtered_pairs(apart.join(sized, "set_id"), percent, one_each=False), first, percent)
    more = linked(stored(rest.join(pairs, ["a", "b"], "left_anti"), "pairs"))
    parts = connected_components(
        more.unionByName(parts.select(F.col("node").alias("a"), F.col("component").alias("b")))
    )
    labels = first.join(parts, "node", "left").select(
        "set_id", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    return entries.select("doc_id", "n_shingles", "set_id").join(labels, ["set_id", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near duplicates for every row of ``documents``."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    kept = near_duplicate_components(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
