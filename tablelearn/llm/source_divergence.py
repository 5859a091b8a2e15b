"""Measure how the sources of each language differ in their use of words.

Each (lang, source) group has a smoothed share of every term that is common in
its language, in billionths. Two groups are as far apart as their shares differ
in sum. The terms of a language are dealt into segments, and within a segment
every group's counts form a tree over the terms. Equal subtrees are one node,
in all groups together. A pair of groups is compared by walking down both trees
at once; a pair of nodes that comes up several times on the way is priced once
and counted as often as it came up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.sources.tables import read_table

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50

#: About so many terms of a language are compared in one segment.
SEGMENT_TERMS = 512

#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 400_000

#: ASCII letters, turned small, and all bytes of other alphabets form terms.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

#: Shares are billionths; the product of the two steps. Dividing in steps keeps all numbers below 2**63.
_STEPS = (31_250, 32_000)


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term in a group, and its documents with the term.

    Each group also has one row with a null term. Null columns count as ''.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def rows() -> pa.RecordBatch:
            table = [(*group, None, 0, 0) for group in held]
            table += [(*group, term, n, within[term]) for group, (counts, within) in held.items() for term, n in counts.items()]
            lang, source, term, n, within = zip(*table)
            return pa.record_batch({
                "lang": pa.array(lang, pa.string()), "source": pa.array(source, pa.string()),
                "term": pa.array(term, pa.binary()).cast(pa.string()), "n": pa.array(n, pa.int64()), "docs": pa.array(within, pa.int64()),
            })

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                terms = text.as_py().encode().translate(_LETTERS).split()
                counts, within = held.setdefault((lang, source), (Counter(), Counter()))
                counts.update(terms)
                within.update(set(terms))
                if len(counts) > HELD_TERMS:
                    yield rows()
                    held.clear()
            if sum(len(counts) for counts, _ in held.values()) > HELD_TERMS:
                yield rows()
                held.clear()
        if held:
            yield rows()

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInArrow(count, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")
    )


def _share(n: str, tokens: str, terms: str) -> Column:
    """1 + the smoothed share in whole billionths, as :func:`shares` has it."""
    whole = f"({tokens} + {SMOOTHING} * {terms})"
    first = f"(({n} + {SMOOTHING}) * {_STEPS[0]})"
    return F.expr(f"1 + ({first} div {whole}) * {_STEPS[1]} + (({first} % {whole}) * {_STEPS[1]}) div {whole}")


def shares(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (n + SMOOTHING) / whole), exactly."""
    first = (n + SMOOTHING) * _STEPS[0]
    return 1 + first // whole * _STEPS[1] + first % whole * _STEPS[1] // whole


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """One tree of each row of ``counts``, whose width is a power of two.

    Returns the leaves' values, for each level upwards the left and right child
    of its nodes, and each row's root. Equal subtrees are the same node.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    nodes = nodes.reshape(counts.shape)
    levels, known = [], len(leaves)
    while nodes.shape[1] > 1:
        pairs, above = np.unique(nodes[:, ::2] * known + nodes[:, 1::2], return_inverse=True)
        levels.append((pairs // known, pairs % known))
        nodes, known = above.reshape(len(counts), -1), len(pairs)
    return leaves, levels, nodes[:, 0]


def tree_distances(first: int, wholes: np.ndarray, leaves: np.ndarray, levels: list, roots: np.ndarray) -> np.ndarray:
    """Distance of one row's tree from the trees of all later rows. A leaf below 0 stands for no term."""
    others = np.arange(first + 1, len(roots))
    other, mine, theirs, times = others, np.full(len(others), roots[first]), roots[others], np.ones(len(others), dtype=np.int64)
    for left, right in reversed(levels):
        below = int(max(left.max(), right.max())) + 1
        other, times = np.tile(other, 2), np.tile(times, 2)
        mine, theirs = np.concatenate([left[mine], right[mine]]), np.concatenate([left[theirs], right[theirs]])
        pairs, which = np.unique((other * below + mine) * below + theirs, return_inverse=True)
        total = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(total, which, times)
        other, mine, theirs, times = pairs // below // below, pairs // below % below, pairs % below, total
    a, b = leaves[mine], leaves[theirs]
    real = (a >= 0) & (wholes[other] > 0)
    a, b, other, times = a[real], b[real], other[real], times[real]
    distance = np.zeros(len(roots), dtype=np.int64)
    np.add.at(distance, other, np.abs(shares(a, wholes[first]) - shares(b, wholes[other])) * times)
    return distance[others]


def _segment_distances(groups: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Distances between all groups of a language over the terms of one segment."""
    groups = groups.sort_values("source", ignore_index=True)
    # Terms that are about equally common lie side by side, so that more subtrees are equal.
    terms = counts[["term", "total"]].drop_duplicates().sort_values(["total", "term"])["term"]
    table = np.full((len(groups), 1 << max(0, len(terms) - 1).bit_length()), -1, dtype=np.int64)
    table[:, : len(terms)] = 0
    table[pd.Index(groups["source"]).get_indexer(counts["source"]), pd.Index(terms).get_indexer(counts["term"])] = counts["n"]
    wholes = (groups["tokens"] + SMOOTHING * groups["terms"]).to_numpy(dtype=np.int64)
    trees = shared_trees(table)
    found = [
        pd.DataFrame({"lang": groups["lang"][0], "source": source, "item": groups["source"][i + 1 :], "value": tree_distances(i, wholes, *trees)})
        for i, source in enumerate(groups["source"][:-1])
    ]
    return pd.concat(found) if found else pd.DataFrame({"lang": [], "source": [], "item": [], "value": []})


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses most above its language.

    ``docs`` needs text, lang and source; nulls count as ''. Terms in at least
    ``min_documents`` documents of a language count. Returns lang, source, part,
    item, value and rank. Part ``pair`` has every other source of the language
    (0 apart if it has no common terms), part ``term`` up to ``top_terms`` terms.
    Ranks start with the largest value, ties in code point order. An empty table
    gives an empty one.
    """
    counted = stored(count_terms(docs), "terms")
    found = counted.where("term is not null")
    kept = stored(
        found.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents).drop("docs"),
        "kept-terms",
    )
    used = stored(found.drop("docs").join(kept, ["lang", "term"]), "used-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_tokens"))
    groups = stored(
        counted.where("term is null").select("lang", "source")
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("tokens")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0),
        "groups",
    )

    segments = F.greatest(F.lit(1), F.ceil(F.col("terms") / SEGMENT_TERMS))
    everywhere = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), segments - 1)).alias("segment"))
    dealt = used.join(langs.select("lang", "terms"), "lang").withColumn("segment", F.pmod(F.xxhash64("term"), segments))
    distances = (
        everywhere.groupBy("lang", "segment")
        .cogroup(dealt.groupBy("lang", "segment"))
        .applyInPandas(_segment_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both_ways = distances.unionByName(distances.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    above = _share("n", "tokens", "terms") - _share("total", "lang_tokens", "terms")
    terms = used.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit(part)) for part, rows in (("pair", both_ways), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the sources of ``documents`` are in each language, and the terms that mark each source."""
    return audit_sources(read_table(spark, data_dir, "documents"))
