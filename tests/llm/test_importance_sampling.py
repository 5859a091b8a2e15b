"""Importance scores against a plain version."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tablelearn.llm import importance_sampling as sampling
from tests.llm.texts import documents, none


def runs(text, longest=2):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(docs, target, share=25, least=20):
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    found = {i: (runs(text)[0], [bucket(run) for run in runs(text)[1]]) for i, text in docs}
    corpus = Counter(b for _, buckets in found.values() for b in buckets)
    wanted = Counter(bucket(run) for text in target for run in runs(text)[1])
    S, T = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (S + 10_000) / ((corpus[b] + 1) * (T + 10_000))))
    rows = {}
    for i, (_, buckets) in found.items():
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * share // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def rows_of(scored):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in scored.collect()}


def test_scores_and_ranks_equal_a_plain_version(spark):
    docs = documents(spark)
    target = spark.createDataFrame([("The quick-brown fox; de Ses ado",), (None,), ("",), ("des des DES é1 é1",)], "text string")
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert rows_of(sampling.score_importance(docs, target)) == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sample_tables_equal_a_plain_version(spark, data_root, folder):
    read = lambda name: spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")
    expected = plain([(r.doc_id, r.text) for r in read("documents").collect()], [r.text for r in read("benchmark").collect()])
    assert rows_of(sampling.benchmark_like_documents(spark, f"{data_root}/{folder}")) == expected


def test_empty_tables(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert sampling.score_importance(none(spark), target).count() == 0
    assert sampling.score_importance(documents(spark), none(spark)).where("rank is not null").count() > 0


def test_drawn_documents_resemble_the_target(spark):
    """Made-up texts: half of them speak of ships, as the target does."""
    rows = [(i, " ".join(f"{'ship' if i % 2 else 'tree'}{(i * 7 + k) % 50}" for k in range(60)), "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank string")
    target = spark.createDataFrame([(" ".join(f"ship{k}" for k in range(50)),)] * 200, "text string")
    drawn = sampling.draw_documents(docs, target).collect()
    assert len(drawn) == 50 and drawn[0].asDict().keys() == {"doc_id", "text", "rank"}
    assert sum(r.doc_id % 2 for r in drawn) > 40


def test_runs_of_three_words():
    n, found = sampling.run_checksums("A b! c", sampling.run_pattern(3))
    assert n == 3 and sorted(found) == sorted(zlib.crc32(run.encode()) for run in ("a", "a b", "a b c", "b", "b c", "c"))
