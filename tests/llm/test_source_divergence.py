"""Source distances against a plain version."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelearn.llm import source_divergence as divergence
from tests.llm.texts import documents, none


def plain(docs, least=30, top=50):
    groups, within = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        groups[lang or "", source or ""].update(terms)
        within[lang or ""].update(set(terms))
    rows = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in within[lang].items() if n >= least]
        own = {source: counts for (of, source), counts in groups.items() if of == lang}

        def share(counts):
            whole = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // whole for t in kept}

        p = {source: share(counts) for source, counts in own.items()}
        q = share(sum(own.values(), Counter()))
        for source in own:
            pairs = [(sum(abs(p[source][t] - p[other][t]) for t in kept), other) for other in own if other != source]
            terms = [(p[source][t] - q[t], t) for t in kept if own[source][t] and p[source][t] > q[t]]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:limit]
                rows |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return rows


def test_distances_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SEGMENT_TERMS", 5)
    docs = documents(spark, n=120)
    found = [tuple(r) for r in divergence.audit_sources(docs, min_documents=12, top_terms=6).collect()]
    expected = plain([(r.lang, r.source, r.text) for r in docs.collect()], 12, 6)
    assert len(found) == len(set(found)) and set(found) == expected and len({r[0] for r in found}) > 1


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_sample_tables_equal_a_plain_version(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    found = [tuple(r) for r in divergence.source_differences(spark, f"{data_root}/{folder}").collect()]
    assert len(found) == len(set(found)) and set(found) == plain([(r.lang, r.source, r.text) for r in docs.collect()])


def test_languages_without_common_terms_and_empty_tables(spark):
    docs = documents(spark)
    pairs = divergence.audit_sources(docs, min_documents=10_000).collect()
    assert pairs and all(r.part == "pair" and r.value == 0 for r in pairs)
    assert divergence.audit_sources(none(spark)).count() == 0


def test_counts_are_handed_on_when_a_task_holds_many_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 3)
    docs = documents(spark, n=20)
    rows = {(r.lang, r.source, r.term): (r.n, r.docs) for r in divergence.count_terms(docs).where("term is not null").collect()}
    counts, within = Counter(), Counter()
    for r in docs.collect():
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        counts.update((r.lang or "", r.source or "", t) for t in terms)
        within.update({(r.lang or "", r.source or "", t) for t in terms})
    assert rows == {key: (n, within[key]) for key, n in counts.items()}


def test_equal_subtrees_are_one_node():
    r = random.Random(1)
    table = np.array([[r.choice([0, 0, 0, 1, 7]) for _ in range(64)] for _ in range(9)])
    table[3] = table[5]
    leaves, levels, roots = divergence.shared_trees(table)
    assert roots[3] == roots[5] and len(leaves) == 3 and len(levels[0][0]) <= 9
    wholes = table.sum(axis=1) + 5 * 64
    p = [divergence.shares(row, whole) for row, whole in zip(table, wholes)]
    for i in range(9):
        assert divergence.tree_distances(i, wholes, leaves, levels, roots).tolist() == [int(abs(p[i] - p[j]).sum()) for j in range(i + 1, 9)]


def test_shares_are_exact_for_very_large_counts():
    n, whole = 10**13 + 7, 3 * 10**13 + 1
    assert divergence.shares(np.array([n]), np.array([whole]))[0] == 1 + 10**9 * (n + 5) // whole
