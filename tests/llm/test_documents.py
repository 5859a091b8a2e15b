"""Document operators against plain Python versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm import byte_pairs, context_mixing, license_scan, mixing, near_duplicates, quality_classifier, quality_rules, word_order
from tests.llm.texts import documents, none, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def shingles(text):
    w = WORD.findall(text.translate(SMALL))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()} and links
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_dense_groups_of_near_copies_keep_their_links(spark):
    """Copies of a hub that differ from each other by more than the threshold."""
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 40):
        w = list(base)
        w[(7 * i) % 70] = w[75 + (11 * i) % 70] = f"x{i}"
        rows.append((i, " ".join(w)))
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_long_texts_link_only_when_similar(spark):
    """Long texts that share a passage stay apart; a near copy of one of them is found."""
    passage = [f"p{i}" for i in range(400)]
    rows = [(d, " ".join(passage + [f"w{d}-{i}" for i in range(1500 + 100 * d)])) for d in range(4)]
    rows.append((9, rows[2][1] + " and some more words"))
    got = near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 9: 2}


def test_rule_counts_equal_plain_counts(docs, texts):
    got = {r.doc_id: tuple(r)[1:6] for r in quality_rules.text_measures(docs).collect()}
    for doc_id, text in texts.items():
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        again = {i + k for i in range(len(w) - 2) for k in range(3) if windows[tuple(w[i : i + 3])] > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = sum(text.count(c) for c in "#*$%&|<>")
        assert got[doc_id] == (len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(again))


@pytest.mark.parametrize("k, n, rate", [(0, 100, 0.03), (3, 500, 0.03), (20, 2000, 0.03), (1, 9, 0.4)])
def test_binomial_tail(spark, k, n, rate):
    exact = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    assert spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), rate)).first()[0] == pytest.approx(exact, rel=1e-7)


def test_cutoffs_catch_symbols_and_spare_good_texts(spark):
    """Made-up labels: texts full of symbols are bad."""
    rows = [(i, "fine words here and there in many ways " * 3 + f"n{i} " * 40 if i % 4 else "$$$ word### &&& " * 30 + f"q{i} w " * 40) for i in range(2400)]
    docs = spark.createDataFrame([(i, t + " ".join(f"u{i}x{k}" for k in range(150)), "en") for i, t in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _ in rows], "doc_id long, quality int")
    judged = quality_rules.judge_documents(docs, labels).where("not base_failed")
    assert judged.where("kept and doc_id % 4 = 0").count() == 0
    assert judged.where("not kept and doc_id % 4 > 0").count() == 0
    assert judged.where("kept").count() > 0


def test_codes_equal_the_tokenizers_library(docs, texts):
    vocabulary = byte_pairs.read_vocabulary(os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_str(vocabulary)
    for r in byte_pairs.encode_documents(docs, vocabulary).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_mix_meets_targets(docs, texts):
    rows = mixing.plan_mix(docs).collect()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id])) and 0 <= r.taken <= 3 * r["size"]
        assert [t.position for t in r.takes] == sorted(t.position for t in r.takes) and all(0 <= t.position <= 1 for t in r.takes)
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.plan_mix(docs.repartition(2)).collect()))
    assert mixing.mix_documents(docs).columns == docs.columns


def test_positions_follow_the_schedule():
    points = [(0.0, 1.0), (0.5, 2.0), (1.0, 3.0)]
    assert mixing.schedule_integral(points) == 2.0
    assert [p[3] for p in mixing.schedule_segments(points)] == [0.0, 0.75]
    with pytest.raises(ValueError):
        mixing.schedule_segments([(0.0, 1.0), (0.9, 1.0)])


def test_many_pages_from_one_template(spark, monkeypatch):
    """Made-up pages with a long common passage; of every ten, two differ in one word."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 500)
    r = random.Random(6)
    passage, rows = words(r, 60), []
    for i in range(3_000):
        own = f"page{i} {words(r, 20 + i % 90)}" if i % 10 != 1 else rows[-1][1].removeprefix(passage).strip() + " more"
        rows.append((i, f"{passage} {own}"))
    got = {x.doc_id: x.component_id for x in near_duplicates.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i - (i % 10 == 1) for i in range(3_000)}


def test_license_notices_are_found(spark):
    """Made-up texts around real notices; one notice is cut too short to count."""
    filler = " ".join(f"w{i}" for i in range(500))
    rows = [(i, f"{filler[: 37 * i]}\n{text}\n{filler}") for i, (_, text) in enumerate(license_scan.NOTICES)]
    rows += [(90, "Licensed under the Apache"), (91, None), (92, ""), (93, filler)]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)}


def test_license_wordings_and_full_texts_are_found(spark):
    """Made-up texts around real notices: other endings, comment signs, identifiers and whole licenses."""
    full = dict(license_scan.license_texts())
    cases = [
        ("Released under the MIT License, see the file next to this one", {"MIT"}),
        ("Licensed under the Apache License, Version 2.0", {"Apache-2.0"}),
        ("use of this source code is governed by a BSD-style license (see below)", {"BSD"}),
        ("// SPDX-License-Identifier: (LGPL-2.1-or-later OR MIT)\nint x;", {"LGPL-2.1", "MIT"}),
        ("SPDX-License-Identifier: mit and the rest is prose", {"MIT"}), ("the SPDX-License-Identifier: line names a license", set()),
        ("texts are CC BY-SA 4.0.", {"CC-BY-SA-4.0"}), ("see https://creativecommons.org/licenses/by/4.0/", {"CC-BY-4.0"}),
        ("released under the same terms, in the license room", set()),
        *[("\n".join(f" * {line}" for line in text.split("\n")), {name}) for name, text in full.items()],
    ]
    rows = [(i, f"some words before\n{text}\nand some after") for i, (text, _) in enumerate(cases)]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, name) for i, (_, names) in enumerate(cases) for name in names}
    assert {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "BSD-3-Clause"} <= set(full)


def test_license_scan_equals_a_plain_search(spark):
    """Made-up notices, copied with words changed, put in and cut off, at any rate around the limit."""
    r = random.Random(8)
    notices = [(f"N{i}", words(r, n)) for i, n in enumerate([3, 4, 6, 9, 13, 18, 22, 40, 90, 300])]
    rows, expected = [], set()
    for doc_id in range(600):
        name, notice = notices[doc_id % len(notices)]
        w = notice.split()
        runs = {tuple(w[i : i + size]) for size in [3 if len(w) < 20 else 5] for i in range(len(w) - size + 1)}
        size = len(next(iter(runs)))
        for _ in range(r.randint(0, 2 + len(w) // 20)):
            at = r.choice([0, len(w) - 1, r.randrange(len(w))])
            w[at : at + r.randint(0, 1)] = r.choice([[], ["Put"], ["Put"]])
            w = w or ["Put"]
        text = [f"x{i}" for i in range(r.randint(0, 50))] + w + [f"y{i}" for i in range(r.randint(0, 50))]
        held = runs & {tuple(text[i : i + size]) for i in range(len(text) - size + 1)}
        rows.append((doc_id, " ".join(text)))
        if len(held) >= 0.8 * len(runs) - 1e-9:
            expected.add((doc_id, name, round(len(held) / len(runs), 9)))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(f.doc_id, f.license, round(f.containment, 9)) for f in found} == expected
    assert 200 < len(expected) < 500


def _made_up_measures(spark, n, lost_percent, strata="'x'"):
    """Counts of ``n`` labelled documents: six rules each lose other good ones, and each catches other bad ones."""
    names = ["n_symbols", "n_repeat_words", "n_dup_lines", "n_capitals", "n_exclamations", "n_separators"]
    reached = [f"cast(if(id % 2 = 0 and id % 6 = {2 * (k % 3)} and id % 4 = {2 * (k // 3)} or id % 2 = 1 and id div 2 % 1000 between {k * 10 * lost_percent} and {(k + 1) * 10 * lost_percent - 1}, 45, 0) as bigint) {name}"
               for k, name in enumerate(names)]
    rows = spark.range(n).selectExpr("id as doc_id", f"{strata} as stratum", "100L as n_words", "100L as word_chars", "100L as n_lines", "cast(id % 2 as int) quality", *reached)
    return rows.drop("quality"), rows.select("doc_id", "quality")


def test_all_rules_together_keep_the_limit(spark, monkeypatch):
    """Each rule alone loses 1% of the good documents, all six would lose 6%."""
    monkeypatch.setattr(quality_rules, "CLEAN_WEIGHT", 1)
    measures, labels = _made_up_measures(spark, 40_000, 1)
    rules = quality_rules.choose_cutoffs(measures, labels)
    judged = quality_rules._with_broken_rule(measures, rules).join(labels, "doc_id")
    lost, caught = (judged.where(f"quality = {q}").agg(F.avg(F.col("broken").isNotNull().cast("int"))).first()[0] for q in (1, 0))
    assert 1 <= rules.count() <= 2 and 0 < lost <= 0.03 and caught > 0.1


def test_small_strata_get_no_rule(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "CLEAN_WEIGHT", 1)
    measures, labels = _made_up_measures(spark, 20_000, 0, "if(id < 200, null, if(id < 10000, 'a', 'b'))")
    found = quality_rules.choose_cutoffs(measures, labels).collect()
    assert {r.stratum for r in found} == {"a", "b"} and {r.stratum: r.place for r in found if r.place == 6} == {"a": 6, "b": 6}


def test_likelihood_counts_and_order(docs, texts):
    learned = {d for d in texts if d % 2 == 0}
    got = {r.doc_id: r for r in context_mixing.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    counts = Counter(w for d in learned for w in WORD.findall(texts[d].translate(SMALL)))
    total, kinds = sum(counts.values()) + len(learned), len(counts) + 1
    for doc_id, text in texts.items():
        w, r = WORD.findall(text.translate(SMALL)), got[doc_id]
        base = sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w) + math.log10((len(learned) + 1) / (total + kinds + 1))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w) + 1, sum(x in counts for x in w) + 1, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_likelihood_depends_on_the_order_of_words(spark):
    """Made-up sentences; the held-out texts have the same words in and out of order."""
    line = "the old man read a long book by the open window"
    rows = [(i, f"{line} on day {i}") for i in range(0, 80, 2)] + [(1, line), (3, " ".join(sorted(line.split())))]
    got = {r.doc_id: r for r in context_mixing.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 2 == 0).collect()}
    assert got[1].base_score == pytest.approx(got[3].base_score)
    assert got[1].score > got[3].score + 5 and got[1].bits_per_byte < got[3].bits_per_byte


def test_chances_in_context_sum_to_one():
    """Every class that may follow is asked for in every context, met in training or not."""
    runs = np.zeros((word_order.CLASSES,) * 3, dtype=np.float32)
    r = np.random.default_rng(5)
    np.add.at(runs, tuple(r.integers(0, 9, (3, 4000))), 1)
    runs[3, 4, 5] += 500
    chances = 10.0 ** word_order.class_chances(runs).astype(np.float64)
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)
    likely = chances[3 * word_order.CLASSES + 4]
    assert likely.argmax() == 5 and likely[5] > 0.8


def test_runs_begin_anew_with_each_text():
    table = word_order.class_table(np.array([7 << 48, 9 << 48], dtype=np.uint64))
    hashes = np.array([7 << 48, 9 << 48, 9 << 48], dtype=np.uint64)
    owner, runs = word_order.class_runs(hashes, np.array([0, 2, 2, 3]), table)
    split = [(int(x) >> 14, int(x) >> 7 & 127, int(x) & 127) for x in runs]
    assert owner.tolist() == [0, 0, 0, 1, 2, 2]
    assert split == [(0, 0, 1), (0, 1, 2), (1, 2, 0), (0, 0, 0), (0, 0, 2), (0, 2, 0)]


def test_speller_prefers_words_like_those_it_learned(spark):
    words = spark.createDataFrame([(i, f"ba{'na' * (i % 5)}s{chr(97 + i % 26)}", 1) for i in range(400)], "hash long, word string, n long").distinct()
    model = context_mixing.fit_speller(words)
    like, unlike = model.word_scores(np.frombuffer(b"bananaszqxwvk", dtype=np.uint8), np.array([0, 8, 13]))
    assert like > unlike and like < 0


def test_classifier_on_held_out_texts(spark):
    """Made-up texts: bad ones repeat two words."""
    rows = [(i, " ".join(f"{'ab' if i % 3 == 0 else chr(97 + k % 26) * (1 + k % 4)}" for k in range(80)), 80) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", 0)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _, _ in rows], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_classifier.predict_quality(docs, labels).collect()}
    tested = [r for r in got.values() if r.held_out and r.doc_id < 900]
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in tested]) > 0.98
    assert all(0 <= got[i].score <= 1 for i in (900, 901))


def test_tables_without_rows(spark):
    empty = none(spark)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vocabulary = byte_pairs.read_vocabulary(os.environ["TOKENIZER_DIR"])
    for result in (
        near_duplicates.near_duplicate_components(empty), quality_rules.judge_documents(empty, labels), mixing.plan_mix(empty),
        byte_pairs.encode_documents(empty, vocabulary), license_scan.scan_licenses(empty), quality_classifier.predict_quality(empty, labels),
        context_mixing.score_texts(empty, F.lit(True)), mixing.mix_documents(empty),
    ):
        assert result.count() == 0
