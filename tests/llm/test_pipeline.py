"""The stages of the corpus pipeline, one after the other."""

import os
import random

import corpus_pipeline
from tablelearn.llm import byte_pairs, mixing, quality_classifier
from tablelearn.llm.storage import stored
from tablelearn.session import fresh_path
from tests.llm.texts import documents


def test_token_ids_can_be_read_in_training_order(spark):
    """The mix is written in several files, which are read again in another order."""
    docs = documents(spark)
    plan = mixing.plan_mix(docs, whole_documents=True).collect()
    expected = [(t.position, t.copy, r.doc_id) for r in plan for t in r.takes]
    mixed = stored(corpus_pipeline.mix(spark, docs, ""), "mix").repartition(7)
    encoded = corpus_pipeline.encode(spark, mixed, "").orderBy("train_position", "train_copy", "doc_id").collect()
    assert [(r.train_position, r.train_copy, r.doc_id) for r in encoded] == sorted(expected)
    ids = {r.doc_id: r.ids for r in byte_pairs.encode_documents(docs, byte_pairs.read_vocabulary(os.environ["TOKENIZER_DIR"])).collect()}
    assert all(r.ids == ids[r.doc_id] for r in encoded) and len(encoded) > len(ids) / 2


def test_rules_learn_from_documents_that_were_dropped_before(spark):
    """Made-up texts: those full of symbols are labelled bad, and an earlier stage dropped all but one of them."""
    rows = [(i, " ".join(f"{'$$#' if i % 4 == 0 else ''}u{i}x{k}" for k in range(150)), "en") for i in range(2400)]
    data_dir = fresh_path(spark, "data")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i, _, _ in rows if i], "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    left = docs.where("doc_id = 0 or doc_id % 4 > 0")
    kept = {r.doc_id for r in corpus_pipeline.apply_rules(spark, left, data_dir).collect()}
    assert kept == {i for i, _, _ in rows if i % 4}


def test_a_second_mix_replaces_the_order_of_the_first(spark):
    docs = documents(spark)
    once = mixing.mix_documents(docs.where("doc_id < 60"), with_order=True).dropDuplicates(["doc_id"])
    again = mixing.mix_documents(once, with_order=True)
    assert again.columns == once.columns and again.where("train_position between 0 and 1").count() == again.count() > 0


def test_all_stages_from_raw_documents_to_token_ids(spark):
    """Made-up texts: good prose, junk that is labelled bad, copies, and odd rows."""
    r = random.Random(8)
    prose = [" ".join(r.choice("the old man and his boat went out to sea in a small wind that day".split()) + str(r.randrange(90)) for _ in range(90)) for _ in range(900)]
    rows = [(i, text if i % 3 else "$$$ buy now !!! " * 40, "en", "s0", len(text)) for i, text in enumerate(prose)]
    rows += [(1000 + i, prose[1], "en", "s0", len(prose[1])) for i in range(20)] + [(2000, None, None, None, None), (2001, "", "en", "s0", 0)]
    data_dir = fresh_path(spark, "data")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 900)], "doc_id long, quality int").write.parquet(f"{data_dir}/labels.parquet")
    out = corpus_pipeline.run(spark, data_dir).collect()
    kept = {x.doc_id for x in out}
    good = {i for i in range(900) if i % 3}
    assert len(kept & good) > 0.95 * len(good) and not kept - good - set(range(1000, 1020))
    assert len(kept & {1, *range(1000, 1020)}) == 1 and all(len(x.ids) > 50 for x in out)


def test_the_classifier_keeps_good_documents_with_all_their_columns(spark):
    """Made-up texts: bad ones repeat one word."""
    rows = [(i, " ".join("spam" if i % 4 == 0 else f"w{(i * k) % 97}" for k in range(60)), 200, "x") for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None, "x")], "doc_id long, text string, n_chars long, score string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 2)], "doc_id long, quality int")
    kept = quality_classifier.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()} - {900}
    assert len(ids ^ {i for i in range(600) if i % 4}) < 12
