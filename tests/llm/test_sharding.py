"""Exact shard sizes, uniform places, and draws that follow the hypergeometric distribution."""

from collections import Counter
from math import comb

import numpy as np
import pytest

from tablelearn.llm import sharding
from tablelearn.session import fresh_path
from tests.llm.texts import documents, none


def test_every_row_gets_one_place_in_near_equal_shards(spark):
    docs = documents(spark)
    dealt = sharding.shuffle_into_shards(docs, shards=7).collect()
    assert sorted(r.doc_id for r in dealt) == sorted(r.doc_id for r in docs.collect())
    places = {}
    for r in dealt:
        places.setdefault(r.shard, []).append(r.slot)
    assert len(places) == 7 and max(map(len, places.values())) - min(map(len, places.values())) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None, 5)] * 40, "doc_id long, text string, Shard int")
    dealt = sharding.shuffle_into_shards(rows, shards=3).collect()
    assert Counter(r.shard for r in dealt) == {0: 14, 1: 13, 2: 13}
    assert sharding.shuffle_into_shards(none(spark)).count() == 0
    assert sharding.shuffle_into_shards(rows.limit(2), shards=5).count() == 2


def test_written_shards_hold_all_rows_in_the_order_of_their_slots(spark):
    path = fresh_path(spark, "shards")
    docs = documents(spark)
    sharding.write_shards(docs, path, shards=4)
    back = spark.read.parquet(path)
    assert {(r.doc_id, r.text) for r in back.collect()} == {(r.doc_id, r.text) for r in docs.collect()}
    for shard in range(4):
        slots = [r.slot for r in spark.read.parquet(f"{path}/shard={shard}").coalesce(1).select("slot", "doc_id").collect()]
        assert sorted(slots) == list(range(len(slots)))


def test_places_do_not_depend_on_where_a_row_was(spark):
    """Rows of one partition spread over the shards, and neighbours do not stay together."""
    dealt = sharding.shuffle_into_shards(spark.range(0, 8000, 1, 4), shards=4).orderBy("id").collect()
    shard = np.array([r.shard for r in dealt])
    slot = np.array([r.slot for r in dealt])
    table = np.array([np.bincount(part, minlength=4) for part in shard.reshape(4, -1)])
    # Chi-squared with 9 degrees of freedom; 33 is passed with a chance of about 1 in 10,000.
    assert ((table - 500) ** 2 / 500).sum() < 33 and (table != 500).any()
    assert abs(np.corrcoef(np.arange(8000), slot)[0, 1]) < 0.05
    assert abs((np.abs(np.diff(slot)) < 100).mean() - 0.1) < 0.03


@pytest.mark.parametrize("few", [0, 3, 4096])
def test_draws_follow_the_exact_distribution(few, monkeypatch):
    monkeypatch.setattr(sharding, "FEW", max(few, 1))
    random = np.random.default_rng(5)
    seen = Counter(int(sharding.draw_counts(np.array([6, 9]), 7, random)[0]) for _ in range(20_000))
    for k in range(7):
        chance = comb(6, k) * comb(9, 7 - k) / comb(15, 7)
        assert abs(seen[k] / 20_000 - chance) < 5 * (chance / 20_000) ** 0.5 + 1e-3


def test_draws_from_a_very_large_table_keep_all_totals():
    room = np.full(3000, 10**9)
    ends = np.concatenate([[0], np.cumsum(np.full(30, 10**11))])
    rows = np.array([sharding.partition_counts(p, ends, room, 3) for p in range(30)])
    assert (rows.sum(axis=0) == room).all() and (rows.sum(axis=1) == 10**11).all() and (rows >= 0).all()


def test_document_places_carry_size_and_checksum(spark, data_root):
    import zlib

    rows = sharding.sharded_documents(spark, f"{data_root}/odd").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
