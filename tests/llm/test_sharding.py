import zlib

import pytest
from pyspark.sql import functions as F

from clubpulse.llm import sharding
from clubpulse.llm.sharding import assign_shards, rendezvous_shard


def test_slots_have_no_gaps(make_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_RANGES", 3)
    texts = odd_texts * 12
    ids = [None, None, 5, 5, *range(10, 6 + len(texts))]
    rows = assign_shards(make_docs(texts, ids), [1.0, 1.0, 2.0]).collect()
    assert len(rows) == len(texts)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    sizes = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for t in texts)
    assert sorted((r["size"], r.text_crc32) for r in rows) == sizes
    assert assign_shards(make_docs(texts, ids).limit(0), [1.0]).count() == 0


def test_shares_follow_weights_and_few_records_move(spark):
    keys = spark.range(40_000)
    before, after = rendezvous_shard(F.col("id"), [1, 1, 2]), rendezvous_shard(F.col("id"), [1, 1, 2, 1])
    rows = keys.groupBy(before.alias("before"), after.alias("after")).count().collect()
    share = {s: sum(r["count"] for r in rows if r.before == s) / 40_000 for s in range(3)}
    assert share == pytest.approx({0: 0.25, 1: 0.25, 2: 0.5}, abs=0.01)
    assert all(r.after in (r.before, 3) for r in rows)
    assert sum(r["count"] for r in rows if r.after == 3) / 40_000 == pytest.approx(0.2, abs=0.01)
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("id"), [1, 0])
