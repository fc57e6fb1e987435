from __future__ import annotations

import zlib
from collections import Counter

from deskflow.llm.sharding import jump_shard, shard_documents, write_shards
from corpus import ODD_TEXTS, SCHEMA, documents


def test_every_row_gets_a_shard_and_a_gapless_slot(spark):
    docs = documents(spark, ODD_TEXTS * 30).withColumnRenamed("lang", "shard")
    docs = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, "no id", "en", "web", 5)] * 3, SCHEMA))
    rows = shard_documents(docs, 7).collect()
    assert len(rows) == len(ODD_TEXTS) * 30 + 8
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert 0 <= r.shard < 7 and r.law == "key" and r.grown_shard in (r.shard, 7)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter((r["size"], r.text_crc32) for r in rows)
    expected = Counter((len(t.encode()) + 8, zlib.crc32(t.encode())) for t in [d.text or "" for d in docs.collect()])
    assert sizes == expected
    assert len({r.shard for r in rows if r.doc_id is None}) == 1


def test_appending_shards_moves_rows_only_into_the_new_one(spark):
    keys = spark.range(20000)
    rows = keys.select(*[jump_shard("id", n).alias(f"n{n}") for n in (1, 2, 3, 10, 11)]).collect()
    assert {r.n1 for r in rows} == {0}
    for old, new in (("n1", "n2"), ("n2", "n3"), ("n10", "n11")):
        moved = [r for r in rows if r[old] != r[new]]
        shards = int(new[1:])
        assert {r[new] for r in moved} == {shards - 1}
        assert abs(len(moved) - 20000 / shards) < 5 * (20000 / shards) ** 0.5
    counts = Counter(r.n10 for r in rows)
    assert len(counts) == 10 and max(counts.values()) < 1.15 * min(counts.values())


def test_empty_table_and_written_shards(spark, tmp_path):
    assert shard_documents(documents(spark, []), 3).count() == 0
    docs = documents(spark, ODD_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), 3, files_per_shard=2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard) for r in back.collect()} == {(r.doc_id, r.shard) for r in shard_documents(docs, 3).collect()}
