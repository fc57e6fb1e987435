from __future__ import annotations

import random

import numpy as np
import xxhash
from corpus import ODD_TEXTS, SCHEMA, documents, prose

from deskflow.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values: dict[int, int]) -> dict[int, int]:
    """The smallest id of each component, from all pairs."""
    component = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 2 and component[b] < component[a]:
                    component[a], changed = component[b], True
    return component


def test_groups_match_all_pairs(spark):
    originals = [prose(i, 120) for i in range(40)]
    copies = [text + f" tail{i}" for i, text in enumerate(originals)]
    texts = ODD_TEXTS + originals + copies + originals[:5] + ["word " * 300_000, "word " * 300_000 + "other"]
    docs = documents(spark, texts).withColumnRenamed("lang", "fingerprint").withColumnRenamed("source", "component_id")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    component = plain_components(prints)
    expected = {(i, f"{p:016x}", component[i]) for i, p in prints.items()}
    found = [tuple(r) for r in simhash.fingerprint_groups(docs).collect()]
    assert len(found) == len(texts) and set(found) == expected


def test_links_of_large_tiles_join_what_all_pairs_join(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 50)
    rng = random.Random(4)
    family = {rng.getrandbits(64) for _ in range(30)}
    for value in list(family):
        for _ in range(15):
            value ^= 1 << rng.randrange(64)
            value ^= 1 << rng.randrange(64)
            family.add(value)
    family |= {0, 2**64 - 1, 1 << 63}
    values = dict(enumerate(sorted(family)))
    table = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values.values()], "fingerprint bigint")
    links = [(r.a % 2**64, r.b % 2**64) for r in simhash.close_links(table).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    number = {v: i for i, v in values.items()}
    joined = {i: i for i in values}
    for _ in values:
        for a, b in links:
            joined[number[a]] = joined[number[b]] = min(joined[number[a]], joined[number[b]])
    assert joined == plain_components(values)


def test_dense_groups_give_few_links():
    near = np.unique([3 << i for i in range(60)] + [1 << i for i in range(64)]).astype(np.uint64).view(np.int64)
    assert len(simhash.spanning_links(near, near)) < 2 * len(near)


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", "en", "s", 1), (None, None, None, None, None), (7, "", "en", "s", 0), (7, "", "en", "s", 0),
                                  (9, "A B C", "en", "s", 1), (None, "x y z", "en", "s", 1)], SCHEMA)
    rows = simhash.fingerprint_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 7), (0, 9), (7, 7), (7, 7), (9, 9)]
    assert simhash.fingerprint_groups(docs.filter("false")).count() == 0
