from __future__ import annotations

import re

import pytest

from deskflow.llm.mixing import mix_sources, mixed_documents, source_targets
from corpus import ODD_TEXTS, documents, prose


def targets_by_rounds(sizes: dict, weights: list[int]) -> dict:
    """Share by weight, stop what is above three times its source, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, stopped = float(sum(sizes.values())), {}
    while True:
        free = [s for s in names if s not in stopped]
        level = left / sum(weight[s] for s in free) if free else 0
        above = [s for s in free if level * weight[s] > 3 * sizes[s]]
        if not above:
            return stopped | {s: level * weight[s] for s in free}
        for s in above:
            stopped[s] = 3.0 * sizes[s]
            left -= stopped[s]


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, None: 100},
    {"a": 1, "b": 1000, "c": 2, "d": 0, "e": 50, None: 7},
    {"only": 10},
    {"a": 0, "b": 0},
])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r.source: r.target for r in source_targets(table, (5, 2, 1)).collect()}
    assert found == pytest.approx(targets_by_rounds(sizes, [5, 2, 1]))


def test_mix_reaches_targets_and_repeats(spark):
    docs = documents(spark, [prose(i, 20 + i % 90) for i in range(800)] + ODD_TEXTS).withColumnRenamed("lang", "target")
    rows = mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    assert len(rows) == docs.count()
    for source in {r.source for r in rows}:
        of = [r for r in rows if r.source == source]
        assert {r.source_size for r in of} == {sum(r["size"] for r in of)}
        assert abs(sum(r.taken for r in of) - of[0].target) <= 2 * max(r["size"] for r in of)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r["size"]


def test_mixed_documents_hold_their_copies(spark):
    docs = documents(spark, [prose(i, 40) for i in range(60)])
    copies = {r.doc_id: r.copies for r in mix_sources(docs).collect()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {d: n for d, n in copies.items() if n}
    assert mix_sources(documents(spark, [])).count() == 0
