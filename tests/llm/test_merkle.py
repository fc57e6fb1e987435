from __future__ import annotations

from hashlib import sha256

from corpus import ODD_TEXTS, SCHEMA, prose
from pyspark.sql import functions as F

from deskflow.llm import merkle


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        first = at - at % 3
        found += level[first:at] + level[at + 1:first + 3]
        at //= 3
    return found


def plain_manifest(rows: list[tuple]) -> set[tuple]:
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted(r for r in rows if r[3] == s) for s in sources}
    trees = {s: plain_tree([plain_leaf(r) for r in members[s]]) for s in sources}
    top = plain_tree([trees[s][-1][0] for s in sources])
    return {(r[0], plain_leaf(r), trees[s][-1][0], top[-1][0], digest(*siblings(trees[s], i), *siblings(top, k)))
            for k, s in enumerate(sources) for i, r in enumerate(members[s])}


def proven(docs):
    return merkle.prove_documents(docs).select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof"),
                                               merkle.folded_root(F.col("leaf")).alias("folded"))


def test_manifest_matches_a_plain_tree(spark):
    texts = ODD_TEXTS + [prose(i, 5) for i in range(5000)] + ["long " * 400_000]
    sources = ["web", "web", "web", None, "bücher", "", "Web", "web"]
    rows = [(i * i * (-1 if i % 7 == 3 else 1), t, None if i % 5 == 0 else "en", sources[i % 8], len(t or "")) for i, t in enumerate(texts)]
    rows += [(10**15, "far away", "en", "web", 8), (3, "alone", "en", "single", 5), (2**63 - 1, "last", "en", "web", None)]
    found = proven(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {tuple(r)[:5] for r in found} == plain_manifest(rows) and len(found) == len(rows)
    assert all(r.folded == r.root for r in found)


def test_only_changed_documents_fail(spark):
    rows = [(i, f"line\n{i}", "en", "s", 6) for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 3 == 0, F.lit("other")).otherwise(F.col("text"))
    proofs = merkle.prove_documents(docs.withColumn("at", merkle.leaf_digest(changed)), keep=("at",))
    fine = {r.doc_id for r in proofs.filter(merkle.folded_root(F.col("at")) == F.col("root")).collect()}
    assert fine == {i for i in range(30) if i % 3}


def test_repeated_ids_share_a_place_and_null_comes_first(spark):
    one, two = (4, "a", "en", "s", 1), (4, "b", "en", "s", 1)
    rows = [(None, "n", "en", "s", 1), one, one, two, (5, "c", "en", "s", 1)]
    found = proven(spark.createDataFrame(rows, SCHEMA)).collect()
    held = min(plain_leaf(one), plain_leaf(two))
    root = digest(plain_leaf(rows[0]), held, plain_leaf(rows[4]))
    assert len(found) == 5 and {r.root for r in found} == {root}
    assert all((r.folded == root) == (r.doc_id != 4 or r.leaf == held) for r in found)
    assert proven(spark.createDataFrame([], SCHEMA)).count() == 0
