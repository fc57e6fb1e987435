from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from deskflow.llm import exact_dedup, near_dedup
from corpus import ODD_TEXTS, SCHEMA, documents, prose


def test_exact_groups_match_grouping_by_text(spark):
    texts = ODD_TEXTS + [prose(i % 40, 30) for i in range(200)] + ["same"] * 300 + ODD_TEXTS[5:] + ["Same", "same "]
    docs = documents(spark, texts).withColumnRenamed("lang", "keep_id")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    marked = exact_dedup.mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert {tuple(r) for r in marked.collect()} == expected
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {max(ids) for ids in groups.values()}


def test_repeated_rows_keep_exactly_one(spark):
    docs = spark.createDataFrame([(5, "a", "en", "s", 1)] * 3 + [(None, "b", "en", "s", 1)] * 2 + [(1, "a", "de", "s", 1), (5, "other", "en", "s", 5)], SCHEMA)
    marked = exact_dedup.mark_copies(docs).collect()
    assert len(marked) == 7 and sorted(r.text for r in marked if r.kept) == ["a", "b", "other"]
    assert sorted(r.text for r in exact_dedup.drop_copies(docs).collect()) == ["a", "b", "other"]
    assert exact_dedup.mark_copies(docs.filter("false")).count() == 0


def test_filters_of_many_partitions_merge_without_loss(spark):
    rng = random.Random(5)
    values = [rng.choice([rng.getrandbits(64) - 2**63, -1, 0, 2**63 - 1, -2**63]) for _ in range(5000)]
    table = spark.createDataFrame([(v,) for v in values], "f bigint").repartition(7)
    counts = {v: values.count(v) for v in set(values) if values.count(v) > 1}
    for bits in (1, 5):
        assert {r.fingerprint: r.n for r in exact_dedup.count_fingerprints(table, bits).collect()} == counts


def edited(text: str, share: float, seed: int) -> str:
    """The text with a run of its words replaced, so that about ``share`` of its shingles change."""
    words, rng = text.split(), random.Random(seed)
    n = int(len(words) * share)
    at = rng.randrange(len(words) - n)
    return " ".join(words[:at] + [f"new{seed}x{i}" for i in range(n)] + words[at + n:])


def test_planted_copies_are_grouped_and_others_left_alone(spark):
    originals = [prose(i, 150) for i in range(60)]
    copies = [edited(originals[i], 0.05, i) for i in range(30)]
    crowd = [edited(originals[59], 0.06, 100 + i) for i in range(80)]
    apart = [edited(originals[i], 0.6, 500 + i) for i in range(30, 50)]
    docs = documents(spark, originals + copies + crowd + apart + ["x y z", "x y z"] + ODD_TEXTS)
    rows = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert len(rows) == docs.count()
    assert all(rows[i].group_id == 60 + i and rows[i].links >= 1 for i in range(30))
    assert {rows[i].group_id for i in [59, *range(90, 170)]} == {169}
    assert all(rows[i].group_id == i and rows[i].kept for i in [*range(30, 59), *range(170, 190)])
    assert rows[190].group_id == rows[191].group_id == 191
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i, r in rows.items() if r.kept}


def test_each_candidate_pair_is_compared_once(spark, monkeypatch):
    compared, similarity = spark.sparkContext.accumulator(0), near_dedup.text_similarity

    def counted(a, b, weights):
        compared.add(1)
        return similarity(a, b, weights)

    monkeypatch.setattr(near_dedup, "text_similarity", counted)
    originals = [prose(i, 150) for i in range(20)]
    docs = documents(spark, originals + [edited(text, 0.03, i) for i, text in enumerate(originals)])
    assert near_dedup.near_duplicate_groups(docs).filter("kept").count() == 20
    assert compared.value == 20


def test_copies_that_fill_half_a_large_table_are_grouped(spark):
    original = prose(0, 150)
    crowd = [edited(original, 0.03, i) for i in range(1500)]
    docs = documents(spark, crowd + [prose(i, 20) for i in range(1, 1501)])
    rows = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert {rows[i].group_id for i in range(1500)} == {1499}
    assert all(rows[i].kept for i in range(1500, 3000))


def template_family(n: int) -> list[str]:
    """Texts on one template, of similarity 0.75 to 0.78; each two neighbours share half of their own words and reach 0.83."""
    template = prose(7, 440).split()
    return [" ".join(template + [f"both{i // 2}x{k}" for k in range(22)] + [f"own{i}x{k}" for k in range(42)]) for i in range(n)]


def test_similar_pairs_on_one_template_are_all_found(spark):
    texts = template_family(600)
    ones = np.ones(near_dedup.COUNTERS, np.float32)
    assert near_dedup.text_similarity(texts[0], texts[1], ones) >= 0.8 > 0.79 > near_dedup.text_similarity(texts[0], texts[2], ones) > 0.74
    rows = {r.doc_id: r.group_id for r in near_dedup.near_duplicate_groups(documents(spark, texts)).collect()}
    assert rows == {i: i | 1 for i in range(600)}


def test_blocks_give_the_similarity_of_each_pair():
    texts = ["a b c d e " * 9, "a b c d e " * 5 + "f", *template_family(6), None, "", prose(3, 40)]
    weights = np.random.default_rng(2).choice([0.5, 0.8, 1], near_dedup.COUNTERS).astype(np.float32)
    left, right = np.array([0, 2, 5, 8]), np.array([1, 3, 4, 6, 7, 9, 10])
    found = near_dedup.block_similarities(texts, left, right, weights)
    expected = [[near_dedup.text_similarity(texts[i], texts[j], weights) for j in right] for i in left]
    assert np.allclose(found, expected, atol=1e-5)


def test_common_text_counts_less_but_never_parts_copies():
    weights = np.full(near_dedup.COUNTERS, 0.5, np.float32)
    a, b = "a b c d e " + prose(1, 100), prose(1, 100) + " v w x y z"
    for text in (a, b):
        weights[near_dedup._counter(np.setdiff1d(near_dedup.shingles(text)[0], near_dedup.shingles(prose(1, 100))[0]))] = 1
    plain = near_dedup.text_similarity(a, b, np.ones_like(weights))
    assert 0.8 <= plain < 0.95 and near_dedup.text_similarity(a, b, weights) == plain
    assert near_dedup.text_similarity(a, b, 1.5 - weights) > plain


def test_verdicts_do_not_depend_on_the_size_of_the_table(spark):
    """A table's texts, and those of a twelve times larger one of like content, group alike; some pairs differ in common passages only."""
    notice = prose(1, 50)  # in a quarter of all texts

    def table(seed: int) -> list[str]:
        bodies = [prose(1000 * seed + i, 150) for i in range(40)]
        return bodies + [f"{body} {notice}" for body in bodies[:20]] + [edited(body, 0.3, 90 * seed + i) for i, body in enumerate(bodies[20:])]

    def partners(texts: list[str]) -> list[int]:
        rows = near_dedup.near_duplicate_groups(documents(spark, texts)).collect()
        return [r.group_id - r.doc_id for r in sorted(rows, key=lambda r: r.doc_id)]

    small, large = partners(table(2)), partners([text for seed in range(2, 14) for text in table(seed)])
    assert small == [40] * 20 + [0] * 60 and large == small * 12


def test_counts_of_many_tasks_are_added_in_steps(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TASKS_ADDED", 3)
    texts = [prose(i % 9, 30) for i in range(40)] + [None, ""]
    expected = np.zeros(near_dedup.COUNTERS, np.int64)
    for text in texts:
        expected[np.unique(near_dedup._counter(near_dedup.shingles(text)[0]))] += 1
    assert (near_dedup.document_counts(documents(spark, texts).select("text").repartition(11)) == expected).all()


def test_near_groups_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", "en", "s", 1), (3, None, None, None, None), (3, None, None, None, None)], SCHEMA)
    rows = near_dedup.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0, r.kept) for r in rows) == [(0, 0, True), (3, 3, True), (3, 3, True)]
    assert near_dedup.near_duplicate_groups(docs.filter("false")).count() == 0


def test_draws_agree_as_often_as_texts_are_similar():
    sampler, rng = near_dedup.WeightedSampler(), np.random.default_rng(1)
    for overlap in (0.3, 0.6, 0.8, 0.95):
        estimates, truths = [], []
        for _ in range(40):
            pool = np.unique(rng.integers(0, 2**63, 400, np.int64).astype(np.uint64))
            weight = rng.choice([0.5, 0.8, 1, 2, 3], len(pool)).astype(np.float32)
            shared = rng.random(len(pool)) < overlap
            a, b = shared | (rng.random(len(pool)) < 0.5), shared | (rng.random(len(pool)) < 0.5)
            estimates.append(np.mean(sampler.draw(pool[a], weight[a]) == sampler.draw(pool[b], weight[b])))
            truths.append(near_dedup.weighted_jaccard((pool[a], weight[a]), (pool[b], weight[b])))
        assert abs(np.mean(estimates) - np.mean(truths)) < 0.03
