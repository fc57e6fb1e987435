from __future__ import annotations

import math
import re
from collections import Counter

from deskflow.llm.quality_rules import drop_poor_documents, judge_quality, log_ratios, text_statistics
from corpus import ODD_TEXTS, documents, prose


def statistics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed)


def test_statistics_match_plain_counting(spark):
    texts = ODD_TEXTS + ["a a a a a", "a b c a b c", "a b c d a b c", "x y z " * 40, prose(1, 300), prose(2, 60) + "\n" + prose(2, 60)]
    rows = text_statistics(documents(spark, texts)).orderBy("doc_id").collect()
    found = [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows]
    assert found == [statistics(t) for t in texts]


def test_text_unlike_the_trusted_is_rejected(spark):
    good = [prose(i, 3000) for i in range(120)]
    junk = [re.sub(r"(\w+)", r"\1###", prose(1000 + i, 3000)) for i in range(15)]
    docs = documents(spark, good + junk + ODD_TEXTS).withColumnRenamed("lang", "score")
    trusted = docs.filter("doc_id < 60").select("doc_id")
    rows = {r.doc_id: r.kept for r in judge_quality(docs, trusted.union(trusted)).collect()}
    assert all(rows[i] for i in range(120))
    assert not any(rows[i] for i in range(120, len(rows)))
    kept = drop_poor_documents(docs, trusted)
    assert kept.columns == docs.columns and kept.count() == 120


def test_all_trusted_documents_are_counted(spark):
    docs = spark.range(25_000).selectExpr("id as doc_id", "concat('word', id % 5000) as text")
    ratios = log_ratios(docs, docs.select("doc_id")).first().ratios
    trusted, raw, prior = 25_000, 25_000, 4 * 65536
    counts = Counter(r.bucket for r in docs.selectExpr("cast(pmod(xxhash64(text), 65536) as int) as bucket").collect())
    for bucket, n in counts.items():
        share = (n + 1) / (raw + 65536)
        assert abs(ratios[bucket] - math.log((n + prior * share) / ((trusted + prior) * share))) < 1e-9


def test_without_trusted_text_or_documents(spark):
    docs = documents(spark, [prose(1, 100), None])
    nobody = docs.filter("false").select("doc_id")
    assert judge_quality(docs, nobody).count() == 2
    assert judge_quality(docs.filter("false"), nobody).count() == 0
