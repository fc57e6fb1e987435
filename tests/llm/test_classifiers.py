from __future__ import annotations

import random
import zlib

from deskflow.llm.quality_classifier import score_quality
from deskflow.llm.toxicity import score_toxicity
from corpus import ODD_TEXTS, documents, prose

#: Made-up insults that mark the toxic texts of this test.
INSULTS = ["grubbo", "snarfle", "dwipp"]


def corpus(spark):
    """Texts of which a fifth are toxic, and labels that name some of them."""
    rng = random.Random(4)
    toxic = [rng.random() < 0.2 for _ in range(900)]
    texts = [prose(i, 80) + (" " + " ".join(rng.choices(INSULTS, k=3)).upper() if t else "") for i, t in enumerate(toxic)]
    labels = [(i, int(not t), int(t)) for i, t in enumerate(toxic) if i % 2 == 0]
    return documents(spark, texts + ODD_TEXTS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"), toxic


def test_held_out_documents_are_told_apart(spark):
    docs, labels, toxic = corpus(spark)
    for scored, wanted in ((score_toxicity(docs, labels), toxic), (score_quality(docs, labels), [not t for t in toxic])):
        rows = {r.doc_id: r for r in scored.collect()}
        assert len(rows) == docs.count()
        assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in rows.items())
        held = [i for i in range(900) if rows[i].held_out]
        of_one, of_zero = ([rows[i].score for i in held if wanted[i] == w] for w in (True, False))
        ordered = sum(a > b for a in of_one for b in of_zero) / (len(of_one) * len(of_zero))
        assert ordered > 0.97


def test_held_out_labels_change_nothing(spark):
    docs, labels, _ = corpus(spark)
    flipped = labels.selectExpr("doc_id", "quality", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - toxic, toxic) as toxic")
    assert {tuple(r) for r in score_toxicity(docs, labels).collect()} == {tuple(r) for r in score_toxicity(docs, flipped).collect()}


def test_no_labels_and_no_documents(spark):
    docs, labels, _ = corpus(spark)
    assert {r.predicted for r in score_toxicity(docs, labels.filter("false")).collect()} == {0}
    assert score_toxicity(docs.filter("false"), labels).count() == 0
