from __future__ import annotations

import hashlib

import corpus_pipeline
from corpus import ODD_TEXTS, documents, prose


def test_stages_follow_on_from_each_other(spark, tmp_path):
    texts = [prose(i, 120) for i in range(80)]
    near = [t.rsplit(" ", 3)[0] + " quite another end" for t in texts[:10]]
    docs = documents(spark, texts + texts[:20] + near + ODD_TEXTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    counts, now = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        now = stage(spark, now, str(tmp_path))
        assert now.columns == docs.columns
        counts.append(now.count())
    assert counts[:3] == [110, 90, 80]
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == counts[3]
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "tokens"]
    for row in result.collect():
        assert len(row.tokens) == 4 * row.n_tokens > 0
        assert hashlib.sha256(row.tokens).hexdigest() == row.ids_sha256
