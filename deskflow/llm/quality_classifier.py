"""Quality scores learned from trusted documents and unlabelled web text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskflow.llm.pu_learning import Learner, score_documents

#: Shouting and stray symbols tell poor text, so words are taken as written.
GOOD = Learner(label="quality", keep_case=True)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The probability that each document is good; see ``pu_learning.score_documents``.

    Most text is good, so a low threshold keeps nearly all of it.
    """
    return score_documents(docs, labels, GOOD, threshold)
