"""Toxicity scores learned from confirmed toxic documents and unlabelled text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deskflow.llm.pu_learning import Learner, score_documents

#: Insults count in any letter case.
TOXIC = Learner(label="toxic", keep_case=False)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The probability that each document is toxic; see ``pu_learning.score_documents``."""
    return score_documents(docs, labels, TOXIC, threshold)
