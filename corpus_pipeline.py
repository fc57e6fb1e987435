"""From raw documents to the tokens of a training mix.

Poor documents go first, then exact copies and near duplicates, each on what the stage
before kept. The rest is mixed by source and encoded. Every stage is written as Parquet
to the shared folder and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskflow.llm import bpe, exact_dedup, mixing, near_dedup, quality_rules
from deskflow.llm.jobs import encoded_digests, tokenizer_path, trusted_documents
from deskflow.session import job_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.drop_poor_documents(docs, trusted_documents(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until sources hold their target shares."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix and decode it again: packed token ids, their number, and digests of both."""
    return encoded_digests(bpe.round_trip_documents(docs, tokenizer_path()), "tokens")


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = job_dir(spark, "corpus", fresh=True)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
