"""Corpus jobs: each reads the tables it needs from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.llm import (
    bpe,
    exact_dedup,
    mixing,
    near_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_files,
    toxicity,
)
from deskflow.llm.url_filters import Rule, judge_pages
from deskflow.session import job_dir, read_table

#: Tokenizer file that the jobs use, in the folder named by TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"

#: Hosts and paths that the corpus takes or leaves.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents labelled good."""
    return read_table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")


def encoded_digests(decoded: DataFrame, *others: str) -> DataFrame:
    """Token counts, SHA-256 digests of the ids and of the decoded text, and the columns named in ``others``."""
    return decoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"), *others)


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over 24 shards, with the shard each would have among 25."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"), shards=24)


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed at source weights 5, 2, 1 in turn, as many words as the corpus has."""
    mix = mixing.mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def judge_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents; those labelled good are the trusted text."""
    judged = quality_rules.judge_quality(read_table(spark, tables_dir, "documents"), trusted_documents(spark, tables_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def mark_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the equal text that stays for each."""
    marked = exact_dedup.mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their group of near duplicates."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def fingerprint_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their SimHash fingerprint and the group it links them to."""
    return simhash.fingerprint_groups(read_table(spark, tables_dir, "documents"))


def judge_pages_job(spark: SparkSession, tables_dir: str, redirects: DataFrame | None = None) -> DataFrame:
    """The verdict on every page under URL_RULES, with the links that pages declare and any given ``redirects``."""
    return judge_pages(read_table(spark, tables_dir, "pages"), redirects, URL_RULES)


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded and decoded again, as digests of the ids and of the decoded text."""
    return encoded_digests(bpe.round_trip_documents(read_table(spark, tables_dir, "documents"), tokenizer_path()))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files, each closed by id 2, and read back from them."""
    folder = job_dir(spark, "token-files", fresh=True)
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return toxicity.score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents."""
    return quality_classifier.score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
