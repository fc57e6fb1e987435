"""Exact deduplication by counting quotient filters.

Every partition counts the 64-bit fingerprints of its texts in a quotient filter: a
fingerprint's upper bits name a block, and the block holds the remaining bits in
sorted order, each with its count. Filters of different partitions merge block by
block by their sorted remainders, and no count is lost. Texts whose fingerprint was
counted once are unique. The others are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.session import ship_package

#: Rows for which one block of the merged filter is meant.
BLOCK_ROWS = 100_000
#: Fingerprints that a partition holds before it sends a filter on.
HELD = 1_000_000

FILTER = "block int, remainders binary, counts binary"


def _fingerprint(text: Column) -> Column:
    return F.xxhash64(text)


def _sorted_counts(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct remainders in order, with their counts added up."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], remainders[1:] != remainders[:-1]]))
    return remainders[first], np.add.reduceat(counts, first)


def _to_filter(fingerprints: np.ndarray, quotient_bits: int) -> pd.DataFrame:
    """The quotient filter of some fingerprints, one row per block that is not empty."""
    found, counts = np.unique(fingerprints, return_counts=True)
    blocks = (found >> np.uint64(64 - quotient_bits)).astype(np.int32)
    remainders = found & np.uint64(2 ** (64 - quotient_bits) - 1)
    starts = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1]]))
    return pd.DataFrame({
        "block": blocks[starts],
        "remainders": [r.tobytes() for r in np.split(remainders, starts[1:])],
        "counts": [c.tobytes() for c in np.split(counts.astype(np.int64), starts[1:])],
    })


def count_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """(fingerprint, n) of every fingerprint that occurs more than once in a one-column table.

    The result is the part of the merged filter with counts above one.
    """
    ship_package(fingerprints.sparkSession)

    def build(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for table in tables:
            held.append(table.iloc[:, 0].to_numpy(np.int64).view(np.uint64))
            if sum(map(len, held)) >= HELD:
                yield _to_filter(np.concatenate(held), quotient_bits)
                held = []
        if sum(map(len, held)):
            yield _to_filter(np.concatenate(held), quotient_bits)

    def merge(key: tuple[int], filters: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = _sorted_counts(np.frombuffer(b"".join(filters["remainders"]), np.uint64),
                                            np.frombuffer(b"".join(filters["counts"]), np.int64))
        again = counts > 1
        found = remainders[again] | (np.uint64(int(key[0])) << np.uint64(64 - quotient_bits))
        return pd.DataFrame({"fingerprint": found.view(np.int64), "n": counts[again]})

    return (fingerprints.mapInPandas(build, FILTER).groupBy("block")
            .applyInPandas(merge, "fingerprint bigint, n bigint"))


def repeated_texts(docs: DataFrame) -> DataFrame:
    """One row per text that occurs more than once: fingerprint, text_sha256, keep_id and group_size.

    Documents are routed here by fingerprint counts, then grouped by their whole
    text. Copies are combined before that shuffle, so a text that fills a third of
    the table arrives as one row per task.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", _fingerprint(F.col("text")))
    blocks = max(32, docs.count() // BLOCK_ROWS)
    repeated = count_fingerprints(rows.select("fingerprint"), quotient_bits=int(blocks - 1).bit_length())
    return (rows.join(repeated.select("fingerprint"), "fingerprint", "left_semi")
            .groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .filter("group_size > 1")
            .select(_fingerprint(F.col("text")).alias("fingerprint"), F.sha2("text", 256).alias("text_sha256"),
                    "keep_id", "group_size"))


def _grouped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` with text_sha256, _keep_id and group_size; the last two are null for unique texts."""
    text = F.coalesce("text", F.lit(""))
    return (rows.withColumn("text_sha256", F.sha2(text, 256)).withColumn("_fingerprint", _fingerprint(text))
            .join(repeated_texts(docs).withColumnsRenamed({"fingerprint": "_fingerprint", "keep_id": "_keep_id"}),
                  ["_fingerprint", "text_sha256"], "left"))


#: Rows whose doc_id is the one that its group keeps, and their order if several share it.
_ALONE = "group_size is null"
_LARGEST = f"({_ALONE} or doc_id <=> _keep_id)"
_NTH = "row_number() over (partition by text_sha256, doc_id order by _fingerprint)"


def mark_copies(docs: DataFrame) -> DataFrame:
    """Every document with text_sha256, keep_id, group_size and kept; input columns of those names are replaced.

    Texts are equal if all their bytes are, and null counts as empty. Of equal texts
    the row with the largest doc_id is kept, null being the smallest; of rows that
    share that doc_id too, exactly one. An empty table gives no rows.
    """
    return (_grouped(docs.drop("keep_id", "group_size", "kept"), docs)
            .withColumn("kept", F.expr(f"{_LARGEST} and {_NTH} = 1"))
            .withColumn("keep_id", F.expr(f"if({_ALONE}, doc_id, _keep_id)"))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
            .drop("_fingerprint", "_keep_id"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that ``mark_copies`` keeps, with their own columns only."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    return (_grouped(rows, docs).filter(_LARGEST).withColumn("_nth", F.expr(_NTH))
            .filter("_nth = 1").select("_row.*"))
