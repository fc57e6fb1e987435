"""Sharding by jump consistent hash.

A document's shard depends on its key and the number of shards alone. A key
follows a fixed sequence of jumps to ever higher shard numbers, and its shard is
the last one below the shard count. Appending a shard therefore moves rows into
the new shard only, 1 in ``shards + 1`` of them, and no ring table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many independent slices.
SLICES = 1024


def jump_shard(key: str, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of the key column; null keys share one shard.

    From shard b the next jump lands on (b + 1) / u, where u in (0, 1] is drawn
    from the key and b. Each jump goes up by one at least, so ``shards`` steps
    always suffice; about ln(shards) of them do any work.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    return F.expr(f"""
        aggregate(sequence(1, {shards}), named_struct('at', -1L, 'next', 0L),
            (s, i) -> if(s.next < {shards},
                named_struct('at', s.next, 'next', cast(floor(
                    (s.next + 1) * 2147483648D / (shiftrightunsigned(xxhash64(`{key}`, s.next), 33) + 1)) as bigint)),
                s),
            s -> cast(s.at as int))""")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every document's shard and its slot there, plus its shard if one more were added.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law, shard,
    slot and grown_shard. Null text counts as empty; rows that share a doc_id share
    a shard; an empty table gives no rows; other columns are ignored.

    Slots run from 0 without gaps. Each shard is numbered slice by slice, with the
    slices' row counts added up to offsets, so no task holds a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard("doc_id", shards).alias("shard"),
        jump_shard("doc_id", shards + 1).alias("grown_shard"),
    ).withColumn("slice", F.expr(f"cast(pmod(xxhash64(doc_id, text_crc32), {SLICES}) as int)"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "slice").count()
               .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size")
    return (rows.join(offsets, ["shard", "slice"])
            .withColumn("slot", F.col("offset") + F.row_number().over(within) - 1)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 1) -> None:
    """Write the documents as one Parquet folder ``shard=N`` per shard.

    A new folder is expected at ``path``. ``files_per_shard`` splits large shards
    over several tasks and files.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(files_per_shard))
    (docs.withColumn("shard", jump_shard("doc_id", shards))
     .repartition(shards * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))
