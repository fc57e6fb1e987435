"""Always-on job that publishes each scheduled digest as soon as its tick has passed.

A tick falls due once the feed's own time, the latest arrival of any message, reaches it,
whether or not the orders it reports on had an update. The digests end up equal to those
that ``deskflow.streaming.digest`` counts over the whole stored feed.

A batch stores the status steps of its orders, one per order and tick, and reads nothing
else until a tick falls due. Then the steps since the last digest are merged into those
before, so a digest reads one row per order and tick instead of the feed. Messages older
than a published tick can come in later files: the digests from that tick on are then
published again and take the place of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.dates import tick_index_after, tick_index_at_or_before, tick_time
from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.session import job_dir, read_table, table_path, use_utc
from deskflow.sources.feed import order_stream_scan
from deskflow.sources.runs import read_latest_per_key
from deskflow.streaming.alerts import BATCH, store_batch, stored_batch
from deskflow.streaming.digest import digest_counts, merged_steps, status_steps

DIGEST_COLUMNS = ["tick", "channel_id", "orders", "completed", "unfetchable", "remaining"]
CLOCK = "first bigint, last bigint, merged bigint"


def digest_sink(out_dir: str, watch: DataFrame):
    """The micro-batch writer.

    Stored per batch under ``out_dir``: ``steps`` and ``clock``, the ticks covered so far
    and the batch that last merged all steps. Batches that publish also store ``history``
    (the merged steps), ``outbox`` and ``ticks`` (those published, with or without orders).
    """
    def land(frames: DataFrame, batch_id: int) -> None:
        spark = frames.sparkSession
        updates = FD.normalize_updates(FD.watched_updates(FD.decode_order_messages(frames), W.watched_order_ids(watch)))
        steps = store_batch(merged_steps(status_steps(updates)), f"{out_dir}/steps", batch_id)
        stored = stored_batch(spark, f"{out_dir}/clock", batch_id - 1)
        before = stored.first() if stored else None
        new = (frames.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi"))
               .select(tick_index_after("lo - INTERVAL 1 MICROSECOND").alias("first"), tick_index_at_or_before("hi").alias("last")).first())
        covered = [c for c in (before, new) if c and c.first is not None]
        first, last = min((c.first for c in covered), default=None), max((c.last for c in covered), default=None)

        merged = before.merged if before else None
        since = first
        if before and before.first == first and first is not None:  # else ticks before all published ones came in
            changed = steps.agg(F.min("a").alias("a")).first().a
            since = max(first, min(before.last + 1, before.last + 1 if changed is None else changed))
        if before is None or (last is not None and since <= last):
            parts = [stored_batch(spark, f"{out_dir}/steps", i) for i in range(0 if merged is None else merged + 1, batch_id)]
            if merged is not None:
                parts.append(stored_batch(spark, f"{out_dir}/history", merged))
            for part in parts:
                steps = steps.unionByName(part)
            history = store_batch(merged_steps(steps), f"{out_dir}/history", batch_id)
            lo, hi = (0, -1) if first is None else (first, last)
            counts = digest_counts(history, watch, F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint"))
            store_batch(counts.where(F.col("tick") >= tick_time(str(since or 0))), f"{out_dir}/outbox", batch_id)
            store_batch(spark.range(since or 0, hi + 1, numPartitions=1).select(tick_time("id").alias("tick")), f"{out_dir}/ticks", batch_id)
            merged = batch_id
        store_batch(spark.createDataFrame([(first, last, merged)], CLOCK).coalesce(1), f"{out_dir}/clock", batch_id)

    return land


def run_live_digests(spark: SparkSession, frames_path: str, watch: DataFrame, out_dir: str, max_files_per_trigger: int | None = 1) -> None:
    """Process every frame file available now, then stop; running again goes on after the last batch."""
    query = (order_stream_scan(spark, frames_path, max_files_per_trigger).writeStream.foreachBatch(digest_sink(out_dir, watch))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_digests(spark: SparkSession, out_dir: str) -> DataFrame:
    """All digests so far, each as it was last published."""
    latest = read_latest_per_key(spark, f"{out_dir}/ticks", BATCH).groupBy("tick").agg(F.max("batch").alias("batch"))
    return read_latest_per_key(spark, f"{out_dir}/outbox", BATCH).join(latest, ["tick", "batch"]).select(*DIGEST_COLUMNS)


def live_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every digest published while the stored feed runs through the job."""
    use_utc(spark)
    out = job_dir(spark, "live_digests", fresh=True)
    run_live_digests(spark, table_path(tables_dir, "order_frames"), read_table(spark, tables_dir, "watch_entries"), out,
                     max_files_per_trigger=None)
    return read_digests(spark, out)
