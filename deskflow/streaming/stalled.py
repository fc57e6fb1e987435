"""Always-on job that tells a channel when a watched order has stopped filling.

The alerts of ``deskflow.streaming.alerts`` answer to updates, so an order without any
stays unnoticed. Here an alert leaves once the feed's own time, the latest arrival of any
message, passes the end of the order's rest.

Per batch the job keeps the steps by which orders progressed, in buckets of orders, and
the open orders that are resting. A batch reads the buckets that it touches and the
resting orders. Messages older than the feed's time can come in later files: the alerts
of their orders are then worked out again and take the place of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators import feed as FD
from deskflow.operators import progress as PR
from deskflow.operators import watchlist as W
from deskflow.session import job_dir, read_table, table_path, use_utc
from deskflow.sources.feed import order_stream_scan
from deskflow.streaming.alerts import bucket_folders, read_alerts, read_buckets, store_batch, store_buckets, stored_batch, with_bucket

REST_HOURS = 12
COLUMNS = ["order_id", "channel_id", "stalled_since", "alert_at", "cum_qty", "fill_pct"]


def stalled_sink(out_dir: str, watch: DataFrame, hours: float):
    """The micro-batch writer. Stored per batch: ``clock``, ``last``, ``buckets``, ``late``, ``waiting`` and ``outbox``."""
    def land(frames: DataFrame, batch_id: int) -> None:
        spark = frames.sparkSession
        clock = stored_batch(spark, f"{out_dir}/clock", batch_id - 1)
        before = clock.first().now if clock else None
        earlier = F.lit(before).cast("timestamp")
        now = store_batch(frames.agg(F.greatest(F.max("received_at"), earlier).alias("now")), f"{out_dir}/clock", batch_id).first().now

        updates = FD.normalize_updates(FD.watched_updates(FD.decode_order_messages(frames), W.watched_order_ids(watch)))
        new = with_bucket(store_batch(updates.select("order_id", "seq", "pos", "received_at", "cum_qty", "fill_pct", F.expr(PR.CLOSES).alias("closes")),
                                      f"{out_dir}/updates", batch_id))
        late = store_batch(new.where(F.col("received_at") <= earlier).select("order_id").distinct(), f"{out_dir}/late", batch_id)
        folders = bucket_folders(spark, out_dir, batch_id)
        stored = read_buckets(new, folders)
        known = new if stored is None else stored.unionByName(new)
        touched = new.select("order_id").distinct()

        resting = PR.stalls(PR.progress_steps(known.join(touched, "order_id", "left_semi")), hours)
        resting = resting.join(late.withColumn("anew", F.lit(True)), "order_id", "left").where(F.expr("anew") | earlier.isNull() | (F.col("alert_at") > earlier)).drop("anew")
        waiting = stored_batch(spark, f"{out_dir}/waiting", batch_id - 1)
        if waiting is not None:
            resting = resting.unionByName(waiting.join(touched, "order_id", "left_anti"))
        due = F.col("alert_at") <= F.lit(now).cast("timestamp")
        store_batch(resting.where(due).join(FD.alert_channels(watch), "order_id").select(*COLUMNS), f"{out_dir}/outbox", batch_id)
        store_batch(resting.where(~due), f"{out_dir}/waiting", batch_id)
        store_buckets(known, PR.progress_steps, folders, out_dir, batch_id)

    return land


def run_stalled_order_alerts(spark: SparkSession, frames_path: str, watch: DataFrame, out_dir: str, hours: float = REST_HOURS,
                             max_files_per_trigger: int | None = 1) -> None:
    """Process every frame file available now, then stop; running again goes on after the last batch."""
    query = (order_stream_scan(spark, frames_path, max_files_per_trigger).writeStream.foreachBatch(stalled_sink(out_dir, watch, hours))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def stalled_order_alerts_job(spark: SparkSession, tables_dir: str, hours: float = REST_HOURS) -> DataFrame:
    """Every alert about a watched order that stopped filling, over the stored feed."""
    use_utc(spark)
    out = job_dir(spark, "stalled_order_alerts", fresh=True)
    run_stalled_order_alerts(spark, table_path(tables_dir, "order_frames"), read_table(spark, tables_dir, "watch_entries"), out, hours,
                             max_files_per_trigger=None)
    return read_alerts(spark, out).select(*COLUMNS)
