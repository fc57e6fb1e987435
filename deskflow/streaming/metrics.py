"""Feed health every 5 minutes: updates, alerts, running totals and tracked orders.

Windows are 5-minute tumbling windows of arrival time. Running totals over
all earlier windows use a two-level prefix sum (within each day, plus the
totals of earlier days), so no window function ever holds the whole feed in
one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.session import job_dir, read_table, table_path, use_utc
from deskflow.sources.feed import order_stream_scan
from deskflow.sources.runs import attempt_path, read_latest_per_key
from deskflow.streaming.alerts import read_outbox, read_updates, run_order_alert_stream

WINDOW = "5 minutes"


def _window_start(ts: str) -> F.Column:
    return F.window(ts, WINDOW).start


def running_total(per_window: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``total_<col>``: the sum of ``col`` over this and every earlier window."""
    day = F.to_date("window_start")
    daily = per_window.groupBy(day.alias("day")).agg(*[F.sum(c).alias(f"_day_{c}") for c in cols])
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select("day", *[F.coalesce(F.sum(f"_day_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                    for c in cols])
    within = Window.partitionBy("day").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return (per_window.select("*", day.alias("day")).join(offsets, "day")
            .select(*per_window.columns,
                    *[(F.sum(c).over(within) + F.col(f"_off_{c}")).cast("bigint").alias(f"total_{c}")
                      for c in cols]))


def window_counts(frames: DataFrame) -> DataFrame:
    """Messages and decoded order entries per 5-minute window of arrival time."""
    valid = FD.order_id_sql(f"from_json(entry, 'struct<OrderID: variant>', {FD.STRICT_JSON})")
    entries = F.expr(f"coalesce(size(filter(data, entry -> {valid} <> '')), 0)")
    return (FD.order_data(frames).groupBy(_window_start("received_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(F.greatest(entries, F.lit(0))).cast("bigint").alias("updates")))


def run_window_counts(spark: SparkSession, frames_path: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = 1) -> None:
    """Stream the feed's window counts into ``out_dir``, one folder per micro-batch.

    Each batch lands the counts of its own messages and readers add them up, so a
    message counts however late it lands and no window is held in memory.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        window_counts(batch).write.mode("errorifexists").parquet(attempt_path(f"{out_dir}/batch={batch_id:09d}"))

    query = (order_stream_scan(spark, frames_path, max_files_per_trigger).writeStream.foreachBatch(land)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The landed counts of every window, added up over all batches."""
    return (read_latest_per_key(spark, out_dir, "batch=").groupBy("window_start")
            .agg(F.sum("messages").alias("messages"), F.sum("updates").alias("updates")))


def feed_metrics(updates: DataFrame, alerts: DataFrame, watch: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per 5-minute window that holds at least one message.

    ``updates`` are the typed updates of watched orders and ``alerts`` the
    alerting updates (with ``received_at``).
    ``counts`` (window_start, messages, updates) are the counts of every window.
    """
    windows = counts.select("window_start", "updates")
    alr = alerts.groupBy(_window_start("received_at").alias("window_start")).agg(F.count(F.lit(1)).alias("alerts"))
    first_seen = (updates.groupBy("order_id").agg(F.min("received_at").alias("first"))
                  .groupBy(_window_start("first").alias("window_start")).agg(F.count(F.lit(1)).alias("tracked")))
    per_window = (windows.join(alr, "window_start", "left")
                  .join(first_seen, "window_start", "left")
                  .select("window_start",
                          F.coalesce("updates", F.lit(0)).cast("bigint").alias("updates"),
                          F.coalesce("alerts", F.lit(0)).cast("bigint").alias("alerts"),
                          F.coalesce("tracked", F.lit(0)).cast("bigint").alias("tracked")))
    totals = running_total(per_window, ["updates", "alerts", "tracked"])
    watched = W.watched_order_ids(watch).agg(F.count(F.lit(1)).cast("bigint")).scalar()
    return (totals.select("*", watched.alias("watched_orders"))
            .select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
                    "updates", "alerts", "total_updates", "total_alerts",
                    F.col("total_tracked").alias("tracked_orders"), "watched_orders"))


def feed_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health of the stored feed, every 5 minutes."""
    use_utc(spark)
    frames = read_table(spark, tables_dir, "order_frames")
    watch = read_table(spark, tables_dir, "watch_entries")
    decoded = FD.decode_order_messages(frames)
    updates = FD.normalize_updates(FD.watched_updates(decoded, W.watched_order_ids(watch)))
    changes = FD.order_changes(updates, keep=("received_at",))
    alerts = FD.route_alerts(changes, watch)
    return feed_metrics(updates, alerts, watch, window_counts(frames))


def feed_metrics_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feed health from two streams over the feed: window counts, and the alert stream's outbox."""
    use_utc(spark)
    out = out_dir or job_dir(spark, "feed_metrics_stream", fresh=True)
    feed, watch = table_path(tables_dir, "order_frames"), read_table(spark, tables_dir, "watch_entries")
    run_window_counts(spark, feed, f"{out}/windows", f"{out}/checkpoint", max_files_per_trigger=None)
    run_order_alert_stream(spark, feed, watch, f"{out}/alerts", f"{out}/alerts/checkpoint", max_files_per_trigger=None)
    return feed_metrics(read_updates(spark, f"{out}/alerts"), read_outbox(spark, f"{out}/alerts", keep=("received_at",)),
                        watch, read_window_counts(spark, f"{out}/windows"))
