"""Scheduled digests from live state: per channel, at every 10:30 and 22:30 UTC tick.

The state of an order at tick T is its last valid feed update received before
T. Rather than expanding every order over every tick, each order contributes
a few interval endpoints (listed from, listed until, unfetchable until,
completed at), and per-channel running sums over a tick spine turn them into
counts. The spine is channels x ticks, bounded by the calendar and the
channel list, whatever the feed volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import tick_index_after, tick_index_at_or_before, tick_time
from deskflow.functions.orders import is_complete_status
from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.session import read_table, use_utc

_NEVER = 2**62


def scheduled_digest_counts(updates: DataFrame, watch: DataFrame, frames: DataFrame) -> DataFrame:
    """Per tick and channel: orders listed, completed, unfetchable and remaining.

    ``updates`` are the typed feed updates of watched orders; ``frames`` give
    the span of ticks (first to last received message).
    """
    k_lo = frames.agg(F.min("received_at").alias("lo")).select(
        tick_index_after("lo - INTERVAL 1 MICROSECOND")).scalar()
    k_hi = frames.agg(F.max("received_at").alias("hi")).select(tick_index_at_or_before("hi")).scalar()
    return digest_counts(merged_steps(status_steps(updates)), watch, k_lo, k_hi)


def status_steps(updates: DataFrame) -> DataFrame:
    """(order_id, a, last): every update with the first tick ``a`` that sees it."""
    return updates.select("order_id", tick_index_after("received_at").alias("a"), F.struct("seq", "pos", "status").alias("last"))


def merged_steps(steps: DataFrame) -> DataFrame:
    """One step per order and tick, its last update. Merged steps can be merged again with others."""
    return steps.groupBy("order_id", "a").agg(F.max("last").alias("last"))


def digest_counts(steps: DataFrame, watch: DataFrame, k_lo: Column, k_hi: Column) -> DataFrame:
    """Digest counts at the ticks from ``k_lo`` to ``k_hi``, from merged steps."""
    by_tick = Window.partitionBy("order_id").orderBy("a")
    groups = steps.select("order_id", "a", F.max("last").over(by_tick)["status"].alias("status"),
                          F.coalesce(F.lead("a").over(by_tick), F.lit(_NEVER)).alias("a_next"))
    watched = (watch.where((F.col("status") == W.ACTIVE) & F.col("channel_id").isNotNull()
                           & (F.col("channel_id") != ""))
               .select("order_id", "channel_id", F.greatest(tick_index_after("start_time"), k_lo).alias("k_start")))
    # Ticks before the watch began say nothing about completion.
    first_complete = F.greatest("a", "k_start")
    per_order = (groups.join(watched.select("order_id", "k_start"), "order_id").groupBy("order_id")
                 .agg(F.min("a").alias("a_first"),
                      F.min(F.when(is_complete_status("status") & (first_complete < F.col("a_next")),
                                   first_complete)).alias("k_c")))
    orders = watched.join(per_order, "order_id", "left").select("*", k_hi.alias("k_hi"))
    k_end = F.least(F.coalesce("k_c", F.lit(_NEVER)), F.col("k_hi"))
    u_end = F.least(F.coalesce(F.col("a_first") - 1, F.lit(_NEVER)), k_end)
    spans = orders.select("order_id", "channel_id", "k_hi", "k_start",
                          k_end.alias("k_end"), u_end.alias("u_end"), "k_c").where(F.col("k_start") <= F.col("k_end"))
    started = F.col("u_end") >= F.col("k_start")
    completes = F.col("k_c").between(F.col("k_start"), F.col("k_hi"))

    def edge(k, d_orders, d_unf, done):
        """One interval endpoint: tick index and the changes it brings to the three counts."""
        as_col = (lambda v: F.lit(v) if isinstance(v, int) else v)
        return F.struct(k.alias("k"), as_col(d_orders).alias("d_orders"), as_col(d_unf).alias("d_unf"),
                        as_col(done).alias("done"))

    edges = spans.select("channel_id", F.explode(F.array(
        edge(F.col("k_start"), 1, 0, 0),                                     # listed from
        edge(F.col("k_end") + 1, -1, 0, 0),                                  # listed until
        edge(F.col("k_start"), 0, F.when(started, 1).otherwise(0), 0),      # unfetchable from
        edge(F.col("u_end") + 1, 0, F.when(started, -1).otherwise(0), 0),   # unfetchable until
        edge(F.coalesce("k_c", F.lit(_NEVER)), 0, 0, F.when(completes, 1).otherwise(0)),  # completed at
    )).alias("e")).select("channel_id", "e.*")
    deltas = edges.groupBy("channel_id", "k").agg(F.sum("d_orders").alias("d_orders"),
                                                  F.sum("d_unf").alias("d_unf"), F.sum("done").alias("done"))
    # The spine holds one row per channel and tick: bounded by the calendar and the channel list.
    spine = spans.select("channel_id").distinct().select(
        "channel_id", F.explode(F.sequence(k_lo, k_hi)).alias("k"))
    running = Window.partitionBy("channel_id").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    counted = (spine.join(deltas, ["channel_id", "k"], "left")
               .select("channel_id", "k",
                       F.sum(F.coalesce("d_orders", F.lit(0))).over(running).alias("orders"),
                       F.sum(F.coalesce("d_unf", F.lit(0))).over(running).alias("unfetchable"),
                       F.coalesce("done", F.lit(0)).alias("completed")))
    return counted.where(F.col("orders") > 0).select(
        tick_time("k").alias("tick"), "channel_id", F.col("orders").cast("bigint"),
        F.col("completed").cast("bigint"), F.col("unfetchable").cast("bigint"),
        (F.col("orders") - F.col("completed")).cast("bigint").alias("remaining"))


def scheduled_digest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest counts at every scheduled tick the stored feed covers."""
    use_utc(spark)
    frames = read_table(spark, tables_dir, "order_frames")
    watch = read_table(spark, tables_dir, "watch_entries")
    updates = FD.normalize_updates(FD.watched_updates(FD.decode_order_messages(frames), W.watched_order_ids(watch)))
    return scheduled_digest_counts(updates, watch, frames)
