"""The whole monitoring service: registrations, sweeps and live alerts on one watch table.

Orders come and go while the feed runs. So the watch table is kept as a history of row
states with the times they held, and every update of the feed meets the state of its own
time. Which orders are followed, and where an alert goes, then depends on when a message
was received and not on how the feed was cut into batches or how often the job stopped.
Each batch reads the landed requests and polls anew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators import watchlist as W
from deskflow.session import job_dir, read_table, shared_dir, table_path, use_utc
from deskflow.sources.watchlist import update_table
from deskflow.streaming.alerts import alert_sink, read_outbox, run_alert_sink

LIVE_COLUMNS = W.WATCH_COLUMNS[7:]


class WatchHistory:
    """What a batch sees of the watch table: every state that landed requests and polls gave its rows."""

    extra_columns = ("watch_status",)

    def __init__(self, spark: SparkSession, tables_dir: str, folder: str):
        self._spark, self._folder = spark, folder
        start, requests, channels, snapshots = (read_table(spark, tables_dir, name) for name in
                                                ("watch_entries", "slash_requests", "chat_channels", "order_snapshots"))
        self._start = W.watch_rows(start)
        self._events = (W.admit_requests(requests, channels), W.request_statuses(snapshots), W.scheduled_tick_statuses(snapshots))
        self._history = W.watch_history(start, *self._events).checkpoint()

    def watched(self, updates: DataFrame) -> DataFrame:
        """The updates received once the feed followed their order."""
        return (updates.join(W.followed_from(self._history), "order_id")
                .where("since IS NULL OR received_at >= since").select(*updates.columns))

    def routed(self, changes: DataFrame) -> DataFrame:
        """The changes of orders that had a channel when they were received, with channel and watch status of that time."""
        states = self._history.where("channel_id <> ''").withColumnRenamed("status", "watch_status")
        return (changes.join(states, "order_id")
                .where("(valid_from IS NULL OR valid_from <= received_at) AND (valid_to IS NULL OR received_at < valid_to)"))

    def record(self, changes: DataFrame, late: DataFrame) -> None:
        """Bring the shared table up to all landed requests and polls, with the live state of every order.

        Orders whose changes were worked out anew lose what was recorded of them before.
        Rows that other jobs added to the table stay.
        """
        table = W.replayed_table(self._start, *self._events)

        def change(latest: DataFrame | None) -> DataFrame:
            if latest is None:
                return W.with_live_state(table, self._start, changes)
            recorded = latest.join(late, "order_id", "left_anti").unionByName(self._start.join(late, "order_id", "left_semi"))
            return W.with_live_state(table, recorded, changes).unionByName(latest.join(table, "order_id", "left_anti"))

        update_table(self._spark, self._folder, change)


def run_live_monitoring(spark: SparkSession, frames_path: str, tables_dir: str, out_dir: str, watch_dir: str,
                        max_files_per_trigger: int | None = 1) -> None:
    """Monitor every frame file available now, then stop; the next run goes on from there."""
    shared_dir(spark)
    watching = partial(WatchHistory, tables_dir=tables_dir, folder=watch_dir)
    run_alert_sink(spark, frames_path, alert_sink(out_dir, watching), f"{out_dir}/checkpoint", max_files_per_trigger)


def live_monitoring_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, watch_dir: str | None = None) -> DataFrame:
    """Run the monitoring service over the stored feed and return every routed alert with the order's watch status."""
    use_utc(spark)
    out = out_dir or job_dir(spark, "live_monitoring", fresh=True)
    run_live_monitoring(spark, table_path(tables_dir, "order_frames"), tables_dir, out, watch_dir or f"{out}/watch_table",
                        max_files_per_trigger=None)
    return read_outbox(spark, out, keep=("watch_status",)).select(
        "seq", "pos", "order_id", "channel_id", "watch_status", "changes", "text")
