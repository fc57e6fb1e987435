"""The watch table: registering watched orders, scheduled sweeps and digests.

Every operator is a pure function from the old table (and the requests or
polled statuses) to the new table; writing versions is the job's business.
Requests for different orders never interact, so sequential rules ("applied
one at a time in time order") are expressed per order with aggregates, or
with windows over one order's events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import tick_index_at_or_before, tick_time
from deskflow.functions.text import trim_space
from deskflow.operators.snapshots import order_snapshot_scan, order_status, report_line_column

WATCH_COLUMNS = ["order_id", "channel_id", "user_id", "status", "start_time", "last_check", "completion_time",
                 "last_update", "last_status", "last_fill_pct"]
ACTIVE = "active"
COMPLETED = "completed"
WATCH_COMMAND = "/monitor"
SCHEDULE_GRACE = "INTERVAL 5 MINUTES"


def _ts(value: Column | dt.datetime | str) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value).cast("timestamp")


def watch_rows(watch: DataFrame) -> DataFrame:
    """The watch table with every column of its schema, missing ones as null."""
    types = {"last_update": "timestamp", "last_status": "string", "last_fill_pct": "double",
             "start_time": "timestamp", "last_check": "timestamp", "completion_time": "timestamp"}
    cols = []
    for c in WATCH_COLUMNS:
        cols.append(F.col(c) if c in watch.columns else F.lit(None).cast(types.get(c, "string")).alias(c))
    return watch.select(*cols)


def watched_order_ids(watch: DataFrame) -> DataFrame:
    """Every distinct watched order id, whatever its status."""
    return watch.select("order_id").where(F.col("order_id").isNotNull()).distinct()


def admit_requests(requests: DataFrame, channels: DataFrame) -> DataFrame:
    """Watch requests with a non-blank trimmed id from an allowed channel.

    An empty allow-list admits every channel. The channel list is the chat
    workspace's channel dimension, a small table, so it is broadcast.
    """
    allowed = channels.where(F.col("monitor_allowed")).select("channel_id").distinct()
    n_allowed = allowed.agg(F.count(F.lit(1))).scalar()
    monitor = requests.where(F.col("command") == WATCH_COMMAND).select(
        "request_id", "requested_at", trim_space("text").alias("order_id"), "user_id", "channel_id")
    flagged = monitor.join(allowed.select("channel_id", F.lit(True).alias("listed")),
                           "channel_id", "left")
    admitted = flagged.where((F.col("order_id") != "")
                             & ((n_allowed == 0) | F.coalesce("listed", F.lit(False))))
    return admitted.select("request_id", "requested_at", "order_id", "user_id", "channel_id")


def active_ids(watch: DataFrame) -> DataFrame:
    """Order ids with an active watch row."""
    return watch.where(F.col("status") == ACTIVE).select("order_id").distinct()


def new_watch_requests(admitted: DataFrame, watch: DataFrame) -> DataFrame:
    """Each admitted request, flagged when its order is already actively watched."""
    active = active_ids(watch).select("order_id", F.lit(True).alias("_active"))
    return (admitted.join(active, "order_id", "left")
            .select("request_id", "order_id", F.coalesce("_active", F.lit(False)).alias("already_monitored")))


def request_statuses(snapshots: DataFrame) -> DataFrame:
    """Order status of each request-driven poll, one per request (the latest)."""
    scan = order_snapshot_scan(snapshots.where(F.col("request_id").isNotNull()))
    status = order_status(scan, keep=("request_id", "polled_at"))
    return (status.groupBy("request_id")
            .agg(F.max_by(F.struct(*[c for c in status.columns if c != "request_id"]),
                          F.struct("polled_at", "snapshot_id")).alias("s"))
            .select("request_id", "s.*"))


def _registered_row(req_prefix: str = "") -> list[Column]:
    """Watch-table columns of a freshly registered order, from request and status columns."""
    complete = F.col("is_complete")
    return [
        F.col("order_id"),
        F.col(f"{req_prefix}channel_id").alias("channel_id"),
        F.col(f"{req_prefix}user_id").alias("user_id"),
        F.when(complete, F.lit(COMPLETED)).otherwise(F.lit(ACTIVE)).alias("status"),
        F.col("polled_at").alias("start_time"),
        F.col("polled_at").alias("last_check"),
        F.when(complete, F.col("polled_at")).cast("timestamp").alias("completion_time"),
        F.lit(None).cast("timestamp").alias("last_update"),
        F.lit(None).cast("string").alias("last_status"),
        F.lit(None).cast("double").alias("last_fill_pct"),
    ]


def replace_rows(watch: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The table with ``new_rows`` written whole over rows of the same order id."""
    kept = watch_rows(watch).join(new_rows.select("order_id"), "order_id", "left_anti")
    return kept.unionByName(new_rows.select(*WATCH_COLUMNS))


def register_watches(watch: DataFrame, admitted: DataFrame, statuses: DataFrame) -> DataFrame:
    """New watch table after one batch of admitted requests.

    Per order only its earliest request counts. Unfetchable and actively
    watched orders are skipped; the rest are written whole, as 'completed' when
    already done, else 'active'. Applying the same batch twice changes nothing.
    """
    first = (admitted.groupBy("order_id")
             .agg(F.min_by(F.struct("request_id", "user_id", "channel_id"),
                           F.struct("requested_at", "request_id")).alias("r"))
             .select("order_id", "r.*"))
    found = first.join(statuses.drop("order_id"), "request_id")
    fresh = found.join(active_ids(watch), "order_id", "left_anti")
    return replace_rows(watch, fresh.select(*_registered_row()))


def watch_registration(watch: DataFrame, admitted: DataFrame, statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of each admitted request applied in time order, and the new table.

    A request finds its order active when the table started with an active row
    or an earlier fetchable, open request registered it; only registering an
    open order makes a row active, and nothing here deactivates one. That rule
    needs one aggregate per order instead of a per-order sequential scan.
    """
    reqs = admitted.join(statuses.drop("order_id").select(
        "request_id", F.lit(True).alias("fetchable"), *[c for c in statuses.columns
                                                        if c not in ("request_id", "order_id")]),
        "request_id", "left")
    key = F.struct("requested_at", "request_id")
    opener = (reqs.where(F.col("fetchable") & ~F.col("is_complete"))
              .groupBy("order_id").agg(F.min(key).alias("first_open")))
    initial = active_ids(watch).select("order_id", F.lit(True).alias("initially_active"))
    flagged = reqs.join(opener, "order_id", "left").join(initial, "order_id", "left")
    active_before = F.coalesce("initially_active", F.lit(False)) | F.coalesce(F.col("first_open") < key, F.lit(False))
    outcome = (F.when(F.col("fetchable").isNull(), F.lit("unfetchable"))
               .when(active_before, F.lit("already_monitored"))
               .when(F.col("is_complete"), F.lit("registered_completed"))
               .otherwise(F.lit("registered_active")))
    outcomes = flagged.select("*", outcome.alias("outcome"))
    report = outcomes.select("request_id", "order_id", "outcome",
                             F.when(F.col("fetchable"), report_line_column()).alias("report_line"))
    writes = outcomes.where(F.col("outcome").startswith("registered"))
    last = (writes.groupBy("order_id")
            .agg(F.max_by(F.struct("channel_id", "user_id", "is_complete", "polled_at"), key).alias("w"))
            .select("order_id", "w.*"))
    return report, replace_rows(watch, last.select(*_registered_row()))


def scheduled_statuses(snapshots: DataFrame, tick: Column | dt.datetime | str) -> DataFrame:
    """Status of each order polled by the schedule in [tick, tick + 5 minutes).

    The latest poll of the window counts; a failed or unreadable latest poll
    gives no row, which means unfetchable.
    """
    t = _ts(tick)
    polls = snapshots.where(F.col("request_id").isNull() & (F.col("polled_at") >= t)
                            & (F.col("polled_at") < t + F.expr(SCHEDULE_GRACE)))
    latest = (polls.groupBy("order_id")
              .agg(F.max_by(F.struct(*[c for c in polls.columns if c != "order_id"]),
                            F.struct("polled_at", "snapshot_id")).alias("s"))
              .select("order_id", "s.*"))
    return order_status(order_snapshot_scan(latest))


def poll_watchlist(watch: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every active watched order with its scheduled status; a miss is unfetchable."""
    polled = statuses.select("order_id", F.lit(True).alias("_fetched"), "status", "is_complete",
                             report_line_column().alias("line"))
    active = watch.where(F.col("status") == ACTIVE).select("order_id", "channel_id")
    return active.join(polled, "order_id", "left").select(
        "order_id", "channel_id", F.coalesce("_fetched", F.lit(False)).alias("fetched"),
        "status", "is_complete", "line")


def sweep_watchlist(watch: DataFrame, poll: DataFrame, tick: Column | dt.datetime | str) -> DataFrame:
    """New watch table after a scheduled check at the tick.

    Fetched and complete: 'completed' with completion_time = tick. Fetched and
    open: last_check = tick. Unfetchable or inactive rows are unchanged.
    """
    t = _ts(tick)
    p = poll.select("order_id", F.col("fetched").alias("_fetched"), F.col("is_complete").alias("_complete"))
    rows = watch_rows(watch).join(p, "order_id", "left")
    live = (F.col("status") == ACTIVE) & F.coalesce("_fetched", F.lit(False))
    done = live & F.coalesce("_complete", F.lit(False))
    still_open = live & ~F.coalesce("_complete", F.lit(False))
    return rows.select(
        "order_id", "channel_id", "user_id",
        F.when(done, F.lit(COMPLETED)).otherwise(F.col("status")).alias("status"),
        "start_time",
        F.when(still_open, t).otherwise(F.col("last_check")).alias("last_check"),
        F.when(done, t).otherwise(F.col("completion_time")).alias("completion_time"),
        "last_update", "last_status", "last_fill_pct",
    )


def channel_digest(poll: DataFrame, tick: Column | dt.datetime | str) -> DataFrame:
    """Per channel: the status line of each watched order, completed and remaining counts.

    Lines are ordered by order id. Totals over all polled rows repeat on every
    channel row.
    """
    t = _ts(tick)
    text = F.when(F.col("fetched"), F.concat(F.lit("• "), F.col("line"))) \
        .otherwise(F.concat(F.lit("• ❌ "), F.col("order_id"), F.lit(": Unable to fetch status")))
    completed = F.col("fetched") & F.coalesce("is_complete", F.lit(False))
    per_channel = (poll.where(F.col("channel_id").isNotNull() & (F.col("channel_id") != ""))
                   .groupBy("channel_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.count_if(completed).alias("completed"),
                        F.count_if(~F.col("fetched")).alias("unfetchable"),
                        F.array_sort(F.collect_list(F.struct("order_id", text.alias("text")))).alias("_lines")))
    total_orders = poll.agg(F.count(F.lit(1))).scalar()
    total_channels = poll.agg(F.count_distinct("channel_id")
                              + F.coalesce(F.max(F.col("channel_id").isNull().cast("int")), F.lit(0))).scalar()
    return (per_channel.select("*", total_orders.alias("total_orders"), total_channels.alias("total_channels"))
            .select(t.alias("tick"), "channel_id", F.col("orders").cast("bigint"),
                    F.col("completed").cast("bigint"), F.col("unfetchable").cast("bigint"),
                    (F.col("orders") - F.col("completed")).cast("bigint").alias("remaining"),
                    F.transform("_lines", lambda s: s["text"]).alias("lines"),
                    F.col("total_orders").cast("bigint"), F.col("total_channels").cast("bigint")))


def digest_message(digest: DataFrame) -> DataFrame:
    """The chat message of each channel's digest, headed by the tick's name."""
    hour = F.hour("tick")
    morning = hour < 12
    header = F.concat(F.lit("📊 **"), F.when(morning, F.lit("Morning")).otherwise(F.lit("Evening")),
                      F.lit(" Order Monitoring Update** ("), F.date_format("tick", "HH:mm"), F.lit(" UTC)"))
    next_tick = F.when(morning, F.lit("22:30")).otherwise(F.lit("10:30"))
    parts = F.concat(
        F.array(header, F.lit("")), F.col("lines"),
        F.when(F.col("completed") > 0, F.array(
            F.lit(""), F.concat(F.lit("✅ **Completed orders removed from monitoring**: "),
                                F.col("completed").cast("string")))).otherwise(F.array().cast("array<string>")),
        F.when(F.col("remaining") > 0, F.array(
            F.lit(""), F.concat(F.lit("📅 **Next update**: "), next_tick, F.lit(" UTC ("),
                                F.col("remaining").cast("string"), F.lit(" orders)"))))
        .otherwise(F.array().cast("array<string>")),
    )
    return digest.select("tick", "channel_id", F.array_join(parts, "\n").alias("message"))


def record_live_state(watch: DataFrame, changes: DataFrame) -> DataFrame:
    """New watch table with the last change-bearing update of each order.

    ``changes`` holds the change-bearing updates with ``seq``, ``pos``,
    ``received_at``, ``status`` and ``fill_pct``. Other columns and orders
    without changes stay as they were.
    """
    last = (changes.groupBy("order_id")
            .agg(F.max_by(F.struct("received_at", "status", "fill_pct"), F.struct("seq", "pos")).alias("u"))
            .select("order_id", F.col("u.received_at").alias("_upd"), F.col("u.status").alias("_st"),
                    F.col("u.fill_pct").alias("_fill"), F.lit(True).alias("_changed")))
    rows = watch_rows(watch).join(last, "order_id", "left")
    changed = F.coalesce("_changed", F.lit(False))
    return rows.select(
        "order_id", "channel_id", "user_id", "status", "start_time", "last_check", "completion_time",
        F.when(changed, F.col("_upd")).otherwise(F.col("last_update")).alias("last_update"),
        F.when(changed, F.col("_st")).otherwise(F.col("last_status")).alias("last_status"),
        F.when(changed, F.col("_fill")).otherwise(F.col("last_fill_pct")).alias("last_fill_pct"),
    )


def scheduled_tick_statuses(snapshots: DataFrame) -> DataFrame:
    """Status of every scheduled poll at its tick: one row per (order, tick).

    A scheduled poll belongs to the 10:30 or 22:30 tick it follows within five
    minutes; the latest poll of a tick counts, and a failed or unreadable one
    leaves that tick unfetchable for the order.
    """
    polls = snapshots.where(F.col("request_id").isNull())
    indexed = polls.select("*", tick_index_at_or_before("polled_at").alias("_tick_index"))
    tagged = indexed.select(*polls.columns, tick_time("_tick_index").alias("tick"))
    tagged = tagged.where(F.col("polled_at") < F.col("tick") + F.expr(SCHEDULE_GRACE))
    latest = (tagged.groupBy("order_id", "tick")
              .agg(F.max_by(F.struct(*[c for c in polls.columns if c != "order_id"]),
                            F.struct("polled_at", "snapshot_id")).alias("s"))
              .select("order_id", "tick", "s.*"))
    return order_status(order_snapshot_scan(latest, keep=("tick",)), keep=("tick",))


def _replayed_events(watch: DataFrame, admitted: DataFrame, statuses: DataFrame, tick_statuses: DataFrame) -> DataFrame:
    """Requests and scheduled polls, each with whether its order was active before and whether it registers the order.

    Events of one order never touch another order, so each order's events are
    ordered on their own (requests before ticks at equal times). The active or
    inactive state before an event is the last state-setting event before it:
    an open fetchable request activates, a fetched complete tick deactivates;
    nothing else changes the state.
    """
    requests = admitted.join(statuses.drop("order_id"), "request_id", "left").select(
        "order_id", F.col("requested_at").alias("at"), F.lit(0).alias("kind"), "request_id",
        F.col("snapshot_id").isNotNull().alias("fetched"), F.coalesce("is_complete", F.lit(False)).alias("complete"),
        "polled_at", "channel_id", "user_id")
    ticks = (tick_statuses
             .select("order_id", F.col("tick").alias("at"), F.lit(1).alias("kind"),
                     F.lit(None).cast("bigint").alias("request_id"), F.lit(True).alias("fetched"),
                     F.col("is_complete").alias("complete"), F.lit(None).cast("timestamp").alias("polled_at"),
                     F.lit(None).cast("string").alias("channel_id"), F.lit(None).cast("string").alias("user_id")))
    setting = (F.when((F.col("kind") == 0) & F.col("fetched") & ~F.col("complete"), F.lit(True))
               .when((F.col("kind") == 1) & F.col("complete"), F.lit(False)))
    initial = watch.select("order_id", (F.col("status") == ACTIVE).alias("initially_active"))
    prior = Window.partitionBy("order_id").orderBy("at", "kind", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    return (requests.unionByName(ticks).join(initial, "order_id", "left")
            .select("*", F.last(setting, ignorenulls=True).over(prior).alias("_prev"))
            .select("*", F.coalesce("_prev", "initially_active", F.lit(False)).alias("active_before"))
            .select("*", ((F.col("kind") == 0) & F.col("fetched") & ~F.col("active_before")).alias("registers")))


def replayed_table(watch: DataFrame, admitted: DataFrame, statuses: DataFrame, tick_statuses: DataFrame) -> DataFrame:
    """The watch table after all given requests and polls, with ``registered_at``, the time of the last registration among them.

    The final row is the last registration (or the starting row) updated by the
    ticks of its active span. Live state is not part of it.
    """
    start = watch_rows(watch)
    state = _replayed_events(start, admitted, statuses, tick_statuses)
    key = F.struct("at", "kind", "request_id")
    marked = state.select("*", F.max(F.when(F.col("registers"), key)).over(Window.partitionBy("order_id")).alias("_base_key"))
    after_base = ((F.col("kind") == 1) & F.col("active_before")
                  & (F.col("_base_key").isNull() | (key > F.col("_base_key"))))
    per_order = marked.groupBy("order_id").agg(
        F.max_by(F.struct("channel_id", "user_id", F.col("complete").alias("is_complete"), "polled_at"),
                 F.when(F.col("registers"), key)).alias("r"),
        F.max(F.when(F.col("registers"), F.col("at"))).alias("registered_at"),
        F.max(F.when(after_base & ~F.col("complete"), F.col("at"))).alias("_checked"),
        F.min(F.when(after_base & F.col("complete"), F.col("at"))).alias("_completed"),
    )
    merged = start.join(per_order, "order_id", "full")
    reg = F.col("registered_at").isNotNull()
    r = F.col("r")
    base_status = F.when(reg, F.when(r["is_complete"], F.lit(COMPLETED)).otherwise(F.lit(ACTIVE))) \
        .otherwise(F.col("status"))
    done = F.col("_completed").isNotNull()
    final = merged.select(
        "order_id",
        F.when(reg, r["channel_id"]).otherwise(F.col("channel_id")).alias("channel_id"),
        F.when(reg, r["user_id"]).otherwise(F.col("user_id")).alias("user_id"),
        F.when(done, F.lit(COMPLETED)).otherwise(base_status).alias("status"),
        F.when(reg, r["polled_at"]).otherwise(F.col("start_time")).alias("start_time"),
        F.coalesce(F.col("_checked"), F.when(reg, r["polled_at"]).otherwise(F.col("last_check"))).alias("last_check"),
        F.when(done, F.col("_completed"))
        .otherwise(F.when(reg, F.when(r["is_complete"], r["polled_at"])).otherwise(F.col("completion_time")))
        .alias("completion_time"),
        "registered_at",
    )
    return final.where(F.col("status").isNotNull())


def watchlist_replay(watch: DataFrame, admitted: DataFrame, statuses: DataFrame,
                     tick_statuses: DataFrame) -> DataFrame:
    """The watch table after a period's registrations and scheduled sweeps, in time order.

    The period goes from the first to the last admitted request.
    """
    lo = admitted.agg(F.min("requested_at")).scalar()
    hi = admitted.agg(F.max("requested_at")).scalar()
    return replayed_table(watch, admitted, statuses, tick_statuses.where(F.col("tick").between(lo, hi))).drop("registered_at")


def watch_history(watch: DataFrame, admitted: DataFrame, statuses: DataFrame, tick_statuses: DataFrame) -> DataFrame:
    """(order_id, channel_id, status, valid_from, valid_to): every state of every row of the watch table over time.

    A state holds from valid_from until before valid_to. The starting rows have no
    valid_from, the latest states no valid_to.
    """
    start = watch_rows(watch)
    events = _replayed_events(start, admitted, statuses, tick_statuses)
    completes = (F.col("kind") == 1) & F.col("active_before") & F.col("complete")
    written = F.when(F.col("registers"), F.struct("channel_id"))
    changes = events.where(F.col("registers") | completes).select(
        "order_id", F.col("at").alias("valid_from"), "kind", "request_id", written.alias("row"),
        F.when(F.col("complete"), F.lit(COMPLETED)).otherwise(F.lit(ACTIVE)).alias("status"))
    first = start.select("order_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(0).alias("kind"),
                         F.lit(None).cast("bigint").alias("request_id"), F.struct("channel_id").alias("row"), "status")
    order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("valid_from"), "kind", "request_id")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return first.unionByName(changes).select(
        "order_id", F.last("row", ignorenulls=True).over(upto)["channel_id"].alias("channel_id"), "status", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"))


def followed_from(history: DataFrame, minutes: int = 5) -> DataFrame:
    """(order_id, since): when the feed begins to follow each order of a watch table's history.

    The feed rereads the table's order ids, whatever their status, at every clock minute
    that ``minutes`` divides. Orders of the starting table have no ``since``.
    """
    step = minutes * 60_000_000
    reread = F.timestamp_micros((F.ceil(F.unix_micros("valid_from") / step) * step).cast("bigint"))
    return history.groupBy("order_id").agg(F.when(F.count("valid_from") == F.count("*"), F.min(reread)).alias("since"))


def with_live_state(table: DataFrame, recorded: DataFrame, changes: DataFrame) -> DataFrame:
    """The watch table of ``replayed_table`` with each order's last change-bearing update.

    ``recorded`` holds live state from before, ``changes`` newer change-bearing updates. What
    came before an order's last registration is left out, as registering writes a row anew.
    """
    registered = table.select("order_id", "registered_at")
    current = lambda time: F.col("registered_at").isNull() | (F.col(time) >= F.col("registered_at"))
    new = (changes.join(registered, "order_id").where(current("received_at")).groupBy("order_id")
           .agg(F.max_by(F.struct(F.col("received_at").alias("last_update"), F.col("status").alias("last_status"),
                                  F.col("fill_pct").alias("last_fill_pct")), F.struct("seq", "pos")).alias("new")))
    old = recorded.join(registered, "order_id").where(current("last_update")).select(
        "order_id", F.struct("last_update", "last_status", "last_fill_pct").alias("old"))
    live = F.coalesce("new", "old")
    return (table.join(old, "order_id", "left").join(new, "order_id", "left")
            .select(*WATCH_COLUMNS[:7], *[live[c].alias(c) for c in WATCH_COLUMNS[7:]]))
