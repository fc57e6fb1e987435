"""Order-monitoring jobs: polled status, the watch table and the replayed feed.

Reads ``order_snapshots``, ``watch_entries``, ``slash_requests``,
``chat_channels`` and ``order_frames`` from a folder of tables. Jobs that
change the watch table write a new version of it under the session's shared
folder and return that version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.formats import format_price, format_quantity, round_half_even
from deskflow.functions.orders import base_asset, filled_market_count
from deskflow.operators import feed as FD
from deskflow.operators import progress as PR
from deskflow.operators import snapshots as SN
from deskflow.operators import watchlist as W
from deskflow.session import job_dir, read_table, table_path, use_utc
from deskflow.sources.watchlist import latest_version, update_table, watchlist_scan, write_version

SWEEP_TICK = dt.datetime(2025, 3, 14, 10, 30, tzinfo=dt.timezone.utc)
FORECAST_SINCE = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def _tick(tick: dt.datetime) -> F.Column:
    return F.lit(tick.astimezone(dt.timezone.utc)).cast("timestamp")


# ------------------------------------------------------------- polled status

def order_snapshot_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First order of each successful, non-empty landed status response."""
    (snapshots,) = _tables(spark, tables_dir, "order_snapshots")
    return SN.order_snapshot_scan(snapshots)


def order_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ten-field status of each polled order."""
    return SN.order_status(order_snapshot_scan_job(spark, tables_dir))


def filled_market_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venues with a positive filled quantity per polled order."""
    return order_snapshot_scan_job(spark, tables_dir).select(
        "snapshot_id", filled_market_count("markets").alias("market_count"))


def fill_pct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill percentage of each polled order, raw and rounded."""
    status = order_status_job(spark, tables_dir)
    raw = SN.fill_pct_raw("cum_qty", "order_qty").alias("fill_pct_raw")
    return status.select("snapshot_id", raw).select("snapshot_id", "fill_pct_raw",
                                                    round_half_even("fill_pct_raw", 2).alias("fill_pct"))


def base_asset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base asset of each distinct polled symbol."""
    return order_status_job(spark, tables_dir).select("symbol").distinct().select(
        "symbol", base_asset("symbol").alias("asset"))


def format_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short filled-quantity text per polled order."""
    return order_status_job(spark, tables_dir).select("snapshot_id", format_quantity("cum_qty").alias("qty_text"))


def format_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price text per polled order."""
    return order_status_job(spark, tables_dir).select("snapshot_id",
                                                      format_price("avg_px_all_in").alias("price_text"))


def execution_report_line_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status line per polled order."""
    return SN.execution_report_line(order_status_job(spark, tables_dir))


# ------------------------------------------------------------- watch table

def admit_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watch requests from allowed channels that name an order id."""
    requests, channels = _tables(spark, tables_dir, "slash_requests", "chat_channels")
    return W.admit_requests(requests, channels)


def new_watch_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted watch requests flagged when already actively watched."""
    (watch,) = _tables(spark, tables_dir, "watch_entries")
    return W.new_watch_requests(admit_requests_job(spark, tables_dir), watch)


def watched_order_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct watched order ids of any status."""
    (watch,) = _tables(spark, tables_dir, "watch_entries")
    return W.watched_order_ids(watch)


def watchlist_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch table read whole and read for active rows only, marked by active_only."""
    use_utc(spark)
    path = table_path(tables_dir, "watch_entries")
    cols = ["order_id", "channel_id", "user_id", "status", "start_time", "last_check", "completion_time"]
    both = None
    for active_only in (False, True):
        part = watchlist_scan(spark, path, active_only).select(F.lit(active_only).alias("active_only"), *cols)
        both = part if both is None else both.unionByName(part)
    return both


def _watch_table(spark: SparkSession, tables_dir: str, watch_dir: str | None) -> DataFrame:
    """The latest version under ``watch_dir``; the landed table without a folder or a version."""
    (landed,) = _tables(spark, tables_dir, "watch_entries")
    shared = latest_version(spark, watch_dir) if watch_dir else None
    return landed if shared is None else shared


def _update_watch_table(spark: SparkSession, tables_dir: str, watch_dir: str | None, change) -> DataFrame:
    """Commit a change of the watch table under ``watch_dir``, or of the landed table in a folder of its own."""
    (landed,) = _tables(spark, tables_dir, "watch_entries")
    return update_table(spark, watch_dir or job_dir(spark, "watch_table", fresh=True),
                        lambda latest: change(landed if latest is None else latest))


def register_watches_job(spark: SparkSession, tables_dir: str, watch_dir: str | None = None) -> DataFrame:
    """New watch-table version after registering all admitted watch requests as one batch."""
    (snapshots,) = _tables(spark, tables_dir, "order_snapshots")
    admitted, statuses = admit_requests_job(spark, tables_dir), W.request_statuses(snapshots)
    return _update_watch_table(spark, tables_dir, watch_dir, lambda watch: W.register_watches(watch, admitted, statuses))


def watch_registration_job(spark: SparkSession, tables_dir: str, watch_dir: str | None = None) -> DataFrame:
    """Outcome of each admitted watch request; the new watch table is stored as a version."""
    (snapshots,) = _tables(spark, tables_dir, "order_snapshots")
    admitted, statuses = admit_requests_job(spark, tables_dir), W.request_statuses(snapshots)
    reports = []

    def register(watch: DataFrame) -> DataFrame:
        report, table = W.watch_registration(watch, admitted, statuses)
        reports.append(report)
        return table

    _update_watch_table(spark, tables_dir, watch_dir, register)
    return reports[-1]


def poll_watchlist_job(spark: SparkSession, tables_dir: str, tick: dt.datetime = SWEEP_TICK,
                       watch_dir: str | None = None) -> DataFrame:
    """Every active watched order with its status polled at the tick."""
    (snapshots,) = _tables(spark, tables_dir, "order_snapshots")
    return W.poll_watchlist(_watch_table(spark, tables_dir, watch_dir), W.scheduled_statuses(snapshots, _tick(tick)))


def sweep_watchlist_job(spark: SparkSession, tables_dir: str, tick: dt.datetime = SWEEP_TICK,
                        watch_dir: str | None = None) -> DataFrame:
    """New watch-table version after the scheduled check at the tick."""
    return _swept(spark, tables_dir, tick, watch_dir)[1]


def _swept(spark: SparkSession, tables_dir: str, tick: dt.datetime, watch_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """The polled orders of the scheduled check at the tick, and the new watch-table version after it."""
    (snapshots,) = _tables(spark, tables_dir, "order_snapshots")
    statuses, polls = W.scheduled_statuses(snapshots, _tick(tick)), []

    def sweep(watch: DataFrame) -> DataFrame:
        polls.append(W.poll_watchlist(watch, statuses))
        return W.sweep_watchlist(watch, polls[-1], _tick(tick))

    table = _update_watch_table(spark, tables_dir, watch_dir, sweep)
    return polls[-1], table


def channel_digest_job(spark: SparkSession, tables_dir: str, tick: dt.datetime = SWEEP_TICK) -> DataFrame:
    """Per-channel digest counts and lines at the tick."""
    return W.channel_digest(poll_watchlist_job(spark, tables_dir, tick), _tick(tick))


def watch_sweep_job(spark: SparkSession, tables_dir: str, tick: dt.datetime = SWEEP_TICK,
                    watch_dir: str | None = None) -> DataFrame:
    """Scheduled check: digest message per channel; the swept table is stored as a version."""
    poll, _ = _swept(spark, tables_dir, tick, watch_dir)
    return W.digest_message(W.channel_digest(poll, _tick(tick)))


def watchlist_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watch table after replaying every registration and scheduled sweep in time order."""
    watch, snapshots = _tables(spark, tables_dir, "watch_entries", "order_snapshots")
    return W.watchlist_replay(watch, admit_requests_job(spark, tables_dir), W.request_statuses(snapshots),
                              W.scheduled_tick_statuses(snapshots))


# ------------------------------------------------------------- replayed feed

def decode_order_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order entry of the stored feed."""
    (frames,) = _tables(spark, tables_dir, "order_frames")
    return FD.decode_order_messages(frames)


def order_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each order of the feed took to start filling, fill up and close."""
    return FD.order_timeline(decode_order_messages_job(spark, tables_dir))


def completion_forecast_job(spark: SparkSession, tables_dir: str, since: dt.datetime = FORECAST_SINCE) -> DataFrame:
    """When each order should be done, at every progress it makes, learned from orders filled before ``since``."""
    (frames,) = _tables(spark, tables_dir, "order_frames")
    entries = FD.decode_order_messages(frames, extra=("SubmitTime", "TransactTime"))
    return PR.completion_forecast(entries, since)


def watched_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed entries of watched orders."""
    (watch,) = _tables(spark, tables_dir, "watch_entries")
    return FD.watched_updates(decode_order_messages_job(spark, tables_dir), W.watched_order_ids(watch))


def normalize_updates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order state of each watched feed entry."""
    return FD.normalize_updates(watched_updates_job(spark, tables_dir))


def order_changes_job(spark: SparkSession, tables_dir: str, jump: bool = False, price: bool = False) -> DataFrame:
    """Significant changes of each stored update."""
    return FD.order_changes(normalize_updates_job(spark, tables_dir), jump=jump, price=price)


def latest_order_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last update of each watched order."""
    return FD.latest_order_state(normalize_updates_job(spark, tables_dir))


def first_seen_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first update of each watched order."""
    return FD.first_seen_alerts(normalize_updates_job(spark, tables_dir))


def status_change_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status changes of watched orders."""
    return FD.status_change_alerts(normalize_updates_job(spark, tables_dir))


def completion_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates at which a watched order completes."""
    return FD.completion_alerts(normalize_updates_job(spark, tables_dir))


def fill_jump_alerts_job(spark: SparkSession, tables_dir: str, points: float = 5.0) -> DataFrame:
    """Fill jumps of at least ``points`` percentage points."""
    return FD.fill_jump_alerts(normalize_updates_job(spark, tables_dir), points)


def price_move_alerts_job(spark: SparkSession, tables_dir: str, pct: float = 0.1) -> DataFrame:
    """Average-price moves above ``pct`` percent."""
    return FD.price_move_alerts(normalize_updates_job(spark, tables_dir), pct)


def route_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with the channel of their order."""
    (watch,) = _tables(spark, tables_dir, "watch_entries")
    return FD.route_alerts(order_changes_job(spark, tables_dir), watch)


def status_glyph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glyph of each status seen in the feed."""
    return FD.status_glyphs(normalize_updates_job(spark, tables_dir))


def format_alert_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert quantity texts of each update."""
    return FD.alert_quantities(normalize_updates_job(spark, tables_dir))


def alert_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat message of each routed alert."""
    (watch,) = _tables(spark, tables_dir, "watch_entries")
    updates = normalize_updates_job(spark, tables_dir)
    return FD.alert_text(FD.route_alerts(FD.order_changes(updates, keep=FD.ALERT_STATE), watch))


def record_live_state_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Watch table with each order's last significant live state, stored as a new version."""
    (watch,) = _tables(spark, tables_dir, "watch_entries")
    updates = normalize_updates_job(spark, tables_dir)
    changes = FD.order_changes(updates, keep=("received_at", "status", "fill_pct"))
    return write_version(W.record_live_state(watch, changes),
                         output_dir or job_dir(spark, "watch_table", fresh=True))


def bounded_order_state_job(spark: SparkSession, tables_dir: str, capacity: int = 10000) -> DataFrame:
    """First-seen updates when order state is bounded to ``capacity`` orders."""
    return FD.bounded_order_state(normalize_updates_job(spark, tables_dir), capacity)


# --------------------------------------------------------------- reference SQL

_WS = r"[\s\v\x{85}\p{Z}]"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _readable(x: str) -> str:
    return f"({x} IS NULL OR regexp_matches({_trim(x)}, '{_NUM}'))"


def _number(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 0.0 ELSE TRY_CAST({_trim(x)} AS DOUBLE) END"


WATCHED_ORDER_IDS_SQL = "SELECT DISTINCT order_id FROM watch_entries WHERE order_id IS NOT NULL"

WATCHLIST_SCAN_SQL = """
SELECT false AS active_only, order_id, channel_id, user_id, status, start_time, last_check, completion_time
FROM watch_entries
UNION ALL
SELECT true, order_id, channel_id, user_id, status, start_time, last_check, completion_time
FROM watch_entries WHERE status = 'active'"""

ADMIT_REQUESTS_SQL = f"""
WITH allowed AS (SELECT DISTINCT channel_id FROM chat_channels WHERE monitor_allowed)
SELECT request_id, requested_at, {_trim('text')} AS order_id, user_id, channel_id
FROM slash_requests
WHERE command = '/monitor' AND {_trim('text')} <> ''
  AND ((SELECT count(*) FROM allowed) = 0 OR channel_id IN (SELECT channel_id FROM allowed))"""

NEW_WATCH_REQUESTS_SQL = f"""
SELECT a.request_id, a.order_id,
       EXISTS (SELECT 1 FROM watch_entries w WHERE w.order_id = a.order_id AND w.status = 'active')
         AS already_monitored
FROM ({ADMIT_REQUESTS_SQL}) a"""

ORDER_SNAPSHOT_SCAN_SQL = """
SELECT snapshot_id, order_id, request_id, polled_at, data[1].Symbol AS symbol, data[1].OrdStatus AS ord_status,
       data[1].CumQty AS cum_qty, data[1].OrderQty AS order_qty, data[1].LeavesQty AS leaves_qty,
       data[1].AvgPx AS avg_px, data[1].AvgPxAllIn AS avg_px_all_in, data[1].Markets AS markets
FROM order_snapshots WHERE http_status = 200 AND len(data) >= 1"""

FILLED_MARKET_COUNT_SQL = f"""
SELECT snapshot_id,
       CAST(CASE WHEN markets IS NULL THEN 0
                 ELSE len(list_filter(markets, lambda m: coalesce(CASE WHEN regexp_matches({_trim('m.CumQty')},
                      '{_NUM}') THEN TRY_CAST({_trim('m.CumQty')} AS DOUBLE) END, 0.0) > 0)) END AS INTEGER)
         AS market_count
FROM ({ORDER_SNAPSHOT_SCAN_SQL})"""

DECODE_ORDER_MESSAGES_SQL = """
WITH orders AS (
  SELECT seq, received_at, payload FROM order_frames
  WHERE json_valid(payload) AND json_extract_string(payload, '$.type') = 'Order'
    AND json_type(payload, '$.data') = 'ARRAY'),
entries AS (
  SELECT seq, received_at, i AS pos, json_extract(payload, '$.data[' || (i - 1) || ']') AS e
  FROM orders, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(payload, '$.data') AS BIGINT))) AS i))
SELECT seq, CAST(pos AS INTEGER) AS pos, received_at, json_extract_string(e, '$.OrderID') AS order_id,
       json_extract_string(e, '$.OrdStatus') AS status, json_extract_string(e, '$.Symbol') AS symbol,
       json_extract_string(e, '$.OrderQty') AS order_qty, json_extract_string(e, '$.CumQty') AS cum_qty,
       json_extract_string(e, '$.LeavesQty') AS leaves_qty, json_extract_string(e, '$.AvgPx') AS avg_px,
       json_extract_string(e, '$.Comments') AS comments
FROM entries
WHERE json_extract_string(e, '$.OrderID') IS NOT NULL AND json_extract_string(e, '$.OrderID') <> ''"""

WATCHED_UPDATES_SQL = f"""
SELECT * FROM ({DECODE_ORDER_MESSAGES_SQL}) d
WHERE d.order_id IN (SELECT order_id FROM watch_entries WHERE order_id IS NOT NULL)"""

NORMALIZE_UPDATES_SQL = f"""
SELECT seq, pos, received_at, order_id, coalesce(status, 'Unknown') AS status,
       coalesce(symbol, 'Unknown') AS symbol, {_number('cum_qty')} AS cum_qty, {_number('order_qty')} AS order_qty,
       {_number('leaves_qty')} AS leaves_qty, {_number('avg_px')} AS avg_px, coalesce(comments, '') AS comments,
       CASE WHEN {_number('order_qty')} > 0 THEN {_number('cum_qty')} / {_number('order_qty')} * 100 ELSE 0.0 END
         AS fill_pct
FROM ({WATCHED_UPDATES_SQL})
WHERE {_readable('cum_qty')} AND {_readable('order_qty')} AND {_readable('avg_px')} AND {_readable('leaves_qty')}"""

LATEST_ORDER_STATE_SQL = f"""
SELECT order_id, s.seq, s.pos, s.received_at, s.status, s.symbol, s.cum_qty, s.order_qty, s.avg_px, s.fill_pct
FROM (SELECT order_id, arg_max({{'seq': seq, 'pos': pos, 'received_at': received_at, 'status': status,
                                 'symbol': symbol, 'cum_qty': cum_qty, 'order_qty': order_qty, 'avg_px': avg_px,
                                 'fill_pct': fill_pct}}, (seq, pos)) AS s
      FROM ({NORMALIZE_UPDATES_SQL}) GROUP BY order_id)"""

FIRST_SEEN_ALERTS_SQL = f"""
SELECT order_id, s.seq, s.pos, s.status, s.fill_pct
FROM (SELECT order_id, arg_min({{'seq': seq, 'pos': pos, 'status': status, 'fill_pct': fill_pct}}, (seq, pos)) AS s
      FROM ({NORMALIZE_UPDATES_SQL}) GROUP BY order_id)"""

_GLYPH = ("CASE status WHEN 'New' THEN '🆕' WHEN 'PartiallyFilled' THEN '🔄' WHEN 'Filled' THEN '✅' "
          "WHEN 'Canceled' THEN '❌' WHEN 'Rejected' THEN '🚫' WHEN 'PendingCancel' THEN '⏳' "
          "WHEN 'PendingNew' THEN '⏳' ELSE '📊' END")

STATUS_CHANGE_ALERTS_SQL = f"""
SELECT seq, pos, order_id, old_status, status AS new_status,
       {_GLYPH} || ' Status: ' || old_status || ' → **' || status || '**' AS change
FROM (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY seq, pos) AS old_status,
             row_number() OVER (PARTITION BY order_id ORDER BY seq, pos) AS n
      FROM ({NORMALIZE_UPDATES_SQL}))
WHERE n > 1 AND status <> old_status"""

COMPLETION_ALERTS_SQL = f"""
SELECT seq, pos, order_id, old_fill_pct, fill_pct AS new_fill_pct
FROM (SELECT *, lag(fill_pct) OVER (PARTITION BY order_id ORDER BY seq, pos) AS old_fill_pct,
             row_number() OVER (PARTITION BY order_id ORDER BY seq, pos) AS n
      FROM ({NORMALIZE_UPDATES_SQL}))
WHERE n > 1 AND fill_pct >= 100 AND old_fill_pct < 100"""

STATUS_GLYPH_SQL = f"SELECT status, {_GLYPH} AS glyph FROM (SELECT DISTINCT status FROM ({NORMALIZE_UPDATES_SQL}))"
