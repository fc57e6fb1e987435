"""Ledger audits, P&L drivers, order timelines and the shared watch table, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from deskflow.operators import feed as FD
from deskflow.operators import ledger as L
from deskflow.operators import pnl as P
from deskflow.plans import ledger_jobs, monitor_jobs
from deskflow.sources.watchlist import list_versions

SHEET = "order_id string, client_name string, booking_date string, client_leg_1 string, total_pnl_usd string, revenue_usd string, notes string"

ROWS = [
    ("1", "Ann", "1-Aug-2025", "BTC", "10", "100", None),
    ("1.0", "Ann", "1-Aug-2025", "BTC", "10", "100", None),
    ("1", "Ann", "1-Aug-2025", "BTC", "10", "100", None),
    ("1", "Ann", "2-Aug-2025", "BTC", "#REF!", "5", None),
    ("2", None, "26-Jul-2025", "ETH", "-3.5", "7", "x"),
    ("x", "Bo", "31-Sep-2025", "ETH", "1", "#REF!", None),
    ("3", "Bo", "18-Jul-2025", "ETH", " ", "7", None),
    ("4", "Bo", "18-Jul-2025", "ETH", "2", "7", None),
    (None, " ", "", " ", None, None, None),
    ("6315", "Bo", "18-Jul-2025", "ETH", "50", "7", None),
]


def test_quarantine_names_faults_and_keeps_the_law(spark):
    raw = spark.createDataFrame(ROWS, SHEET)
    found = sorted((r.order_id, r.booking_date, tuple(r.problems), r.dropped) for r in L.ledger_quarantine(raw).collect())
    assert found == [("1", "2-Aug-2025", ("pnl",), False), ("3", "18-Jul-2025", ("pnl",), True),
                     ("x", "31-Sep-2025", ("order_id", "booking_date", "volume"), True)]
    assert L.clean_ledger(raw).count() == len(ROWS) - 1 - 2


def test_repeated_bookings_tell_copies_from_rebookings(spark):
    rows = L.repeated_bookings(spark.createDataFrame(ROWS, SHEET)).collect()
    assert [tuple(r) for r in rows] == [(1, 4, 1, Decimal(30), Decimal(305), Decimal(10), Decimal(100))]


def test_pnl_change_drivers(spark):
    ledger = L.clean_ledger(spark.createDataFrame(ROWS, SHEET))
    rows = {(str(r.cutoff), r.client_name): (r.week_pnl, r.previous_pnl, r.change) for r in P.pnl_change_drivers(ledger).collect()}
    assert rows == {("2025-07-18", "Bo"): (2, 0, 2), ("2025-07-25", "Bo"): (0, 2, -2),
                    ("2025-08-01", "Ann"): (30, 0, 30), ("2025-08-01", "(unknown)"): (Decimal("-3.5"), 0, Decimal("-3.5"))}


def test_drivers_sum_to_the_scorecard(spark, sf0001):
    drivers = ledger_jobs.pnl_change_drivers_job(spark, sf0001).groupBy("cutoff").agg({"week_pnl": "sum"}).collect()
    history = {r.cutoff: r.week_pnl for r in ledger_jobs.scorecard_history_job(spark, sf0001).collect()}
    assert len(drivers) > 10 and all(r[1] == history[r.cutoff] for r in drivers)
    stored = ledger_jobs.ledger_quarantine_job(spark, sf0001)
    assert stored.count() == L.ledger_quarantine(ledger_jobs.raw_ledger(spark, sf0001)).count()


def test_order_timeline(spark):
    start = dt.datetime(2025, 1, 1, 12)
    entries = [("a", None, "New", "0"), ("a", "ABC-USD", "PartiallyFilled", "5"), ("a", "XYZ", "Filled", "10"), ("a", None, "New", "0"),
               ("a", None, "Canceled", "?"), ("b", None, "New", "0")]
    frames = spark.createDataFrame([(i, start + dt.timedelta(minutes=i), json.dumps({"type": "Order", "data": [
        {"OrderID": o, "Symbol": s, "OrdStatus": st, "CumQty": c, "OrderQty": "10"}]})) for i, (o, s, st, c) in enumerate(entries)],
        "seq bigint, received_at timestamp, payload string")
    rows = {r.order_id: r for r in FD.order_timeline(FD.decode_order_messages(frames)).collect()}
    at = lambda r, c: None if r[c] is None else (r[c] - r.first_seen).total_seconds() / 60
    a, b = rows["a"], rows["b"]
    assert (a.symbol, a.updates, a.max_fill_pct, a.closing_status, a.minutes_to_close) == ("ABC-USD", 4, 100.0, "Filled", 2.0)
    assert [at(a, c) for c in ("first_fill", "filled_at", "closed_at")] == [1, 2, 2]
    assert (b.symbol, b.updates, b.max_fill_pct, b.closing_status, b.minutes_to_close, b.first_fill) == (None, 1, 0.0, None, None, None)


def test_registration_and_sweep_share_one_watch_table(spark, sf0001, tmp_path):
    shared = str(tmp_path / "watch")
    registered = {r.order_id for r in monitor_jobs.register_watches_job(spark, sf0001, watch_dir=shared).collect()}
    landed = {r.order_id for r in monitor_jobs.watched_order_ids_job(spark, sf0001).collect()}
    assert registered > landed
    swept = {r.order_id for r in monitor_jobs.sweep_watchlist_job(spark, sf0001, watch_dir=shared).collect()}
    assert swept == registered and list_versions(spark, shared) == [1, 2]
    again = monitor_jobs.watch_registration_job(spark, sf0001, watch_dir=shared)
    assert "already_monitored" in {r.outcome for r in again.collect()} and list_versions(spark, shared) == [1, 2, 3]
