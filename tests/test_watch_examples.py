"""Watch-table lifecycle: registration, scheduled sweeps, digests and replay."""

from __future__ import annotations

import datetime as dt

import pytest

from deskflow.operators import watchlist as W

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 14, 9, tzinfo=UTC)
TICK = dt.datetime(2025, 3, 14, 10, 30, tzinfo=UTC)
WATCH = ("order_id string, channel_id string, user_id string, status string, start_time timestamp, "
         "last_check timestamp, completion_time timestamp, last_update timestamp, last_status string, "
         "last_fill_pct double")
SNAP = ("snapshot_id bigint, order_id string, request_id bigint, polled_at timestamp, http_status int, "
        "data array<struct<OrderID string, Symbol string, OrdStatus string, CumQty string, OrderQty string, "
        "LeavesQty string, AvgPx string, AvgPxAllIn string, Markets array<struct<Market string, CumQty string>>>>")


def element(oid, status, cum="5", qty="10"):
    return [(oid, "ABC-USD", status, cum, qty, "5", "2", None, [("v1", cum), ("v2", "0")])]


@pytest.fixture(scope="module")
def watch(spark):
    t = dt.datetime(2025, 3, 1, tzinfo=UTC)
    return spark.createDataFrame([
        ("act", "C1", "u0", "active", t, t, None, None, None, None),
        ("done", "C1", "u0", "completed", t, t, t, None, None, None),
        ("dfd", "C2", "u0", "active", t, t, None, None, None, None),
        ("cxl", "C2", "u0", "active", t, t, None, None, None, None),
        ("gone", "", "u0", "active", t, t, None, None, None, None),
    ], WATCH)


@pytest.fixture(scope="module")
def admitted(spark):
    return spark.createDataFrame([
        (1, T0, "new1", "u1", "C1"), (2, T0 + dt.timedelta(minutes=1), "new2", "u1", "C1"),
        (3, T0 + dt.timedelta(minutes=2), "miss", "u1", "C1"), (4, T0 + dt.timedelta(minutes=3), "act", "u9", "C9"),
        (5, T0 + dt.timedelta(minutes=4), "done", "u2", "C3"), (6, T0 + dt.timedelta(minutes=5), "new1", "u3", "C3"),
    ], "request_id bigint, requested_at timestamp, order_id string, user_id string, channel_id string")


@pytest.fixture(scope="module")
def snapshots(spark):
    p = T0 + dt.timedelta(seconds=3)
    return spark.createDataFrame([
        (1, "new1", 1, p, 200, element("new1", "PartiallyFilled")),
        (2, "new2", 2, p, 200, element("new2", "Filled", "10")),
        (3, "miss", 3, p, 404, None),
        (4, "act", 4, p, 200, element("act", "New", "0")),
        (5, "done", 5, p, 200, element("done", "New", "0")),
        (6, "new1", 6, p, 200, element("new1", "PartiallyFilled")),
        (10, "act", None, TICK + dt.timedelta(seconds=20), 200, element("act", "PartiallyFilled")),
        (11, "dfd", None, TICK + dt.timedelta(seconds=20), 200, element("dfd", "DoneForDay")),
        (12, "cxl", None, TICK + dt.timedelta(seconds=20), 200, element("cxl", "Canceled")),
        (13, "gone", None, TICK + dt.timedelta(minutes=7), 200, element("gone", "Filled")),
    ], SNAP)


def test_registration_outcomes(watch, admitted, snapshots):
    report, table = W.watch_registration(watch, admitted, W.request_statuses(snapshots))
    outcomes = {r.request_id: r.outcome for r in report.collect()}
    assert outcomes == {1: "registered_active", 2: "registered_completed", 3: "unfetchable",
                        4: "already_monitored", 5: "registered_active", 6: "already_monitored"}
    rows = {r.order_id: r for r in table.collect()}
    assert rows["new1"].status == "active" and rows["new1"].start_time == rows["new1"].last_check
    assert rows["new2"].status == "completed" and rows["new2"].completion_time is not None
    assert "miss" not in rows
    assert rows["act"].user_id == "u0"
    assert rows["done"].status == "active" and rows["done"].channel_id == "C3"


def test_register_batch_is_idempotent(watch, admitted, snapshots):
    statuses = W.request_statuses(snapshots)
    once = W.register_watches(watch, admitted, statuses)
    twice = W.register_watches(once, admitted, statuses)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_sweep_rules(spark, watch, snapshots):
    tick = spark.sql(f"SELECT TIMESTAMP'{TICK.strftime('%Y-%m-%d %H:%M:%S')}' AS t").first().t
    poll = W.poll_watchlist(watch, W.scheduled_statuses(snapshots, TICK))
    rows = {r.order_id: r for r in W.sweep_watchlist(watch, poll, TICK).collect()}
    assert rows["dfd"].status == "completed" and rows["dfd"].completion_time == tick
    assert rows["dfd"].last_check != tick
    assert rows["cxl"].status == "active" and rows["cxl"].last_check == tick
    assert rows["gone"].last_check != tick
    assert rows["done"].status == "completed"


def test_digest_counts_and_message(watch, snapshots):
    poll = W.poll_watchlist(watch, W.scheduled_statuses(snapshots, TICK))
    digest = {r.channel_id: r for r in W.channel_digest(poll, TICK).collect()}
    assert set(digest) == {"C1", "C2"}
    assert (digest["C2"].orders, digest["C2"].completed, digest["C2"].remaining) == (2, 1, 1)
    assert digest["C1"].total_orders == 4 and digest["C1"].total_channels == 3
    message = {r.channel_id: r.message for r in W.digest_message(W.channel_digest(poll, TICK)).collect()}
    lines = message["C2"].split("\n")
    assert lines[0] == "📊 **Morning Order Monitoring Update** (10:30 UTC)"
    assert lines[-1] == "📅 **Next update**: 22:30 UTC (1 orders)"
    assert "✅ **Completed orders removed from monitoring**: 1" in lines


def test_replay_registers_then_sweeps(watch, admitted, snapshots):
    statuses = W.request_statuses(snapshots)
    final = {r.order_id: r for r in W.watchlist_replay(watch, admitted, statuses,
                                                        W.scheduled_tick_statuses(snapshots)).collect()}
    assert final["new1"].status == "active"
    assert final["new2"].status == "completed"
    assert final["done"].status == "active" and final["done"].channel_id == "C3"
