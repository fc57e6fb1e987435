"""Jobs without reference SQL, checked against direct Python replays on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from collections import OrderedDict, defaultdict

import pytest

from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.plans import monitor_jobs
from deskflow.session import read_table
from deskflow.streaming import digest, metrics

COMPLETE = {"Filled", "DoneForDay"}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    names = ["watch_entries", "order_snapshots", "order_frames", "slash_requests", "chat_channels"]
    return {n: read_table(spark, sf001, n) for n in names}


@pytest.fixture(scope="module")
def updates(spark, sf001):
    return monitor_jobs.normalize_updates_job(spark, sf001).cache()


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_watch_registration_matches_sequential_replay(spark, sf001, tables):
    admitted = monitor_jobs.admit_requests_job(spark, sf001).collect()
    statuses = {r.request_id: r for r in W.request_statuses(tables["order_snapshots"]).collect()}
    state = {r.order_id: r.status for r in tables["watch_entries"].collect()}
    expected = {}
    for req in sorted(admitted, key=lambda r: (r.requested_at, r.request_id)):
        s = statuses.get(req.request_id)
        if s is None:
            expected[req.request_id] = "unfetchable"
        elif state.get(req.order_id) == "active":
            expected[req.request_id] = "already_monitored"
        else:
            expected[req.request_id] = "registered_completed" if s.is_complete else "registered_active"
            state[req.order_id] = "completed" if s.is_complete else "active"
    got = {r.request_id: r.outcome for r in monitor_jobs.watch_registration_job(spark, sf001).collect()}
    assert got == expected


def test_watchlist_replay_matches_sequential_replay(spark, sf001, tables):
    admitted = monitor_jobs.admit_requests_job(spark, sf001).collect()
    statuses = {r.request_id: r for r in W.request_statuses(tables["order_snapshots"]).collect()}
    ticks = W.scheduled_tick_statuses(tables["order_snapshots"]).collect()
    table = {r.order_id: dict(channel_id=r.channel_id, user_id=r.user_id, status=r.status,
                              start_time=_naive(r.start_time), last_check=_naive(r.last_check),
                              completion_time=_naive(r.completion_time))
             for r in tables["watch_entries"].collect()}
    lo = min(r.requested_at for r in admitted)
    hi = max(r.requested_at for r in admitted)
    events = [(r.requested_at, 0, r.request_id, "req", r) for r in admitted]
    events += [(t.tick, 1, 0, "tick", t) for t in ticks if lo <= t.tick <= hi]
    for at, _, _, kind, e in sorted(events, key=lambda x: (x[0], x[1], x[2])):
        row = table.get(e.order_id)
        if kind == "req":
            s = statuses.get(e.request_id)
            if s is None or (row and row["status"] == "active"):
                continue
            polled = _naive(s.polled_at)
            table[e.order_id] = dict(channel_id=e.channel_id, user_id=e.user_id,
                                     status="completed" if s.is_complete else "active", start_time=polled,
                                     last_check=polled, completion_time=polled if s.is_complete else None)
        elif row and row["status"] == "active":
            if e.is_complete:
                row["status"], row["completion_time"] = "completed", _naive(e.tick)
            else:
                row["last_check"] = _naive(e.tick)
    got = {r.order_id: dict(channel_id=r.channel_id, user_id=r.user_id, status=r.status,
                            start_time=_naive(r.start_time), last_check=_naive(r.last_check),
                            completion_time=_naive(r.completion_time))
           for r in monitor_jobs.watchlist_replay_job(spark, sf001).collect()}
    assert got == table


def tick_times(lo, hi):
    t = dt.datetime(lo.year, lo.month, lo.day, 10, 30)
    while t < lo:
        t += dt.timedelta(hours=12)
    while t <= hi:
        yield t
        t += dt.timedelta(hours=12)


def test_scheduled_digest_matches_tick_by_tick_count(spark, sf001, tables, updates):
    frames = tables["order_frames"].selectExpr("min(received_at) lo", "max(received_at) hi").first()
    ups = defaultdict(list)
    for r in updates.select("order_id", "seq", "pos", "received_at", "status").collect():
        ups[r.order_id].append((r.seq, r.pos, _naive(r.received_at), r.status))
    watched = [r for r in tables["watch_entries"].collect()
               if r.status == "active" and r.channel_id not in (None, "")]
    done_before = set()
    expected = {}
    for tick in tick_times(_naive(frames.lo), _naive(frames.hi)):
        counts = defaultdict(lambda: [0, 0, 0])
        completed_now = set()
        for w in watched:
            state = [u for u in sorted(ups[w.order_id]) if u[2] < tick]
            complete = bool(state) and state[-1][3] in COMPLETE
            listed = _naive(w.start_time) < tick and w.order_id not in done_before
            if listed:
                c = counts[w.channel_id]
                c[0] += 1
                c[1] += int(complete)
                c[2] += int(not state)
            if complete and _naive(w.start_time) < tick:
                completed_now.add(w.order_id)
        done_before |= completed_now
        for channel, (orders, completed, unfetchable) in counts.items():
            expected[(tick, channel)] = (orders, completed, unfetchable, orders - completed)
    got = {(_naive(r.tick), r.channel_id): (r.orders, r.completed, r.unfetchable, r.remaining)
           for r in digest.scheduled_digest_job(spark, sf001).collect()}
    assert got == expected


def test_feed_metrics_match_window_counts(spark, sf001, tables, updates):
    def start(ts):
        ts = _naive(ts)
        return ts.replace(minute=ts.minute - ts.minute % 5, second=0, microsecond=0)

    frames = [start(r.received_at) for r in tables["order_frames"].select("received_at").collect()]
    decoded = [start(r.received_at) for r in FD.decode_order_messages(tables["order_frames"]).collect()]
    routed = FD.route_alerts(FD.order_changes(updates, keep=("received_at",)), tables["watch_entries"])
    alerts = [start(r.received_at) for r in routed.collect()]
    first = defaultdict(lambda: None)
    for r in updates.select("order_id", "received_at").collect():
        t = _naive(r.received_at)
        first[r.order_id] = t if first[r.order_id] is None else min(first[r.order_id], t)
    windows = sorted(set(frames))
    expected = {}
    total_u = total_a = 0
    for w in windows:
        u = sum(1 for x in decoded if x == w)
        a = sum(1 for x in alerts if x == w)
        total_u += u
        total_a += a
        tracked = sum(1 for t in first.values() if t < w + dt.timedelta(minutes=5))
        expected[w] = (u, a, total_u, total_a, tracked)
    got = {_naive(r.window_start): (r.updates, r.alerts, r.total_updates, r.total_alerts, r.tracked_orders)
           for r in metrics.feed_metrics_job(spark, sf001).collect()}
    assert got == expected


def test_bounded_state_on_the_feed(updates):
    ordered = sorted(updates.select("seq", "pos", "order_id").collect(), key=lambda r: (r.seq, r.pos))
    cache: OrderedDict[str, None] = OrderedDict()
    seen = set()
    expected = {}
    for r in ordered:
        if r.order_id not in cache:
            expected[(r.seq, r.pos)] = "forgotten" if r.order_id in seen else "new"
        cache[r.order_id] = None
        cache.move_to_end(r.order_id)
        seen.add(r.order_id)
        while len(cache) > 10:
            cache.popitem(last=False)
    got = {(r.seq, r.pos): r.reason for r in FD.bounded_order_state(updates, 10).collect()}
    assert got == expected


def test_scorecard_history_equals_direct_scorecards(spark, sf001):
    import datetime as dt

    from deskflow.plans import ledger_jobs
    history = {r.cutoff: tuple(r) for r in ledger_jobs.scorecard_history_job(spark, sf001).collect()}
    fridays = sorted(history)
    assert all(c.weekday() == 4 for c in fridays)
    assert all((b - a).days == 7 for a, b in zip(fridays, fridays[1:]))
    new_year = [c for c in fridays if c.month == 1 and c.day <= 7]
    for c in {fridays[0], fridays[-1], *new_year[:1], dt.date(2025, 8, 1)}:
        direct = ledger_jobs.pnl_scorecard_job(spark, sf001, cutoff=c).first()
        assert tuple(direct) == history[c], c


def test_weekly_report_rows_equal_direct_scorecards(spark, sf001, tmp_path):
    from deskflow.plans import ledger_jobs, weekly_report
    rows = weekly_report.weekly_pnl_report_job(spark, sf001, output_dir=str(tmp_path / "report")).collect()
    assert rows
    for r in sorted(rows, key=lambda r: r.request_id)[:3]:
        direct = ledger_jobs.pnl_scorecard_job(spark, sf001, cutoff=r.cutoff).first()
        assert tuple(direct) == tuple(r)[1:], r.request_id
    stored = spark.read.parquet(str(tmp_path / "report" / "scorecard"))
    assert stored.select("period").distinct().count() == len({r.cutoff for r in rows})
