"""Order-feed replay and the alert stream on hand-made feed messages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.sources.watchlist import latest_version, write_version
from deskflow.streaming import alerts as A

UTC = dt.timezone.utc
WATCH = ("order_id string, channel_id string, user_id string, status string, start_time timestamp, "
         "last_check timestamp, completion_time timestamp, last_update timestamp, last_status string, "
         "last_fill_pct double")


def order(oid, status, cum, qty, px, **extra):
    entry = {"OrderID": oid, "Symbol": "ABC-USD", "OrdStatus": status, "CumQty": cum, "OrderQty": qty,
             "LeavesQty": "0", "AvgPx": px}
    entry.update(extra)
    return entry


# Invented feed: order a moves through its life, b is first seen filled and
# then sends an unreadable quantity, c is not watched; junk frames give nothing.
UPDATES = [
    order("a", "New", "0", "100", "0"),
    order("a", "PartiallyFilled", "45.2", "100", "10"),
    order("a", "PartiallyFilled", "60.1", "100", "10.02"),
    order("a", "Filled", "100", "100", "10.02"),
    order("a", "Filled", "100", "100", "10.02"),
    order("b", "Filled", "50", "50", "3"),
    order("c", "New", "0", "10", "0"),
    order("b", "Canceled", "abc", "50", "3"),
]


def frames_rows():
    start = dt.datetime(2025, 1, 6, 9, tzinfo=UTC)
    rows = [(seq, start + dt.timedelta(minutes=seq), json.dumps({"type": "Order", "data": [u]}))
            for seq, u in enumerate(UPDATES, start=1)]
    junk = ['{"type":"hello"}', '{"type":"error","error":{"code":1}}', '{"type":"Order","data":[{"Sym',
            '{"type":"Order","data":[{"OrderID":"","OrdStatus":"New"}]}']
    rows += [(100 + i, start + dt.timedelta(minutes=30 + i), p) for i, p in enumerate(junk)]
    return rows


@pytest.fixture(scope="module")
def frames(spark):
    return spark.createDataFrame(frames_rows(), "seq bigint, received_at timestamp, payload string")


@pytest.fixture(scope="module")
def watch(spark):
    t = dt.datetime(2025, 1, 1, tzinfo=UTC)
    return spark.createDataFrame([("a", "C1", "u1", "active", t, t, None, None, None, None),
                                  ("b", "", "u2", "completed", t, t, t, None, None, None)], WATCH)


@pytest.fixture(scope="module")
def updates(frames, watch):
    return FD.normalize_updates(FD.watched_updates(FD.decode_order_messages(frames), W.watched_order_ids(watch)))


def test_decode_drops_junk(frames):
    assert FD.decode_order_messages(frames).count() == len(UPDATES)


def test_changes_with_default_rules(updates):
    got = {r.seq: r.changes for r in FD.order_changes(updates).collect()}
    assert got == {
        1: ["🆕 Started real-time monitoring"],
        2: ["🔄 Status: New → **PartiallyFilled**"],
        4: ["✅ Status: PartiallyFilled → **Filled**", "🎉 **Order completed (100% filled)**"],
        6: ["🆕 Started real-time monitoring"],
    }


def test_optional_rules(updates):
    got = {r.seq: r.changes for r in FD.order_changes(updates, jump=True, price=True).collect()}
    assert got[2][1] == "📈 Fill increased by 45.2% (0.0% → 45.2%)"
    assert got[3] == ["📈 Fill increased by 14.9% (45.2% → 60.1%)",
                      "💰 Avg price improved: $10.0000 → $10.0200"]
    assert len(got[4]) == 3


def test_routing_drops_empty_channels(updates, watch):
    routed = FD.route_alerts(FD.order_changes(updates), watch)
    assert sorted(r.seq for r in routed.collect()) == [1, 2, 4]


def test_alert_text(updates, watch):
    text = {r.seq: r.text for r in FD.alert_text(FD.route_alerts(FD.order_changes(updates), watch), updates).collect()}
    assert text[2].split("\n") == [
        "🔔 **Real-time Order Update**", "**ABC-USD** `a...`",
        "~45 ABC filled (45.20% of total order size) at average gross price of $10.000000", "", "**Changes:**",
        "• 🔄 Status: New → **PartiallyFilled**"]
    assert text[1].split("\n")[2] == "Status: **New** (0.0% filled)"


def test_live_state_takes_last_change(updates, watch):
    changes = FD.order_changes(updates, keep=("received_at", "status", "fill_pct"))
    rows = {r.order_id: r for r in W.record_live_state(watch, changes).collect()}
    assert rows["a"].last_status == "Filled" and rows["a"].last_fill_pct == 100.0
    assert rows["b"].last_status == "Filled"


def test_day_buckets_do_not_change_previous_update(updates):
    # The same updates spread over several days compare exactly as in one day.
    shifted = updates.selectExpr("seq", "pos", "received_at + make_dt_interval(seq, 0, 0, 0) AS received_at",
                                 *[c for c in updates.columns if c not in ("seq", "pos", "received_at")])
    a = sorted((r.seq, tuple(r.changes)) for r in FD.order_changes(updates).collect())
    b = sorted((r.seq, tuple(r.changes)) for r in FD.order_changes(shifted).collect())
    assert a == b


def test_clock_stepping_back_over_midnight_changes_nothing(updates):
    # Arrival times run backwards by a day per message; seq alone gives the order.
    back = updates.selectExpr("seq", "pos", "received_at - make_dt_interval(seq, 0, 0, 0) AS received_at",
                              *[c for c in updates.columns if c not in ("seq", "pos", "received_at")])
    for rule in (FD.order_changes, FD.status_change_alerts, FD.completion_alerts, FD.fill_jump_alerts, FD.price_move_alerts):
        assert sorted(map(str, rule(back).collect())) == sorted(map(str, rule(updates).collect()))


def test_previous_update_is_found_across_ranges(updates, monkeypatch):
    expected = sorted(map(str, FD.order_changes(updates).collect()))
    monkeypatch.setattr(FD, "SEQ_RANGE", 2)
    assert sorted(map(str, FD.order_changes(updates).collect())) == expected


@pytest.mark.parametrize("payload, expected", [
    ('{"type":"Order","data":["x",{"OrderID":"c","AvgPx":"1.50"},null,[1]]}', [(2, "c")]),
    ('{"type":"Order","data":[{"OrderID":5},{"OrderID":""},{"OrderID":null},{"OrderID":"é"}]}', [(4, "é")]),
    ("{'type':'Order','data':[{'OrderID':'q'}]}", []),
    ('{"type":"Order","data":[{"OrderID":"n","CumQty":NaN}]}', []),
    ('{"type":"Order","data":[{"OrderID":"t"}]} tail', []),
    ('{"type":"Order","data":[{"OrderID":"t"}]},{"type":"hello"}', []),
    (' {"type":"Order","data":[{"OrderID":"t"}]} ', [(1, "t")]),
    ('{"type":"order","data":[{"OrderID":"t"}]}', []),
    ('{"type":"Order","data":{"OrderID":"t"}}', []),
    ("", []),
])
def test_entries_are_decoded_one_by_one(spark, payload, expected):
    from deskflow.streaming.metrics import window_counts
    frames = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, tzinfo=UTC), payload)], "seq bigint, received_at timestamp, payload string")
    assert [(r.pos, r.order_id) for r in FD.decode_order_messages(frames).collect()] == expected
    counted = window_counts(frames).first()
    assert (counted.messages, counted.updates) == (1, len(expected))


def land(spark, folder, tmp_path, parts, age):
    """Write each part as one frame file; ``age`` gives the files' modification times."""
    os.makedirs(folder, exist_ok=True)
    for name, part in parts.items():
        spark.createDataFrame(part, "seq bigint, received_at timestamp, payload string").coalesce(1).write.parquet(str(tmp_path / name))
        (file,) = (tmp_path / name).glob("*.parquet")
        os.link(file, folder / f"{name}.parquet")
        os.utime(folder / f"{name}.parquet", (age[name], age[name]))


def test_files_in_any_order_and_a_stop_halfway_give_the_replay(spark, tmp_path, watch, updates):
    from deskflow.streaming import metrics
    rows, flat, out = frames_rows(), tmp_path / "flat", str(tmp_path / "out")
    run = lambda: A.run_order_alert_stream(spark, str(flat), watch, out, f"{out}/checkpoint")
    count = lambda: metrics.run_window_counts(spark, str(flat), f"{out}/windows", f"{out}/windows-checkpoint")
    land(spark, flat, tmp_path, {"d": rows[6:], "b": rows[2:4]}, {"d": 1000, "b": 2000})
    run()
    count()
    land(spark, flat, tmp_path, {"a": rows[:2], "c": rows[4:6]}, {"a": 4000, "c": 3000})
    run()
    count()
    replay = FD.order_changes(updates, keep=("received_at", "status", "fill_pct"))
    expected = sorted((r.seq, r.channel_id, tuple(r.changes)) for r in FD.route_alerts(replay, watch).collect())
    assert sorted((r.seq, r.channel_id, tuple(r.changes)) for r in A.read_outbox(spark, out).collect()) == expected
    live = W.record_live_state(watch, replay)
    assert sorted(map(str, latest_version(spark, f"{out}/watch_table").collect())) == sorted(map(str, live.collect()))
    assert {r.order_id: r.last_status for r in live.collect()} == {"a": "Filled", "b": "Filled"}
    frames = spark.createDataFrame(rows, "seq bigint, received_at timestamp, payload string")
    assert sorted(map(tuple, metrics.read_window_counts(spark, f"{out}/windows").collect())) == sorted(map(tuple, metrics.window_counts(frames).collect()))


def test_orders_registered_while_the_stream_runs_get_alerts(spark, tmp_path, watch):
    # Order c is registered on the shared table between two runs; its next update raises the alert.
    rows, flat, out, shared = frames_rows(), tmp_path / "flat", str(tmp_path / "out"), str(tmp_path / "shared")
    run = lambda: A.run_order_alert_stream(spark, str(flat), watch, out, f"{out}/checkpoint", watch_dir=shared)
    land(spark, flat, tmp_path, {"a": rows[:5]}, {"a": 1000})
    run()
    now = latest_version(spark, shared)
    write_version(now.union(now.limit(1).selectExpr("'c'", "'C9'", *now.columns[2:])), shared)
    land(spark, flat, tmp_path, {"b": rows[5:]}, {"b": 2000})
    run()
    assert [(r.seq, r.channel_id) for r in A.read_outbox(spark, out).where("order_id = 'c'").collect()] == [(7, "C9")]
    final = {r.order_id: r.last_status for r in latest_version(spark, shared).collect()}
    assert final == {"a": "Filled", "b": "Filled", "c": "New"}


def test_stream_equals_batch_and_survives_restart(spark, tmp_path, frames, watch, updates):
    landing = tmp_path / "frames"
    os.makedirs(landing)
    rows = frames_rows()
    # Land the feed as three files so the stream sees three micro-batches.
    for i, part in enumerate([rows[:3], rows[3:6], rows[6:]]):
        spark.createDataFrame(part, "seq bigint, received_at timestamp, payload string") \
            .coalesce(1).write.parquet(str(landing / f"part{i}"))
    files = sorted(str(p) for p in landing.glob("part*/*.parquet"))
    flat = tmp_path / "flat"
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, flat / f"frames-{i}.parquet")
    out = str(tmp_path / "out")
    A.run_order_alert_stream(spark, str(flat), watch, out, f"{out}/checkpoint")
    first = sorted((r.seq, r.pos, r.channel_id, tuple(r.changes), r.text) for r in A.read_outbox(spark, out).collect())
    batch = FD.alert_text(FD.route_alerts(FD.order_changes(updates), watch), updates)
    routed = {(r.seq, r.pos): tuple(r.changes) for r in FD.route_alerts(FD.order_changes(updates), watch).collect()}
    expected = sorted((r.seq, r.pos, r.channel_id, routed[(r.seq, r.pos)], r.text) for r in batch.collect())
    assert first == expected
    A.run_order_alert_stream(spark, str(flat), watch, out, f"{out}/checkpoint")
    again = sorted((r.seq, r.pos, r.channel_id, tuple(r.changes), r.text) for r in A.read_outbox(spark, out).collect())
    assert again == first


def test_feed_metrics_stream_equals_batch(spark, sf001, tmp_path):
    from deskflow.streaming import metrics
    from support import rows_of
    streamed = rows_of(metrics.feed_metrics_stream_job(spark, sf001, str(tmp_path / "metrics")))
    assert streamed == rows_of(metrics.feed_metrics_job(spark, sf001))
    again = rows_of(metrics.feed_metrics_stream_job(spark, sf001, str(tmp_path / "metrics")))
    assert again == streamed


def test_window_counts_over_several_micro_batches(spark, tmp_path):
    from deskflow.streaming import metrics
    rows = frames_rows()
    flat = tmp_path / "flat"
    os.makedirs(flat)
    for i, part in enumerate([rows[:4], rows[4:9], rows[9:]]):
        spark.createDataFrame(part, "seq bigint, received_at timestamp, payload string") \
            .coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in (tmp_path / f"part{i}").glob("*.parquet"):
            os.link(f, flat / f"frames-{i}.parquet")
    out = tmp_path / "out"
    metrics.run_window_counts(spark, str(flat), str(out / "windows"), str(out / "checkpoint"))
    streamed = sorted(tuple(r) for r in metrics.read_window_counts(spark, str(out / "windows")).collect())
    frames = spark.createDataFrame(rows, "seq bigint, received_at timestamp, payload string")
    batch = sorted(tuple(r) for r in metrics.window_counts(frames).collect())
    assert streamed == batch


def test_an_order_registered_during_a_batch_stays(spark, tmp_path, watch, monkeypatch):
    # Order c is registered after the batch has read the watch table and before it records live state.
    rows, flat, out, shared = frames_rows(), tmp_path / "flat", str(tmp_path / "out"), str(tmp_path / "shared")
    land(spark, flat, tmp_path, {"a": rows[:5]}, {"a": 1000})
    routed = A.WatchTable.routed

    def register_meanwhile(self, changes):
        write_version(watch.union(watch.limit(1).selectExpr("'c'", "'C9'", *watch.columns[2:])), shared)
        return routed(self, changes)

    monkeypatch.setattr(A.WatchTable, "routed", register_meanwhile)
    A.run_order_alert_stream(spark, str(flat), watch, out, f"{out}/checkpoint", watch_dir=shared)
    assert {r.order_id: r.last_status for r in latest_version(spark, shared).collect()} == {"a": "Filled", "b": None, "c": None}


def test_a_batch_reads_no_earlier_one_but_the_last_and_rewrites_touched_buckets(spark, tmp_path, watch, monkeypatch):
    rows, flat, out = frames_rows(), tmp_path / "flat", str(tmp_path / "out")
    listed = []
    monkeypatch.setattr(A, "committed_per_key", lambda spark, base, prefix: listed.append(base) or {})
    land(spark, flat, tmp_path, {"a": rows[:2], "b": rows[2:4], "c": rows[5:6]}, {"a": 1000, "b": 2000, "c": 3000})
    A.run_order_alert_stream(spark, str(flat), watch, out, f"{out}/checkpoint")
    assert not listed
    buckets = [{b.name for b in (tmp_path / "out" / "last").glob(f"batch=*{i}/*/bucket=*")} for i in range(3)]
    assert buckets[0] == buckets[1] and len(buckets[2]) == 1 and buckets[2] != buckets[1]
    assert len(A.bucket_folders(spark, out, 3)) == 2
