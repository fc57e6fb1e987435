"""The monitoring service against a step-by-step simulation, on a made-up week of requests, polls and feed messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from test_watch_examples import SNAP, WATCH, element

from deskflow.sources import watchlist as store
from deskflow.sources.runs import create_once
from deskflow.streaming import monitoring
from deskflow.streaming.alerts import read_outbox

DAY = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)
FRAMES = "seq bigint, received_at timestamp, payload string"
ORDERS = ["a", "b", "c", "d", "e", "f"]
STATUSES = ["New", "PartiallyFilled", "Filled", "Canceled"]
TICKS = [DAY + dt.timedelta(hours=10.5 + 12 * k) for k in range(6)]


def made_up_week(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    moment = lambda: DAY + dt.timedelta(minutes=rng.choice([5, 1]) * rng.randrange(860), seconds=rng.choice([0, 0, 17]))
    requests, snapshots = [], []
    for i in range(40):
        at, order = rng.choice(TICKS) if i % 9 == 0 else moment(), rng.choice(ORDERS[1:])
        requests.append((i, at, "/monitor", f" {order} ", f"u{i}", rng.choice(["C1", "C2", "C3"])))
        if rng.random() < 0.8:
            snapshots.append((i, order, i, at + dt.timedelta(seconds=2), 200, element(order, rng.choice(STATUSES))))
    for k, tick in enumerate(TICKS):
        for order in rng.sample(ORDERS, 4):
            snapshots.append((1000 + 10 * k + ORDERS.index(order), order, None, tick + dt.timedelta(seconds=20), 200, element(order, rng.choice(STATUSES))))
    frames = []
    for seq, at in enumerate(sorted(moment() for _ in range(400))):
        entries = [{"OrderID": rng.choice(ORDERS), "Symbol": "ABC-USD", "OrdStatus": rng.choice(STATUSES[:3]), "CumQty": "5", "OrderQty": "10",
                    "LeavesQty": "5", "AvgPx": "2"} for _ in range(rng.randrange(1, 3))]
        frames.append((seq, at, json.dumps({"type": "Order", "data": entries})))
    watch = [("a", "C1", "u", "active", DAY, DAY, None, None, None, None), ("b", "", "u", "completed", DAY, DAY, DAY, DAY, "Filled", 100.0)]
    return {"watch_entries": watch, "slash_requests": requests, "order_snapshots": snapshots, "order_frames": frames}


def simulate(week: dict[str, list[tuple]]) -> tuple[set[tuple], dict[str, tuple]]:
    """Alerts and final (channel, status, last live status) per order, one event at a time."""
    polled = {s[2] if s[2] is not None else (s[1], s[3].replace(second=0)): s[5][0][2] for s in week["order_snapshots"]}
    events = [(r[1], 0, r[0], r) for r in week["slash_requests"] if r[5] != "C3"] + [(t, 1, 0, None) for t in TICKS]
    for frame in week["order_frames"]:
        events.append((frame[1], 3, frame[0], frame))
    minute = dt.timedelta(minutes=5)
    events += [(DAY + k * minute, 2, 0, None) for k in range(900)]
    table = {w[0]: [w[1], w[3], w[8]] for w in week["watch_entries"]}
    followed, previous, alerts = set(table), {}, set()
    for at, kind, number, event in sorted(events, key=lambda e: e[:3]):
        if kind == 0:
            order, status = event[3].strip(), polled.get(number)
            if status and table.get(order, ["", ""])[1] != "active":
                table[order] = [event[5], "completed" if status == "Filled" else "active", None]
        elif kind == 1:
            for order, row in table.items():
                if row[1] == "active" and polled.get((order, at)) == "Filled":
                    row[1] = "completed"
        elif kind == 2:
            followed |= set(table)
        else:
            for pos, entry in enumerate(json.loads(event[2])["data"], start=1):
                order, status = entry["OrderID"], entry["OrdStatus"]
                if order not in followed:
                    continue
                if previous.get(order) != status:
                    if table[order][0]:
                        alerts.add((number, pos, order, table[order][0], table[order][1], order not in previous))
                    table[order][2] = status
                previous[order] = status
    return alerts, {order: tuple(row) for order, row in table.items()}


def land(spark, folder, frames, name, age):
    """Write frames as one file of the landed feed, with the given modification time."""
    spark.createDataFrame(frames, FRAMES).coalesce(1).write.parquet(str(folder.parent / f"parts-{name}"))
    (file,) = (folder.parent / f"parts-{name}").glob("*.parquet")
    os.link(file, folder / f"{name}.parquet")
    os.utime(folder / f"{name}.parquet", (age, age))


@pytest.mark.parametrize("seed, files", [(1, [range(0, 400)]), (2, [range(200, 400), range(0, 90), range(90, 200)])])
def test_any_cut_of_the_feed_gives_what_one_event_at_a_time_gives(spark, tmp_path, seed, files):
    week = made_up_week(seed)
    tables, feed, out = tmp_path / "tables", tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    schemas = {"watch_entries": WATCH, "order_snapshots": SNAP,
               "slash_requests": "request_id bigint, requested_at timestamp, command string, text string, user_id string, channel_id string"}
    for name, schema in schemas.items():
        spark.createDataFrame(week[name], schema).write.parquet(str(tables / f"{name}.parquet"))
    spark.createDataFrame([("C1", True), ("C2", True), ("C3", False)], "channel_id string, monitor_allowed boolean").write.parquet(str(tables / "chat_channels.parquet"))
    for i, part in enumerate(files):
        land(spark, feed, [week["order_frames"][k] for k in part], f"f{i}", 1000 + i)
        monitoring.run_live_monitoring(spark, str(feed), str(tables), out, f"{out}/watch")
    alerts, final = simulate(week)
    found = [(r.seq, r.pos, r.order_id, r.channel_id, r.watch_status, r.changes == ["🆕 Started real-time monitoring"])
             for r in read_outbox(spark, out, keep=("watch_status",)).collect()]
    assert len(found) == len(set(found)) and set(found) == alerts
    assert {r.order_id: (r.channel_id, r.status, r.last_status) for r in store.read_version(spark, f"{out}/watch").collect()} == final


def test_writers_at_the_same_time_lose_no_change(spark, tmp_path):
    base, row = str(tmp_path / "watch"), "order_id string, status string"
    store.write_version(spark.createDataFrame([("first", "active")], row), base)
    together, calls = Barrier(4), []

    def register(name: str) -> None:
        def add(latest):
            if name not in calls:
                calls.append(name)
                together.wait(60)
            return latest.union(spark.createDataFrame([(name, "active")], row))

        store.update_table(spark, base, add)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(register, ["a", "b", "c", "d"]))
    assert sorted(r.order_id for r in store.read_version(spark, base).collect()) == ["a", "b", "c", "d", "first"]
    assert store.list_versions(spark, base) == [1, 2, 3, 4, 5]


def test_a_file_is_created_once_and_whole(spark, tmp_path):
    path = str(tmp_path / "claims" / "1")
    with ThreadPoolExecutor(8) as pool:
        assert sum(pool.map(lambda i: create_once(spark, path, str(i) * 5), range(8))) == 1
    assert len(set((tmp_path / "claims" / "1").read_text())) == 1
