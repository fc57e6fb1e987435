"""Alerts about resting orders against a plain recount, on a made-up feed cut in different ways."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from test_live_monitoring import DAY, land
from test_watch_examples import WATCH

from deskflow.streaming import stalled
from deskflow.streaming.alerts import read_alerts

CHANNELS = {"a": "C1", "b": "C2", "c": "", "d": None, "e": "C1"}
REST = dt.timedelta(hours=12)
CLOSING = ("Filled", "DoneForDay", "Canceled", "Rejected")


def made_up_feed() -> list[tuple]:
    """Messages at whole hours, so that rests often end at the same moment as other events, with repeats of earlier ones."""
    rng = random.Random(5)
    filled, frames = dict.fromkeys("abcdexy", 0), []
    for seq, hour in enumerate(sorted(rng.sample(range(600), 130))):
        entries = []
        for order in rng.sample(sorted(filled), rng.randrange(1, 3)):
            filled[order] += rng.choice([0, 0, 1, 2])
            status = "Canceled" if rng.random() < 0.02 else "PartiallyFilled"
            entries.append({"OrderID": order, "OrdStatus": status, "CumQty": str(filled[order]), "OrderQty": rng.choice(["50", "50", "40"])})
        payload = rng.choice(frames)[2] if frames and rng.random() < 0.15 else json.dumps({"type": "Order", "data": entries})
        frames.append((seq, DAY + dt.timedelta(hours=hour), payload))
    return frames + [(130, DAY + dt.timedelta(hours=700), "{}")]


def recount(frames: list[tuple]) -> set[tuple]:
    alerts = set()
    for order in (o for o, channel in CHANNELS.items() if channel):
        events, highest = [], -1.0
        for _, at, payload in frames:
            for e in json.loads(payload).get("data", []):
                if e["OrderID"] == order:
                    cum, fill = float(e["CumQty"]), float(e["CumQty"]) / float(e["OrderQty"]) * 100
                    events.append((at, cum, fill, cum > highest, fill >= 100 or e["OrdStatus"] in CLOSING))
                    highest = max(highest, cum)
        for since in {at for at, _, _, progress, _ in events if progress}:
            known = [e for e in events if e[0] <= since + REST]
            if since + REST <= frames[-1][1] and not any(e[4] or (e[3] and e[0] > since) for e in known):
                alerts.add((order, CHANNELS[order], since, since + REST, max(e[1] for e in known), round(max(e[2] for e in known), 6)))
    return alerts


@pytest.mark.parametrize("files", [[range(131)], [range(40), range(40, 41), range(41, 95), range(95, 131)], [range(60, 131), range(30), range(30, 60)]])
def test_any_cut_of_the_feed_gives_the_same_alerts(spark, tmp_path, files):
    frames = made_up_feed()
    watch = spark.createDataFrame([(o, c, "u", "active", DAY, DAY, None, None, None, None) for o, c in CHANNELS.items()], WATCH)
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    for i, part in enumerate(files):
        land(spark, feed, [frames[k] for k in part], f"f{i}", 1000 + i)
        if i != 1:  # the second and third file are read by one run, in two batches
            stalled.run_stalled_order_alerts(spark, str(feed), watch, out)
    found = [(r.order_id, r.channel_id, r.stalled_since.astimezone(dt.timezone.utc), r.alert_at.astimezone(dt.timezone.utc), r.cum_qty, round(r.fill_pct, 6))
             for r in read_alerts(spark, out).collect()]
    expected = recount(frames)
    assert len(expected) > 5 and len(found) == len(set(found)) and set(found) == expected
