"""Digests published while a made-up feed runs, against the digests counted over the whole feed."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from test_live_monitoring import DAY, land
from test_watch_examples import WATCH

from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.streaming import live_digest
from deskflow.streaming.digest import scheduled_digest_counts

ORDERS = {"a": "C1", "b": "C2", "c": "", "d": "C1", "e": "C2", "quiet": "C3"}


def made_up_feed() -> list[tuple]:
    """Updates of five orders over twelve days, with days on which only an unwatched order or nothing is heard."""
    rng = random.Random(8)
    frames = []
    for seq, hour in enumerate(sorted(rng.sample(range(288), 60))):
        order = "unwatched" if 96 < hour < 144 else rng.choice("abcde")
        status = "Filled" if hour > 100 and rng.random() < 0.2 else "PartiallyFilled"
        payload = json.dumps({"type": "Order", "data": [{"OrderID": order, "OrdStatus": status, "CumQty": "1", "OrderQty": "2"}]})
        frames.append((seq, DAY + dt.timedelta(hours=hour, minutes=30), payload))
    return frames


@pytest.fixture(scope="module")
def watch(spark):
    starts = {"b": DAY + dt.timedelta(days=6), "d": DAY - dt.timedelta(days=1)}
    return spark.createDataFrame([(o, c, "u", "active", starts.get(o, DAY), DAY, None, None, None, None) for o, c in ORDERS.items()], WATCH)


def replayed(spark, watch, folder) -> set:
    frames = spark.read.parquet(str(folder))
    updates = FD.normalize_updates(FD.watched_updates(FD.decode_order_messages(frames), W.watched_order_ids(watch)))
    return {tuple(r) for r in scheduled_digest_counts(updates, watch, frames).select(*live_digest.DIGEST_COLUMNS).collect()}


@pytest.mark.parametrize("files", [[range(60)], [range(1), range(1, 20), range(20, 22), range(22, 60)], [range(30, 60), range(10), range(10, 30)]],
                         ids=["one file", "in order", "late files"])
def test_digests_equal_the_replay_after_every_file(spark, tmp_path, watch, files):
    frames, feed, out = made_up_feed(), tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    for i, part in enumerate(files):
        land(spark, feed, [frames[k] for k in part], f"f{i}", 1000 + i)
        live_digest.run_live_digests(spark, str(feed), watch, out)
        found = [tuple(r) for r in live_digest.read_digests(spark, out).collect()]
        assert len(found) == len(set(found)) and set(found) == replayed(spark, watch, feed)
    assert len(found) > 30


def test_a_tick_is_published_without_news_of_its_orders(spark, tmp_path, watch):
    feed, out = tmp_path / "feed", str(tmp_path / "out")
    feed.mkdir()
    land(spark, feed, [(0, DAY + dt.timedelta(hours=9), "{}"), (1, DAY + dt.timedelta(hours=10), "{}")], "f0", 1000)
    live_digest.run_live_digests(spark, str(feed), watch, out)
    assert live_digest.read_digests(spark, out).count() == 0
    land(spark, feed, [(2, DAY + dt.timedelta(hours=11), "{}")], "f1", 1001)
    live_digest.run_live_digests(spark, str(feed), watch, out)
    rows = live_digest.read_digests(spark, out).collect()
    assert {(r.channel_id, r.orders, r.unfetchable) for r in rows} == {("C1", 2, 2), ("C2", 1, 1), ("C3", 1, 1)}
    assert {r.tick.astimezone(dt.timezone.utc) for r in rows} == {DAY + dt.timedelta(hours=10, minutes=30)}
