"""Bounded order state against a direct least-recently-used simulation."""

from __future__ import annotations

import datetime as dt
import random
from collections import OrderedDict

import pytest

from deskflow.operators import feed as FD


def simulate(order_ids: list[str], capacity: int) -> dict[int, str]:
    """Position -> reason for every first-seen update, by replaying a bounded cache."""
    cache: OrderedDict[str, None] = OrderedDict()
    seen: set[str] = set()
    out = {}
    for position, oid in enumerate(order_ids):
        if oid not in cache:
            out[position] = "forgotten" if oid in seen else "new"
        cache[oid] = None
        cache.move_to_end(oid)
        seen.add(oid)
        while len(cache) > capacity:
            cache.popitem(last=False)
    return out


@pytest.mark.parametrize("capacity", [1, 3, 5])
def test_matches_simulation(spark, capacity):
    rng = random.Random(capacity)
    # Invented sequence: one hot order, a few busy ones and many quiet ones, over three days.
    ids = [rng.choice(["hot"] * 6 + [f"busy{k}" for k in range(4)] + [f"quiet{k}" for k in range(12)])
           for _ in range(400)]
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1000 + i * 7, 1, start + dt.timedelta(minutes=11 * i), oid)
            for i, oid in enumerate(ids)]
    updates = spark.createDataFrame(rows, "seq bigint, pos int, received_at timestamp, order_id string")
    got = {(r.seq - 1000) // 7: r.reason for r in FD.bounded_order_state(updates, capacity, block=16).collect()}
    assert got == simulate(ids, capacity)


def test_large_capacity_equals_first_seen(spark):
    start = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 1, start + dt.timedelta(hours=i), f"o{i % 5}") for i in range(40)]
    updates = spark.createDataFrame(rows, "seq bigint, pos int, received_at timestamp, order_id string")
    got = sorted(r.seq for r in FD.bounded_order_state(updates, 100).collect())
    assert got == [0, 1, 2, 3, 4]
