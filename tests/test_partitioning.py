"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from deskflow.operators import feed as FD
from deskflow.plans import ledger_jobs, monitor_jobs, pressure_jobs
from deskflow.streaming import digest
from support import rows_of

JOBS = {
    "scorecard_history": ledger_jobs.scorecard_history_job,
    "share_breakdown": ledger_jobs.share_breakdown_job,
    "sell_pressure": pressure_jobs.sell_pressure_job,
    "order_changes": monitor_jobs.order_changes_job,
    "watchlist_replay": monitor_jobs.watchlist_replay_job,
    "scheduled_digest_stream": digest.scheduled_digest_job,
    "bounded_order_state": lambda spark, d: FD.bounded_order_state(monitor_jobs.normalize_updates_job(spark, d), 10),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_with_one_or_many_partitions(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of(JOBS[name](spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of(JOBS[name](spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
