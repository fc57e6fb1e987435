"""How many micro-batches the streaming jobs make of a feed that landed in many files."""

from __future__ import annotations

import glob

import pytest

from deskflow.session import shared_dir
from deskflow.streaming.alerts import order_alert_stream_job
from deskflow.streaming.live_digest import live_digests_job
from deskflow.streaming.metrics import feed_metrics_stream_job
from deskflow.streaming.monitoring import live_monitoring_job
from deskflow.streaming.stalled import stalled_order_alerts_job

JOBS = {
    "order_alert_stream": order_alert_stream_job,
    "feed_metrics_stream": feed_metrics_stream_job,
    "live_monitoring": live_monitoring_job,
    "stalled_order_alerts": stalled_order_alerts_job,
    "live_digests": live_digests_job,
}


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in ("watch_entries", "slash_requests", "chat_channels", "order_snapshots"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/order_frames.parquet").repartitionByRange(4, "seq").write.parquet(f"{folder}/order_frames.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS)
def test_small_files_share_a_batch(spark, tables, job):
    commits = f"{shared_dir(spark).removeprefix('file:')}/deskflow-output/{job}-*/**/checkpoint/commits/*"
    before = set(glob.glob(commits, recursive=True))
    assert JOBS[job](spark, tables).count() > 0
    batches = set(glob.glob(commits, recursive=True)) - before
    assert {path.split("/")[-1] for path in batches} == {"0"}
