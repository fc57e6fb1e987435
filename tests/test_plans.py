"""Physical plans stay on the JVM and never pair rows blindly."""

from __future__ import annotations

import pytest

from deskflow.plans import ledger_jobs, monitor_jobs, pressure_jobs, weekly_report
from deskflow.streaming import digest, metrics

JOBS = {
    "pnl_scorecard": ledger_jobs.pnl_scorecard_job,
    "scorecard_history": ledger_jobs.scorecard_history_job,
    "share_breakdown": ledger_jobs.share_breakdown_job,
    "top_clients_share": ledger_jobs.top_clients_share_job,
    "weekday_profile": ledger_jobs.weekday_profile_job,
    "weekly_summary_text": weekly_report.weekly_summary_text_job,
    "sell_pressure": pressure_jobs.sell_pressure_job,
    "format_metric": pressure_jobs.format_metric_job,
    "poll_watchlist": monitor_jobs.poll_watchlist_job,
    "channel_digest": monitor_jobs.channel_digest_job,
    "watchlist_replay": monitor_jobs.watchlist_replay_job,
    "admit_requests": monitor_jobs.admit_requests_job,
    "order_changes": monitor_jobs.order_changes_job,
    "alert_text": monitor_jobs.alert_text_job,
    "bounded_order_state": monitor_jobs.bounded_order_state_job,
    "scheduled_digest_stream": digest.scheduled_digest_job,
    "feed_metrics_stream": metrics.feed_metrics_job,
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_nested_loop_or_python(spark, sf0001, name):
    plan = plan_of(JOBS[name](spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans {bad}"


def test_snapshot_window_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(monitor_jobs.poll_watchlist_job(spark, sf0001))
    pushed = "PushedFilters: [IsNull(request_id), IsNotNull(polled_at)"
    assert pushed in plan or "GreaterThanOrEqual(polled_at" in plan
