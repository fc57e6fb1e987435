"""Per-trader scorecards and per-venue fills agree with the desk-level results."""

from __future__ import annotations

from collections import defaultdict

import pytest

from deskflow.operators import pnl as P
from deskflow.plans import ledger_jobs, pressure_jobs


def test_trader_scorecards_sum_to_the_desk_scorecard(spark, sf001):
    desk = ledger_jobs.pnl_scorecard_job(spark, sf001).first()
    traders = ledger_jobs.trader_scorecard_job(spark, sf001).collect()
    assert len({t.trader for t in traders}) == len(traders)
    for field in ("ytd_pnl", "mtd_pnl", "week_pnl", "week_volume"):
        assert sum(getattr(t, field) for t in traders) == getattr(desk, field), field


def test_one_trader_equals_the_scorecard_of_its_rows(spark, sf001):
    from deskflow.operators import ledger as L
    ledger = L.clean_ledger(ledger_jobs.raw_ledger(spark, sf001), ledger_jobs.REPORT_CUTOFF, extra=("trader",))
    traders = {t.trader: t for t in P.trader_scorecard(ledger, ledger_jobs.REPORT_CUTOFF).collect()}
    name = sorted(k for k in traders if k != "(unknown)")[0]
    own = P.pnl_scorecard(ledger.where(ledger.trader == name), ledger_jobs.REPORT_CUTOFF).first()
    assert tuple(own) == tuple(traders[name])[1:]


def test_venues_sum_to_daily_quantity(spark, sf001):
    daily = {(r.request_id, r.trading_date): r.quantity
             for r in pressure_jobs.daily_executed_quantity_job(spark, sf001).collect()}
    venues = pressure_jobs.venue_fill_breakdown_job(spark, sf001).collect()
    sums = defaultdict(float)
    shares = defaultdict(float)
    for v in venues:
        sums[(v.request_id, v.trading_date)] += v.quantity
        shares[(v.request_id, v.trading_date)] += v.share_pct
    assert set(sums) == set(daily)
    for key, q in daily.items():
        assert sums[key] == pytest.approx(q, rel=1e-9)
        if q:
            assert shares[key] == pytest.approx(100.0, rel=1e-9)
