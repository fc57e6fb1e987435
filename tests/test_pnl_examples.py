"""Weekly P&L on a small hand-made ledger whose results were worked out by hand.

The cutoff is Friday 2025-08-01 (day 213); order 6315 is the standing exclusion.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskflow.operators import ledger as L
from deskflow.operators import pnl as P
from deskflow.plans.weekly_report import summary_text, period_labels

CUTOFF = dt.date(2025, 8, 1)
COLUMNS = ["order_id", "client_name", "booking_date", "client_leg_1", "client_leg_2", "side", "quantity", "price",
           "total_pnl_usd", "revenue_usd", "costs_usd", "trade_type", "trader", "notes"]

# Invented sheet rows: padding, commas, a one-digit day, a previous-year row, a
# null P&L that keeps its row, and rows that must be dropped.
SHEET = [
    ("1", " Alpha Fund ", "01-Aug-2025", "BTC", "1,000.00", "100,000"),
    ("2", "Alpha Labs", "26-Jul-2025", "ETH", "500", "50,000"),
    ("3", "Beta Ltd", "28-Jul-2025", "SOL", "20", "10,000"),
    ("4", "Beta Ltd", "25-Jul-2025", "BTC", "-400", "40,000"),
    ("5", "Gamma", "1-Jan-2025", "BTC", "1,010", "8,000"),
    ("6", "Gamma", "31-Dec-2024", "BTC", "999", "999"),
    ("6315", "Delta", "30-Jul-2025", "BTC", "480", "20,000"),
    ("8", "Gamma", "29-Jul-2025", "ETH", "#REF!", "5,000"),
    ("9", "Gamma", "02-Aug-2025", "BTC", "1", "1"),
    ("x", "Gamma", "30-Jul-2025", "BTC", "1", "1"),
    ("11", "Gamma", "2025-07-30", "BTC", "1", "1"),
    ("12", "Gamma", "30-Jul-2025", "BTC", "", "1"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(o, c, d, t, "USD", "Buy", "1", "1", p, v, "0", "Spot", "TR01", None) for o, c, d, t, p, v in SHEET]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


@pytest.fixture(scope="module")
def ledger(raw):
    return L.clean_ledger(raw, CUTOFF).cache()


def D(x) -> Decimal:
    return Decimal(str(x))


def test_clean_keeps_first_eight_rows(ledger):
    rows = ledger.orderBy("order_id").collect()
    assert [r.order_id for r in rows] == [1, 2, 3, 4, 5, 6, 8, 6315]
    first = ledger.where("order_id = 1").first()
    assert first.client_name == "Alpha Fund"
    assert first.booking_date == CUTOFF
    assert first.pnl_usd == D("1000")
    assert ledger.where("order_id = 8").first().pnl_usd is None


def test_period_totals(ledger):
    t = P.period_totals(L.exclude_orders(ledger), CUTOFF).first()
    assert (t.ytd_pnl, t.ytd_volume) == (D(2130), D(213000))
    assert (t.mtd_pnl, t.mtd_volume) == (D(1000), D(100000))
    assert (t.week_pnl, t.week_volume) == (D(1520), D(165000))
    assert (t.prev_week_pnl, t.prev_week_volume) == (D(-400), D(40000))


def test_scorecard_lines_print_as_the_report(ledger):
    lines = P.scorecard_lines(P.pnl_scorecard(ledger, CUTOFF)).orderBy("position").collect()
    assert [r.value for r in lines] == ["$2,130.00", "$1,000.00", "$1,520.00", "-480.00%", "312.50%",
                                        "$165,000.00", "1.00%", "0.92%", "$3,650.00"]
    assert lines[5].label == "Client Volume"


def test_scorecard_from_the_calendar_spine_equals_the_direct_one(spark, ledger):
    cutoffs = spark.createDataFrame([(CUTOFF,), (dt.date(2025, 7, 25),), (dt.date(2025, 1, 3),)], "cutoff date")
    spine = {r.cutoff: r for r in P.scorecards_at(ledger, cutoffs).collect()}
    assert len(spine) == 3
    for c in spine:
        assert tuple(P.pnl_scorecard(ledger, c).first()) == tuple(spine[c]), c


def test_top_clients_share(ledger):
    rows = P.top_clients_share(ledger, CUTOFF).orderBy("rank").collect()
    assert [(r.client_name, round(r.share_pct, 1)) for r in rows] == [
        ("Alpha Fund", 65.8), ("Alpha Labs", 32.9), ("Beta Ltd", 1.3), ("Gamma", 0.0)]


def test_cumulative_pnl_has_no_gap_filling(ledger):
    rows = P.cumulative_pnl(ledger, CUTOFF).orderBy("booking_date").collect()
    assert [(r.booking_date.strftime("%m-%d"), r.cumulative_pnl) for r in rows] == [
        ("01-01", D(1010)), ("07-25", D(610)), ("07-26", D(1110)), ("07-28", D(1130)), ("07-30", D(1610)),
        ("08-01", D(2610))]


def test_weekday_profile_saturday_first(ledger):
    rows = P.weekday_profile(ledger, CUTOFF).orderBy("position").collect()
    assert [r.day_name for r in rows][:2] == ["Saturday", "Sunday"]
    assert [r.pnl for r in rows] == [D(x) for x in (500, 0, 20, 0, 480, 0, 1000)]
    assert [r.volume for r in rows] == [D(x) for x in (50000, 0, 10000, 5000, 20000, 0, 100000)]


def test_top_clients_merge_first_words(ledger):
    rows = P.top_clients(ledger, CUTOFF).orderBy("rank").collect()
    assert [(r.label, r.pnl) for r in rows] == [("Alpha", D(1500)), ("Delta", D(480)), ("Beta", D(20))]


def test_token_shares_fold_small_groups(ledger):
    rows = P.share_breakdown(ledger, CUTOFF).where("grouping = 'token' AND measure = 'pnl'").collect()
    got = sorted((r.label, r.is_other, round(r.share_pct)) for r in rows)
    assert got == [("BTC", False, 74), ("ETH", False, 25), ("Others", True, 1)]


def test_negative_others_is_not_shown(spark):
    ledger = spark.createDataFrame(
        [(1, "A", CUTOFF, "BTC", D(100), D(1)), (2, "B", CUTOFF, "ETH", D(-1), D(1)),
         (3, "C", CUTOFF, "SOL", D(1), D(1))],
        "order_id bigint, client_name string, booking_date date, token string, "
        "pnl_usd decimal(28,8), volume_usd decimal(28,8)")
    rows = P.share_breakdown(ledger, CUTOFF).where("grouping = 'token' AND measure = 'pnl'").collect()
    assert sorted(r.label for r in rows) == ["BTC"]


def test_week_over_week_zero_previous_week(spark):
    totals = spark.createDataFrame([(D(5), D(0), D(0), D(0))],
                                   "week_pnl decimal(38,8), prev_week_pnl decimal(38,8), "
                                   "week_volume decimal(38,8), prev_week_volume decimal(38,8)")
    r = P.week_over_week(totals).first()
    assert r.pnl_change_pct == float("inf")
    assert r.volume_change_pct is None


def test_summary_text(spark, ledger):
    cutoffs = spark.createDataFrame([(CUTOFF,)], "cutoff date")
    scorecards = P.scorecards_at(ledger, cutoffs)
    tagged = ledger.select("*", F.lit(CUTOFF).alias("cutoff"))
    top = P.top_clients_share(tagged, "cutoff", by=["cutoff"])
    text = summary_text(scorecards, top, period_labels(cutoffs)).first().text
    assert text.split("\n")[:5] == ["Attached is the weekly trading summary for 26/7 - 1/8", "Weekly P&L: 1,520.00",
                                    "Weekly Volume: $165,000.00", "Weekly Margin: 0.92%", ""]
    assert text.split("\n")[5:7] == ["Top 5 Clients by P&L:", "• Alpha Fund: 65.8%"]


def test_ledger_summary_counts_every_row(raw):
    s = L.ledger_summary(L.daily_records(raw)).first()
    assert s.total_days == len(SHEET)
    assert s.total_costs == D(0)


def test_export_round_trip_keeps_awkward_names(spark, tmp_path):
    from deskflow.sources.ledger import ledger_export
    # Invented client names with a comma, quotes, accents and a line break.
    rows = [(1, 'Acme, "Quoted" Ltd', CUTOFF, "BTC", D("1.5"), D(2)),
            (1, 'Acme, "Quoted" Ltd', CUTOFF, "BTC", D("1.5"), D(2)),
            (2, None, CUTOFF, None, None, D("0.00000001")), (3, "Zéphyrine\nFund", CUTOFF, "ETH", D(-3), None)]
    ledger = spark.createDataFrame(rows, "order_id bigint, client_name string, booking_date date, token string, "
                                         "pnl_usd decimal(28,8), volume_usd decimal(28,8)")
    back = ledger_export(ledger, str(tmp_path / "export"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ledger.collect()), key=repr)
