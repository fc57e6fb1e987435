"""Forecasts, open orders, market share and restated weeks, on made-up rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from statistics import median

from test_fill_audits import NOON, PAGES, at, fill

from deskflow.operators import pnl as P
from deskflow.operators import pressure as S
from deskflow.operators import progress as PR
from deskflow.operators.feed import SEQ_RANGE
from deskflow.plans import monitor_jobs, pressure_jobs
from support import assert_same_rows, duck, norm, rows_of, sql_rows

ENTRIES = ("seq bigint, pos int, received_at timestamp, order_id string, status string, symbol string, order_qty string, cum_qty string, "
           "leaves_qty string, avg_px string, side string, submittime string, transacttime string")
CHARTS = "request_id bigint, asset string, fetched_at timestamp, prices array<array<double>>, total_volumes array<array<double>>"
DAY = 1440


def entry(seq, minutes, order, cum, size="100", status="PartiallyFilled", symbol="ABC-USD", side="Buy", submitted=None, price="1"):
    return (seq, 1, at(minutes), order, status, symbol, size, cum, "0", price, side, submitted, None)


def chart(number, asset, fetched, *days):
    """A chart with one point per (days before noon, price, volume in dollars)."""
    points = [(float((NOON - dt.timedelta(days=before)).timestamp() * 1000), price, volume) for before, price, volume in days]
    return (number, asset, at(fetched), [[t, p] for t, p, _ in points], [[t, v] for t, _, v in points])


def test_forecast_learns_how_orders_slow_down(spark):
    # Earlier orders need 10 minutes for their first half and 30 for the second.
    earlier = [entry(10 * i + k, -5000 + 100 * i + minutes, f"e{i}", cum) for i in range(8)
               for k, (minutes, cum) in enumerate([(0, "0"), (10, "50"), (40, "100")])]
    later = [entry(900, 0, "n", None), entry(901, 5, "n", "50"), entry(902, 6, "n", "50"), entry(903, 7, "n", "40"), entry(904, 8, "n", "x"),
             entry(905, 30, "n", "75"), entry(906, 31, "n", "80", status="Canceled"), entry(907, 32, "n", "90"), entry(908, 33, "tiny", "1", size="9" * 30),
             entry(909, 40, "tiny", "2", size="9" * 30)]
    rows = PR.completion_forecast(spark.createDataFrame(earlier + later, ENTRIES), NOON).collect()
    found = {r.seq: r.expected_at for r in rows}
    assert set(found) == {901, 905, 908, 909}
    assert found[901] == at(20).replace(tzinfo=None) and found[905] == at(48).replace(tzinfo=None)
    assert found[909].year == 9999
    assert PR.completion_forecast(spark.createDataFrame([], ENTRIES), NOON).count() == 0
    alone = PR.completion_forecast(spark.createDataFrame(later[:2], ENTRIES), NOON).collect()
    assert [r.expected_at for r in alone] == [at(10).replace(tzinfo=None)]


def test_highest_before_crosses_ranges(spark):
    rng = random.Random(3)
    rows = [(seq, 1, rng.choice("ab"), float(rng.randrange(50))) for seq in rng.sample(range(5 * SEQ_RANGE), 300)]
    found = PR.with_highest_before(spark.createDataFrame(rows, "seq bigint, pos int, order_id string, cum_qty double"), "cum_qty").collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.highest_cum_qty == max((cum for seq, _, order, cum in rows if order == r.order_id and seq < r.seq), default=None)


def test_forecast_beats_a_straight_line(spark, data_root):
    folder = f"{data_root}/sf0.1"
    forecast = monitor_jobs.completion_forecast_job(spark, folder)
    entries = PR.readable_entries(monitor_jobs.decode_order_messages_job(spark, folder))
    orders = entries.groupBy("order_id").agg(PR._first("received_at", "true").alias("first"), PR._first("received_at", "fill_pct >= 100").alias("full"))
    rows = forecast.join(orders.where("full IS NOT NULL"), "order_id").collect()
    line = [r.received_at + (r.received_at - r.first) * ((100 - r.fill_pct) / r.fill_pct) for r in rows]
    assert len(rows) > 100
    assert median(abs(r.expected_at - r.full) for r in rows) < median(abs(guess - r.full) for guess, r in zip(line, rows)) / 2


def test_open_orders_against_market_volume(spark):
    entries = [
        entry(1, 0, "a", "10", symbol=" ", side=None), entry(2, 1, "a", "30", symbol="abc -USD"), entry(3, 2, "a", "20", size="90", side="Sell"),
        entry(4, 0, "b", "0", symbol=None, side=" "), entry(5, 0, "full", "100"), entry(6, 1, "full", "1"), entry(7, 0, "over", "5", size="4", status="New"),
        entry(8, 0, "done", "1", status="Canceled"), entry(9, 0, "c", "1", symbol="ABC", side="Buy"), entry(10, 1, "c", "100", price="x"), entry(11, 0, "d", "0", symbol="NIL-USD"),
    ]
    charts = [chart(1, "ABC", 0, (0, 1.0, 9e9)), chart(2, " abc", 5, (0, 2.0, 600.0), (29, 1.0, 300.0), (30, 1.0, 5e5)), chart(3, "NIL", 0, (40, 1.0, 1.0))]
    rows = PR.open_order_load(spark.createDataFrame(entries, ENTRIES), spark.createDataFrame(charts, CHARTS)).collect()
    assert sorted(tuple(r) for r in rows) == [("(unknown)", "(unknown)", 1, 100.0, None, None), ("ABC", "Buy", 2, 159.0, 20.0, 7.95), ("NIL", "Buy", 1, 100.0, 0.0, None)]


def test_each_order_counts_once_in_the_market_share(spark):
    pages = [
        (1, "a", 1, None, "", 200, at(0), [fill("3"), fill("2", symbol=" abc -EUR"), fill("x"), fill("4", symbol="-USD"), fill("-1"), fill("1", time="n/a")]),
        (2, "a", 1, None, "c2", 200, at(9), [fill("50")]),  # cut short, though later
        (3, "a", 1, None, "", 200, at(-9), [fill("60")]),
        (2, "b", 1, None, "", 200, at(0), [fill("5", side="Sell")]), (2, "b", 1, None, "", 200, at(0), [fill("5", side="Sell")]),
        (4, "c", 1, None, None, 500, at(0), None), (4, "d", 1, None, "", 200, at(0), [fill("7", symbol="XYZ-USD")]),
    ]
    charts = [chart(1, "abc", DAY, (0, 2.0, 80.0)), chart(2, "ABC", 2 * DAY, (0, 2.0, 40.0)), chart(3, "ABC", 3 * DAY, (0, 0.0, 40.0)), chart(4, "XYZ", 60, (0, 1.0, 5.0))]
    rows = S.desk_market_share(spark.createDataFrame(pages, PAGES), spark.createDataFrame(charts, CHARTS)).collect()
    day = dt.date(2025, 3, 14)
    assert sorted(tuple(r) for r in rows) == [("ABC", day, 2, 10.0, 20.0, 0.5), ("XYZ", day, 1, 7.0, None, None)]


def test_market_share_matches_reference_sql(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(rows_of(pressure_jobs.desk_market_share_job(spark, tables)), sql_rows(duck(tables), pressure_jobs.DESK_MARKET_SHARE_SQL))


def test_restated_weeks_count_surplus_trades(spark):
    schema = "order_id bigint, client_name string, booking_date date, token string, pnl_usd decimal(28,8), volume_usd decimal(28,8)"
    ledger = lambda *rows: spark.createDataFrame([(i, None, dt.date(2025, 8, day), "T", pnl and Decimal(pnl), Decimal(10)) for i, day, pnl in rows], schema)
    before = ledger((1, 1, 5), (1, 1, 5), (2, 2, None), (3, 8, 4), (4, 9, 1), (5, 20, None))
    now = ledger((5, 20, None), (1, 1, 5), (1, 1, 5), (1, 1, 5), (2, 2, None), (3, 8, 6), (4, 9, 1))
    found = [norm(tuple(r)) for r in P.report_restatements(before, now, P.changed_trades(before, now)).orderBy("cutoff").collect()]
    assert found == [(dt.date(2025, 8, 1), 1, 0, 10.0, 15.0, 20.0, 30.0), (dt.date(2025, 8, 8), 1, 1, 4.0, 6.0, 20.0, 20.0)]
    assert P.report_restatements(now, now, P.changed_trades(now, now)).count() == 0
