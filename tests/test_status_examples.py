"""Polled order status and its texts, the printed sell-pressure table and ledger cells, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from deskflow.functions.dates import parse_booking_date
from deskflow.functions.text import parse_integer_id
from deskflow.operators.pressure import format_metric
from deskflow.operators.snapshots import execution_report_line, order_snapshot_scan, order_status

SNAPSHOTS = ("snapshot_id bigint, order_id string, request_id bigint, polled_at timestamp, http_status int, "
             "data array<struct<OrderID: string, Symbol: string, OrdStatus: string, CumQty: string, OrderQty: string, LeavesQty: string, "
             "AvgPx: string, AvgPxAllIn: string, Markets: array<struct<Market: string, CumQty: string>>>>")

# Invented venue responses: the status of one order per poll.
DATA = [
    ("o", "ABC-USD", "PartiallyFilled", "12340", "17628.6", "5288.6", "10.5", "10.55", [("m1", "12340"), ("m2", "0"), ("m3", None)]),
    ("o", None, "DoneForDay", "0.5", "2", None, "1234.5", None, None),
    ("o", "XYZ-EUR", None, None, "0", None, None, None, []),
    ("o", "ABC-USD", "New", "abc", "1", "1", "1", "1", None),
    ("o", "ABC-USD", "New", "1", "1", "1", "1", "1", [("m1", "1"), ("m2", "?")]),
]


def statuses(spark):
    now = dt.datetime(2025, 1, 1)
    rows = [(i, "o", None, now, 200, [d]) for i, d in enumerate(DATA, 1)] + [(8, "o", None, now, 500, None), (9, "o", None, now, 200, [])]
    return order_status(order_snapshot_scan(spark.createDataFrame(rows, SNAPSHOTS)))


def test_order_status_values(spark):
    assert [tuple(r) for r in statuses(spark).orderBy("snapshot_id").collect()] == [
        (1, "o", "ABC-USD", "PartiallyFilled", 12340.0, 17628.6, 5288.6, 10.5, 10.55, 70.0, 1, False),
        (2, "o", "UNKNOWN", "DoneForDay", 0.5, 2.0, 0.0, 1234.5, 1234.5, 25.0, 0, True),
        (3, "o", "XYZ-EUR", "Unknown", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, False)]


def test_execution_report_lines(spark):
    assert [r.line for r in execution_report_line(statuses(spark)).orderBy("snapshot_id").collect()] == [
        "📊 ~12.3K ABC filled (70.0%) at average net price of $10.5500",
        "✅ 0.50 UNKNOWN filled (100%) at final average net price of $1234.50",
        "📊 ~0.00 XYZ filled (0.0%) at average net price of $0.000000"]


def test_printed_sell_pressure(spark):
    row = spark.createDataFrame([(1, dt.date(2025, 2, 3), 1234.5, 2000000.0, 0.125, 0.3)],
                                "request_id bigint, trading_date date, quantity double, volume_30d double, avg_daily_sell double, sell_pressure double")
    assert tuple(format_metric(row).first()) == (1, dt.date(2025, 2, 3), "03/02/2025", "1,234.50", "2,000,000.00", "0.12", "30.000%")


def test_ledger_ids_and_dates(spark):
    ids = {"-5": -5, " 104233.0 ": 104233, "+7": 7, "1.5": None, "x": None, "--1": None, "": None}
    rows = spark.createDataFrame([(t,) for t in ids], "t string").select("t", parse_integer_id("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == ids
    dates = {"1-Aug-2025": dt.date(2025, 8, 1), "1-Aug-2025\n": None, "31-SEP-2025": None, "01-aug-2025": dt.date(2025, 8, 1)}
    rows = spark.createDataFrame([(t,) for t in dates], "t string").select("t", parse_booking_date("t").alias("d")).collect()
    assert {r.t: r.d for r in rows} == dates
