"""Sell pressure on a hand-made request, fill pages and market chart (all dates 2025)."""

from __future__ import annotations

import datetime as dt

import pytest

from deskflow.operators import pressure as S

UTC = dt.timezone.utc


def ms(month, day, hour=0):
    return float(dt.datetime(2025, month, day, hour, tzinfo=UTC).timestamp() * 1000)


FILL = "ExecID string, `Timestamp` string, TransactTime string, Symbol string, Side string, Quantity string, " \
       "Price string, Market string"
PAGES = (f"request_id bigint, order_id string, page_no int, cursor string, next string, http_status int, "
         f"fetched_at timestamp, data array<struct<{FILL}>>")


def fill(ts, tt, qty):
    return ("e", ts, tt, "ABC-USD", "Sell", qty, "1", "x")


@pytest.fixture(scope="module")
def inputs(spark):
    requests = spark.createDataFrame(
        [(1, dt.datetime(2025, 9, 16, tzinfo=UTC), "/flr-report", " o1 , o1,", "u", "c")],
        "request_id bigint, requested_at timestamp, command string, text string, user_id string, channel_id string")
    fills = [fill("2025-07-31T10:00:00Z", None, "40"), fill("2025-08-01T03:00:00Z", None, "10"),
             fill("", "2025-08-01T23:30:00-05:00", "15"), fill("garbage", None, "7"),
             fill("2025-09-15T00:00:00Z", None, "5")]
    now = dt.datetime(2025, 9, 16, tzinfo=UTC)
    pages = spark.createDataFrame([(1, "o1", 1, None, None, 200, now, fills),
                                   (1, "o1", 1, None, None, 200, now, fills)], PAGES)
    # Invented chart: a replaced point on 07-31, a zero price and a volume list
    # that ends one point early.
    prices = [[ms(7, 2), 2.0], [ms(7, 3), 2.0], [ms(7, 31), 1.0], [ms(7, 31, 12), 0.5], [ms(8, 2), 0.0],
              [ms(8, 3), 1.0]]
    volumes = [[ms(7, 2), 2000.0], [ms(7, 3), 1200.0], [ms(7, 31), 999.0], [ms(7, 31, 12), 1200.0],
               [ms(8, 2), 500.0]]
    charts = spark.createDataFrame([(1, "abc", "usd", 90, now, prices, volumes)],
                                   "request_id bigint, asset string, vs_currency string, days int, "
                                   "fetched_at timestamp, prices array<array<double>>, "
                                   "total_volumes array<array<double>>")
    return requests, pages, charts


def test_market_daily_volume_last_point_wins(inputs):
    _, _, charts = inputs
    got = {r.market_date.strftime("%m-%d"): r.volume_units
           for r in S.market_daily_volume(S.market_points(charts)).collect()}
    assert got == {"07-02": 1000.0, "07-03": 600.0, "07-31": 2400.0, "08-02": 0.0, "08-03": 0.0}


def test_sell_pressure_rows(inputs):
    requests, pages, charts = inputs
    ids = S.requested_order_ids(requests)
    fills = S.executions_for_orders(S.normalize_executions(S.union_executions(pages)), ids)
    days = S.daily_executed_quantity(fills)
    market = S.market_daily_volume(S.market_points(charts))
    rows = S.sell_pressure(days, market).orderBy("trading_date").collect()
    got = [(r.trading_date.strftime("%m-%d"), r.quantity, r.volume_30d, round(r.avg_daily_sell, 4),
            round(r.sell_pressure, 4)) for r in rows]
    assert got == [("07-31", 40.0, 4000.0, 133.3333, 0.3), ("08-01", 25.0, 3000.0, 100.0, 0.25),
                   ("09-15", 5.0, 0.0, 0.0, 0.0)]
    total = S.total_executed_quantity(requests, fills).first().total_quantity
    assert total == 77.0


def test_repeated_id_counts_once_and_blank_piece_kept(inputs):
    requests, _, _ = inputs
    ids = [(r.pos, r.order_id) for r in S.requested_order_ids(requests).orderBy("pos").collect()]
    assert ids == [(1, "o1"), (2, "o1"), (3, "")]


def test_trading_date_cutoff_hour(inputs, spark):
    _, pages, _ = inputs
    fills = S.normalize_executions(S.union_executions(pages))
    late = fills.where("quantity = 10")
    assert S.with_trading_date(late, 24).first().trading_date == dt.date(2025, 8, 1)
    assert S.with_trading_date(late, 20).first().trading_date == dt.date(2025, 7, 31)


def test_page_walk_stops_on_failure_and_repeated_cursor(spark):
    now = dt.datetime(2025, 1, 1, tzinfo=UTC)
    one = [fill("2025-01-01T00:00:00Z", None, "1")]
    pages = spark.createDataFrame([
        (1, "a", 1, None, "c1", 200, now, one), (1, "a", 2, "c1", "c2", 503, now, None),
        (1, "a", 3, "c2", None, 200, now, one),
        (1, "b", 1, None, "c1", 200, now, one), (1, "b", 2, "c1", "c1", 200, now, one),
        (1, "b", 3, "c1", None, 200, now, one),
        (1, "c", 1, None, "c9", 200, now, one),
        (1, "d", 2, None, None, 200, now, one),
    ], PAGES)
    kept = {(r.order_id, r.page_no): r.truncated for r in S.valid_page_prefix(pages).collect()}
    assert kept == {("a", 1): True, ("b", 1): False, ("b", 2): False, ("c", 1): True}
