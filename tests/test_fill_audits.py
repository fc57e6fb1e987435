"""Fetched against reported quantity, and fill prices against the market's, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from deskflow.operators import pressure as S

NOON = dt.datetime(2025, 3, 14, 12, tzinfo=dt.timezone.utc)
PAGES = ("request_id bigint, order_id string, page_no int, cursor string, next string, http_status int, fetched_at timestamp, data array<struct<"
         "ExecID: string, Timestamp: string, TransactTime: string, Symbol: string, Side: string, Quantity: string, Price: string, Market: string>>")


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def fill(quantity, price="10", side="Buy", symbol="ABC-USD", time="2025-03-14T09:00:00"):
    return ("e", time, None, symbol, side, quantity, price, "m")


def test_coverage_of_fetched_orders(spark):
    pages = spark.createDataFrame([
        (1, "a", 1, None, "c2", 200, at(0), [fill("3"), fill("2", time="n/a"), fill("abc")]),
        (1, "a", 1, None, "c2", 200, at(0), [fill("3"), fill("2", time="n/a"), fill("abc")]),  # delivered twice
        (1, "a", 2, "c2", "c3", 503, at(1), None),
        (2, "a", 1, None, "", 200, at(-2000), [fill("4")]),
        (3, "b", 1, None, None, 500, at(0), None),
        (4, "unseen", 1, None, "", 200, at(0), []),
    ], PAGES)
    entries = spark.createDataFrame([
        ("a", at(-3000), "4"), ("a", at(-1900), "8"), ("a", at(-1), "10"), ("a", at(0.5), "6"), ("a", at(0.6), "NaN"), ("a", at(1), " 20 "),
        ("a", at(1.1), "50"), ("b", at(-5), "0"), ("A", at(-5), "99"), ("unseen", at(5), "1"), ("b", at(-4), None),
    ], "order_id string, received_at timestamp, cum_qty string")
    rows = {(r.request_id, r.order_id): (r.fetched_at.astimezone(dt.timezone.utc), r.executed_quantity, r.reported_quantity, r.coverage, r.truncated)
            for r in S.fill_reconciliation(pages, entries).collect()}
    assert rows == {(1, "a"): (at(1), 5.0, 20.0, 0.25, True), (2, "a"): (at(-2000), 4.0, 4.0, 1.0, False),
                    (3, "b"): (at(0), 0.0, 0.0, None, True), (4, "unseen"): (at(0), 0.0, None, None, False)}


def test_fill_prices_against_the_market(spark):
    noon = int(NOON.timestamp() * 1000)
    day = 86_400_000
    charts = spark.createDataFrame([(1, "abc", "USD", [[float(noon - day), 0.0], [float(noon - 5), 7.0], [float(noon), 8.0]], [[0.0, 1.0]])],
                                   "request_id bigint, asset string, vs_currency string, prices array<array<double>>, total_volumes array<array<double>>")
    fills = [fill("1", "9"), fill("3", "11"), fill("2", "8", "Sell"), fill("5", "9", "buy"), fill("5", "9", symbol="ABC-EUR"), fill("0"), fill("1", "-2"),
             fill("1", "x"), fill("1", time="n/a"), fill("1", "4", time="2025-03-13T01:00:00"), fill("1", "4", time="2025-03-10T01:00:00")]
    pages = spark.createDataFrame([(1, "a", 1, None, "", 200, NOON, fills), (2, "a", 1, None, "", 200, NOON, fills)], PAGES)
    executions = S.normalize_executions(S.union_executions(pages, extra=("Price", "Side", "Symbol")), keep=("price", "side", "symbol"))
    rows = sorted(tuple(r)[1:] for r in S.execution_vs_market(executions, charts).collect())
    assert rows == [(dt.date(2025, 3, 10), "Buy", 1.0, 4.0, None, None), (dt.date(2025, 3, 13), "Buy", 1.0, 4.0, None, None),
                    (dt.date(2025, 3, 14), "Buy", 4.0, 10.5, 8.0, 31.25), (dt.date(2025, 3, 14), "Sell", 2.0, 8.0, 8.0, 0.0)]
