"""Polled order status: landed venue responses to typed status and report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.formats import format_price_sql, format_quantity_sql, round_half_even_sql, short_decimal_sql
from deskflow.functions.orders import base_asset_sql, fill_pct_sql, filled_market_count, is_complete_status
from deskflow.functions.text import expr, number_or_zero_sql, numbers_readable, numbers_readable_sql, parse_number_sql

SCAN_COLUMNS = ["snapshot_id", "order_id", "request_id", "polled_at", "symbol", "ord_status", "cum_qty",
                "order_qty", "leaves_qty", "avg_px", "avg_px_all_in", "markets"]

STATUS_COLUMNS = ["snapshot_id", "order_id", "symbol", "status", "cum_qty", "order_qty", "leaves_qty", "avg_px",
                  "avg_px_all_in", "fill_pct", "market_count", "is_complete"]


def order_snapshot_scan(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first order of each successful, non-empty response, fields as landed text."""
    ok = snapshots.where((F.col("http_status") == 200) & (F.size("data") >= 1))
    first = F.get(F.col("data"), 0)
    return ok.select(
        *keep, "snapshot_id", "order_id", "request_id", "polled_at",
        first["Symbol"].alias("symbol"), first["OrdStatus"].alias("ord_status"),
        first["CumQty"].alias("cum_qty"), first["OrderQty"].alias("order_qty"),
        first["LeavesQty"].alias("leaves_qty"), first["AvgPx"].alias("avg_px"),
        first["AvgPxAllIn"].alias("avg_px_all_in"), first["Markets"].alias("markets"),
    )


def fill_pct_raw(cum_qty: str = "cum_qty", order_qty: str = "order_qty") -> Column:
    """cum / qty * 100 when qty > 0, else 0; not capped."""
    return expr(fill_pct_sql(cum_qty, order_qty))


def order_status(scan: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed status of each polled order, with defaults, net price and completeness.

    Missing numbers are 0; a number that is present but unreadable, also in the
    market list, drops the row, which then counts as unfetchable.
    """
    readable = scan.where(numbers_readable("cum_qty", "order_qty", "leaves_qty", "avg_px", "avg_px_all_in")
                          & expr(f"coalesce(forall(markets, m -> {numbers_readable_sql('m.CumQty')}), true)"))
    typed = readable.select(
        *keep, "snapshot_id", "order_id",
        expr("coalesce(symbol, 'UNKNOWN')").alias("symbol"),
        expr("coalesce(ord_status, 'Unknown')").alias("status"),
        *[expr(number_or_zero_sql(c)).alias(c) for c in ("cum_qty", "order_qty", "leaves_qty", "avg_px")],
        expr(f"coalesce({parse_number_sql('avg_px_all_in')}, {number_or_zero_sql('avg_px')})").alias("avg_px_all_in"),
        filled_market_count("markets").alias("market_count"),
    )
    return typed.select(
        *keep, "snapshot_id", "order_id", "symbol", "status", "cum_qty", "order_qty", "leaves_qty", "avg_px",
        "avg_px_all_in", expr(round_half_even_sql(f"({fill_pct_sql('cum_qty', 'order_qty')})", 2)).alias("fill_pct"),
        "market_count", is_complete_status("status").alias("is_complete"))


def execution_report_line(status: DataFrame, keep: tuple[str, ...] = ("snapshot_id",)) -> DataFrame:
    """One status line per polled order with the net average price."""
    return status.select(*keep, report_line_column().alias("line"))


def report_line_column() -> Column:
    """The status line of an ``order_status`` row.

    Complete orders say 100% even when partly filled; open ones show '~' and
    the fill in its shortest decimal form.
    """
    qty = format_quantity_sql("cum_qty")
    asset = base_asset_sql("symbol")
    price = format_price_sql("avg_px_all_in")
    done = f"concat('✅ ', {qty}, ' ', {asset}, ' filled (100%) at final average net price of $', {price})"
    open_ = (f"concat('📊 ~', {qty}, ' ', {asset}, ' filled (', {short_decimal_sql('fill_pct')}, "
             f"'%) at average net price of $', {price})")
    return expr(f"CASE WHEN is_complete THEN {done} ELSE {open_} END")
