"""Order status helpers shared by the snapshot reports and the live feed.

Arguments are SQL expressions, usually column names.
"""

from __future__ import annotations

from pyspark.sql import Column

from deskflow.functions.text import expr, parse_number_sql, sql_string

# Statuses after which a polled order counts as complete.
COMPLETE_STATUSES = ("Filled", "DoneForDay")

# Glyph shown before each order status in alerts; any other status gets the default.
STATUS_GLYPHS = {
    "New": "🆕",
    "PartiallyFilled": "🔄",
    "Filled": "✅",
    "Canceled": "❌",
    "Rejected": "🚫",
    "PendingCancel": "⏳",
    "PendingNew": "⏳",
}
DEFAULT_GLYPH = "📊"


def status_glyph_sql(status: str) -> str:
    branches = " ".join(f"WHEN {sql_string(k)} THEN {sql_string(v)}" for k, v in STATUS_GLYPHS.items())
    return f"CASE {status} {branches} ELSE {sql_string(DEFAULT_GLYPH)} END"


def status_glyph(status: str) -> Column:
    """Glyph for an order status, matched exactly; others get the default."""
    return expr(status_glyph_sql(status))


def base_asset_sql(symbol: str) -> str:
    return f"substring_index({symbol}, '-', 1)"


def base_asset(symbol: str) -> Column:
    """Text before the first '-', or the whole symbol."""
    return expr(base_asset_sql(symbol))


def fill_pct_sql(cum_qty: str, order_qty: str) -> str:
    return f"CASE WHEN {order_qty} > 0 THEN {cum_qty} / {order_qty} * 100 ELSE 0.0D END"


def fill_pct(cum_qty: str, order_qty: str) -> Column:
    """cum / qty * 100 when qty > 0, else 0; not capped, not rounded."""
    return expr(fill_pct_sql(cum_qty, order_qty))


def is_complete_status_sql(status: str, statuses=COMPLETE_STATUSES) -> str:
    listed = ", ".join(sql_string(s) for s in statuses)
    return f"coalesce({status} IN ({listed}), false)"


def is_complete_status(status: str, statuses=COMPLETE_STATUSES) -> Column:
    """True when the status is one of the terminal statuses (exact case)."""
    return expr(is_complete_status_sql(status, statuses))


def filled_market_count_sql(markets: str) -> str:
    cum = parse_number_sql("m.CumQty")
    return (f"CASE WHEN {markets} IS NULL THEN 0 "
            f"ELSE size(filter({markets}, m -> coalesce({cum}, 0.0D) > 0)) END")


def filled_market_count(markets: str) -> Column:
    """Venues in a market list whose CumQty, read as a number, is above 0."""
    return expr(f"CAST({filled_market_count_sql(markets)} AS INT)")
