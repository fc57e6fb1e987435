"""Ledger cleaning: raw P&L sheet rows to typed trades, and generic sheet summaries.

The raw ledger is one row per spreadsheet row with every cell as text. The
clean ledger keeps one row per usable sheet row; nothing is deduplicated,
because the desk books copies and re-bookings on purpose.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import date_sql, parse_booking_date
from deskflow.functions.text import (
    blank_to_null,
    expr,
    has_text,
    parse_amount,
    parse_integer_id,
)

# Columns of the clean ledger, in order.
LEDGER_COLUMNS = ["order_id", "client_name", "booking_date", "token", "pnl_usd", "volume_usd"]

# The desk's standing exclusion: an order left out of the scorecard and the
# client totals but kept in the charts.
DEFAULT_EXCLUDED_ORDERS = (6315,)


def drop_blank_rows(raw: DataFrame) -> DataFrame:
    """Keep sheet rows whose order id, P&L and revenue all hold some text."""
    return raw.where(has_text("order_id") & has_text("total_pnl_usd") & has_text("revenue_usd"))


def select_ledger_columns(raw: DataFrame, extra: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The six ledger columns, typed: id, trimmed name and token, date and amounts.

    A bad id or date becomes null here; a bad amount becomes null and stays.
    ``extra`` names further sheet columns to carry along, trimmed (blank is null);
    ``keep`` names columns to carry as they are.
    """
    return raw.select(
        *keep,
        *[blank_to_null(c).alias(c) for c in extra],
        parse_integer_id("order_id").alias("order_id"),
        blank_to_null("client_name").alias("client_name"),
        parse_booking_date("booking_date").alias("booking_date"),
        blank_to_null("client_leg_1").alias("token"),
        parse_amount("total_pnl_usd").alias("pnl_usd"),
        parse_amount("revenue_usd").alias("volume_usd"),
    )


def as_of(ledger: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Trades booked on or before the cutoff."""
    return ledger.where(expr(f"booking_date <= {date_sql(cutoff)}"))


def clean_ledger(raw: DataFrame, cutoff: str | dt.date | None = None, extra: Sequence[str] = (),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Typed trades from raw sheet rows, as of an optional cutoff date.

    Blank rows and rows with an unreadable id or date are dropped; repeated rows
    and repeated order ids are all kept. ``extra`` and ``keep`` columns ride along.
    """
    ledger = (select_ledger_columns(drop_blank_rows(raw), extra, keep)
              .where(F.col("order_id").isNotNull() & F.col("booking_date").isNotNull()))
    return ledger if cutoff is None else as_of(ledger, cutoff)


def exclude_orders(ledger: DataFrame, ids: Iterable[int] | DataFrame = DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """Remove listed order ids; a DataFrame of ids (column ``order_id``) is anti-joined."""
    if isinstance(ids, DataFrame):
        return ledger.join(ids.select("order_id").distinct(), "order_id", "left_anti")
    ids = [int(i) for i in ids]
    if not ids:
        return ledger
    return ledger.where(~F.col("order_id").isin(ids))


def period_flag_sql(cutoff: str | dt.date) -> dict[str, str]:
    """SQL of the four reporting-period flags of a cutoff, never null.

    The cutoff is a date or the name of a date column.
    """
    c = date_sql(cutoff)
    in_year = f"year(booking_date) = year({c}) AND booking_date <= {c}"
    return {
        "in_ytd": f"coalesce({in_year}, false)",
        "in_mtd": f"coalesce({in_year} AND month(booking_date) = month({c}), false)",
        "in_week": f"coalesce(booking_date BETWEEN date_sub({c}, 6) AND {c}, false)",
        "in_prev_week": f"coalesce(booking_date BETWEEN date_sub({c}, 13) AND date_sub({c}, 7), false)",
    }


def period_flag_columns(cutoff: str | dt.date) -> dict[str, Column]:
    """The four reporting-period flags of a cutoff as Columns."""
    return {k: expr(v) for k, v in period_flag_sql(cutoff).items()}


def period_flags(ledger: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """Each trade with its year-to-date, month-to-date, week and previous-week flags."""
    flags = period_flag_columns(cutoff)
    return ledger.select("order_id", "booking_date", "pnl_usd", "volume_usd",
                         *[v.alias(k) for k, v in flags.items()])


def volume_pnl_ratio(ledger: DataFrame) -> DataFrame:
    """Volume divided by P&L per trade; null when either is null or P&L is 0."""
    pnl = F.col("pnl_usd").cast("double")
    ratio = F.when(F.col("pnl_usd") != 0, F.col("volume_usd").cast("double") / pnl)
    return ledger.select("order_id", "booking_date", "pnl_usd", "volume_usd", ratio.alias("ratio"))


def daily_records(raw: DataFrame) -> DataFrame:
    """One (date, pnl, revenue, costs) record per sheet row, with no filtering.

    The date prints as yyyy-MM-dd, or as '' when it cannot be read.
    """
    date = parse_booking_date("booking_date")
    return raw.select(
        F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit("")).alias("date"),
        parse_amount("total_pnl_usd").alias("pnl"),
        parse_amount("revenue_usd").alias("revenue"),
        parse_amount("costs_usd").alias("costs"),
    )


def ledger_summary(records: DataFrame) -> DataFrame:
    """One row: total and mean P&L, total revenue and costs, and the row count."""
    zero = F.lit(0).cast("decimal(38,8)")
    return records.agg(
        F.coalesce(F.sum("pnl"), zero).cast("decimal(38,8)").alias("total_pnl"),
        F.coalesce(F.sum("revenue"), zero).cast("decimal(38,8)").alias("total_revenue"),
        F.coalesce(F.sum("costs"), zero).cast("decimal(38,8)").alias("total_costs"),
        F.avg(F.col("pnl").cast("double")).alias("daily_average"),
        F.count(F.lit(1)).cast("bigint").alias("total_days"),
    )


def category_column(columns: Iterable[str]) -> str | None:
    """The first column whose name contains 'category' or 'type', in any case."""
    for name in columns:
        low = name.lower()
        if "category" in low or "type" in low:
            return name
    return None


def category_totals(raw: DataFrame, category: str | None = None) -> DataFrame:
    """P&L per value of the sheet's category column, exactly as written."""
    category = category or category_column(raw.columns)
    if category is None:
        raise ValueError("the sheet has no category or type column")
    zero = F.lit(0).cast("decimal(38,8)")
    return (raw.where(F.col(category).isNotNull())
            .groupBy(F.col(category).alias("category"))
            .agg(F.coalesce(F.sum(parse_amount("total_pnl_usd")), zero).cast("decimal(38,8)").alias("pnl")))


def distinct_amount_texts(raw: DataFrame, columns=("total_pnl_usd", "revenue_usd")) -> DataFrame:
    """Every distinct non-null amount text of the given columns, parsed."""
    texts = None
    for c in columns:
        part = raw.select(F.col(c).alias("raw"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.where(F.col("raw").isNotNull()).distinct()
    return texts.select("raw", parse_amount("raw").alias("amount"))


def ledger_quarantine(raw: DataFrame) -> DataFrame:
    """Sheet rows with faults, each with its ``problems`` and whether the clean ledger drops it.

    Rows that are blank in every column are spacers, not faults. An amount that is
    present but unreadable is a fault that keeps its row.
    """
    problems = F.array_compact(F.array(
        F.when(parse_integer_id("order_id").isNull(), "order_id"),
        F.when(parse_booking_date("booking_date").isNull(), "booking_date"),
        F.when(parse_amount("total_pnl_usd").isNull(), "pnl"),
        F.when(parse_amount("revenue_usd").isNull(), "volume")))
    blank_amount = ~has_text("total_pnl_usd") | ~has_text("revenue_usd")
    dropped = F.array_contains("problems", "order_id") | F.array_contains("problems", "booking_date") | blank_amount
    filled = F.exists(F.array(*[has_text(c) for c in raw.columns]), lambda has: has)
    return (raw.where(filled).withColumn("problems", problems).where(F.size("problems") > 0)
            .select("order_id", "client_name", "booking_date", "total_pnl_usd", "revenue_usd", "problems", dropped.alias("dropped")))


def repeated_bookings(raw: DataFrame) -> DataFrame:
    """Orders with more than one usable sheet row, and what rows that only repeat another add.

    Equal rows are counted first, so an order copied many times reaches its group as one row per task.
    """
    cells = [F.col(c).alias(f"cell_{i}") for i, c in enumerate(raw.columns)]
    usable = clean_ledger(raw.select("*", F.struct(*cells).alias("landed")), keep=("landed",))
    amounts = ("pnl_usd", "volume_usd")
    distinct = usable.groupBy("landed", "order_id").agg(
        F.count("*").alias("n"), *[F.sum(a).alias(a) for a in amounts], *[F.first(a).alias(f"one_{a}") for a in amounts])
    total = lambda sql: expr(f"cast(coalesce(sum({sql}), 0) as decimal(38,8))")
    return (distinct.groupBy("order_id")
            .agg(F.sum("n").alias("bookings"), F.sum(F.col("n") - 1).alias("copies"), *[total(a).alias(a) for a in amounts],
                 *[total(f"{a} - one_{a}").alias(f"copied_{a}") for a in amounts])
            .where("bookings > 1"))


def quiet_clients(ledger: DataFrame, cutoff: str | dt.date) -> DataFrame:
    """One row per client with how long it has been silent, and whether that is longer than ever before.

    Names that differ only in case are one client, shown in its most frequent spelling.
    Trades are added up per client and date first, so a client with a large share of the
    ledger is a row per calendar day afterwards.
    """
    trades = as_of(ledger, cutoff).where("client_name IS NOT NULL").withColumn("client", F.lower("client_name"))
    spelling = (trades.groupBy("client", "client_name").agg(F.count("*").alias("n"))
                .groupBy("client").agg(F.min(F.struct(-F.col("n"), F.col("client_name").alias("client_name")))["client_name"].alias("client_name")))
    client = Window.partitionBy("client")
    days = (trades.groupBy("client", "booking_date").agg(F.sum("pnl_usd").alias("pnl"))
            .select("*", F.max("booking_date").over(client).alias("last_trade"),
                    F.date_diff("booking_date", F.lag("booking_date").over(client.orderBy("booking_date"))).alias("gap")))
    silent = F.date_diff(expr(date_sql(cutoff)), F.col("last_trade"))
    return (days.groupBy("client", "last_trade")
            .agg(F.max("gap").alias("longest_gap"),
                 F.sum(F.when(F.col("booking_date") >= F.date_sub("last_trade", 364), F.col("pnl"))).alias("pnl"))
            .join(spelling, "client")
            .select("client_name", "last_trade", silent.alias("days_silent"), "longest_gap",
                    F.coalesce(silent > F.col("longest_gap"), F.lit(False)).alias("quiet"),
                    F.coalesce("pnl", F.lit(0)).cast("decimal(38,8)").alias("year_pnl")))
