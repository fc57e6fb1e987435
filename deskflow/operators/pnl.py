"""Weekly P&L: period totals, the scorecard, and the data behind every chart.

All sums are exact decimals; a sum over no values is 0. Ratios are doubles
computed from those sums. Operators that rank or share within a week accept
``by`` keys (for example a ``cutoff`` column) so that one job can serve many
report weeks at once; the single-week form is the default.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import as_date, date_sql, weekday_position
from deskflow.functions.formats import format_money, format_percent
from deskflow.functions.text import expr, first_word
from deskflow.operators.ledger import DEFAULT_EXCLUDED_ORDERS, LEDGER_COLUMNS, exclude_orders, period_flag_sql

DEC = "decimal(38,8)"
UNKNOWN_LABEL = "(unknown)"
OTHERS_LABEL = "Others"

Cutoff = str | dt.date


def _zero() -> Column:
    return expr(f"CAST(0 AS {DEC})")


def sum_or_zero_sql(c: str) -> str:
    return f"CAST(coalesce(sum({c}), 0) AS {DEC})"


def sum_or_zero(c: str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return expr(sum_or_zero_sql(c))


def _double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def _scan_window(cutoff: Cutoff) -> Column:
    """Rows any period of the cutoff can use: from the earlier of 1 January and c-13, to c."""
    c = date_sql(cutoff)
    return expr(f"booking_date BETWEEN least(make_date(year({c}), 1, 1), date_sub({c}, 13)) AND {c}")


# ----------------------------------------------------------------- scorecard

PERIODS = ("ytd", "mtd", "week", "prev_week")


def period_totals(ledger: DataFrame, cutoff: Cutoff, by: Sequence[str] = ()) -> DataFrame:
    """P&L and volume for year to date, month to date, the week and the previous week.

    One pass and one aggregate; null amounts are skipped per measure.
    """
    flags = period_flag_sql(cutoff)
    aggs = []
    for period in PERIODS:
        flag = flags[f"in_{period}"]
        aggs.append(expr(sum_or_zero_sql(f"CASE WHEN {flag} THEN pnl_usd END")).alias(f"{period}_pnl"))
        aggs.append(expr(sum_or_zero_sql(f"CASE WHEN {flag} THEN volume_usd END")).alias(f"{period}_volume"))
    return ledger.where(_scan_window(cutoff)).groupBy(*by).agg(*aggs)


def margin(pnl: str, volume: str) -> Column:
    """P&L as a fraction of volume; null at zero volume."""
    return expr(f"CASE WHEN CAST({volume} AS DOUBLE) <> 0 "
                f"THEN CAST({pnl} AS DOUBLE) / CAST({volume} AS DOUBLE) END")


def pct_change(current: str, previous: str) -> Column:
    """(current - previous) / previous * 100 with the signed divisor.

    A zero previous value gives null when current is also 0, else +infinity.
    """
    return expr(f"CASE WHEN {previous} = 0 THEN CASE WHEN {current} <> 0 THEN CAST('Infinity' AS DOUBLE) END "
                f"ELSE CAST({current} - {previous} AS DOUBLE) / CAST({previous} AS DOUBLE) * 100 END")


def days_elapsed(cutoff: Cutoff) -> Column:
    """Day of the year of the cutoff, 1 January counting as 1."""
    return expr(f"CAST(dayofyear({date_sql(cutoff)}) AS INT)")


def run_rate(ytd_pnl: str, cutoff: Cutoff) -> Column:
    """Year-to-date P&L annualised over 365 days, leap years included."""
    return expr(f"CAST({ytd_pnl} AS DOUBLE) / dayofyear({date_sql(cutoff)}) * 365")


def margins(totals: DataFrame) -> DataFrame:
    """Year-to-date and weekly margin from a row of period totals."""
    return totals.select(margin("ytd_pnl", "ytd_volume").alias("ytd_margin"),
                         margin("week_pnl", "week_volume").alias("week_margin"))


def week_over_week(totals: DataFrame) -> DataFrame:
    """Percentage change of weekly P&L and volume against the previous week."""
    return totals.select(pct_change("week_pnl", "prev_week_pnl").alias("pnl_change_pct"),
                         pct_change("week_volume", "prev_week_volume").alias("volume_change_pct"))


def run_rate_of(totals: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Days elapsed and the annualised run rate from a row of period totals."""
    return totals.select(days_elapsed(cutoff).alias("days_elapsed"),
                         run_rate("ytd_pnl", cutoff).alias("run_rate"))


SCORECARD_COLUMNS = ["cutoff", "ytd_pnl", "mtd_pnl", "week_pnl", "pnl_change_pct", "volume_change_pct",
                     "week_volume", "ytd_margin", "week_margin", "run_rate"]


def scorecard_from_totals(totals: DataFrame, cutoff: Cutoff, keep: Sequence[str] = ()) -> DataFrame:
    """The nine scorecard metrics from period totals, in report order."""
    return totals.select(
        *keep,
        as_date(cutoff).alias("cutoff"),
        "ytd_pnl", "mtd_pnl", "week_pnl",
        pct_change("week_pnl", "prev_week_pnl").alias("pnl_change_pct"),
        pct_change("week_volume", "prev_week_volume").alias("volume_change_pct"),
        "week_volume",
        margin("ytd_pnl", "ytd_volume").alias("ytd_margin"),
        margin("week_pnl", "week_volume").alias("week_margin"),
        run_rate("ytd_pnl", cutoff).alias("run_rate"),
    )


def pnl_scorecard(ledger: DataFrame, cutoff: Cutoff,
                  excluded: Iterable[int] | DataFrame = DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """The desk's nine-metric weekly scorecard at a cutoff, as one numeric row."""
    totals = period_totals(exclude_orders(ledger, excluded), cutoff)
    return scorecard_from_totals(totals, cutoff)


# Labels of the scorecard lines, in report order, with the format of each.
SCORECARD_LINES = [
    ("YTD PnL", "ytd_pnl", "money"),
    ("MTD PnL", "mtd_pnl", "money"),
    ("Weekly PnL", "week_pnl", "money"),
    ("% Change in Weekly PnL", "pnl_change_pct", "change"),
    ("% Change in Weekly Volume", "volume_change_pct", "change"),
    ("Client Volume", "week_volume", "money"),
    ("YTD Margin", "ytd_margin", "margin"),
    ("Weekly Margin", "week_margin", "margin"),
    ("Annualised run-rate for PnL", "run_rate", "money"),
]


def format_scorecard_value(c: str, kind: str) -> Column:
    """Money as '$1,234.50', changes as '12.34%', margins as a percentage; null 'N/A'."""
    if kind == "money":
        return format_money(c)
    if kind == "change":
        return format_percent(c, 2)
    return format_percent(f"({c} * 100)", 2)


def trader_scorecard(ledger: DataFrame, cutoff: Cutoff,
                     excluded: Iterable[int] | DataFrame = DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """The nine-metric scorecard per trader desk code (``trader`` column), one row each.

    Trades without a trader code are grouped under '(unknown)'. The same one
    pass and partial aggregation as the desk scorecard, keyed by trader.
    """
    rows = exclude_orders(ledger, excluded).withColumn("trader", expr(f"coalesce(trader, '{UNKNOWN_LABEL}')"))
    return scorecard_from_totals(period_totals(rows, cutoff, by=["trader"]), cutoff, keep=["trader"])


def scorecard_lines(scorecard: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The scorecard as nine (position, label, value) text lines."""
    lines = F.array(*[
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(label).alias("label"),
                 format_scorecard_value(col, kind).alias("value"))
        for i, (label, col, kind) in enumerate(SCORECARD_LINES, start=1)
    ])
    return scorecard.select(*keep, F.inline(lines))


def scorecards_at(ledger: DataFrame, cutoffs: DataFrame,
                  excluded: Iterable[int] | DataFrame = DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """Scorecards for many cutoffs (a DataFrame with a ``cutoff`` date column).

    Trades are first reduced to one row per booking date; a calendar spine of
    those daily sums then gives every period as a running or rolling sum. The
    windows run over calendar days, not trades, so their size is bounded by the
    span of dates whatever the volume of the ledger.
    """
    daily = (exclude_orders(ledger, excluded)
             .groupBy("booking_date")
             .agg(sum_or_zero("pnl_usd").alias("pnl"), sum_or_zero("volume_usd").alias("volume")))
    cut = cutoffs.select(F.col("cutoff").cast("date").alias("cutoff")).distinct()
    bounds = cut.agg(F.min("cutoff").alias("lo"), F.max("cutoff").alias("hi"))
    start = F.least(F.make_date(F.year("lo"), F.lit(1), F.lit(1)), F.date_sub("lo", 13))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(start, F.col("hi"))).alias("booking_date"))
    days = (spine.join(daily, "booking_date", "left")
            .select("booking_date",
                    F.coalesce("pnl", _zero()).alias("pnl"),
                    F.coalesce("volume", _zero()).alias("volume")))
    by_year = Window.partitionBy(F.year("booking_date")).orderBy("booking_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_month = Window.partitionBy(F.year("booking_date"), F.month("booking_date")) \
        .orderBy("booking_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seven = Window.orderBy("booking_date").rowsBetween(-6, Window.currentRow)
    ordered = Window.orderBy("booking_date")
    rolled = days.select(
        "booking_date",
        F.sum("pnl").over(by_year).cast(DEC).alias("ytd_pnl"),
        F.sum("volume").over(by_year).cast(DEC).alias("ytd_volume"),
        F.sum("pnl").over(by_month).cast(DEC).alias("mtd_pnl"),
        F.sum("volume").over(by_month).cast(DEC).alias("mtd_volume"),
        F.sum("pnl").over(seven).cast(DEC).alias("week_pnl"),
        F.sum("volume").over(seven).cast(DEC).alias("week_volume"),
    )
    rolled = rolled.select(
        "*",
        F.coalesce(F.lag("week_pnl", 7).over(ordered), _zero()).alias("prev_week_pnl"),
        F.coalesce(F.lag("week_volume", 7).over(ordered), _zero()).alias("prev_week_volume"),
    )
    totals = cut.join(rolled.withColumnRenamed("booking_date", "cutoff"), "cutoff")
    return scorecard_from_totals(totals, "cutoff")


def fridays_between(first: Column, last: Column) -> Column:
    """Every Friday from the first on or after ``first`` to the last on or before ``last``."""
    first_friday = F.date_add(F.next_day(F.date_sub(first, 1), "FRI"), 0)
    last_friday = F.date_sub(F.next_day(last, "FRI"), 7)
    return F.when(first_friday <= last_friday, F.sequence(first_friday, last_friday, F.expr("INTERVAL 7 DAYS")))


def scorecard_history(ledger: DataFrame,
                      excluded: Iterable[int] | DataFrame = DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """The weekly scorecard at every Friday the ledger covers, one row per week."""
    bounds = ledger.agg(F.min("booking_date").alias("lo"), F.max("booking_date").alias("hi"))
    cutoffs = bounds.select(F.explode(fridays_between(F.col("lo"), F.col("hi"))).alias("cutoff"))
    return scorecards_at(ledger, cutoffs, excluded)


#: The Friday that ends the week of a booking date.
WEEK_END = "date_add(booking_date, (13 - dayofweek(booking_date)) % 7)"


def changed_trades(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Trades that only one of two clean ledgers holds: the trade, ``change`` (added or removed) and ``copies``.

    All columns count and null equals null. Of repeated trades only the surplus is a change.
    """
    both = reported.select(*LEDGER_COLUMNS, F.lit(-1).alias("n")).union(current.select(*LEDGER_COLUMNS, F.lit(1)))
    return (both.groupBy(*LEDGER_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
            .select(*LEDGER_COLUMNS, expr("if(n > 0, 'added', 'removed')").alias("change"), F.abs("n").alias("copies")))


def report_restatements(reported: DataFrame, current: DataFrame, changes: DataFrame) -> DataFrame:
    """Weekly P&L and volume of two clean ledgers, for the weeks that ``changed_trades`` touch."""
    copies = lambda change: expr(f"coalesce(sum(copies) FILTER (WHERE change = '{change}'), 0L)").alias(change)
    touched = changes.groupBy(expr(WEEK_END).alias("cutoff")).agg(copies("added"), copies("removed"))
    both = reported.withColumn("ledger", F.lit("reported")).unionByName(current.withColumn("ledger", F.lit("current")))
    sums = both.groupBy(expr(WEEK_END).alias("cutoff")).agg(*[
        expr(f"CAST(coalesce(sum({c}_usd) FILTER (WHERE ledger = '{ledger}'), 0) AS {DEC})").alias(f"{ledger}_{c}")
        for c in ("pnl", "volume") for ledger in ("reported", "current")])
    return touched.join(sums, "cutoff")


def pnl_change_drivers(ledger: DataFrame) -> DataFrame:
    """Each client's P&L of the week and of the week before, at every Friday the ledger covers.

    Trades are summed per client and week once; each sum then serves the Friday that
    ends its week and the Friday after.
    """
    friday = expr(WEEK_END)
    last_day = ledger.agg(F.max("booking_date")).scalar()
    weekly = (exclude_orders(ledger).groupBy(friday.alias("friday"), F.coalesce("client_name", F.lit("(unknown)")).alias("client_name"))
              .agg(F.sum("pnl_usd").alias("pnl")))
    uses = weekly.select("client_name", "pnl", F.explode(F.array(F.lit(0), F.lit(7))).alias("later"), "friday")
    total = lambda later: expr(f"cast(coalesce(sum(pnl) FILTER (WHERE later = {later}), 0) as decimal(38,8))")
    return (uses.groupBy(expr("date_add(friday, later)").alias("cutoff"), "client_name")
            .agg(total(0).alias("week_pnl"), total(7).alias("previous_pnl"))
            .where(F.col("cutoff") <= last_day)
            .select("*", expr("cast(week_pnl - previous_pnl as decimal(38,8))").alias("change")))


# ------------------------------------------------------------- chart data

def week_rows(ledger: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Trades booked in the seven days ending on the cutoff."""
    c = date_sql(cutoff)
    return ledger.where(expr(f"booking_date BETWEEN date_sub({c}, 6) AND {c}"))


def daily_totals(ledger: DataFrame, start: Cutoff, end: Cutoff) -> DataFrame:
    """P&L and volume per booking date that has trades, within [start, end]."""
    return (ledger.where(expr(f"booking_date BETWEEN {date_sql(start)} AND {date_sql(end)}"))
            .groupBy("booking_date")
            .agg(sum_or_zero("pnl_usd").alias("pnl"), sum_or_zero("volume_usd").alias("volume")))


def _group_totals(ledger: DataFrame, cutoff: Cutoff, key: str, by: Sequence[str]) -> DataFrame:
    return (week_rows(ledger, cutoff).where(F.col(key).isNotNull())
            .groupBy(*by, key)
            .agg(sum_or_zero("pnl_usd").alias("pnl"), sum_or_zero("volume_usd").alias("volume")))


def client_totals(ledger: DataFrame, cutoff: Cutoff, by: Sequence[str] = ()) -> DataFrame:
    """Weekly P&L and volume per full client name; null names are left out."""
    return _group_totals(ledger, cutoff, "client_name", by)


def token_totals(ledger: DataFrame, cutoff: Cutoff, by: Sequence[str] = ()) -> DataFrame:
    """Weekly P&L and volume per token; null tokens are left out."""
    return _group_totals(ledger, cutoff, "token", by)


def attach_totals(groups: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each group to its total: one total per ``by`` key, or a single grand total.

    The totals side holds one row per report key; a grand
    total is a scalar subquery, computed once and attached to every row.
    """
    if by:
        return groups.join(totals, list(by))
    return groups.select("*", totals.select("total").scalar().alias("total"))


def _rank_top(df: DataFrame, n: int, order: list[Column], by: Sequence[str]) -> DataFrame:
    """The n first rows by ``order`` (per ``by`` group), numbered from 1.

    Without groups this is a distributed top-k (each partition keeps n rows);
    with groups, the row-number filter lets Spark limit each group before the
    shuffle.
    """
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_clients_share(ledger: DataFrame, cutoff: Cutoff, n: int = 5,
                      excluded: Iterable[int] | DataFrame = DEFAULT_EXCLUDED_ORDERS,
                      by: Sequence[str] = ()) -> DataFrame:
    """Top n full client names by weekly P&L, with shares of the total taken before the cut."""
    totals = client_totals(exclude_orders(ledger, excluded), cutoff, by)
    shared = share_of_total(totals.select(*by, "client_name", "pnl"), "pnl", by)
    ranked = _rank_top(shared, n, [F.col("pnl").desc(), F.col("client_name").asc()], by)
    return ranked.select(*by, "rank", "client_name", "pnl", "share_pct")


def client_label(c: str = "client_name") -> Column:
    """Chart label of a client: its first word, or '(unknown)'."""
    return F.coalesce(first_word(c), F.lit(UNKNOWN_LABEL))


def token_label(c: Column | str = "token") -> Column:
    """Chart label of a token, or '(unknown)'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(UNKNOWN_LABEL))


def require_measures(ledger: DataFrame, cols: Sequence[str] = ("pnl_usd", "volume_usd")) -> DataFrame:
    """Trades whose measures are all present, as the ranking and share charts need."""
    return ledger.dropna(subset=list(cols))


def share_of_total(grouped: DataFrame, measure: str, by: Sequence[str] = ()) -> DataFrame:
    """Each group's percentage of the total of ``measure`` (per ``by`` key); 0 when that total is 0."""
    totals = grouped.groupBy(*by).agg(F.sum(measure).alias("total"))
    shared = attach_totals(grouped, totals, by)
    pct = expr(f"CASE WHEN total <> 0 THEN CAST({measure} AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0.0D END")
    return shared.select(*grouped.columns, pct.alias("share_pct"))


def _top_by_label(ledger: DataFrame, cutoff: Cutoff, label: Column, n: int, by: Sequence[str]) -> DataFrame:
    rows = require_measures(week_rows(ledger, cutoff))
    grouped = (rows.groupBy(*by, label.alias("label"))
               .agg(F.sum("pnl_usd").cast(DEC).alias("pnl"), F.sum("volume_usd").cast(DEC).alias("volume")))
    ranked = _rank_top(grouped, n, [F.col("pnl").desc(), F.col("label").asc()], by)
    return ranked.select(*by, "rank", "label", "pnl", "volume")


def top_clients(ledger: DataFrame, cutoff: Cutoff, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Top n client first words by weekly P&L, weekly volume carried along."""
    return _top_by_label(ledger, cutoff, client_label(), n, by)


def top_tokens(ledger: DataFrame, cutoff: Cutoff, n: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Top n tokens by weekly P&L, weekly volume carried along."""
    return _top_by_label(ledger, cutoff, token_label(), n, by)


def share_breakdown(ledger: DataFrame, cutoff: Cutoff, min_pct: float = 4.0,
                    by: Sequence[str] = ()) -> DataFrame:
    """Weekly shares by token and by client first word, of P&L and of volume.

    Groups under ``min_pct`` fold into one 'Others' row, kept only when its sum
    is positive. A zero total gives no rows for that breakdown. The four
    breakdowns come from one pass: each trade is unpivoted into four
    (grouping, measure) values and aggregated map-side before the shuffle.
    """
    rows = require_measures(week_rows(ledger, cutoff))
    client = client_label()
    variants = F.array(
        F.struct(F.lit("token").alias("grouping"), F.lit("pnl").alias("measure"),
                 F.col("token").alias("label"), F.col("pnl_usd").alias("value")),
        F.struct(F.lit("token").alias("grouping"), F.lit("volume").alias("measure"),
                 F.col("token").alias("label"), F.col("volume_usd").alias("value")),
        F.struct(F.lit("client").alias("grouping"), F.lit("pnl").alias("measure"),
                 client.alias("label"), F.col("pnl_usd").alias("value")),
        F.struct(F.lit("client").alias("grouping"), F.lit("volume").alias("measure"),
                 client.alias("label"), F.col("volume_usd").alias("value")),
    )
    long = rows.select(*by, F.inline(variants)).where(F.col("label").isNotNull())
    keys = [*by, "grouping", "measure"]
    groups = long.groupBy(*keys, "label").agg(F.sum("value").cast(DEC).alias("value"))
    totals = groups.groupBy(*keys).agg(F.sum("value").alias("total")).where(F.col("total") != 0)
    # At most four totals per report week: a bounded broadcast.
    shared = groups.join(totals, keys).select(
        *keys, "label", "value", "total",
        (_double("value") / _double("total") * 100).alias("share_pct"))
    own = shared.where(F.col("share_pct") >= min_pct).select(
        *keys, "label", F.lit(False).alias("is_other"), "value", "share_pct")
    others = (shared.where(F.col("share_pct") < min_pct)
              .groupBy(*keys)
              .agg(F.sum("value").cast(DEC).alias("value"), F.first("total").alias("total"))
              .where(F.col("value") > 0)
              .select(*keys, F.lit(OTHERS_LABEL).alias("label"), F.lit(True).alias("is_other"), "value",
                      (_double("value") / _double("total") * 100).alias("share_pct")))
    return own.unionByName(others)


def cumulative_pnl(ledger: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Daily P&L and its running total for the year to date of the cutoff.

    Trades are reduced to days first; the running sum then runs over at most
    366 daily rows per year.
    """
    c = date_sql(cutoff)
    daily = (ledger.where(expr(f"pnl_usd IS NOT NULL AND booking_date BETWEEN make_date(year({c}), 1, 1) AND {c}"))
             .groupBy("booking_date").agg(F.sum("pnl_usd").cast(DEC).alias("daily_pnl")))
    w = Window.partitionBy(F.year("booking_date")).orderBy("booking_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("booking_date", "daily_pnl", F.sum("daily_pnl").over(w).cast(DEC).alias("cumulative_pnl"))


def cumulative_pnl_by_cutoff(ledger: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """cumulative_pnl for many cutoffs; daily sums are joined to cutoffs of the same year."""
    daily = (ledger.where(F.col("pnl_usd").isNotNull())
             .groupBy("booking_date").agg(F.sum("pnl_usd").cast(DEC).alias("daily_pnl"))
             .withColumn("year", F.year("booking_date")))
    cut = cutoffs.select("cutoff").distinct().withColumn("year", F.year("cutoff"))
    rows = daily.join(cut, "year").where(F.col("booking_date") <= F.col("cutoff"))
    w = Window.partitionBy("cutoff").orderBy("booking_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("cutoff", "booking_date", "daily_pnl",
                       F.sum("daily_pnl").over(w).cast(DEC).alias("cumulative_pnl"))


def weekday_profile(ledger: DataFrame, cutoff: Cutoff | None = None,
                    cutoffs: DataFrame | None = None) -> DataFrame:
    """Seven rows, Saturday first, of P&L and volume for the report week; empty days are 0.

    With ``cutoffs`` (a DataFrame of cutoff dates) the result holds seven rows
    per cutoff and a ``cutoff`` column.
    """
    spark = ledger.sparkSession
    if cutoffs is None:
        cutoffs = spark.range(1).select(as_date(cutoff).alias("cutoff"))
        keep = []
    else:
        keep = ["cutoff"]
    spine = cutoffs.select("cutoff", F.explode(F.sequence(F.date_sub("cutoff", 6), F.col("cutoff")))
                           .alias("booking_date"))
    dates = spine.select("booking_date").distinct()
    daily = (ledger.join(dates, "booking_date", "left_semi")
             .groupBy("booking_date")
             .agg(sum_or_zero("pnl_usd").alias("pnl"), sum_or_zero("volume_usd").alias("volume")))
    rows = spine.join(daily, "booking_date", "left")
    return rows.select(
        *keep,
        weekday_position("booking_date").alias("position"),
        F.date_format("booking_date", "EEEE").alias("day_name"),
        "booking_date",
        F.coalesce("pnl", _zero()).alias("pnl"),
        F.coalesce("volume", _zero()).alias("volume"),
    )
