"""Sell pressure: the desk's daily executed quantity against trailing market volume.

Landed inputs are the chat requests (``/flr-report id,id,...``), the venue's
paged fill responses and one market chart fetched per request. The plan
reduces fills to (request, trading date) before it meets the market side; the
trailing 30 days are a range window over the dates of each request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import parse_iso_datetime, trading_date
from deskflow.functions.formats import fixed
from deskflow.functions.orders import base_asset_sql
from deskflow.functions.text import blank_to_null_sql, expr, has_text, number_or_zero, parse_number, trim_space
from deskflow.session import shared_dir

PAIR = ["request_id", "order_id"]
PAGE = ["request_id", "order_id", "page_no"]
SELL_REPORT_COMMAND = "/flr-report"
TRAILING_DAYS = 30


def report_requests(requests: DataFrame) -> DataFrame:
    """Sell-pressure requests that name at least something."""
    return requests.where((F.col("command") == SELL_REPORT_COMMAND) & has_text("text"))


def requested_order_ids(requests: DataFrame) -> DataFrame:
    """One row per comma-separated piece of each request's text, trimmed, in order.

    Blank pieces and repeated ids keep their own rows.
    """
    pieces = report_requests(requests).select(
        "request_id", F.posexplode(F.split(F.col("text"), ",", -1)).alias("pos0", "piece"))
    return pieces.select("request_id", (F.col("pos0") + 1).cast("int").alias("pos"),
                         trim_space("piece").alias("order_id"))


def unique_pages(pages: DataFrame) -> DataFrame:
    """One row per (request, order, page_no); landed copies of a page are identical."""
    return pages.dropDuplicates(PAGE)


def valid_page_prefix(pages: DataFrame) -> DataFrame:
    """The pages a cursor-following fetch would have used, per request and order.

    The walk starts at page 1 and stops before a failed or missing page, or
    after a page whose ``next`` is empty or repeats an earlier cursor. The walk
    runs over page metadata only; fill arrays stay out of the window.
    ``truncated`` marks fetches that ended on a failure or a missing page while
    a new cursor was still pending.
    """
    meta = (pages.select(*PAGE, "next", "http_status",
                         F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data")).alias("fills"))
            .dropDuplicates(PAGE))
    walk = Window.partitionBy(*PAIR).orderBy("page_no")
    same_cursor = Window.partitionBy(*PAIR, "next").orderBy("page_no")
    flagged = meta.select(
        "*",
        (F.col("page_no") != F.row_number().over(walk)).alias("gap"),
        F.coalesce(F.col("http_status") != 200, F.lit(True)).alias("failed"),
        (F.col("next").isNull() | (F.col("next") == "")
         | (F.row_number().over(same_cursor) > 1)).alias("stops"),
    )
    before = walk.rowsBetween(Window.unboundedPreceding, -1)
    blocked = F.coalesce(F.max(F.col("failed") | F.col("stops") | F.col("gap")).over(before), F.lit(False))
    kept = flagged.select("*", blocked.alias("blocked")).where(
        ~F.col("blocked") & ~F.col("failed") & ~F.col("gap"))
    whole = Window.partitionBy(*PAIR)
    last_stop = F.max_by(F.col("stops"), F.col("page_no")).over(whole)
    return kept.select(*PAGE, F.col("fills").cast("int").alias("fills"), (~last_stop).alias("truncated"))


def union_executions(pages: DataFrame, kept: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every fill of every kept page, one row per fill, never deduplicated.

    ``extra`` names further fill fields to carry along (as lower-case columns).
    """
    kept = valid_page_prefix(pages) if kept is None else kept
    used = unique_pages(pages).join(kept.select(*PAGE), PAGE, "left_semi")
    fills = used.select(*PAGE, F.posexplode("data").alias("pos0", "fill"))
    return fills.select(
        *PAGE, (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("fill.ExecID").alias("exec_id"),
        F.col("fill.Timestamp").alias("timestamp"),
        F.col("fill.TransactTime").alias("transact_time"),
        F.col("fill.Quantity").alias("quantity"),
        *[F.col(f"fill.{f}").alias(f.lower()) for f in extra],
    )


def normalize_executions(fills: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One execution time and a numeric quantity per fill.

    The time is ``timestamp``, or ``transact_time`` when that is null or empty;
    a zone suffix is ignored. A missing quantity is 0 and an unreadable one null.
    """
    text = "CASE WHEN `timestamp` IS NULL OR `timestamp` = '' THEN transact_time ELSE `timestamp` END"
    return fills.select(*PAGE, "pos", parse_iso_datetime(f"({text})").alias("executed_at"),
                        number_or_zero("quantity").alias("quantity"), *keep)


def executions_for_orders(executions: DataFrame, ids: DataFrame) -> DataFrame:
    """Fills of the orders each request asked for; an id asked twice counts once."""
    asked = ids.where(F.col("order_id") != "").select(*PAIR).distinct()
    return executions.join(asked, PAIR, "left_semi")


def with_trading_date(executions: DataFrame, cutoff_hour: int = 24) -> DataFrame:
    """Fills with a readable time, each with its trading date for the cutoff hour."""
    return (executions.where(F.col("executed_at").isNotNull())
            .withColumn("trading_date", trading_date("executed_at", cutoff_hour)))


def daily_executed_quantity(executions: DataFrame, cutoff_hour: int = 24) -> DataFrame:
    """Executed quantity per request and trading date, over all its orders."""
    return (with_trading_date(executions, cutoff_hour)
            .groupBy("request_id", "trading_date")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity")))


def total_executed_quantity(requests: DataFrame, executions: DataFrame) -> DataFrame:
    """Quantity over every fill of each request, fills without a time included."""
    sums = executions.groupBy("request_id").agg(F.sum("quantity").alias("total_quantity"))
    return (report_requests(requests).select("request_id").join(sums, "request_id", "left")
            .select("request_id", F.coalesce("total_quantity", F.lit(0.0)).alias("total_quantity")))


def fill_reconciliation(pages: DataFrame, entries: DataFrame, bucket: str = "DAY") -> DataFrame:
    """Fetched against reported quantity of every order of every request.

    ``entries`` are decoded feed entries. The reported quantity is the highest that the
    feed had told by the time of the fetch, which stale and repeated messages don't
    change. A long-running order has entries and fetches in many buckets of time: the
    running maximum is taken within each, and only the buckets' own maxima are carried on.
    """
    pairs = pages.groupBy(*PAIR).agg(F.max("fetched_at").alias("fetched_at"))
    kept = valid_page_prefix(pages)
    executed = normalize_executions(union_executions(pages, kept)).groupBy(*PAIR).agg(F.sum("quantity").alias("executed"))
    ended = kept.groupBy(*PAIR).agg(F.bool_or("truncated").alias("cut"))

    reported = (entries.join(pages.select("order_id").distinct(), "order_id", "left_semi")
                .select("order_id", F.col("received_at").alias("at"), parse_number("cum_qty").alias("reported"), F.lit(None).cast("bigint").alias("request_id"))
                .where("reported IS NOT NULL"))
    asked = pairs.select("order_id", F.col("fetched_at").alias("at"), F.lit(None).cast("double").alias("reported"), "request_id")
    shared_dir(pages.sparkSession)
    both = reported.union(asked).withColumn("bucket", F.date_trunc(bucket, "at")).checkpoint()
    carried = both.groupBy("order_id", "bucket").agg(F.max("reported").alias("top"))
    earlier = Window.partitionBy("order_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("order_id", "bucket", F.max("top").over(earlier).alias("before"))
    upto = Window.partitionBy("order_id", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (both.select("*", F.max("reported").over(upto).alias("within")).where("request_id IS NOT NULL")
             .join(carried, ["order_id", "bucket"])
             .select(*PAIR, F.greatest("before", "within").alias("reported_quantity")))

    quantity = F.coalesce("executed", F.lit(0.0))
    return (pairs.join(known, PAIR).join(executed, PAIR, "left").join(ended, PAIR, "left")
            .select(*PAIR, "fetched_at", quantity.alias("executed_quantity"), "reported_quantity",
                    F.when(F.col("reported_quantity") != 0, quantity / F.col("reported_quantity")).alias("coverage"),
                    F.coalesce("cut", F.lit(True)).alias("truncated")))


def execution_vs_market(executions: DataFrame, charts: DataFrame) -> DataFrame:
    """Average price of each request's fills per day and side, and how far it lies above the market's price.

    ``executions`` carry the fill's ``price``, ``side`` and ``symbol``. Fills in another
    currency or asset than the request's chart don't count. The market's price of a date is
    its last point in the chart.
    """
    priced = (with_trading_date(executions).withColumn("price", parse_number("price"))
              .where("quantity > 0 AND price > 0 AND side IN ('Buy', 'Sell')"))
    pair = charts.select("request_id", F.lower(F.concat_ws("-", "asset", "vs_currency")).alias("pair"))
    days = (priced.join(pair, "request_id").where(F.lower("symbol") == F.col("pair"))
            .groupBy("request_id", "trading_date", "side")
            .agg(F.sum("quantity").alias("quantity"), (F.sum(F.col("quantity") * F.col("price")) / F.sum("quantity")).alias("avg_price")))
    last = (market_points(charts).where("point_time IS NOT NULL")
            .groupBy("request_id", F.to_date("point_time").alias("trading_date"))
            .agg(F.max_by(F.struct("price"), "pos")["price"].alias("price")))
    market = last.select("request_id", "trading_date", F.when(F.col("price") > 0, F.col("price")).alias("market_price"))
    return (days.join(market, ["request_id", "trading_date"], "left")
            .select("request_id", "trading_date", "side", "quantity", "avg_price", "market_price",
                    ((F.col("avg_price") / F.col("market_price") - 1) * 100).alias("gap_pct")))


def market_points(charts: DataFrame) -> DataFrame:
    """Each price point of each chart with the volume at the same array position."""
    points = charts.select("request_id", "total_volumes", F.posexplode("prices").alias("pos0", "pair"))
    return points.select(
        "request_id",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.timestamp_millis(F.get("pair", 0).cast("bigint")).alias("point_time"),
        F.get("pair", 1).alias("price"),
        F.get(F.get("total_volumes", F.col("pos0")), 1).alias("usd_volume"),
    )


def market_daily_volume(points: DataFrame) -> DataFrame:
    """Market volume in asset units per chart and UTC date; the last point of a date wins."""
    last = (points.where(F.col("point_time").isNotNull())
            .groupBy("request_id", F.to_date("point_time").alias("market_date"))
            .agg(F.max_by(F.struct("price", "usd_volume"), F.col("pos")).alias("p")))
    price, volume = F.col("p.price"), F.col("p.usd_volume")
    units = F.when(price.isNull() | (price == 0) | volume.isNull(), F.lit(0.0)).otherwise(volume / price)
    return last.select("request_id", "market_date", units.alias("volume_units"))


def chart_volumes(charts: DataFrame) -> DataFrame:
    """The daily market volume of each chart, with the chart's asset in upper case and when it was fetched."""
    about = charts.select("request_id", F.upper(trim_space("asset")).alias("asset"), "fetched_at")
    return market_daily_volume(market_points(charts)).join(about, "request_id")


def desk_market_share(pages: DataFrame, charts: DataFrame) -> DataFrame:
    """The desk's executed quantity per asset and date, and its share of the market's volume.

    Requests can ask for the same order again. Its fills are taken from one of them: a
    complete fetch before a truncated one, then the latest. The market's volume of a date
    comes from the latest chart fetched after that date, when the date was over.
    """
    kept = valid_page_prefix(pages)
    fetches = (kept.join(unique_pages(pages).select(*PAGE, "fetched_at"), PAGE)
               .groupBy(*PAIR).agg(F.bool_and(~F.col("truncated")).alias("whole"), F.max("fetched_at").alias("fetched_at")))
    chosen = fetches.groupBy("order_id").agg(F.max(F.struct("whole", "fetched_at", "request_id"))["request_id"].alias("request_id"))
    fills = normalize_executions(union_executions(pages, kept.join(chosen, PAIR, "left_semi"), extra=("Symbol",)), keep=("symbol",))
    per_order = (fills.withColumn("asset", expr(f"upper({blank_to_null_sql(base_asset_sql('symbol'))})"))
                 .where("executed_at IS NOT NULL AND quantity > 0 AND asset IS NOT NULL")
                 .groupBy("asset", F.to_date("executed_at").alias("trading_date"), "order_id").agg(F.sum("quantity").alias("quantity")))
    days = per_order.groupBy("asset", "trading_date").agg(F.count("*").alias("orders"), F.sum("quantity").alias("quantity"))
    market = (chart_volumes(charts).where("volume_units > 0 AND to_date(fetched_at) > market_date")
              .groupBy("asset", F.col("market_date").alias("trading_date"))
              .agg(F.max_by("volume_units", F.struct("fetched_at", "request_id")).alias("market_volume")))
    return (days.join(market, ["asset", "trading_date"], "left")
            .select(*days.columns, "market_volume", (F.col("quantity") / F.col("market_volume")).alias("market_share")))


def trailing_market_volume(days: DataFrame, market: DataFrame, window_days: int = TRAILING_DAYS,
                           keep: tuple[str, ...] = ()) -> DataFrame:
    """Market volume summed over each trading date and the days before it.

    Market dates and trading dates of a request go through one window over its
    calendar; missing market dates add nothing. Columns of a date named in ``keep``
    go along, which saves joining the days again.
    """
    asked = days.select("request_id", "trading_date", *keep).distinct().withColumns(
        {"_day": F.unix_date("trading_date"), "volume_units": F.lit(None).cast("double")})
    both = asked.unionByName(market.select("request_id", F.unix_date("market_date").alias("_day"), "volume_units"), allowMissingColumns=True)
    covered = Window.partitionBy("request_id").orderBy("_day").rangeBetween(1 - window_days, 0)
    return (both.select("request_id", "trading_date", *keep, F.coalesce(F.sum("volume_units").over(covered), F.lit(0.0)).alias("volume_30d"))
            .where("trading_date IS NOT NULL"))


def sell_pressure(days: DataFrame, market: DataFrame, window_days: int = TRAILING_DAYS) -> DataFrame:
    """Per request and trading date: quantity against average daily market volume."""
    joined = trailing_market_volume(days, market, window_days, keep=("quantity",))
    volume = F.col("volume_30d")
    avg = F.when(volume != 0, volume / window_days).otherwise(F.lit(0.0))
    return joined.select(
        "request_id", "trading_date", "quantity", "volume_30d", avg.alias("avg_daily_sell"),
        F.when(avg != 0, F.col("quantity") / avg).otherwise(F.lit(0.0)).alias("sell_pressure"))


def recent_trading_days(pressure: DataFrame, n: int = 5) -> DataFrame:
    """The n latest trading dates of each request, numbered from 1 for the oldest kept."""
    latest = Window.partitionBy("request_id").orderBy(F.col("trading_date").desc())
    kept = pressure.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= n)
    oldest = Window.partitionBy("request_id").orderBy("trading_date")
    return kept.select("request_id", F.row_number().over(oldest).cast("int").alias("position"),
                       "trading_date", "quantity", "volume_30d", "avg_daily_sell", "sell_pressure")


def venue_fill_breakdown(executions: DataFrame, cutoff_hour: int = 24) -> DataFrame:
    """Executed quantity and fill count per request, trading date and venue.

    ``executions`` carry the fill's ``market``. Each venue's share of the
    day's quantity comes from a window over the venues of one request and day.
    """
    per_venue = (with_trading_date(executions, cutoff_hour)
                 .groupBy("request_id", "trading_date", F.coalesce("market", F.lit("(unknown)")).alias("market"))
                 .agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"),
                      F.count(F.lit(1)).alias("fills")))
    day = Window.partitionBy("request_id", "trading_date")
    total = F.sum("quantity").over(day)
    return per_venue.select("request_id", "trading_date", "market", "quantity", "fills",
                            F.when(total != 0, F.col("quantity") / total * 100).otherwise(F.lit(0.0))
                            .alias("share_pct"))


def format_metric(report: DataFrame) -> DataFrame:
    """The rows of the sell-pressure report as it prints them."""
    return report.select(
        "request_id", "trading_date",
        F.date_format("trading_date", "dd/MM/yyyy").alias("date_text"),
        fixed("quantity", 2).alias("quantity_text"),
        fixed("volume_30d", 2).alias("volume_30d_text"),
        fixed("avg_daily_sell", 2).alias("avg_daily_sell_text"),
        F.concat(fixed("sell_pressure * 100", 3, False), F.lit("%")).alias("pressure_text"),
    )


def report_key(ids: DataFrame, n: int = 3) -> DataFrame:
    """Storage key of each request's report: its first n non-empty order ids, joined by '_'."""
    named = ids.where(F.col("order_id") != "")
    first = Window.partitionBy("request_id").orderBy("pos")
    top = named.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= n)
    return (top.groupBy("request_id")
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "order_id"))),
                                          lambda s: s["order_id"]), "_").alias("report_key")))
