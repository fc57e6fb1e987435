"""Sell-pressure jobs over a folder of landed tables.

Reads ``slash_requests``, ``fill_pages`` and ``market_charts``. The report job
also stores each request's report under a key made of its first three order
ids; storing again under the same key replaces the earlier copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.dates import trading_date
from deskflow.operators import pressure as S
from deskflow.operators.feed import decode_order_messages
from deskflow.operators.progress import open_order_load
from deskflow.plans.monitor_jobs import DECODE_ORDER_MESSAGES_SQL
from deskflow.session import job_dir, read_table, shared_dir, use_utc
from deskflow.sources.sinks import report_sink


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def requested_order_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids named by each sell-pressure request, in position order."""
    (requests,) = _tables(spark, tables_dir, "slash_requests")
    return S.requested_order_ids(requests)


def valid_page_prefix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed fill pages a cursor-following fetch would have used."""
    (pages,) = _tables(spark, tables_dir, "fill_pages")
    return S.valid_page_prefix(pages)


def union_executions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fills of all kept pages."""
    (pages,) = _tables(spark, tables_dir, "fill_pages")
    return S.union_executions(pages)


def normalize_executions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills with one execution time and a numeric quantity."""
    return S.normalize_executions(union_executions_job(spark, tables_dir))


def trading_date_job(spark: SparkSession, tables_dir: str, cutoff_hours=(24, 20)) -> DataFrame:
    """Trading date of each timed fill for each cutoff hour."""
    fills = normalize_executions_job(spark, tables_dir).where(F.col("executed_at").isNotNull())
    hours = F.explode(F.array(*[F.lit(h) for h in cutoff_hours])).alias("cutoff_hour")
    with_hours = fills.select("*", hours)
    return with_hours.select(*S.PAGE, "pos", F.col("cutoff_hour").cast("int").alias("cutoff_hour"),
                             trading_date("executed_at", "cutoff_hour").alias("trading_date"))


def executions_for_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills of the orders each request asked for."""
    return S.executions_for_orders(normalize_executions_job(spark, tables_dir),
                                   requested_order_ids_job(spark, tables_dir))


def daily_executed_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executed quantity per request and trading date."""
    return S.daily_executed_quantity(executions_for_orders_job(spark, tables_dir))


def total_executed_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity over every fill of each request."""
    (requests,) = _tables(spark, tables_dir, "slash_requests")
    return S.total_executed_quantity(requests, executions_for_orders_job(spark, tables_dir))


def market_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price points paired with volumes by position."""
    (charts,) = _tables(spark, tables_dir, "market_charts")
    return S.market_points(charts)


def market_daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily market volume in asset units per chart."""
    return S.market_daily_volume(market_points_job(spark, tables_dir))


def trailing_market_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market volume over the 30 days ending on each trading date."""
    return S.trailing_market_volume(daily_executed_quantity_job(spark, tables_dir),
                                    market_daily_volume_job(spark, tables_dir))


def sell_pressure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executed quantity against average daily market volume per trading date."""
    days = daily_executed_quantity_job(spark, tables_dir)
    market = market_daily_volume_job(spark, tables_dir)
    return S.sell_pressure(days, market)


def recent_trading_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five latest trading dates of each request."""
    return S.recent_trading_days(sell_pressure_job(spark, tables_dir))


def sell_pressure_report_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The sell-pressure report of every request, stored under its order-id key.

    The fill pages are validated once. The requested fills feed both the
    daily quantities and the totals, so they are persisted for the duration
    of the job; the small report is checkpointed to the shared folder, which
    both the stored copy and the returned result then read.
    """
    shared_dir(spark)
    out = output_dir or job_dir(spark, "sell_pressure_report")
    requests, pages, charts = _tables(spark, tables_dir, "slash_requests", "fill_pages", "market_charts")
    ids = S.requested_order_ids(requests)
    kept = S.valid_page_prefix(pages)
    executions = S.executions_for_orders(S.normalize_executions(S.union_executions(pages, kept)), ids).persist()
    try:
        days = S.daily_executed_quantity(executions)
        market = S.market_daily_volume(S.market_points(charts))
        recent = S.recent_trading_days(S.sell_pressure(days, market))
        totals = S.total_executed_quantity(requests, executions)
        report = recent.join(totals, "request_id").select(
            "request_id", "trading_date", "quantity", "volume_30d", "avg_daily_sell", "sell_pressure",
            "total_quantity").checkpoint()
    finally:
        executions.unpersist()
    truncated = (kept.join(ids.where(F.col("order_id") != "").select(*S.PAIR).distinct(), S.PAIR, "left_semi")
                 .groupBy("request_id").agg(F.max("truncated").alias("truncated")))
    stored = (report.join(S.report_key(ids), "request_id", "left")
              .join(truncated, "request_id", "left")
              .select("*", F.coalesce("truncated", F.lit(False)).alias("any_truncated")).drop("truncated"))
    report_sink(stored, out, ["report_key", "request_id"], covered=S.report_key(ids))
    return report


def venue_fill_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executed quantity per venue for every request and trading date."""
    requests, pages = _tables(spark, tables_dir, "slash_requests", "fill_pages")
    fills = S.normalize_executions(S.union_executions(pages, extra=("Market",)), keep=("market",))
    return S.venue_fill_breakdown(S.executions_for_orders(fills, S.requested_order_ids(requests)))


def fill_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched against feed-reported quantity of every order that a sell-pressure request asked for."""
    pages, frames = _tables(spark, tables_dir, "fill_pages", "order_frames")
    return S.fill_reconciliation(pages, decode_order_messages(frames))


def execution_vs_market_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average fill price of each request per day and side against the market's price of the day."""
    requests, pages, charts = _tables(spark, tables_dir, "slash_requests", "fill_pages", "market_charts")
    fills = S.normalize_executions(S.union_executions(pages, extra=("Price", "Side", "Symbol")), keep=("price", "side", "symbol"))
    return S.execution_vs_market(S.executions_for_orders(fills, S.requested_order_ids(requests)), charts)


def desk_market_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The desk's share of each asset's daily market volume, every order counted once."""
    return S.desk_market_share(*_tables(spark, tables_dir, "fill_pages", "market_charts"))


def open_order_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of market volume that the desk's open orders still have to trade, per asset and side."""
    frames, charts = _tables(spark, tables_dir, "order_frames", "market_charts")
    return open_order_load(decode_order_messages(frames, extra=("Side",)), charts)


def format_metric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sell-pressure table as the report prints it."""
    requests, pages, charts = _tables(spark, tables_dir, "slash_requests", "fill_pages", "market_charts")
    ids = S.requested_order_ids(requests)
    executions = S.executions_for_orders(S.normalize_executions(S.union_executions(pages)), ids)
    days = S.daily_executed_quantity(executions)
    market = S.market_daily_volume(S.market_points(charts))
    recent = S.recent_trading_days(S.sell_pressure(days, market))
    return S.format_metric(recent)


# --------------------------------------------------------------- reference SQL

_WS_CLASS = r"[\s\v\x{85}\p{Z}]"

REQUESTED_ORDER_IDS_SQL = rf"""
SELECT request_id, CAST(i AS INTEGER) AS pos,
       regexp_replace(parts[i], '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS order_id
FROM (SELECT request_id, string_split(text, ',') AS parts FROM slash_requests
      WHERE command = '/flr-report' AND regexp_matches(text, '[^\s\v\x{{85}}\p{{Z}}]')) r,
     LATERAL (SELECT unnest(generate_series(1, len(r.parts))) AS i)"""

VALID_PAGE_PREFIX_SQL = r"""
WITH pages AS (
  SELECT DISTINCT ON (request_id, order_id, page_no) request_id, order_id, page_no, next, http_status,
         coalesce(len(data), 0) AS fills
  FROM fill_pages),
flagged AS (
  SELECT *, page_no <> row_number() OVER (PARTITION BY request_id, order_id ORDER BY page_no) AS gap,
         coalesce(http_status <> 200, true) AS failed,
         (next IS NULL OR next = ''
          OR row_number() OVER (PARTITION BY request_id, order_id, next ORDER BY page_no) > 1) AS stops
  FROM pages),
walked AS (
  SELECT *, coalesce(bool_or(failed OR stops OR gap) OVER (PARTITION BY request_id, order_id ORDER BY page_no
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS blocked
  FROM flagged)
SELECT request_id, order_id, page_no, CAST(fills AS INTEGER) AS fills,
       NOT last_value(stops) OVER (PARTITION BY request_id, order_id ORDER BY page_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS truncated
FROM walked WHERE NOT blocked AND NOT failed AND NOT gap"""

UNION_EXECUTIONS_SQL = rf"""
WITH kept AS ({VALID_PAGE_PREFIX_SQL}),
pages AS (SELECT DISTINCT ON (request_id, order_id, page_no) request_id, order_id, page_no, data FROM fill_pages)
SELECT p.request_id, p.order_id, p.page_no, CAST(i AS INTEGER) AS pos,
       p.data[i].ExecID AS exec_id, p.data[i]."Timestamp" AS timestamp,
       p.data[i].TransactTime AS transact_time, p.data[i].Quantity AS quantity
FROM pages p SEMI JOIN kept k USING (request_id, order_id, page_no),
     LATERAL (SELECT unnest(generate_series(1, len(p.data))) AS i)"""

_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
_NUM = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

NORMALIZE_EXECUTIONS_SQL = rf"""
SELECT request_id, order_id, page_no, pos,
  CASE WHEN regexp_matches(t, '{_ISO}')
       THEN TRY_CAST(replace(regexp_extract(t, '{_ISO}', 1), 'T', ' ') AS TIMESTAMP) END AS executed_at,
  CASE WHEN quantity IS NULL THEN 0.0
       WHEN regexp_matches(q, '{_NUM}') THEN TRY_CAST(q AS DOUBLE) END AS quantity
FROM (SELECT *, CASE WHEN timestamp IS NULL OR timestamp = '' THEN transact_time ELSE timestamp END AS t,
             regexp_replace(quantity, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS q
      FROM ({UNION_EXECUTIONS_SQL}))"""

EXECUTIONS_FOR_ORDERS_SQL = rf"""
SELECT e.* FROM ({NORMALIZE_EXECUTIONS_SQL}) e
SEMI JOIN (SELECT DISTINCT request_id, order_id FROM ({REQUESTED_ORDER_IDS_SQL}) WHERE order_id <> '') r
USING (request_id, order_id)"""

DAILY_EXECUTED_QUANTITY_SQL = rf"""
SELECT request_id, CAST(executed_at AS DATE) AS trading_date, coalesce(sum(quantity), 0.0) AS quantity
FROM ({EXECUTIONS_FOR_ORDERS_SQL}) WHERE executed_at IS NOT NULL GROUP BY 1, 2"""

TOTAL_EXECUTED_QUANTITY_SQL = rf"""
SELECT r.request_id, coalesce(sum(e.quantity), 0.0) AS total_quantity
FROM (SELECT request_id FROM slash_requests
      WHERE command = '/flr-report' AND regexp_matches(text, '[^\s\v\x{{85}}\p{{Z}}]')) r
LEFT JOIN ({EXECUTIONS_FOR_ORDERS_SQL}) e USING (request_id)
GROUP BY r.request_id"""

MARKET_POINTS_SQL = r"""
SELECT request_id, CAST(i AS INTEGER) AS pos,
       make_timestamp(CAST(prices[i][1] AS BIGINT) * 1000) AS point_time,
       prices[i][2] AS price, total_volumes[i][2] AS usd_volume
FROM market_charts c, LATERAL (SELECT unnest(generate_series(1, len(c.prices))) AS i)"""

MARKET_DAILY_VOLUME_SQL = rf"""
SELECT request_id, market_date,
       CASE WHEN p.price IS NULL OR p.price = 0 OR p.usd_volume IS NULL THEN 0.0
            ELSE p.usd_volume / p.price END AS volume_units
FROM (SELECT request_id, CAST(point_time AS DATE) AS market_date,
             arg_max({{'price': price, 'usd_volume': usd_volume}}, pos) AS p
      FROM ({MARKET_POINTS_SQL}) WHERE point_time IS NOT NULL GROUP BY 1, 2)"""

TRAILING_MARKET_VOLUME_SQL = rf"""
SELECT d.request_id, d.trading_date, coalesce(sum(m.volume_units), 0.0) AS volume_30d
FROM ({DAILY_EXECUTED_QUANTITY_SQL}) d
LEFT JOIN ({MARKET_DAILY_VOLUME_SQL}) m
  ON m.request_id = d.request_id AND m.market_date BETWEEN d.trading_date - 29 AND d.trading_date
GROUP BY 1, 2"""

SELL_PRESSURE_SQL = rf"""
SELECT request_id, trading_date, quantity, volume_30d, avg_daily_sell,
       CASE WHEN avg_daily_sell <> 0 THEN quantity / avg_daily_sell ELSE 0.0 END AS sell_pressure
FROM (SELECT d.request_id, d.trading_date, d.quantity, t.volume_30d,
             CASE WHEN t.volume_30d <> 0 THEN t.volume_30d / 30 ELSE 0.0 END AS avg_daily_sell
      FROM ({DAILY_EXECUTED_QUANTITY_SQL}) d
      JOIN ({TRAILING_MARKET_VOLUME_SQL}) t USING (request_id, trading_date))"""

RECENT_TRADING_DAYS_SQL = rf"""
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY trading_date) AS INTEGER) AS position,
       trading_date, quantity, volume_30d, avg_daily_sell, sell_pressure
FROM (SELECT * FROM ({SELL_PRESSURE_SQL})
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trading_date DESC) <= 5)"""

SELL_PRESSURE_REPORT_SQL = rf"""
SELECT r.request_id, r.trading_date, r.quantity, r.volume_30d, r.avg_daily_sell, r.sell_pressure, t.total_quantity
FROM (SELECT * FROM ({SELL_PRESSURE_SQL})
      QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY trading_date DESC) <= 5) r
JOIN ({TOTAL_EXECUTED_QUANTITY_SQL}) t USING (request_id)"""

FILL_RECONCILIATION_SQL = rf"""
WITH pairs AS (SELECT request_id, order_id, max(fetched_at) AS fetched_at FROM fill_pages GROUP BY ALL),
told AS (SELECT order_id, received_at, TRY_CAST(q AS DOUBLE) AS q
         FROM (SELECT *, regexp_replace(cum_qty, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS q FROM ({DECODE_ORDER_MESSAGES_SQL}))
         WHERE regexp_matches(q, '{_NUM}')),
reported AS (SELECT request_id, order_id, max(q) AS q FROM pairs JOIN told USING (order_id) WHERE received_at <= fetched_at GROUP BY ALL),
executed AS (SELECT request_id, order_id, sum(quantity) AS q FROM ({NORMALIZE_EXECUTIONS_SQL}) GROUP BY ALL),
ended AS (SELECT request_id, order_id, bool_or(truncated) AS cut FROM ({VALID_PAGE_PREFIX_SQL}) GROUP BY ALL)
SELECT request_id, order_id, fetched_at, coalesce(e.q, 0.0) AS executed_quantity, r.q AS reported_quantity,
       coalesce(e.q, 0.0) / nullif(r.q, 0) AS coverage, coalesce(cut, true) AS truncated
FROM pairs LEFT JOIN reported r USING (request_id, order_id) LEFT JOIN executed e USING (request_id, order_id)
     LEFT JOIN ended USING (request_id, order_id)"""

EXECUTION_VS_MARKET_SQL = rf"""
WITH fills AS (
  SELECT e.request_id, CAST(executed_at AS DATE) AS trading_date, e.quantity AS q, p.data[e.pos].Side AS side, p.data[e.pos].Symbol AS symbol,
         regexp_replace(p.data[e.pos].Price, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS px
  FROM ({EXECUTIONS_FOR_ORDERS_SQL}) e
  JOIN (SELECT DISTINCT ON (request_id, order_id, page_no) * FROM fill_pages) p USING (request_id, order_id, page_no)
  WHERE executed_at IS NOT NULL),
days AS (
  SELECT f.request_id, trading_date, side, sum(q) AS quantity, sum(q * px::DOUBLE) / sum(q) AS avg_price
  FROM (SELECT * FROM fills WHERE regexp_matches(px, '{_NUM}')) f JOIN market_charts c USING (request_id)
  WHERE q > 0 AND px::DOUBLE > 0 AND side IN ('Buy', 'Sell') AND lower(symbol) = lower(c.asset || '-' || c.vs_currency)
  GROUP BY ALL),
market AS (SELECT request_id, CAST(point_time AS DATE) AS trading_date, arg_max({{'price': price}}, pos).price AS price
           FROM ({MARKET_POINTS_SQL}) WHERE point_time IS NOT NULL GROUP BY ALL)
SELECT request_id, trading_date, side, quantity, avg_price, CASE WHEN price > 0 THEN price END AS market_price,
       (avg_price / CASE WHEN price > 0 THEN price END - 1) * 100 AS gap_pct
FROM days LEFT JOIN market USING (request_id, trading_date)"""

DESK_MARKET_SHARE_SQL = rf"""
WITH kept AS MATERIALIZED ({VALID_PAGE_PREFIX_SQL}),
fetches AS (
  SELECT request_id, order_id, NOT bool_or(k.truncated) AS whole, max(p.fetched_at) AS fetched_at
  FROM kept k JOIN fill_pages p USING (request_id, order_id, page_no) GROUP BY 1, 2),
chosen AS (
  SELECT request_id, order_id FROM fetches
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY whole DESC, fetched_at DESC, request_id DESC) = 1),
symbols AS (
  SELECT DISTINCT request_id, order_id, page_no, i AS pos, regexp_replace(split_part(data[i].Symbol, '-', 1), '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g') AS asset
  FROM fill_pages p, LATERAL (SELECT unnest(generate_series(1, len(p.data))) AS i)),
days AS (
  SELECT upper(asset) AS asset, CAST(executed_at AS DATE) AS trading_date, count(DISTINCT order_id) AS orders, sum(quantity) AS quantity
  FROM ({NORMALIZE_EXECUTIONS_SQL}) JOIN symbols USING (request_id, order_id, page_no, pos) SEMI JOIN chosen USING (request_id, order_id)
  WHERE executed_at IS NOT NULL AND quantity > 0 AND asset <> '' GROUP BY 1, 2),
market AS (
  SELECT upper(trim(c.asset)) AS asset, market_date AS trading_date, volume_units AS market_volume
  FROM ({MARKET_DAILY_VOLUME_SQL}) JOIN market_charts c USING (request_id)
  WHERE volume_units > 0 AND CAST(c.fetched_at AS DATE) > market_date
  QUALIFY row_number() OVER (PARTITION BY upper(trim(c.asset)), market_date ORDER BY c.fetched_at DESC, request_id DESC) = 1)
SELECT asset, trading_date, orders, quantity, market_volume, quantity / market_volume AS market_share
FROM days LEFT JOIN market USING (asset, trading_date)"""
