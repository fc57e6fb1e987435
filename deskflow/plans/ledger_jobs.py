"""Ledger and P&L jobs over a folder of landed tables.

Each job takes the session and the folder that holds the tables, reads the raw
P&L sheet rows (``ledger_rows``) and returns one result DataFrame. Parameters
default to the report week ending Friday 2025-08-01 and the desk's standing
exclusion of order 6315.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both engines on them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.formats import format_currency_short
from deskflow.functions.text import first_word
from deskflow.operators import ledger as L
from deskflow.operators import pnl as P
from deskflow.session import job_dir, read_table, use_utc
from deskflow.sources.ledger import ledger_export, ledger_scan
from deskflow.sources.runs import attempt_path

REPORT_CUTOFF = dt.date(2025, 8, 1)
LAST_FRIDAY = dt.date(2025, 12, 26)
YEAR_END = dt.date(2025, 12, 31)
OPEN_END = dt.date(9999, 12, 31)
RANGE_START = dt.date(2024, 7, 1)


def raw_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sheet rows, every column as text."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "ledger_rows")
    return raw.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in raw.columns])


def clean_ledger_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Typed trades as of the cutoff."""
    return L.clean_ledger(raw_ledger(spark, tables_dir), cutoff)


def sheet_import(spark: SparkSession, path: str, cutoff: dt.date = YEAR_END) -> DataFrame:
    """Typed trades as of the cutoff, from a CSV download of the P&L sheet."""
    use_utc(spark)
    return L.clean_ledger(ledger_scan(spark, path), cutoff)


def quiet_clients_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = LAST_FRIDAY) -> DataFrame:
    """Clients with their silence up to the cutoff, and whether it is longer than ever before."""
    return L.quiet_clients(L.clean_ledger(raw_ledger(spark, tables_dir)), cutoff)


def report_restatements(spark: SparkSession, reported: DataFrame, current: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Reported weeks that differ between an earlier and the current download of the sheet's raw rows.

    The trades added and removed go to a change table, in a new folder under ``out_dir``
    (by default under the shared folder).
    """
    reported, current = (L.exclude_orders(L.clean_ledger(raw)) for raw in (reported, current))
    path = attempt_path(out_dir or job_dir(spark, "report_restatements"))
    P.changed_trades(reported, current).write.parquet(path)
    return P.report_restatements(reported, current, spark.read.parquet(path))


def parse_amount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct P&L and revenue text with its parsed amount."""
    return L.distinct_amount_texts(raw_ledger(spark, tables_dir))


def exclude_orders_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF,
                       ids: Iterable[int] = L.DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """The clean ledger without the excluded orders."""
    return L.exclude_orders(clean_ledger_job(spark, tables_dir, cutoff), ids)


def period_flags_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Each clean trade with the period flags of the cutoff."""
    return L.period_flags(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def period_totals_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """P&L and volume sums of the four periods, with the standing exclusion."""
    return P.period_totals(exclude_orders_job(spark, tables_dir, cutoff), cutoff)


def margins_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Year-to-date and weekly margin."""
    return P.margins(period_totals_job(spark, tables_dir, cutoff))


def run_rate_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Days elapsed and annualised run rate."""
    return P.run_rate_of(period_totals_job(spark, tables_dir, cutoff), cutoff)


def week_over_week_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Weekly P&L and volume change against the previous week, in percent."""
    return P.week_over_week(period_totals_job(spark, tables_dir, cutoff))


def pnl_scorecard_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF,
                      excluded: Iterable[int] = L.DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """The nine-metric weekly scorecard as one numeric row."""
    return P.pnl_scorecard(clean_ledger_job(spark, tables_dir, cutoff), cutoff, excluded)


def trader_scorecard_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """The weekly scorecard per trader desk code, with the standing exclusion."""
    ledger = L.clean_ledger(raw_ledger(spark, tables_dir), cutoff, extra=("trader",))
    return P.trader_scorecard(ledger, cutoff)


def scorecard_lines_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """The scorecard as nine labelled text lines."""
    return P.scorecard_lines(pnl_scorecard_job(spark, tables_dir, cutoff))


def scorecard_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scorecard at every Friday the ledger covers."""
    return P.scorecard_history(clean_ledger_job(spark, tables_dir, OPEN_END))


def pnl_change_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly P&L change of every client, at every Friday the ledger covers."""
    return P.pnl_change_drivers(clean_ledger_job(spark, tables_dir, OPEN_END))


def repeated_bookings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders booked more than once, with what copied rows add."""
    return L.repeated_bookings(raw_ledger(spark, tables_dir))


def ledger_quarantine_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Faulty sheet rows, stored as the quarantine table and read back."""
    folder = attempt_path(output_dir or job_dir(spark, "ledger_quarantine"))
    L.ledger_quarantine(raw_ledger(spark, tables_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def volume_pnl_ratio_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = YEAR_END) -> DataFrame:
    """Volume over P&L per clean trade."""
    return L.volume_pnl_ratio(clean_ledger_job(spark, tables_dir, cutoff))


def daily_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One date, P&L, revenue and costs record per sheet row."""
    return L.daily_records(raw_ledger(spark, tables_dir))


def ledger_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, mean P&L and row count of the sheet."""
    return L.ledger_summary(daily_records_job(spark, tables_dir))


def category_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """P&L per trade type as written."""
    return L.category_totals(raw_ledger(spark, tables_dir))


def client_short_name_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = YEAR_END) -> DataFrame:
    """Each distinct client name with its first word."""
    names = clean_ledger_job(spark, tables_dir, cutoff).select("client_name").where(
        F.col("client_name").isNotNull()).distinct()
    return names.select("client_name", first_word("client_name").alias("short_name"))


def daily_totals_job(spark: SparkSession, tables_dir: str, start: dt.date = RANGE_START,
                     end: dt.date = YEAR_END) -> DataFrame:
    """P&L and volume per booking date with trades."""
    return P.daily_totals(clean_ledger_job(spark, tables_dir, YEAR_END), start, end)


def format_currency_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short dollar labels of the daily totals."""
    daily = daily_totals_job(spark, tables_dir)
    return daily.select("booking_date", format_currency_short("pnl").alias("pnl_text"),
                        format_currency_short("volume").alias("volume_text"))


def client_totals_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Weekly P&L and volume per client, with the standing exclusion."""
    return P.client_totals(exclude_orders_job(spark, tables_dir, cutoff), cutoff)


def token_totals_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Weekly P&L and volume per token, with the standing exclusion."""
    return P.token_totals(exclude_orders_job(spark, tables_dir, cutoff), cutoff)


def share_breakdown_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """The four weekly pie-chart breakdowns."""
    return P.share_breakdown(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def top_clients_share_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Top five clients by weekly P&L with their shares."""
    return P.top_clients_share(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def top_clients_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Top ten client first words by weekly P&L."""
    return P.top_clients(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def top_tokens_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Top ten tokens by weekly P&L."""
    return P.top_tokens(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def cumulative_pnl_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """Daily and running year-to-date P&L."""
    return P.cumulative_pnl(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def weekday_profile_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = REPORT_CUTOFF) -> DataFrame:
    """P&L and volume for each day of the report week, Saturday first."""
    return P.weekday_profile(clean_ledger_job(spark, tables_dir, cutoff), cutoff)


def ledger_export_job(spark: SparkSession, tables_dir: str, cutoff: dt.date = YEAR_END,
                      path: str | None = None) -> DataFrame:
    """Write the clean ledger as CSV and read it back with its declared schema."""
    path = path or f"{job_dir(spark, 'ledger_export')}/clean_ledger_csv"
    return ledger_export(clean_ledger_job(spark, tables_dir, cutoff), path)


# --------------------------------------------------------------- reference SQL

# Unicode white space in RE2 syntax, and DuckDB expressions for the shared rules.
_WS = r"[\s\v\x{85}\p{Z}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _has_text(x: str) -> str:
    return f"coalesce(regexp_matches({x}, '[^\\s\\v\\x{{85}}\\p{{Z}}]'), false)"


def _amount(x: str) -> str:
    t = _trim(f"replace({x}, ',', '')")
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(28,8)) END")


def _booking_date(x: str) -> str:
    mon = (f"list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], "
           f"upper(regexp_extract({x}, '^[0-9]{{1,2}}-([A-Za-z]{{3}})-[0-9]{{4}}$', 1)))")
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND {mon} IS NOT NULL "
            f"THEN TRY_CAST(printf('%s-%02d-%02d', regexp_extract({x}, '([0-9]{{4}})$', 1), {mon}, "
            f"CAST(regexp_extract({x}, '^([0-9]{{1,2}})', 1) AS INTEGER)) AS DATE) END")


_CLEAN_ALL = f"""
SELECT * FROM (
  SELECT
    CASE WHEN regexp_full_match({_trim('order_id')}, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract({_trim('order_id')}, '^[+-]?[0-9]+') AS BIGINT) END AS order_id,
    nullif({_trim('client_name')}, '') AS client_name,
    {_booking_date('booking_date')} AS booking_date,
    nullif({_trim('client_leg_1')}, '') AS token,
    {_amount('total_pnl_usd')} AS pnl_usd,
    {_amount('revenue_usd')} AS volume_usd
  FROM ledger_rows
  WHERE {_has_text('order_id')} AND {_has_text('total_pnl_usd')} AND {_has_text('revenue_usd')}
) WHERE order_id IS NOT NULL AND booking_date IS NOT NULL"""

CLEAN_LEDGER_SQL = f"SELECT * FROM ({_CLEAN_ALL}) WHERE booking_date <= DATE '2025-08-01'"

CLEAN_LEDGER_YEAR_END_SQL = f"SELECT * FROM ({_CLEAN_ALL}) WHERE booking_date <= DATE '2025-12-31'"
_EXCLUDED = f"SELECT * FROM ({CLEAN_LEDGER_SQL}) WHERE order_id <> 6315"

PERIOD_TOTALS_SQL = f"""
SELECT
  CAST(coalesce(sum(pnl_usd) FILTER (WHERE year(booking_date) = 2025), 0) AS DECIMAL(38,8)) AS ytd_pnl,
  CAST(coalesce(sum(volume_usd) FILTER (WHERE year(booking_date) = 2025), 0) AS DECIMAL(38,8)) AS ytd_volume,
  CAST(coalesce(sum(pnl_usd) FILTER (WHERE year(booking_date) = 2025 AND month(booking_date) = 8), 0)
       AS DECIMAL(38,8)) AS mtd_pnl,
  CAST(coalesce(sum(volume_usd) FILTER (WHERE year(booking_date) = 2025 AND month(booking_date) = 8), 0)
       AS DECIMAL(38,8)) AS mtd_volume,
  CAST(coalesce(sum(pnl_usd) FILTER (WHERE booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01'), 0)
       AS DECIMAL(38,8)) AS week_pnl,
  CAST(coalesce(sum(volume_usd) FILTER (WHERE booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01'), 0)
       AS DECIMAL(38,8)) AS week_volume,
  CAST(coalesce(sum(pnl_usd) FILTER (WHERE booking_date BETWEEN DATE '2025-07-19' AND DATE '2025-07-25'), 0)
       AS DECIMAL(38,8)) AS prev_week_pnl,
  CAST(coalesce(sum(volume_usd) FILTER (WHERE booking_date BETWEEN DATE '2025-07-19' AND DATE '2025-07-25'), 0)
       AS DECIMAL(38,8)) AS prev_week_volume
FROM ({_EXCLUDED})"""

PNL_SCORECARD_SQL = f"""
SELECT DATE '2025-08-01' AS cutoff, ytd_pnl, mtd_pnl, week_pnl,
  CASE WHEN prev_week_pnl = 0 THEN CASE WHEN week_pnl <> 0 THEN 'inf'::DOUBLE END
       ELSE CAST(week_pnl - prev_week_pnl AS DOUBLE) / CAST(prev_week_pnl AS DOUBLE) * 100 END AS pnl_change_pct,
  CASE WHEN prev_week_volume = 0 THEN CASE WHEN week_volume <> 0 THEN 'inf'::DOUBLE END
       ELSE CAST(week_volume - prev_week_volume AS DOUBLE) / CAST(prev_week_volume AS DOUBLE) * 100
  END AS volume_change_pct,
  week_volume,
  CAST(ytd_pnl AS DOUBLE) / nullif(CAST(ytd_volume AS DOUBLE), 0) AS ytd_margin,
  CAST(week_pnl AS DOUBLE) / nullif(CAST(week_volume AS DOUBLE), 0) AS week_margin,
  CAST(ytd_pnl AS DOUBLE) / 213 * 365 AS run_rate
FROM ({PERIOD_TOTALS_SQL})"""

CLIENT_TOTALS_SQL = f"""
SELECT client_name, CAST(coalesce(sum(pnl_usd), 0) AS DECIMAL(38,8)) AS pnl,
       CAST(coalesce(sum(volume_usd), 0) AS DECIMAL(38,8)) AS volume
FROM ({_EXCLUDED}) WHERE booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01' AND client_name IS NOT NULL
GROUP BY client_name"""

TOKEN_TOTALS_SQL = f"""
SELECT token, CAST(coalesce(sum(pnl_usd), 0) AS DECIMAL(38,8)) AS pnl,
       CAST(coalesce(sum(volume_usd), 0) AS DECIMAL(38,8)) AS volume
FROM ({_EXCLUDED}) WHERE booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01' AND token IS NOT NULL
GROUP BY token"""

DAILY_TOTALS_SQL = f"""
SELECT booking_date, CAST(coalesce(sum(pnl_usd), 0) AS DECIMAL(38,8)) AS pnl,
       CAST(coalesce(sum(volume_usd), 0) AS DECIMAL(38,8)) AS volume
FROM ({CLEAN_LEDGER_YEAR_END_SQL}) WHERE booking_date BETWEEN DATE '2024-07-01' AND DATE '2025-12-31'
GROUP BY booking_date"""

CUMULATIVE_PNL_SQL = f"""
SELECT booking_date, daily_pnl,
       CAST(sum(daily_pnl) OVER (ORDER BY booking_date) AS DECIMAL(38,8)) AS cumulative_pnl
FROM (SELECT booking_date, CAST(sum(pnl_usd) AS DECIMAL(38,8)) AS daily_pnl
      FROM ({CLEAN_LEDGER_SQL}) WHERE pnl_usd IS NOT NULL AND year(booking_date) = 2025
      GROUP BY booking_date)"""

WEEKDAY_PROFILE_SQL = f"""
SELECT CAST((dayofweek(d) + 1) % 7 + 1 AS INTEGER) AS position, dayname(d) AS day_name, d AS booking_date,
       CAST(coalesce(sum(l.pnl_usd), 0) AS DECIMAL(38,8)) AS pnl,
       CAST(coalesce(sum(l.volume_usd), 0) AS DECIMAL(38,8)) AS volume
FROM (SELECT CAST(unnest(generate_series(DATE '2025-07-26', DATE '2025-08-01', INTERVAL 1 DAY)) AS DATE) AS d) s
LEFT JOIN ({CLEAN_LEDGER_SQL}) l ON l.booking_date = s.d
GROUP BY d"""

TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pnl DESC, label) AS INTEGER) AS rank, label, pnl, volume FROM (
  SELECT coalesce(regexp_extract(client_name, '^([^\\s\\v\\x{{85}}\\p{{Z}}]+)', 1), '(unknown)') AS label,
         CAST(sum(pnl_usd) AS DECIMAL(38,8)) AS pnl, CAST(sum(volume_usd) AS DECIMAL(38,8)) AS volume
  FROM ({CLEAN_LEDGER_SQL})
  WHERE booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01'
    AND pnl_usd IS NOT NULL AND volume_usd IS NOT NULL
  GROUP BY 1)
QUALIFY rank <= 10"""

TOP_TOKENS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pnl DESC, label) AS INTEGER) AS rank, label, pnl, volume FROM (
  SELECT coalesce(token, '(unknown)') AS label,
         CAST(sum(pnl_usd) AS DECIMAL(38,8)) AS pnl, CAST(sum(volume_usd) AS DECIMAL(38,8)) AS volume
  FROM ({CLEAN_LEDGER_SQL})
  WHERE booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01'
    AND pnl_usd IS NOT NULL AND volume_usd IS NOT NULL
  GROUP BY 1)
QUALIFY rank <= 10"""

TOP_CLIENTS_SHARE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY pnl DESC, client_name) AS INTEGER) AS rank, client_name, pnl,
       CASE WHEN total <> 0 THEN CAST(pnl AS DOUBLE) / CAST(total AS DOUBLE) * 100 ELSE 0.0 END AS share_pct
FROM (SELECT *, sum(pnl) OVER () AS total FROM ({CLIENT_TOTALS_SQL}))
QUALIFY rank <= 5"""

CATEGORY_TOTALS_SQL = f"""
SELECT trade_type AS category, CAST(coalesce(sum({_amount('total_pnl_usd')}), 0) AS DECIMAL(38,8)) AS pnl
FROM ledger_rows WHERE trade_type IS NOT NULL GROUP BY trade_type"""

LEDGER_SUMMARY_SQL = f"""
SELECT CAST(coalesce(sum(p), 0) AS DECIMAL(38,8)) AS total_pnl,
       CAST(coalesce(sum(r), 0) AS DECIMAL(38,8)) AS total_revenue,
       CAST(coalesce(sum(c), 0) AS DECIMAL(38,8)) AS total_costs,
       avg(CAST(p AS DOUBLE)) AS daily_average,
       CAST(count(*) AS BIGINT) AS total_days
FROM (SELECT {_amount('total_pnl_usd')} AS p, {_amount('revenue_usd')} AS r, {_amount('costs_usd')} AS c
      FROM ledger_rows)"""

VOLUME_PNL_RATIO_SQL = f"""
SELECT order_id, booking_date, pnl_usd, volume_usd,
       CASE WHEN pnl_usd <> 0 THEN CAST(volume_usd AS DOUBLE) / CAST(pnl_usd AS DOUBLE) END AS ratio
FROM ({CLEAN_LEDGER_YEAR_END_SQL})"""

PARSE_AMOUNT_SQL = f"""
SELECT raw, {_amount('raw')} AS amount FROM (
  SELECT total_pnl_usd AS raw FROM ledger_rows UNION SELECT revenue_usd FROM ledger_rows) WHERE raw IS NOT NULL"""

EXCLUDE_ORDERS_SQL = _EXCLUDED

PERIOD_FLAGS_SQL = f"""
SELECT order_id, booking_date, pnl_usd, volume_usd,
  coalesce(year(booking_date) = 2025 AND booking_date <= DATE '2025-08-01', false) AS in_ytd,
  coalesce(year(booking_date) = 2025 AND month(booking_date) = 8 AND booking_date <= DATE '2025-08-01', false)
    AS in_mtd,
  coalesce(booking_date BETWEEN DATE '2025-07-26' AND DATE '2025-08-01', false) AS in_week,
  coalesce(booking_date BETWEEN DATE '2025-07-19' AND DATE '2025-07-25', false) AS in_prev_week
FROM ({CLEAN_LEDGER_SQL})"""

MARGINS_SQL = f"SELECT ytd_margin, week_margin FROM ({PNL_SCORECARD_SQL})"

RUN_RATE_SQL = f"SELECT CAST(213 AS INTEGER) AS days_elapsed, run_rate FROM ({PNL_SCORECARD_SQL})"

WEEK_OVER_WEEK_SQL = f"SELECT pnl_change_pct, volume_change_pct FROM ({PNL_SCORECARD_SQL})"

DAILY_RECORDS_SQL = f"""
SELECT coalesce(strftime({_booking_date('booking_date')}, '%Y-%m-%d'), '') AS date,
       {_amount('total_pnl_usd')} AS pnl, {_amount('revenue_usd')} AS revenue, {_amount('costs_usd')} AS costs
FROM ledger_rows"""

CLIENT_SHORT_NAME_SQL = f"""
SELECT client_name, regexp_extract(client_name, '([^\\s\\v\\x{{85}}\\p{{Z}}]+)', 1) AS short_name
FROM (SELECT DISTINCT client_name FROM ({CLEAN_LEDGER_YEAR_END_SQL}) WHERE client_name IS NOT NULL)"""

QUIET_CLIENTS_SQL = f"""
WITH trades AS (SELECT lower(client_name) AS client, * FROM ({_CLEAN_ALL}) WHERE client_name IS NOT NULL AND booking_date <= DATE '2025-12-26'),
spelling AS (SELECT client, client_name FROM trades GROUP BY client, client_name
             QUALIFY row_number() OVER (PARTITION BY client ORDER BY count(*) DESC, client_name) = 1),
gaps AS (SELECT client, max(gap) AS longest_gap FROM (
           SELECT client, booking_date - lag(booking_date) OVER (PARTITION BY client ORDER BY booking_date) AS gap
           FROM (SELECT DISTINCT client, booking_date FROM trades)) GROUP BY client),
last AS (SELECT client, max(booking_date) AS last_trade FROM trades GROUP BY client),
year AS (SELECT client, sum(pnl_usd) AS pnl FROM trades JOIN last USING (client) WHERE booking_date >= last_trade - 364 GROUP BY client)
SELECT client_name, last_trade, CAST(DATE '2025-12-26' - last_trade AS INTEGER) AS days_silent, CAST(longest_gap AS INTEGER) AS longest_gap,
       coalesce(DATE '2025-12-26' - last_trade > longest_gap, false) AS quiet, CAST(coalesce(pnl, 0) AS DECIMAL(38,8)) AS year_pnl
FROM last JOIN spelling USING (client) JOIN gaps USING (client) JOIN year USING (client)"""
