"""Date and time rules of the desk's reports, as Column expressions.

All times are UTC. Jobs pin the session time zone to UTC (see
``deskflow.session.use_utc``) so that date extraction never depends on the
machine's zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column

from deskflow.functions.text import expr, sql_string

# English month abbreviations, January first; the ledger writes dates as
# '01-Aug-2025' with the month in any case.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_BOOKING_DATE = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})\z"

# ISO-8601 date-time with optional seconds fraction and an optional zone suffix
# that is dropped without being applied.
_ISO_DATETIME = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)"
                 r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$")


def date_sql(value: str | dt.date) -> str:
    """SQL for a date: a literal for a date or 'YYYY-MM-DD' text, else a column name or expression."""
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        return f"DATE'{value}'"
    if isinstance(value, str):
        return value
    raise TypeError(f"a date or a column name is expected, not {type(value).__name__}")


def as_date(value: str | dt.date) -> Column:
    """A date literal, or the date column or expression named by ``value``."""
    return expr(date_sql(value))


def parse_booking_date_sql(c: str) -> str:
    pat = sql_string(_BOOKING_DATE)
    months = "array(" + ", ".join(sql_string(m) for m in MONTH_ABBREVIATIONS) + ")"
    mon = f"array_position({months}, upper(regexp_extract({c}, {pat}, 2)))"
    text = (f"concat_ws('-', regexp_extract({c}, {pat}, 3), CAST({mon} AS STRING), "
            f"regexp_extract({c}, {pat}, 1))")
    return f"CASE WHEN {c} RLIKE {pat} AND {mon} > 0 THEN try_to_date({text}, 'yyyy-M-d') END"


def parse_booking_date(c: str) -> Column:
    """Ledger date text such as '1-Aug-2025' or '01-AUG-2025' to a date.

    Other shapes and impossible dates ('31-Sep-2025') give null.
    """
    return expr(parse_booking_date_sql(c))


def parse_iso_datetime_sql(c: str) -> str:
    pat = sql_string(_ISO_DATETIME)
    return (f"CAST(CASE WHEN {c} RLIKE {pat} "
            f"THEN try_cast(regexp_extract({c}, {pat}, 1) AS TIMESTAMP_NTZ) END AS TIMESTAMP)")


def parse_iso_datetime(c: str) -> Column:
    """ISO-8601 text to a UTC timestamp; a zone suffix is ignored, not applied.

    '2025-08-01T23:30:00-05:00' is therefore 2025-08-01 23:30 UTC. Unreadable
    text gives null.
    """
    return expr(parse_iso_datetime_sql(c))


def report_cutoff(requested_at: str) -> Column:
    """Most recent Friday, where a Friday counts only from 18:00 UTC."""
    return expr(f"date_sub(next_day(to_date({requested_at} - INTERVAL 18 HOURS), 'FRI'), 7)")


def trading_date(ts: str, cutoff_hour: int | str = 24) -> Column:
    """Trading date of a fill: the UTC date of ts minus (24 - h) hours.

    For h = 0 or 24 there is no shift, so the day rolls over at midnight.
    ``cutoff_hour`` is a number or a SQL expression.
    """
    h = str(cutoff_hour)
    shift = f"CASE WHEN {h} IN (0, 24) THEN 0 ELSE 24 - {h} END"
    return expr(f"to_date({ts} - make_dt_interval(0, CAST({shift} AS INT)))")


def weekday_position(d: str) -> Column:
    """Position of a date's weekday in a Saturday-first week, 1 to 7."""
    return expr(f"CAST(pmod(dayofweek({d}), 7) + 1 AS INT)")


def _day_month_year_sql(d: str) -> str:
    return f"date_format({d}, 'd/M/yyyy')"


def _range_label_sql(c: str) -> str:
    return f"concat_ws(' - ', {_day_month_year_sql(f'date_sub({c}, 6)')}, {_day_month_year_sql(c)})"


def period_range_label(cutoff: str) -> Column:
    """'26/7/2025 - 1/8/2025' for the week ending on cutoff."""
    return expr(_range_label_sql(cutoff))


def period_file_label(cutoff: str) -> Column:
    """The range label with '/' replaced by '-', safe in file names."""
    return expr(f"replace({_range_label_sql(cutoff)}, '/', '-')")


def period_short_label(cutoff: str) -> Column:
    """'26/7 - 1/8': the report week as day/month, for any year."""
    return expr(f"concat_ws(' - ', date_format(date_sub({cutoff}, 6), 'd/M'), date_format({cutoff}, 'd/M'))")


def period_day_label(cutoff: str) -> Column:
    """'01/08/2025': the cutoff as dd/MM/yyyy."""
    return expr(f"date_format({cutoff}, 'dd/MM/yyyy')")


# Scheduled checks run every 12 hours at 10:30 and 22:30 UTC.
TICK_OFFSET_SECONDS = 10 * 3600 + 30 * 60
TICK_PERIOD_SECONDS = 12 * 3600
_OFFSET_US = TICK_OFFSET_SECONDS * 1_000_000
_PERIOD_US = TICK_PERIOD_SECONDS * 1_000_000


def tick_index_after(ts: str) -> Column:
    """Index of the first scheduled tick strictly after ts.

    Tick k is at epoch + 10:30 + 12h * k; a time equal to a tick belongs to the
    next one, so 'received before T' holds for every tick from this index on.
    """
    return expr(f"CAST(floor((unix_micros({ts}) - {_OFFSET_US}) / {_PERIOD_US}) + 1 AS BIGINT)")


def tick_index_at_or_before(ts: str) -> Column:
    """Index of the latest scheduled tick at or before ts."""
    return expr(f"CAST(floor((unix_micros({ts}) - {_OFFSET_US}) / {_PERIOD_US}) AS BIGINT)")


def tick_time(k: str) -> Column:
    """Timestamp of tick index k."""
    return expr(f"timestamp_micros({k} * {_PERIOD_US} + {_OFFSET_US})")
