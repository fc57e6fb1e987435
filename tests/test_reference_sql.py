"""Each job with a reference SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from deskflow.plans import ledger_jobs, monitor_jobs, pressure_jobs, weekly_report
from support import assert_same_rows, duck, rows_of, sql_rows

CASES = [
    (ledger_jobs.clean_ledger_job, ledger_jobs.CLEAN_LEDGER_SQL),
    (ledger_jobs.parse_amount_job, ledger_jobs.PARSE_AMOUNT_SQL),
    (ledger_jobs.period_totals_job, ledger_jobs.PERIOD_TOTALS_SQL),
    (ledger_jobs.pnl_scorecard_job, ledger_jobs.PNL_SCORECARD_SQL),
    (ledger_jobs.client_totals_job, ledger_jobs.CLIENT_TOTALS_SQL),
    (ledger_jobs.token_totals_job, ledger_jobs.TOKEN_TOTALS_SQL),
    (ledger_jobs.daily_totals_job, ledger_jobs.DAILY_TOTALS_SQL),
    (ledger_jobs.cumulative_pnl_job, ledger_jobs.CUMULATIVE_PNL_SQL),
    (ledger_jobs.weekday_profile_job, ledger_jobs.WEEKDAY_PROFILE_SQL),
    (ledger_jobs.top_clients_job, ledger_jobs.TOP_CLIENTS_SQL),
    (ledger_jobs.top_tokens_job, ledger_jobs.TOP_TOKENS_SQL),
    (ledger_jobs.top_clients_share_job, ledger_jobs.TOP_CLIENTS_SHARE_SQL),
    (ledger_jobs.category_totals_job, ledger_jobs.CATEGORY_TOTALS_SQL),
    (ledger_jobs.ledger_summary_job, ledger_jobs.LEDGER_SUMMARY_SQL),
    (ledger_jobs.volume_pnl_ratio_job, ledger_jobs.VOLUME_PNL_RATIO_SQL),
    (weekly_report.report_cutoff_job, weekly_report.REPORT_CUTOFF_SQL),
    (ledger_jobs.exclude_orders_job, ledger_jobs.EXCLUDE_ORDERS_SQL),
    (ledger_jobs.period_flags_job, ledger_jobs.PERIOD_FLAGS_SQL),
    (ledger_jobs.margins_job, ledger_jobs.MARGINS_SQL),
    (ledger_jobs.run_rate_job, ledger_jobs.RUN_RATE_SQL),
    (ledger_jobs.week_over_week_job, ledger_jobs.WEEK_OVER_WEEK_SQL),
    (ledger_jobs.daily_records_job, ledger_jobs.DAILY_RECORDS_SQL),
    (ledger_jobs.client_short_name_job, ledger_jobs.CLIENT_SHORT_NAME_SQL),
    (weekly_report.period_labels_job, weekly_report.PERIOD_LABELS_SQL),
    (monitor_jobs.watched_order_ids_job, monitor_jobs.WATCHED_ORDER_IDS_SQL),
    (monitor_jobs.watchlist_scan_job, monitor_jobs.WATCHLIST_SCAN_SQL),
    (monitor_jobs.admit_requests_job, monitor_jobs.ADMIT_REQUESTS_SQL),
    (monitor_jobs.new_watch_requests_job, monitor_jobs.NEW_WATCH_REQUESTS_SQL),
    (monitor_jobs.order_snapshot_scan_job, monitor_jobs.ORDER_SNAPSHOT_SCAN_SQL),
    (monitor_jobs.filled_market_count_job, monitor_jobs.FILLED_MARKET_COUNT_SQL),
    (monitor_jobs.decode_order_messages_job, monitor_jobs.DECODE_ORDER_MESSAGES_SQL),
    (monitor_jobs.watched_updates_job, monitor_jobs.WATCHED_UPDATES_SQL),
    (monitor_jobs.normalize_updates_job, monitor_jobs.NORMALIZE_UPDATES_SQL),
    (monitor_jobs.latest_order_state_job, monitor_jobs.LATEST_ORDER_STATE_SQL),
    (monitor_jobs.first_seen_alerts_job, monitor_jobs.FIRST_SEEN_ALERTS_SQL),
    (monitor_jobs.status_change_alerts_job, monitor_jobs.STATUS_CHANGE_ALERTS_SQL),
    (monitor_jobs.completion_alerts_job, monitor_jobs.COMPLETION_ALERTS_SQL),
    (monitor_jobs.status_glyph_job, monitor_jobs.STATUS_GLYPH_SQL),
    (pressure_jobs.requested_order_ids_job, pressure_jobs.REQUESTED_ORDER_IDS_SQL),
    (pressure_jobs.valid_page_prefix_job, pressure_jobs.VALID_PAGE_PREFIX_SQL),
    (pressure_jobs.union_executions_job, pressure_jobs.UNION_EXECUTIONS_SQL),
    (pressure_jobs.normalize_executions_job, pressure_jobs.NORMALIZE_EXECUTIONS_SQL),
    (pressure_jobs.executions_for_orders_job, pressure_jobs.EXECUTIONS_FOR_ORDERS_SQL),
    (pressure_jobs.daily_executed_quantity_job, pressure_jobs.DAILY_EXECUTED_QUANTITY_SQL),
    (pressure_jobs.total_executed_quantity_job, pressure_jobs.TOTAL_EXECUTED_QUANTITY_SQL),
    (pressure_jobs.market_points_job, pressure_jobs.MARKET_POINTS_SQL),
    (pressure_jobs.market_daily_volume_job, pressure_jobs.MARKET_DAILY_VOLUME_SQL),
    (pressure_jobs.trailing_market_volume_job, pressure_jobs.TRAILING_MARKET_VOLUME_SQL),
    (pressure_jobs.sell_pressure_job, pressure_jobs.SELL_PRESSURE_SQL),
    (pressure_jobs.recent_trading_days_job, pressure_jobs.RECENT_TRADING_DAYS_SQL),
    (pressure_jobs.sell_pressure_report_job, pressure_jobs.SELL_PRESSURE_REPORT_SQL),
    (pressure_jobs.fill_reconciliation_job, pressure_jobs.FILL_RECONCILIATION_SQL),
    (pressure_jobs.execution_vs_market_job, pressure_jobs.EXECUTION_VS_MARKET_SQL),
    (ledger_jobs.quiet_clients_job, ledger_jobs.QUIET_CLIENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(rows_of(job(spark, sf001)), sql_rows(duck(sf001), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(rows_of(job(spark, odd)), sql_rows(duck(odd), sql))
