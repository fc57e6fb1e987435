"""The weekly P&L report, end to end, for every admitted ``/pnl-report last`` request.

Plan: read the raw sheet as text, clean it, export the clean ledger as CSV and
read it back with its declared schema (the stored export also cuts the
lineage). Every distinct cutoff of the admitted requests is then served at
once: the scorecard comes from a calendar spine of daily sums, and the chart
tables are grouped by cutoff over the trades of each report week (an
equi-join of trades to the seven dates of each week). Reports are stored
under their period key; writing a period again replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.dates import (
    period_day_label,
    period_file_label,
    period_range_label,
    period_short_label,
    report_cutoff,
)
from deskflow.functions.formats import fixed
from deskflow.operators import ledger as L
from deskflow.operators import pnl as P
from deskflow.plans.ledger_jobs import raw_ledger
from deskflow.session import job_dir, read_table, run_concurrently, shared_dir, use_utc
from deskflow.sources.ledger import ledger_export
from deskflow.sources.sinks import report_sink

PNL_COMMAND = "/pnl-report"
PNL_ARGUMENT = "last"


def pnl_report_requests(requests: DataFrame) -> DataFrame:
    """Every /pnl-report request with its cutoff, whatever its text or channel."""
    return requests.where(F.col("command") == PNL_COMMAND).select(
        "request_id", "requested_at", report_cutoff("requested_at").alias("cutoff"), "text", "channel_id")


def admitted_pnl_requests(requests: DataFrame, channels: DataFrame) -> DataFrame:
    """Requests whose text is exactly 'last' from a channel allowed to receive P&L.

    Channels are the chat workspace's small channel dimension, broadcast.
    """
    allowed = channels.where(F.col("pnl_allowed")).select("channel_id").distinct()
    return (pnl_report_requests(requests).where(F.col("text") == PNL_ARGUMENT)
            .join(allowed, "channel_id", "left_semi")
            .select("request_id", "requested_at", "cutoff"))


def period_labels(cutoffs: DataFrame) -> DataFrame:
    """Text labels of each report week: full, file-safe, short and the cutoff day."""
    return cutoffs.select("cutoff").distinct().select(
        "cutoff",
        period_range_label("cutoff").alias("range_label"),
        period_file_label("cutoff").alias("file_label"),
        period_short_label("cutoff").alias("short_label"),
        period_day_label("cutoff").alias("day_label"),
    )


def week_ledger(ledger: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Trades of each report week, tagged with the week's cutoff.

    Each cutoff expands to its seven dates (a table bounded by the calendar),
    so the trades meet their weeks through an equi-join on booking_date.
    """
    days = cutoffs.select("cutoff", F.explode(F.sequence(F.date_sub("cutoff", 6), F.col("cutoff")))
                          .alias("booking_date"))
    return ledger.join(days, "booking_date")


def summary_text(scorecards: DataFrame, top: DataFrame, labels: DataFrame) -> DataFrame:
    """The chat message of each cutoff: period, weekly P&L, volume, margin and top clients."""
    lines = P.scorecard_lines(scorecards, keep=["cutoff"])
    value = {label: F.max(F.when(F.col("label") == label, F.col("value"))) for label in
             ("Weekly PnL", "Client Volume", "Weekly Margin")}
    picked = lines.groupBy("cutoff").agg(*[v.alias(k.replace(" ", "_")) for k, v in value.items()])
    top_lines = (top.groupBy("cutoff")
                 .agg(F.array_sort(F.collect_list(F.struct(
                     "rank", F.concat(F.lit("• "), F.col("client_name"), F.lit(": "),
                                      fixed("share_pct", 1, False), F.lit("%")).alias("line")))).alias("_top")))
    clients = F.when(F.size("_top") > 0, F.array_join(F.concat(
        F.array(F.lit("Top 5 Clients by P&L:")), F.transform("_top", lambda x: x["line"])), "\n"))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("Attached is the weekly trading summary for "), F.col("short_label")),
        F.concat(F.lit("Weekly P&L: "), F.regexp_replace("Weekly_PnL", r"\$", "")),
        F.concat(F.lit("Weekly Volume: "), F.col("Client_Volume")),
        F.concat(F.lit("Weekly Margin: "), F.col("Weekly_Margin")),
        F.lit(""),
        F.coalesce(clients, F.lit("Top 5 Clients: No data available")),
    )
    return (picked.join(labels, "cutoff").join(top_lines, "cutoff", "left")
            .select("cutoff", text.alias("text")))


def chart_tables(ledger: DataFrame, cutoffs: DataFrame,
                 excluded=L.DEFAULT_EXCLUDED_ORDERS) -> dict[str, DataFrame]:
    """The data behind the report's charts, for every cutoff at once (column ``cutoff``).

    The exclusion list applies to the top-five share table only, as in the
    scorecard; the charts show every trade.
    """
    week = week_ledger(ledger, cutoffs)
    by = ["cutoff"]
    c = "cutoff"
    return {
        "cumulative_pnl": P.cumulative_pnl_by_cutoff(ledger, cutoffs),
        "weekday_profile": P.weekday_profile(ledger, cutoffs=cutoffs),
        "top_clients": P.top_clients(week, c, by=by),
        "top_tokens": P.top_tokens(week, c, by=by),
        "share_breakdown": P.share_breakdown(week, c, by=by),
        "top_clients_share": P.top_clients_share(week, c, excluded=excluded, by=by),
    }


def weekly_pnl_report_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          excluded=L.DEFAULT_EXCLUDED_ORDERS, store: bool = True) -> DataFrame:
    """Scorecard of every admitted request, with export, charts, report and summary stored."""
    use_utc(spark)
    shared_dir(spark)
    out = output_dir or job_dir(spark, "weekly_pnl_report")
    requests = read_table(spark, tables_dir, "slash_requests")
    channels = read_table(spark, tables_dir, "chat_channels")
    admitted = admitted_pnl_requests(requests, channels)
    cutoffs = admitted.select("cutoff").distinct()
    clean = L.clean_ledger(raw_ledger(spark, tables_dir))
    ledger = ledger_export(clean, f"{out}/clean_ledger_csv") if store else clean
    # The read-back ledger feeds every output of the report: parse the CSV once.
    ledger = ledger.persist()
    try:
        scorecards = P.scorecards_at(ledger, cutoffs, excluded).checkpoint()
        result = admitted.join(scorecards, "cutoff").select("request_id", *P.SCORECARD_COLUMNS)
        if store:
            labels = period_labels(cutoffs)
            keyed = labels.select("cutoff", F.col("file_label").alias("period"))
            charts = chart_tables(ledger, cutoffs, excluded)
            outputs = {f"charts/{name}": table.join(keyed, "cutoff") for name, table in charts.items()}
            outputs["scorecard"] = P.scorecard_lines(scorecards, keep=["cutoff"]).join(keyed, "cutoff")
            summaries = admitted.join(summary_text(scorecards, charts["top_clients_share"], labels),
                                      "cutoff").select("request_id", "cutoff", "text")
            outputs["summaries"] = summaries.join(keyed, "cutoff")
            run_concurrently([lambda t=table, n=name: report_sink(t, f"{out}/{n}", ["period"], covered=keyed)
                              for name, table in outputs.items()])
    finally:
        ledger.unpersist()
    return result


def report_cutoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cutoff date of every /pnl-report request."""
    use_utc(spark)
    return pnl_report_requests(read_table(spark, tables_dir, "slash_requests")).select(
        "request_id", "requested_at", "cutoff")


def period_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of every distinct report week among the /pnl-report requests."""
    return period_labels(report_cutoff_job(spark, tables_dir))


def weekly_summary_text_job(spark: SparkSession, tables_dir: str,
                            excluded=L.DEFAULT_EXCLUDED_ORDERS) -> DataFrame:
    """Chat message of every admitted /pnl-report request."""
    use_utc(spark)
    requests = read_table(spark, tables_dir, "slash_requests")
    channels = read_table(spark, tables_dir, "chat_channels")
    admitted = admitted_pnl_requests(requests, channels)
    cutoffs = admitted.select("cutoff").distinct()
    ledger = L.clean_ledger(raw_ledger(spark, tables_dir))
    scorecards = P.scorecards_at(ledger, cutoffs, excluded)
    top = P.top_clients_share(week_ledger(ledger, cutoffs), "cutoff", excluded=excluded, by=["cutoff"])
    return admitted.join(summary_text(scorecards, top, period_labels(cutoffs)), "cutoff").select(
        "request_id", "text")


REPORT_CUTOFF_SQL = """
SELECT request_id, requested_at,
  CAST(CAST(requested_at - INTERVAL 18 HOUR AS DATE)
       - CAST((dayofweek(CAST(requested_at - INTERVAL 18 HOUR AS DATE)) + 2) % 7 AS INTEGER) AS DATE) AS cutoff
FROM slash_requests WHERE command = '/pnl-report'"""

PERIOD_LABELS_SQL = f"""
SELECT cutoff,
       strftime(cutoff - 6, '%-d/%-m/%Y') || ' - ' || strftime(cutoff, '%-d/%-m/%Y') AS range_label,
       replace(strftime(cutoff - 6, '%-d/%-m/%Y') || ' - ' || strftime(cutoff, '%-d/%-m/%Y'), '/', '-') AS file_label,
       strftime(cutoff - 6, '%-d/%-m') || ' - ' || strftime(cutoff, '%-d/%-m') AS short_label,
       strftime(cutoff, '%d/%m/%Y') AS day_label
FROM (SELECT DISTINCT cutoff FROM ({REPORT_CUTOFF_SQL}))"""
