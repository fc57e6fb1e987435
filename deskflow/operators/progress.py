"""How orders progress: when they should be done, and what the open ones still have to trade.

These operators look at every order in the feed, watched or not. An order closes at its
first entry that is completely filled or has a closing status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.dates import parse_iso_datetime
from deskflow.functions.orders import base_asset_sql, fill_pct
from deskflow.functions.text import blank_to_null_sql, expr, number_or_zero_sql, numbers_readable
from deskflow.operators.feed import SEQ_RANGE, UPDATE_KEY
from deskflow.operators.pressure import TRAILING_DAYS, chart_volumes
from deskflow.session import shared_dir

CLOSES = "(fill_pct >= 100 OR coalesce(status IN ('Filled', 'DoneForDay', 'Canceled', 'Rejected'), false))"
#: The latest time that a forecast can name.
FAR_FUTURE = "timestamp'9999-12-31 00:00:00'"


def readable_entries(decoded: DataFrame) -> DataFrame:
    """Decoded entries whose numbers can be read, with quantities as numbers and ``fill_pct``."""
    readable = decoded.where(numbers_readable("cum_qty", "order_qty", "avg_px", "leaves_qty"))
    return (readable.withColumns({c: expr(number_or_zero_sql(c)) for c in ("cum_qty", "order_qty")})
            .withColumn("fill_pct", fill_pct("cum_qty", "order_qty")))


def _first(value: str, condition: str) -> Column:
    return expr(f"min_by({value}, struct(seq, pos)) FILTER (WHERE {condition})")


def with_highest_before(entries: DataFrame, *columns: str) -> DataFrame:
    """Each entry with ``highest_<column>``: the highest value in its order's earlier entries, else null.

    A long-running order can hold a large share of the feed. The running maxima are taken
    within ranges of ``seq``, and only the ranges' own maxima are carried on.
    """
    df = entries.withColumn("_range", F.floor(F.col("seq") / SEQ_RANGE))
    tops = df.groupBy("order_id", "_range").agg(*[F.max(c).alias(f"_top_{c}") for c in columns])
    ranges = Window.partitionBy("order_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("order_id", "_range", *[F.max(f"_top_{c}").over(ranges).alias(f"_carried_{c}") for c in columns])
    earlier = Window.partitionBy("order_id", "_range").orderBy(*UPDATE_KEY).rowsBetween(Window.unboundedPreceding, -1)
    within = df.select("*", *[F.max(c).over(earlier).alias(f"_within_{c}") for c in columns])
    return (within.join(carried, ["order_id", "_range"])
            .select(*entries.columns, *[F.greatest(f"_carried_{c}", f"_within_{c}").alias(f"highest_{c}") for c in columns]))


def progress_steps(entries: DataFrame) -> DataFrame:
    """The entries that bring an order further: its first, new highs of its fill, and its closing.

    Needs ``closes`` beside the quantities. Steps of steps and newer entries are the steps of all.
    """
    return (with_highest_before(entries, "cum_qty", "fill_pct", "closes")
            .where("highest_cum_qty IS NULL OR cum_qty > highest_cum_qty OR fill_pct > highest_fill_pct OR (closes AND NOT highest_closes)")
            .select(*entries.columns))


def stalls(steps: DataFrame, hours: float) -> DataFrame:
    """(order_id, stalled_since, alert_at, cum_qty, fill_pct) for each progress after which an open order rests for ``hours``.

    As far as the steps tell: those of later entries can still end a rest before ``alert_at``.
    """
    rest = round(hours * 3_600_000_000)
    by_time = Window.partitionBy("order_id").orderBy(F.unix_micros("received_at"))
    known = by_time.rangeBetween(Window.unboundedPreceding, rest)
    progress = F.expr("highest_cum_qty IS NULL OR cum_qty > highest_cum_qty")
    return (with_highest_before(steps, "cum_qty").withColumn("progress", progress)
            .select("order_id", F.col("received_at").alias("stalled_since"), "progress",
                    F.timestamp_micros(F.unix_micros("received_at") + rest).alias("alert_at"),
                    F.max("cum_qty").over(known).alias("cum_qty"), F.max("fill_pct").over(known).alias("fill_pct"),
                    F.max("closes").over(known).alias("closed"), F.max("progress").over(by_time.rangeBetween(1, rest)).alias("went_on"))
            .where("progress AND NOT closed AND NOT coalesce(went_on, false)").drop("progress", "closed", "went_on").distinct())


def completion_forecast(decoded: DataFrame, since: dt.datetime) -> DataFrame:
    """When each order should be completely filled, at every progress it makes from ``since`` on.

    ``decoded`` entries carry ``submittime`` and ``transacttime``. Orders that were full
    before ``since`` teach which share of its whole time an order has used up at each
    percentage filled: the median per percent, and straight lines between. The time an
    order has taken so far, divided by that share, is its expected whole time. Without
    earlier orders the share is the percentage filled. Times that are missing in an
    entry are taken from when it was received.
    """
    shared_dir(decoded.sparkSession)
    entries = readable_entries(decoded).select(
        *UPDATE_KEY, "received_at", "order_id", "cum_qty", "fill_pct", expr(CLOSES).alias("closes"),
        F.coalesce(parse_iso_datetime("submittime"), "received_at").alias("submitted_at"),
        F.coalesce(parse_iso_datetime("transacttime"), "received_at").alias("filled_at")).checkpoint()
    orders = entries.groupBy("order_id").agg(
        _first("submitted_at", "true").alias("started_at"), _first("struct(seq, pos)", "closes").alias("closed"),
        _first("received_at", "fill_pct >= 100").alias("full_at"))
    micros = lambda later, earlier: f"(unix_micros({later}) - unix_micros({earlier}))"
    steps = (with_highest_before(entries, "cum_qty").where("cum_qty > greatest(0, coalesce(highest_cum_qty, 0)) AND fill_pct > 0")
             .join(orders, "order_id").where("closed IS NULL OR struct(seq, pos) < closed")
             .withColumn("taken", expr(micros("filled_at", "started_at"))))

    start = F.lit(since.astimezone(dt.timezone.utc)).cast("timestamp")
    learned = (steps.where((F.col("full_at") < start) & (F.col("taken") > 0) & (F.col("full_at") > F.col("filled_at")))
               .groupBy(expr("floor(fill_pct)"))
               .agg(F.avg("fill_pct").alias("pct"), expr(f"percentile_approx(taken / {micros('full_at', 'started_at')}, 0.5)").alias("share")))
    curve = learned.agg(F.sort_array(F.collect_list(F.struct("pct", "share"))).alias("points")).select(expr(
        "concat(array(struct(0D as pct, 0D as share)), points, array(struct(100D as pct, 1D as share)))"))
    around = (steps.where(F.col("received_at") >= start).withColumn("curve", curve.scalar())
              .withColumns({"low": expr("element_at(filter(curve, c -> c.pct < fill_pct), -1)"),
                            "high": expr("filter(curve, c -> c.pct >= fill_pct)[0]")}))
    share = "(low.share + (high.share - low.share) * (fill_pct - low.pct) / (high.pct - low.pct))"
    end = f"unix_micros(started_at) + greatest(taken, 0) / {share}"
    expected = expr(f"timestamp_micros(cast(least({end}, unix_micros({FAR_FUTURE})) as bigint))")
    return around.select(*UPDATE_KEY, "order_id", "received_at", "fill_pct", F.greatest("received_at", expected).alias("expected_at"))


def open_order_load(decoded: DataFrame, charts: DataFrame, window_days: int = TRAILING_DAYS) -> DataFrame:
    """What the open orders still have to trade per asset and side, in days of the asset's market volume.

    ``decoded`` entries carry ``side``. An order's rest is its latest size less the most it
    ever reported as filled. The average daily volume comes from the asset's latest chart
    and the ``window_days`` up to the date on which it was fetched.
    """
    asset = f"upper({blank_to_null_sql(base_asset_sql('symbol'))})"
    orders = (readable_entries(decoded).withColumns({"asset": expr(asset), "closes": expr(CLOSES)})
              .groupBy("order_id")
              .agg(F.bool_or("closes").alias("closed"), (F.max_by("order_qty", F.struct(*UPDATE_KEY)) - F.max("cum_qty")).alias("rest"),
                   _first("asset", "asset IS NOT NULL").alias("asset"), _first("side", f"{blank_to_null_sql('side')} IS NOT NULL").alias("side"))
              .where("NOT closed AND rest > 0"))
    load = (orders.groupBy(*[F.coalesce(c, F.lit("(unknown)")).alias(c) for c in ("asset", "side")])
            .agg(F.count("*").alias("open_orders"), F.sum("rest").alias("remaining")))
    latest = (charts.groupBy(expr(f"upper({blank_to_null_sql('asset')})").alias("asset"))
              .agg(F.max(F.struct("fetched_at", "request_id"))["request_id"].alias("request_id")))
    recent = expr(f"market_date BETWEEN date_sub(fetched_at, {window_days - 1}) AND to_date(fetched_at)")
    volumes = (chart_volumes(charts).where(recent).groupBy("request_id").agg(F.sum("volume_units").alias("volume")))
    market = latest.join(volumes, "request_id", "left").select("asset", (F.coalesce("volume", F.lit(0.0)) / window_days).alias("avg_daily_volume"))
    return (load.join(market, "asset", "left")
            .select(*load.columns, "avg_daily_volume", expr("remaining / nullif(avg_daily_volume, 0)").alias("days_of_volume")))
