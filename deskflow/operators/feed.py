"""The order-update feed: decoding, typed order state and significant changes.

The batch operators here replay stored feed messages; the streaming job in
``deskflow.streaming.alerts`` applies the same rules incrementally and must
give the same alerts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.formats import fixed_sql, format_alert_quantity, format_alert_quantity_sql
from deskflow.functions.orders import base_asset_sql, fill_pct, status_glyph
from deskflow.functions.orders import status_glyph_sql
from deskflow.functions.text import expr, number_or_zero_sql, numbers_readable, sql_string

# Standard JSON only: no single quotes, no NaN. Each entry of a message is parsed on its
# own, so an odd one never costs its neighbours. Only the fields the rules read are
# declared; numbers stay text until cast, and the order id keeps its JSON type.
STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
MESSAGE_SCHEMA = "array<struct<type: string, data: array<string>>>"
ENTRY_SCHEMA = ("struct<OrderID: variant, OrdStatus: string, Symbol: string, OrderQty: string, CumQty: string, "
                "LeavesQty: string, AvgPx: string, Comments: string>")

# Updates of one order are compared within ranges of this many messages.
SEQ_RANGE = 100_000

UPDATE_KEY = ["seq", "pos"]
NORMALIZED_COLUMNS = ["seq", "pos", "received_at", "order_id", "status", "symbol", "cum_qty", "order_qty",
                      "leaves_qty", "avg_px", "comments", "fill_pct"]

STARTED = "🆕 Started real-time monitoring"
COMPLETED = "🎉 **Order completed (100% filled)**"


def order_data(frames: DataFrame) -> DataFrame:
    """The frames with ``data``: the entries of an 'Order' message as JSON texts, else null.

    The payload is read as the only element of a list, which fails for a cut-off
    message as well as for text after the closing brace.
    """
    parsed = frames.select("*", expr(f"from_json(concat('[', payload, ']'), '{MESSAGE_SCHEMA}', {STRICT_JSON})").alias("_m"))
    return parsed.select(*frames.columns, expr("CASE WHEN size(_m) = 1 AND _m[0].type = 'Order' THEN _m[0].data END").alias("data"))


def order_id_sql(entry: str) -> str:
    """The order id of a parsed entry if it was written as text, else null."""
    return f"CASE WHEN schema_of_variant({entry}.OrderID) = 'STRING' THEN try_variant_get({entry}.OrderID, '$', 'string') END"


def decode_order_messages(frames: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per order entry of each 'Order' message; other messages give nothing.

    Broken JSON, other message types, empty data and entries without an
    order id are dropped. ``pos`` counts from 1 over all entries of a message.
    ``extra`` names further text fields to carry along (as lower-case columns).
    """
    schema = ENTRY_SCHEMA[:-1] + "".join(f", {field}: string" for field in extra) + ">"
    entries = (order_data(frames).select("seq", "received_at", F.posexplode("data").alias("pos0", "entry"))
               .select("seq", "received_at", "pos0", expr(f"from_json(entry, '{schema}', {STRICT_JSON})").alias("e"))
               .select("*", expr(order_id_sql("e")).alias("order_id")).where("order_id <> ''"))
    return entries.select(
        "seq", (F.col("pos0") + 1).cast("int").alias("pos"), "received_at",
        "order_id", F.col("e.OrdStatus").alias("status"),
        F.col("e.Symbol").alias("symbol"), F.col("e.OrderQty").alias("order_qty"),
        F.col("e.CumQty").alias("cum_qty"), F.col("e.LeavesQty").alias("leaves_qty"),
        F.col("e.AvgPx").alias("avg_px"), F.col("e.Comments").alias("comments"),
        *[F.col(f"e.{field}").alias(field.lower()) for field in extra],
    )


def watched_updates(decoded: DataFrame, watched_ids: DataFrame) -> DataFrame:
    """Entries of orders on the watch table, whatever their watch status.

    The id set is a semi-join side; the planner broadcasts it while its size
    stays under the broadcast threshold and shuffles otherwise.
    """
    return decoded.join(watched_ids.select("order_id").distinct(), "order_id", "left_semi").select(
        *decoded.columns)


def normalize_updates(watched: DataFrame) -> DataFrame:
    """Typed order state per entry; entries with an unreadable number are skipped."""
    readable = watched.where(numbers_readable("cum_qty", "order_qty", "avg_px", "leaves_qty"))
    typed = readable.select(
        "seq", "pos", "received_at", "order_id",
        F.coalesce("status", F.lit("Unknown")).alias("status"),
        F.coalesce("symbol", F.lit("Unknown")).alias("symbol"),
        *[expr(number_or_zero_sql(c)).alias(c) for c in ("cum_qty", "order_qty", "leaves_qty", "avg_px")],
        F.coalesce("comments", F.lit("")).alias("comments"),
    )
    return typed.select(*NORMALIZED_COLUMNS[:-1], fill_pct("cum_qty", "order_qty").alias("fill_pct"))


def with_previous(updates: DataFrame, cols: list[str], key: str = "order_id") -> DataFrame:
    """Each update with the values of its order's previous update, in (seq, pos) order.

    A long-running order can hold a large share of the feed, so the order is
    not one window partition: updates are bucketed by ranges of ``seq``,
    ``lag`` runs within (order, range), and the first update of a bucket takes
    the last update of the order's previous bucket. Arrival times play no part.
    Adds ``has_prev`` and ``prev_<col>`` for each column.
    """
    df = updates.withColumn("_range", F.floor(F.col("seq") / SEQ_RANGE))
    inner = Window.partitionBy(key, "_range").orderBy(*UPDATE_KEY)
    with_lag = df.select("*", *[F.lag(c).over(inner).alias(f"_lag_{c}") for c in cols],
                         (F.row_number().over(inner) == 1).alias("_first_in_range"))
    last_of_range = (df.groupBy(key, "_range")
                   .agg(F.max_by(F.struct(*cols), F.struct(*UPDATE_KEY)).alias("_last")))
    ranges = Window.partitionBy(key).orderBy("_range")
    carried = last_of_range.select(key, "_range", F.lag("_last").over(ranges).alias("_carry"))
    joined = with_lag.join(carried, [key, "_range"])
    first = F.col("_first_in_range")
    prev = [F.when(first, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in cols]
    has_prev = (~first | F.col("_carry").isNotNull()).alias("has_prev")
    return joined.select(*updates.columns, has_prev, *prev)


def status_change_sql(old: str, new: str) -> str:
    """'🔄 Status: New → **PartiallyFilled**'."""
    return f"concat({status_glyph_sql(new)}, ' Status: ', {old}, ' → **', {new}, '**')"


def fill_jump_sql(old: str, new: str) -> str:
    """'📈 Fill increased by 15.2% (45.2% → 60.4%)'."""
    return (f"concat('📈 Fill increased by ', {fixed_sql(f'({new} - {old})', 1, False)}, '% (', "
            f"{fixed_sql(old, 1, False)}, '% → ', {fixed_sql(new, 1, False)}, '%)')")


def price_move_sql(old: str, new: str) -> str:
    """'💰 Avg price improved: $10.0000 → $10.0200'."""
    direction = f"CASE WHEN {new} > {old} THEN 'improved' ELSE 'worsened' END"
    return (f"concat('💰 Avg price ', {direction}, ': $', {fixed_sql(old, 4, False)}, ' → $', "
            f"{fixed_sql(new, 4, False)})")


def _price_moved_sql(pct: float) -> str:
    return f"(avg_px > 0 AND prev_avg_px > 0 AND abs(avg_px - prev_avg_px) / prev_avg_px * 100 > {pct})"


def _compared(updates: DataFrame) -> DataFrame:
    return with_previous(updates, ["status", "fill_pct", "avg_px"])


def change_columns(jump: bool = False, price: bool = False, points: float = 5.0, pct: float = 0.1) -> Column:
    """The ordered list of change texts of a compared update (see ``with_previous``).

    A first update only starts monitoring; later ones list, in order, a status
    change, a fill jump (optional), completion and a price move (optional).
    """
    items = [f"CASE WHEN status <> prev_status THEN {status_change_sql('prev_status', 'status')} END"]
    if jump:
        items.append(f"CASE WHEN fill_pct - prev_fill_pct >= {points} "
                     f"THEN {fill_jump_sql('prev_fill_pct', 'fill_pct')} END")
    items.append(f"CASE WHEN fill_pct >= 100 AND prev_fill_pct < 100 THEN {sql_string(COMPLETED)} END")
    if price:
        items.append(f"CASE WHEN {_price_moved_sql(pct)} THEN {price_move_sql('prev_avg_px', 'avg_px')} END")
    return expr(f"CASE WHEN has_prev THEN array_compact(array({', '.join(items)})) "
                f"ELSE array({sql_string(STARTED)}) END")


def order_changes(updates: DataFrame, jump: bool = False, price: bool = False,
                  points: float = 5.0, pct: float = 0.1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Updates that bring at least one significant change, with the list of changes."""
    compared = _compared(updates).select("*", change_columns(jump, price, points, pct).alias("changes"))
    return compared.where(F.size("changes") > 0).select("seq", "pos", "order_id", "changes", *keep)


def last_updates(updates: DataFrame) -> DataFrame:
    """The whole last update of each order."""
    return (updates.groupBy("order_id")
            .agg(F.max_by(F.struct(*[c for c in updates.columns if c != "order_id"]), F.struct(*UPDATE_KEY)).alias("u"))
            .select("order_id", "u.*").select(*updates.columns))


def order_timeline(decoded: DataFrame) -> DataFrame:
    """When each order was first seen, began to fill, was full and closed, over all readable entries."""
    readable = decoded.where(numbers_readable("cum_qty", "order_qty", "avg_px", "leaves_qty"))
    typed = (readable.withColumns({c: expr(number_or_zero_sql(c)) for c in ("cum_qty", "order_qty")})
             .withColumn("fill_pct", fill_pct("cum_qty", "order_qty")))
    closed = "status IN ('Filled', 'DoneForDay', 'Canceled', 'Rejected')"
    first = lambda column, condition: expr(f"min_by({column}, struct(seq, pos)) FILTER (WHERE {condition})")
    return (typed.groupBy("order_id")
            .agg(first("symbol", "symbol IS NOT NULL").alias("symbol"), F.count("*").alias("updates"),
                 F.max("fill_pct").alias("max_fill_pct"), first("received_at", "true").alias("first_seen"),
                 first("received_at", "cum_qty > 0").alias("first_fill"), first("received_at", "fill_pct >= 100").alias("filled_at"),
                 first("received_at", closed).alias("closed_at"), first("status", closed).alias("closing_status"))
            .select("*", expr("(unix_micros(closed_at) - unix_micros(first_seen)) / 60000000D").alias("minutes_to_close")))


def latest_order_state(updates: DataFrame) -> DataFrame:
    """The last update of each order, significant or not."""
    cols = ["seq", "pos", "received_at", "status", "symbol", "cum_qty", "order_qty", "avg_px", "fill_pct"]
    return (updates.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.struct(*UPDATE_KEY)).alias("u"))
            .select("order_id", *[F.col(f"u.{c}").alias(c) for c in cols]))


def first_seen_alerts(updates: DataFrame) -> DataFrame:
    """The first update of each order, which raises only the start-of-monitoring alert."""
    cols = ["seq", "pos", "status", "fill_pct"]
    return (updates.groupBy("order_id")
            .agg(F.min_by(F.struct(*cols), F.struct(*UPDATE_KEY)).alias("u"))
            .select("order_id", *[F.col(f"u.{c}").alias(c) for c in cols]))


def status_change_alerts(updates: DataFrame) -> DataFrame:
    """Updates whose status differs from the order's previous update."""
    c = _compared(updates).where(F.col("has_prev") & (F.col("status") != F.col("prev_status")))
    return c.select("seq", "pos", "order_id", F.col("prev_status").alias("old_status"),
                    F.col("status").alias("new_status"),
                    expr(status_change_sql("prev_status", "status")).alias("change"))


def completion_alerts(updates: DataFrame) -> DataFrame:
    """Updates at which the fill reaches 100% after being below it."""
    c = _compared(updates).where(F.col("has_prev") & (F.col("fill_pct") >= 100) & (F.col("prev_fill_pct") < 100))
    return c.select("seq", "pos", "order_id", F.col("prev_fill_pct").alias("old_fill_pct"),
                    F.col("fill_pct").alias("new_fill_pct"))


def fill_jump_alerts(updates: DataFrame, points: float = 5.0) -> DataFrame:
    """Updates whose fill rose by at least ``points`` percentage points."""
    c = _compared(updates).where(F.col("has_prev") & (F.col("fill_pct") - F.col("prev_fill_pct") >= points))
    return c.select("seq", "pos", "order_id", F.col("prev_fill_pct").alias("old_fill_pct"),
                    F.col("fill_pct").alias("new_fill_pct"),
                    expr(fill_jump_sql("prev_fill_pct", "fill_pct")).alias("change"))


def price_move_alerts(updates: DataFrame, pct: float = 0.1) -> DataFrame:
    """Updates whose average price moved by more than ``pct`` percent."""
    c = _compared(updates).where(F.col("has_prev") & expr(_price_moved_sql(pct)))
    return c.select("seq", "pos", "order_id", F.col("prev_avg_px").alias("old_avg_px"),
                    F.col("avg_px").alias("new_avg_px"),
                    expr("CASE WHEN avg_px > prev_avg_px THEN 'improved' ELSE 'worsened' END").alias("direction"),
                    expr(price_move_sql("prev_avg_px", "avg_px")).alias("change"))


def alert_channels(watch: DataFrame) -> DataFrame:
    """The chat channel of each watched order that has a usable one."""
    return watch.where(F.col("channel_id").isNotNull() & (F.col("channel_id") != "")).select("order_id", "channel_id")


def route_alerts(changes: DataFrame, watch: DataFrame) -> DataFrame:
    """Attach each alert to its order's channel; alerts with no usable channel are dropped."""
    return changes.join(alert_channels(watch), "order_id").select("seq", "pos", "order_id", "channel_id", "changes",
                                                     *[c for c in changes.columns
                                                       if c not in ("seq", "pos", "order_id", "channel_id",
                                                                    "changes")])


def alert_text_column() -> Column:
    """The chat message of a routed alert joined with its update's typed state."""
    title = ("concat('**', symbol, '** `', substring(order_id, 1, 8), '...`', "
             "CASE WHEN comments <> '' THEN concat(' - ', comments) ELSE '' END)")
    filled = (f"concat('~', {format_alert_quantity_sql('cum_qty')}, ' ', {base_asset_sql('symbol')}, "
              f"' filled (', {fixed_sql('fill_pct', 2, False)}, "
              f"'% of total order size) at average gross price of $', {fixed_sql('avg_px', 6, True)})")
    status = f"concat('Status: **', status, '** (', {fixed_sql('fill_pct', 1, False)}, '% filled)')"
    body = f"CASE WHEN cum_qty > 0 AND avg_px > 0 THEN {filled} ELSE {status} END"
    lines = (f"concat(array('🔔 **Real-time Order Update**', {title}, {body}, '', '**Changes:**'), "
             f"transform(changes, c -> concat('• ', c)))")
    return expr(f"array_join({lines}, '\\n')")


#: What the text of an alert tells of its update besides the changes.
ALERT_STATE = ("symbol", "status", "cum_qty", "avg_px", "fill_pct", "comments")


def alert_text(routed: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """The chat message of each routed alert.

    Alerts that carry ALERT_STATE need no ``updates``, which saves reading the feed again.
    """
    if updates is not None:
        routed = routed.join(updates.select(*UPDATE_KEY, *ALERT_STATE), UPDATE_KEY)
    return routed.select("seq", "pos", "channel_id", alert_text_column().alias("text"))


def alert_quantities(updates: DataFrame) -> DataFrame:
    """Live-alert text of each update's filled and remaining quantity."""
    return updates.select("seq", "pos", format_alert_quantity("cum_qty").alias("cum_text"),
                          format_alert_quantity("leaves_qty").alias("leaves_text"))


def status_glyphs(updates: DataFrame) -> DataFrame:
    """Each distinct status of the feed with its glyph."""
    return updates.select("status").distinct().select("status", status_glyph("status").alias("glyph"))


def global_positions(updates: DataFrame) -> DataFrame:
    """Each update with its dense position (from 1) in the whole feed, in (seq, pos) order.

    Positions are row numbers within each range of ``seq`` plus the count of all
    earlier ranges, so no step sorts the whole feed in one partition.
    """
    unit = F.floor(F.col("seq") / SEQ_RANGE)
    tagged = updates.withColumn("_unit", unit)
    per_unit = tagged.groupBy("_unit").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_unit.select("_unit", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_unit").orderBy(*UPDATE_KEY)
    return (tagged.join(offsets, "_unit")
            .select(*updates.columns, (F.col("_offset") + F.row_number().over(within)).alias("position"))
            .drop("_unit"))


def bounded_order_state(updates: DataFrame, capacity: int = 10000, block: int | None = None) -> DataFrame:
    """First-seen updates when state is kept for at most ``capacity`` recently updated orders.

    An update is first seen when its order has no earlier update ('new'), or
    when at least ``capacity`` distinct other orders updated since the order's
    previous update ('forgotten'). Within the gap (p, r) between an order's two
    updates, the distinct other orders are exactly the updates in the gap whose
    own previous update lies before p. Only gaps of at least ``capacity``
    updates can qualify; each such gap is scanned through an equi-join on
    position blocks, so the work is the total length of those long gaps.
    """
    block = block or max(int(capacity), 1024)
    placed = global_positions(updates)
    linked = with_previous(placed, ["position"])
    rows = linked.select("seq", "pos", "order_id", "position",
                         F.when(F.col("has_prev"), F.col("prev_position")).otherwise(F.lit(0)).alias("prev"),
                         "has_prev")
    gaps = rows.where(F.col("has_prev") & (F.col("position") - F.col("prev") - 1 >= capacity)).select(
        "seq", "pos", "order_id", F.col("prev").alias("p"), F.col("position").alias("r"))
    spans = gaps.select("seq", "pos", "p", "r", F.explode(F.sequence(
        (F.col("p") / block).cast("bigint"), (F.col("r") / block).cast("bigint"))).alias("_block"))
    inside = rows.select(F.col("position").alias("i"), F.col("prev").alias("prev_i"),
                         (F.col("position") / block).cast("bigint").alias("_block"))
    counted = (spans.join(inside, "_block")
               .where((F.col("i") > F.col("p")) & (F.col("i") < F.col("r")) & (F.col("prev_i") < F.col("p")))
               .groupBy("seq", "pos").agg(F.count(F.lit(1)).alias("_distinct")))
    forgotten = (gaps.join(counted, ["seq", "pos"]).where(F.col("_distinct") >= capacity)
                 .select("seq", "pos", "order_id", F.lit("forgotten").alias("reason")))
    new = rows.where(~F.col("has_prev")).select("seq", "pos", "order_id", F.lit("new").alias("reason"))
    return new.unionByName(forgotten)
