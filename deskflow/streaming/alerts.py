"""Always-on alert job over the order feed.

The stream decodes and types the feed; each micro-batch then compares its updates of
watched orders with the update before, by the same rules as the batch replay. Files can
land out of order, so a batch may hold updates older than some already compared. The
alerts of those orders are worked out again from all their landed updates and take the
place of the earlier ones. However the feed is cut into files and batches, the outbox
ends up equal to the replay.

Everything is stored per batch id. A batch repeated after a failure writes new attempts
of the same folders and readers take one committed attempt per batch, so a restart
neither loses nor repeats an alert. A batch looks at what the one before it left, not at
all earlier ones, and rewrites the last updates of only those buckets of orders that it
touches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.operators import feed as FD
from deskflow.operators import watchlist as W
from deskflow.session import job_dir, read_table, table_path, use_utc
from deskflow.sources.feed import order_stream_scan
from deskflow.sources.runs import attempt_path, committed_per_key, latest_committed, read_latest_per_key
from deskflow.sources.watchlist import latest_version, update_table

ALERT_COLUMNS = ["seq", "pos", "order_id", "channel_id", "changes", "text"]
BATCH = "batch="
#: Orders are dealt into so many buckets, whose last updates are stored apart.
BUCKETS = 256


def batch_folder(base: str, batch_id: int) -> str:
    return f"{base}/{BATCH}{batch_id:09d}"


def store_batch(table: DataFrame, base: str, batch_id: int) -> DataFrame:
    """Write one batch's part of a stored table and return it read back."""
    path = attempt_path(batch_folder(base, batch_id))
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stored_batch(spark: SparkSession, base: str, batch_id: int) -> DataFrame | None:
    """One batch's part of a stored table, if it has one."""
    path = latest_committed(spark, batch_folder(base, batch_id))
    return spark.read.parquet(path) if path else None


class WatchTable:
    """What a batch sees of the watch table that registrations and sweeps share: its latest version."""

    extra_columns: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str, start: DataFrame):
        self._spark, self._folder, self._start = spark, folder, W.watch_rows(start)
        latest = latest_version(spark, folder)
        self._table = self._start if latest is None else latest

    def watched(self, updates: DataFrame) -> DataFrame:
        """The updates of watched orders."""
        return FD.watched_updates(updates, W.watched_order_ids(self._table))

    def routed(self, changes: DataFrame) -> DataFrame:
        """The changes of orders with a channel, with that channel."""
        return FD.route_alerts(changes, self._table)

    def record(self, changes: DataFrame, late: DataFrame) -> None:
        """Add the live state to the table as it is by then, so that registrations made meanwhile stay."""
        update_table(self._spark, self._folder, lambda latest: W.record_live_state(self._start if latest is None else latest, changes))


def run_order_alert_stream(spark: SparkSession, frames_path: str, watch: DataFrame, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = 1, watch_dir: str | None = None) -> None:
    """Run the alert stream over every frame file available now, then stop.

    ``watch_dir`` holds the versions of the watch table that registrations and
    sweeps share; every batch reads the latest one, so orders registered meanwhile
    get their alerts, and adds the live state to it. While it has no version,
    ``watch`` is the table to start from. Running again with the same checkpoint
    resumes after the last committed batch.
    """
    watching = partial(WatchTable, folder=watch_dir or f"{out_dir}/watch_table", start=watch)
    run_alert_sink(spark, frames_path, alert_sink(out_dir, watching), checkpoint, max_files_per_trigger)


def run_alert_sink(spark: SparkSession, frames_path: str, sink, checkpoint: str, max_files_per_trigger: int | None = 1) -> None:
    """Feed every frame file available now to a micro-batch writer, as typed updates, then stop."""
    frames = order_stream_scan(spark, frames_path, max_files_per_trigger)
    updates = FD.normalize_updates(FD.decode_order_messages(frames))
    query = (updates.writeStream.foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def bucket_folders(spark: SparkSession, out_dir: str, batch_id: int) -> dict[int, str]:
    """Where each bucket is stored after the batch before; at most BUCKETS entries."""
    stored = latest_committed(spark, batch_folder(f"{out_dir}/buckets", batch_id - 1))
    return {r.bucket: r.folder for r in spark.read.parquet(stored).collect()} if stored else {}


def with_bucket(updates: DataFrame) -> DataFrame:
    """Updates with the ``bucket`` of their order."""
    return updates.select("*", F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int").alias("bucket"))


def read_buckets(new: DataFrame, folders: dict[int, str]) -> DataFrame | None:
    """What is stored for the buckets that ``new`` updates fall into, if anything."""
    touched = [folders[r.bucket] for r in new.select("bucket").distinct().collect() if r.bucket in folders]
    return with_bucket(new.sparkSession.read.schema(new.drop("bucket").schema).parquet(*touched)) if touched else None


def store_buckets(updates: DataFrame, reduce, folders: dict[int, str], out_dir: str, batch_id: int) -> None:
    """Write what ``reduce`` keeps of the updates of each bucket, and where to find that of all buckets."""
    path = attempt_path(batch_folder(f"{out_dir}/last", batch_id))
    reduce(updates).repartition("bucket").write.partitionBy("bucket").parquet(path)
    touched = {r.bucket: f"{path}/bucket={r.bucket}" for r in updates.select("bucket").distinct().collect()}
    table = updates.sparkSession.createDataFrame(list((folders | touched).items()), "bucket int, folder string")
    store_batch(table.coalesce(1), f"{out_dir}/buckets", batch_id)


def alert_sink(out_dir: str, watching):
    """The micro-batch writer of the alert stream.

    ``watching`` gives what a batch sees of the watch table, see ``WatchTable``. Stored per
    batch under ``out_dir``: ``updates`` (typed updates of watched orders), ``last`` (the
    last update of the orders in touched buckets), ``buckets`` (the folder of every
    bucket's last updates), ``late`` (orders with updates older than ones compared before,
    whose alerts are replaced) and ``outbox``.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        watch = watching(spark)
        new = with_bucket(store_batch(watch.watched(batch), f"{out_dir}/updates", batch_id))
        folders = bucket_folders(spark, out_dir, batch_id)
        stored = read_buckets(new, folders)
        last = new.limit(0) if stored is None else stored
        first = new.groupBy("order_id").agg(F.min(F.struct("seq", "pos")).alias("first"))
        late = store_batch(last.join(first, "order_id").where("struct(seq, pos) > first").select("order_id"), f"{out_dir}/late", batch_id)

        compared = new.select("*", F.lit(True).alias("emit"))
        if stored is not None:
            context = last.join(first, "order_id", "left_semi").join(late, "order_id", "left_anti")
            compared = compared.unionByName(context.select("*", F.lit(False).alias("emit")))
        if not late.isEmpty():
            before = [path for key, path in committed_per_key(spark, f"{out_dir}/updates", BATCH).items() if int(key) < batch_id]
            landed = with_bucket(spark.read.schema(new.drop("bucket").schema).parquet(*before))
            compared = compared.unionByName(landed.join(late, "order_id", "left_semi").select("*", F.lit(True).alias("emit")))
        changes = FD.order_changes(compared, keep=("emit", *[c for c in new.columns if c not in ("seq", "pos", "order_id")])).where("emit")
        store_batch(watch.routed(changes).select(*ALERT_COLUMNS[:-1], FD.alert_text_column().alias("text"), "received_at", *watch.extra_columns),
               f"{out_dir}/outbox", batch_id)
        watch.record(changes, late)
        store_buckets(last.unionByName(new), FD.last_updates, folders, out_dir, batch_id)

    return land


def read_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """All typed updates of watched orders landed so far."""
    return read_latest_per_key(spark, f"{out_dir}/updates", BATCH).drop("batch")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows of an outbox: of each order, those since its alerts were last worked out anew."""
    replaced = (read_latest_per_key(spark, f"{out_dir}/late", BATCH)
                .groupBy("order_id").agg(F.max("batch").alias("since")))
    return (read_latest_per_key(spark, f"{out_dir}/outbox", BATCH).join(replaced, "order_id", "left")
            .where("since IS NULL OR batch >= since"))


def read_outbox(spark: SparkSession, out_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """All alert messages so far."""
    return read_alerts(spark, out_dir).select(*ALERT_COLUMNS, *keep)


def order_alert_stream_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           watch_dir: str | None = None) -> DataFrame:
    """Run the alert stream over the stored feed and return every routed alert message."""
    use_utc(spark)
    out = out_dir or job_dir(spark, "order_alert_stream", fresh=True)
    watch = read_table(spark, tables_dir, "watch_entries")
    run_order_alert_stream(spark, table_path(tables_dir, "order_frames"), watch, out, f"{out}/checkpoint", max_files_per_trigger=None, watch_dir=watch_dir)
    return read_outbox(spark, out)
