"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "deskflow", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution on.

    On a cluster leave ``master`` unset and let the launcher decide.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every date the jobs derive is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    When it is unset and the session runs in local mode, a fresh temporary
    folder is set as the checkpoint folder; on a cluster an unset folder is an
    error, because a machine-local folder would not survive a lost executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            configured = current
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running deskflow jobs")
        configured = tempfile.mkdtemp(prefix="deskflow-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """A folder for one job's outputs under the shared folder.

    With ``fresh`` the folder gets a unique suffix, for outputs such as
    streaming checkpoints that must start from nothing.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{shared_dir(spark)}/deskflow-output/{job}{suffix}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per session.

    Only jobs that run Python on executors (the stateful alert step) need it.
    When the package was already shipped with ``--py-files`` nothing is
    added; otherwise it is zipped into the shared folder and added with
    ``addPyFile``.
    """
    if spark.conf.get("spark.deskflow.shipped", "false") == "true":
        return
    import os
    import zipfile

    import deskflow

    root = os.path.dirname(os.path.abspath(deskflow.__file__))
    shared = job_dir(spark, "package", fresh=True)
    if "://" in shared and not shared.startswith("file:"):
        # Python cannot write to a remote file system; the archive is only read
        # by the driver, which serves it to the executors.
        shared = tempfile.mkdtemp(prefix="deskflow-package-")
    folder = shared[len("file:"):] if shared.startswith("file:") else shared
    os.makedirs(folder, exist_ok=True)
    archive = f"{folder}/deskflow.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for current, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(current, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("spark.deskflow.shipped", "true")


def run_concurrently(tasks, max_workers: int = 8) -> list:
    """Run independent driver-side actions (writes) at the same time.

    Spark schedules jobs submitted from several threads side by side, so
    independent outputs of one report share the cluster instead of queuing;
    the first failure is raised after all tasks finish.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]
