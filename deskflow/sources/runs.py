"""Append-only storage layout: every write goes to a new folder, readers take the latest.

Jobs never delete or overwrite what earlier runs stored. A write lands in a
fresh ``attempt=<id>`` folder whose id sorts by time; a folder counts once its
write committed (Spark's ``_SUCCESS`` marker). Readers resolve the latest
committed attempt, so a rerun or a replayed micro-batch supersedes the
earlier copy without removing it.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

ATTEMPT = "attempt="


def new_run_id() -> str:
    """A time-ordered unique id for one write."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def attempt_path(base: str) -> str:
    """A fresh folder for one write under ``base``."""
    return f"{base.rstrip('/')}/{ATTEMPT}{new_run_id()}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def file_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    _, hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    _, hpath, fs = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with all its text at once; false if the file exists already.

    Of several jobs that try, one succeeds. The text goes to a file of its own first, which
    then takes the final name. Shared storage must rename files atomically, as HDFS does.
    """
    jvm, hpath, fs = _fs(spark, path)
    own = jvm.org.apache.hadoop.fs.Path(f"{path}.{new_run_id()}")
    fs.mkdirs(hpath.getParent())
    stream = fs.create(own, False)
    stream.write(text.encode())
    stream.close()
    if fs.getUri().getScheme() != "file":
        created = not fs.exists(hpath) and fs.rename(own, hpath)
    else:  # renaming would replace an existing local file, linking never does
        try:
            os.link(own.toUri().getPath(), hpath.toUri().getPath())
            created = True
        except FileExistsError:
            created = False
    if fs.exists(own):
        fs.delete(own, False)
    return created


def subfolders(spark: SparkSession, base: str, prefix: str) -> list[str]:
    """Names of the folders under ``base`` that start with ``prefix``."""
    _, hpath, fs = _fs(spark, base)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def latest_committed(spark: SparkSession, base: str) -> str | None:
    """Path of the latest committed ``attempt=`` folder under ``base``, if any."""
    jvm, _, fs = _fs(spark, base)
    for name in reversed(subfolders(spark, base, ATTEMPT)):
        path = f"{base.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            return path
    return None


def committed_per_key(spark: SparkSession, base: str, prefix: str) -> dict[str, str]:
    """The latest committed attempt of every ``<prefix><value>`` folder under ``base``, by value in order.

    One listing finds the commit markers of all attempts.
    """
    jvm, _, fs = _fs(spark, base)
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{prefix}*/{ATTEMPT}*/_SUCCESS"))
    folders = sorted(marker.getPath().getParent().toString() for marker in markers or [])
    return {folder.split("/")[-2][len(prefix):]: folder for folder in folders}


def committed_parts(spark: SparkSession, base: str, part: str) -> list[str]:
    """Attempt folders under ``base`` whose sub-folder ``part`` is committed, oldest first."""
    jvm, _, fs = _fs(spark, base)
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/{ATTEMPT}*/{part}/_SUCCESS"))
    return sorted(marker.getPath().getParent().getParent().toString() for marker in markers or [])


def read_latest_per_key(spark: SparkSession, base: str, prefix: str) -> DataFrame:
    """The latest committed attempt of every key folder, with the key as a column."""
    paths = list(committed_per_key(spark, base, prefix).values())
    if not paths:
        raise FileNotFoundError(f"nothing committed under {base}")
    return spark.read.option("basePath", base).parquet(*paths).drop("attempt")
