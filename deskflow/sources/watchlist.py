"""The watch table on shared storage: reading it, and changing it while others do.

Plain Parquet has no in-place update, so every change writes a whole new version.
Several jobs may change the table at once. Each writes its rows to a folder of its own
and then claims the next version number with a small file that names the folder. A
number can be claimed once. Whoever comes second works its change out again from the
version that was faster, so no change is lost. Versions are never overwritten or
deleted and stay readable for audit and replay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.runs import attempt_path, create_once, file_exists, read_text


def watchlist_scan(spark: SparkSession, path: str, active_only: bool = False) -> DataFrame:
    """Read the watch table (every file of it), optionally only active rows.

    The status filter is pushed into the Parquet scan.
    """
    table = spark.read.parquet(path)
    return table.where(F.col("status") == "active") if active_only else table


def _claim(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/versions/{version:09d}"


def latest_number(spark: SparkSession, base: str) -> int:
    """The latest version's number, or 0; numbers have no gaps, so a few look-ups find it among any number of versions."""
    step = 1
    while file_exists(spark, _claim(base, step)):
        step *= 2
    last = step // 2
    while step > 1:
        step //= 2
        if file_exists(spark, _claim(base, last + step)):
            last += step
    return last


def list_versions(spark: SparkSession, base: str) -> list[int]:
    """Version numbers stored under ``base``, ascending."""
    return list(range(1, latest_number(spark, base) + 1))


def update_table(spark: SparkSession, base: str, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Commit ``change`` of the latest version as the next one and return it read back.

    ``change`` gets None while there is no version. It is called again whenever another
    job committed a version in the meantime.
    """
    while True:
        number = latest_number(spark, base)
        folder = attempt_path(f"{base.rstrip('/')}/rows")
        change(read_version(spark, base, number) if number else None).write.mode("errorifexists").parquet(folder)
        if create_once(spark, _claim(base, number + 1), folder):
            return spark.read.parquet(folder)


def write_version(table: DataFrame, base: str) -> DataFrame:
    """Write ``table`` as the next version, whatever the latest holds, and return it read back.

    For rows that come from a stored version use ``update_table``.
    """
    return update_table(table.sparkSession, base, lambda latest: table)


def latest_version(spark: SparkSession, base: str) -> DataFrame | None:
    """The latest version, or None while there is none."""
    number = latest_number(spark, base)
    return read_version(spark, base, number) if number else None


def read_version(spark: SparkSession, base: str, version: int | None = None) -> DataFrame:
    """A stored version (the latest one by default)."""
    number = latest_number(spark, base) if version is None else version
    if not number or not file_exists(spark, _claim(base, number)):
        raise FileNotFoundError(f"no version {version or ''} of the watch table under {base}")
    return spark.read.parquet(read_text(spark, _claim(base, number)))
