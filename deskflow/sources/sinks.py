"""Writers of stored reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.sources.runs import ATTEMPT, attempt_path, committed_parts


def report_sink(report: DataFrame, path: str, keys: Sequence[str], covered: DataFrame | None = None) -> None:
    """Store a run of a report under ``path``; it takes the place of earlier runs key by key.

    ``covered`` holds the keys that the run worked out, those without any rows
    included; by default the keys that the report has. It is written last and
    commits the run, so a half-written run never counts. Earlier runs stay on disk.
    """
    run = attempt_path(path)
    report.write.mode("errorifexists").parquet(f"{run}/rows")
    (report if covered is None else covered).select(*keys).distinct().write.mode("errorifexists").parquet(f"{run}/keys")


def read_reports(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows that the latest run of every key stored."""
    run = ATTEMPT.rstrip("=")
    committed = committed_parts(spark, path, "keys")
    if not committed:
        raise FileNotFoundError(f"no report stored under {path}")
    stored = spark.read.option("basePath", path).option("mergeSchema", True)
    latest = stored.parquet(*[f"{folder}/keys" for folder in committed]).groupBy(*keys).agg(F.max(run).alias(run))
    return stored.parquet(*[f"{folder}/rows" for folder in committed]).join(latest, [*keys, run]).drop(run)
