"""The order-update feed as a stream of landed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

FRAME_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("received_at", TimestampType()),
    StructField("payload", StringType()),
])


def stream_glob(path: str) -> str:
    """A path the file stream source accepts.

    The source lists a folder or a glob; a single landed file (``x.parquet``)
    is turned into a glob that matches exactly that file.
    """
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


#: How many bytes of a waiting feed one micro-batch takes when files are not counted. One file is
#: read by few tasks, so this is enough for all tasks of a cluster to share in the batch.
BATCH_SIZE = 512 * 1024**2


def order_stream_scan(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Landed feed frames read as a stream with a declared schema, oldest files first.

    A micro-batch takes ``max_files_per_trigger`` files or, when that is None, files of
    BATCH_SIZE together, which gets through a feed of many files much faster.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return (spark.readStream.schema(FRAME_SCHEMA)
            .option(*limit)
            .option("latestFirst", False)
            .parquet(stream_glob(path)))
