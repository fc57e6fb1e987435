"""Reading the raw P&L sheet and exporting the clean ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from deskflow.sources.runs import attempt_path, latest_committed
from deskflow.sources.sheet import read_sheet

# Headers of the P&L sheet that the clean ledger needs, and the column name each one
# becomes. The P&L header carries a trailing space in the sheet.
SHEET_HEADERS = {
    "Order ID": "order_id",
    "Client Name": "client_name",
    "Booking Date": "booking_date",
    "Client Leg 1": "client_leg_1",
    "Total P&L (USD) ": "total_pnl_usd",
    "Revenue Received from Counterparty (USD)": "revenue_usd",
}

CLEAN_LEDGER_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("client_name", StringType()),
    StructField("booking_date", DateType()),
    StructField("token", StringType()),
    StructField("pnl_usd", DecimalType(28, 8)),
    StructField("volume_usd", DecimalType(28, 8)),
])


def ledger_scan(spark: SparkSession, path: str) -> DataFrame:
    """The ledger's columns of a CSV download of the P&L sheet, as text and found by their headers."""
    return read_sheet(spark, path, SHEET_HEADERS)


def write_ledger_csv(ledger: DataFrame, path: str) -> str:
    """Write the clean ledger as a CSV folder with one header row; return that folder.

    Each export lands in a new folder under ``path`` and becomes the current
    export; earlier exports are left as they were. Nulls are written as empty
    unquoted fields and empty text as a quoted "", so both survive the round
    trip.
    """
    folder = attempt_path(path)
    (ledger.select(*[F.col(f.name) for f in CLEAN_LEDGER_SCHEMA.fields])
     .write.mode("errorifexists")
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder))
    return folder


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean-ledger CSV export back with its declared schema."""
    return (spark.read.schema(CLEAN_LEDGER_SCHEMA)
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def ledger_export(ledger: DataFrame, path: str) -> DataFrame:
    """Write the clean ledger as a new CSV export under ``path`` and return it read back."""
    return read_ledger_csv(ledger.sparkSession, write_ledger_csv(ledger, path))


def latest_ledger_export(spark: SparkSession, path: str) -> DataFrame:
    """The current (latest committed) export under ``path``."""
    folder = latest_committed(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no ledger export under {path}")
    return read_ledger_csv(spark, folder)
