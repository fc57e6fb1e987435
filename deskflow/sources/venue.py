"""Landed venue and market-data responses, read with declared schemas.

Responses land as JSON lines (one response per line) or as Parquet tables.
Numbers stay text, as the venue sends them; operators cast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FILL_SCHEMA = StructType([StructField(f, StringType()) for f in
                          ("ExecID", "Timestamp", "TransactTime", "Symbol", "Side", "Quantity", "Price", "Market")])

FILL_PAGES_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("order_id", StringType()),
    StructField("page_no", IntegerType()),
    StructField("cursor", StringType()),
    StructField("next", StringType()),
    StructField("http_status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("data", ArrayType(FILL_SCHEMA)),
])

MARKET_CHARTS_SCHEMA = StructType([
    StructField("request_id", LongType()),
    StructField("asset", StringType()),
    StructField("vs_currency", StringType()),
    StructField("days", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("prices", ArrayType(ArrayType(DoubleType()))),
    StructField("total_volumes", ArrayType(ArrayType(DoubleType()))),
])


def _scan(spark: SparkSession, path: str, schema: StructType, fmt: str) -> DataFrame:
    if fmt == "json":
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    table = spark.read.format(fmt).load(path)
    return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def execution_pages_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed fill pages: one response per request, order and page, up to 200 fills each."""
    return _scan(spark, path, FILL_PAGES_SCHEMA, fmt)


def market_chart_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed market charts: daily USD prices and volumes, one fetch per request."""
    return _scan(spark, path, MARKET_CHARTS_SCHEMA, fmt)
