"""Declared schemas and readers for the retail tables.

Tables are read with a declared schema, never inferred, so a malformed export
fails loudly instead of silently changing a column's type.  Readers return
lazy DataFrames: Catalyst prunes columns and pushes filters into the Parquet
scan, so callers should select only what they use.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.DecimalType(18, 4)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STOCK_CATALOG_SCHEMA = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("list_price", T.DecimalType(18, 4)),
    T.StructField("introduced_on", T.TimestampNTZType()),
])

CAMPAIGN_RULES_SCHEMA = T.StructType([
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("name_pattern", T.StringType()),
    T.StructField("campaign", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "stock_catalog": STOCK_CATALOG_SCHEMA,
    "campaign_rules": CAMPAIGN_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (one Parquet dataset)."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the retail tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines as exported: one row per line, no unique key."""
    return read_table(spark, data_dir, "invoice_lines")


def read_stock_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product master: one row per stock code."""
    return read_table(spark, data_dir, "stock_catalog")


def read_campaign_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign rules tried in ``rule_no`` order against segment names."""
    return read_table(spark, data_dir, "campaign_rules")
