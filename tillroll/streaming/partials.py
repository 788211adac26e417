"""Mergeable per-invoice partial figures behind incremental and streaming jobs.

Customer and product features need distinct invoice counts, which cannot be
added up across deliveries: a re-sent invoice must not count twice.  Keeping
the figures per (customer, invoice) or (product, invoice) makes every other
figure additive (sums, counts, maxima), and the distinct count becomes a plain
row count at read time.  Merging two partial tables is a union followed by the
same aggregation, which Spark runs as a partial + final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.scalars import hour_between
from tillroll.operators.features import MORNING, NIGHT, features_from_aggregates

CUSTOMER_KEYS = ["customer_id", "invoice_no"]
PRODUCT_KEYS = ["stock_code", "invoice_no"]
BASKET_KEYS = ["invoice_no", "item"]


CUSTOMER_PARTIALS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("invoice_no", T.StringType()),
    T.StructField("last_ts", T.TimestampNTZType()), T.StructField("amount", T.DecimalType(38, 4)),
    T.StructField("lines", T.LongType()), T.StructField("morning_lines", T.LongType()),
    T.StructField("night_lines", T.LongType())])


def customer_invoice_aggs() -> list[Column]:
    return [F.max("invoice_ts").alias("last_ts"),
            F.sum("total_amount").alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(hour_between("invoice_ts", *MORNING)).alias("morning_lines"),
            F.count_if(hour_between("invoice_ts", *NIGHT)).alias("night_lines")]


def customer_invoice_merge() -> list[Column]:
    return [F.max("last_ts").alias("last_ts"),
            F.sum("amount").alias("amount"),
            F.sum("lines").alias("lines"),
            F.sum("morning_lines").alias("morning_lines"),
            F.sum("night_lines").alias("night_lines")]


def customer_figures(partials: DataFrame, *keys: str) -> DataFrame:
    """One row for each customer (and ``keys``), which features derive from.

    An invoice may have several rows of partial figures.
    """
    return partials.groupBy(*keys, "customer_id").agg(
        F.max("last_ts").alias("last_purchase_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("amount").alias("monetary_dec"),
        F.sum("morning_lines").alias("morning_lines"),
        F.sum("night_lines").alias("night_lines"),
        F.sum("lines").alias("total_lines"))


def features_from_partials(partials: DataFrame) -> DataFrame:
    """Customer features from per-invoice partials (same as a batch run)."""
    return features_from_aggregates(customer_figures(partials))


def product_invoice_aggs() -> list[Column]:
    return [F.sum("quantity").alias("quantity"), F.count(F.lit(1)).alias("lines")]


def product_invoice_merge() -> list[Column]:
    return [F.sum("quantity").alias("quantity"), F.sum("lines").alias("lines")]


def basket_pair_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines")]


def basket_pair_merge() -> list[Column]:
    return [F.sum("lines").alias("lines")]


def product_features_from_partials(partials: DataFrame) -> DataFrame:
    """Product features from per-(product, invoice) partials."""
    return partials.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("purchase_frequency"),
        (F.sum("quantity") / F.sum("lines")).cast("double").alias("avg_order_quantity"))


def baskets_from_pairs(pairs: DataFrame) -> DataFrame:
    """Baskets from distinct (invoice_no, item) pairs."""
    return pairs.groupBy("invoice_no").agg(F.array_sort(F.collect_set("item")).alias("items"))
