"""Keeping customer features current as new invoice lines are exported.

A delivery is the lines loaded on one UTC day.  The store holds partial figures for
each customer, invoice and delivery, in buckets of customers, and one row of figures
for each customer.  A delivery is reduced to such partial figures by itself, so lines of
earlier days are never read again, and only the buckets of its customers are written
anew; a version of the store lists where each bucket lies.  A day that comes again with
more lines takes the place of what was known of it.

A version counts only once its commit marker is written, so a stop part way changes
nothing and the next run does the same work again.  Recency is counted on reading, to
the latest purchase of all customers, so the features always equal a batch run over
the same lines.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import features_from_aggregates
from tillroll.session import cut_lineage
from tillroll.sources import stage
from tillroll.streaming.partials import CUSTOMER_KEYS, CUSTOMER_PARTIALS_SCHEMA, customer_figures, customer_invoice_aggs

INVOICES = "invoices"
CUSTOMERS = "customers"
PLACES = "places"
APPLIED = "applied"
PLACES_SCHEMA = "bucket int, folder string"
BUCKETS = 64
#: Tasks that share the invoices of one bucket, for accounts with very many of them.
TASKS_PER_BUCKET = 4
COMMIT_MARKER = "_COMMITTED"


def delivery_day(ts_col: str = "ingested_at"):
    """Delivery id of a line: the UTC calendar day of its load time."""
    days = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def _latest(spark: SparkSession, store: str) -> str | None:
    for name in sorted((n for n in stage.list_dirs(spark, store) if n.startswith(stage.VERSION_PREFIX)),
                       reverse=True):
        path = posixpath.join(store, name)
        if stage.path_exists(spark, posixpath.join(path, COMMIT_MARKER)):
            return path
    return None


def _mark_committed(spark: SparkSession, path: str) -> None:
    p, fs = stage._jvm_path(spark, posixpath.join(path, COMMIT_MARKER))
    fs.create(p, False).close()


def applied_deliveries(spark: SparkSession, store: str) -> DataFrame:
    """The deliveries in the store, and how many lines of each were taken in."""
    path = _latest(spark, store)
    if path is None:
        return spark.createDataFrame([], "delivery string, lines long")
    return spark.read.parquet(posixpath.join(path, APPLIED))


def _places(spark: SparkSession, store: str) -> dict[int, str]:
    """The version folder that holds each bucket."""
    path = _latest(spark, store)
    return {} if path is None else {
        row["bucket"]: row["folder"]
        for row in spark.read.schema(PLACES_SCHEMA).parquet(posixpath.join(path, PLACES)).collect()}


def _read_buckets(spark: SparkSession, table: str, places: dict[int, str]) -> DataFrame | None:
    paths = [posixpath.join(folder, table, f"bucket={bucket}") for bucket, folder in places.items()]
    return spark.read.parquet(*paths) if paths else None


def _pending_lines(lines: DataFrame, pending: list[str | None]) -> DataFrame:
    """The lines of some deliveries, chosen so that the scan can pass over other days."""
    dated = [day for day in pending if day is not None]
    loaded = F.col("ingested_at")
    of_days = delivery_day().isin(dated)
    if dated:  # a day wider, for any session time zone
        of_days &= (loaded >= F.to_timestamp(F.lit(min(dated))) - F.expr("INTERVAL 1 DAY")) & (
            loaded < F.to_timestamp(F.lit(max(dated))) + F.expr("INTERVAL 2 DAY"))
    return lines.filter(of_days | loaded.isNull() if None in pending else of_days)


def apply_deliveries(spark: SparkSession, lines: DataFrame, store: str) -> list[str]:
    """Take in every delivery of ``lines`` that has lines the store does not know.

    ``lines`` are raw invoice lines: just the new deliveries, or all lines so far, of
    which then one column is counted by day.  Each delivery in it has to be whole.
    Returns the days that were taken in.
    """
    known = {r["delivery"]: r["lines"] for r in applied_deliveries(spark, store).collect()}
    now = lines.groupBy(delivery_day().alias("delivery")).agg(F.count(F.lit(1)).alias("lines"))
    counted = {r["delivery"]: r["lines"] for r in now.collect()}
    pending = [day for day, n in counted.items() if n > known.get(day, 0)]
    if not pending:
        return []
    fresh = cut_lineage(clean_lines(_pending_lines(lines, pending))
                        .groupBy(*CUSTOMER_KEYS, delivery_day().alias("delivery")).agg(*customer_invoice_aggs())
                        .withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")))
    places = _places(spark, store)
    touched = [row["bucket"] for row in fresh.select("bucket").distinct().collect()]
    before = _read_buckets(spark, INVOICES, {b: places[b] for b in touched if b in places})
    if before is not None:
        again = spark.createDataFrame([(day,) for day in pending], "delivery string")
        old = before.alias("old").join(F.broadcast(again).alias("again"),
                                       F.col("old.delivery").eqNullSafe(F.col("again.delivery")), "left_anti")
        fresh = fresh.unionByName(old.withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")))
    path = stage.new_version_path(store)
    share = F.pmod(F.xxhash64("invoice_no"), F.lit(TASKS_PER_BUCKET))
    fresh.repartition("bucket", share).write.partitionBy("bucket").parquet(posixpath.join(path, INVOICES))
    (customer_figures(spark.read.schema(fresh.schema).parquet(posixpath.join(path, INVOICES)), "bucket")
     .repartition("bucket").write.partitionBy("bucket").parquet(posixpath.join(path, CUSTOMERS)))
    places |= dict.fromkeys(touched, path)
    known |= {day: counted[day] for day in pending}
    for table, rows, schema in ((PLACES, places, PLACES_SCHEMA), (APPLIED, known, "delivery string, lines long")):
        spark.createDataFrame(list(rows.items()), schema).coalesce(1).write.parquet(posixpath.join(path, table))
    _mark_committed(spark, path)
    return sorted(pending, key=str)


def store_features(spark: SparkSession, store: str) -> DataFrame:
    """Customer features of every line applied to the store so far."""
    if _latest(spark, store) is None:
        raise FileNotFoundError(f"no committed customer-features store under {store}")
    customers = _read_buckets(spark, CUSTOMERS, _places(spark, store))
    if customers is None:  # no clean line yet
        customers = customer_figures(spark.createDataFrame([], CUSTOMER_PARTIALS_SCHEMA))
    return features_from_aggregates(customers)


def upsert_customer_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the invoice lines' daily deliveries to the store kept for
    ``data_dir`` and return the current customer features.

    Running it again applies only deliveries that are new since the last run.
    """
    from tillroll.plans.jobs import stage_root
    from tillroll.sources.tables import read_invoice_lines

    store = posixpath.join(stage_root(spark, data_dir), "customer_features_store")
    apply_deliveries(spark, read_invoice_lines(spark, data_dir), store)
    return store_features(spark, store)
