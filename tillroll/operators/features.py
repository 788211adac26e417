"""Customer and product features from clean invoice lines.

Time anchors are global scalars: the latest clean invoice time, the reference
time one day later, and the cutoff ``horizon_days`` earlier.  They enter the
per-customer plans as scalar subqueries, never as a join.

Per-customer figures are computed in one ``groupBy`` with partial
(map-side) aggregation, so a customer holding a third of all lines still
shuffles only one partial row per task.  The distinct invoice count is planned
by Spark as a two-level aggregation on (customer, invoice) then customer,
which is skew-safe for the same reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import hour_between, safe_ratio, whole_days
from tillroll.session import cut_lineage

MORNING = (6, 12)
NIGHT = (18, 24)
ROWS_PER_TASK = 2_000_000


def _anchor_exprs(last_ts: Column, horizon_days: int) -> list[Column]:
    return [
        last_ts.alias("last_ts"),
        (last_ts + F.expr("INTERVAL 1 DAY")).alias("reference_ts"),
        (last_ts - F.make_dt_interval(F.lit(horizon_days))).alias("cutoff_ts"),
    ]


def time_anchors(lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One row: ``last_ts``, ``reference_ts = last_ts + 1 day`` and
    ``cutoff_ts = last_ts - horizon_days``, over the given clean lines."""
    last = lines.agg(F.max("invoice_ts").alias("last_ts"))
    return last.select(*_anchor_exprs(F.col("last_ts"), horizon_days))


def last_ts_scalar(lines: DataFrame, ts_col: str = "invoice_ts") -> Column:
    """The latest ``ts_col`` of ``lines`` as a scalar-subquery column."""
    return lines.agg(F.max(ts_col)).scalar()


def _customer_aggs(morning=MORNING, night=NIGHT) -> list[Column]:
    return [
        F.max("invoice_ts").alias("last_purchase_ts"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("total_amount").alias("monetary_dec"),
        F.count_if(hour_between("invoice_ts", *morning)).alias("morning_lines"),
        F.count_if(hour_between("invoice_ts", *night)).alias("night_lines"),
        F.count("invoice_ts").alias("total_lines"),
    ]


def customer_aggregates(lines: DataFrame, morning=MORNING, night=NIGHT) -> DataFrame:
    """Per-customer partial figures that every customer feature derives from.

    Columns: customer_id, last_purchase_ts, frequency, monetary_dec (exact
    decimal), morning_lines, night_lines, total_lines.
    """
    return lines.groupBy("customer_id").agg(*_customer_aggs(morning, night))


def _with_recency(per_customer: DataFrame, reference_last_ts: Column | None = None) -> DataFrame:
    """Add ``recency``: whole days from the customer's last purchase to the
    reference time (the latest last purchase of all customers plus one day)."""
    if reference_last_ts is None:
        reference_last_ts = per_customer.agg(F.max("last_purchase_ts")).scalar()
    reference_ts = reference_last_ts + F.expr("INTERVAL 1 DAY")
    return per_customer.withColumn("recency", whole_days("last_purchase_ts", reference_ts))


def customer_rfm(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer.

    recency: whole days from the customer's last purchase to the reference
    time (never below 1); frequency: distinct invoices; monetary: summed
    amount (exact decimal sum, returned as double).
    """
    per = customer_aggregates(lines)
    return _with_recency(per, last_ts_scalar(lines)).select(
        "customer_id", "recency", "frequency",
        F.col("monetary_dec").cast("double").alias("monetary"))


def daypart_counts(lines: DataFrame, morning=MORNING, night=NIGHT) -> DataFrame:
    """Per customer: lines bought in the morning, at night, and in total."""
    return lines.groupBy("customer_id").agg(
        F.count_if(hour_between("invoice_ts", *morning)).alias("morning_lines"),
        F.count_if(hour_between("invoice_ts", *night)).alias("night_lines"),
        F.count(F.lit(1)).alias("total_lines"))


def daypart_ratios(counts: DataFrame) -> DataFrame:
    """Add morning and night shares of the customer's lines (zero total counts as 1)."""
    return (counts.withColumn("morning_ratio", safe_ratio("morning_lines", "total_lines"))
                  .withColumn("night_ratio", safe_ratio("night_lines", "total_lines")))


FEATURE_COLUMNS = ["customer_id", "recency", "frequency", "monetary", "morning_ratio", "night_ratio"]


def features_from_aggregates(per_customer: DataFrame, reference_last_ts: Column | None = None,
                             keep: Sequence[str] = ()) -> DataFrame:
    """Customer feature rows from :func:`customer_aggregates` output, with the
    columns named in ``keep`` behind them."""
    with_recency = _with_recency(per_customer, reference_last_ts)
    return daypart_ratios(with_recency).select(
        "customer_id", "recency", "frequency",
        F.col("monetary_dec").cast("double").alias("monetary"),
        "morning_ratio", "night_ratio", *keep)


def customer_features(lines: DataFrame, morning=MORNING, night=NIGHT) -> DataFrame:
    """One row per customer: recency, frequency, monetary, morning and night shares.

    RFM and time-of-day shares come from a single aggregation over the lines
    rather than two aggregations and a join.  The reference time is the latest
    line time, a scalar subquery that needs no shuffle by customer.
    """
    return features_from_aggregates(customer_aggregates(lines, morning, night),
                                    last_ts_scalar(lines))


def last_purchase(lines: DataFrame) -> DataFrame:
    """Latest clean purchase time per customer."""
    return lines.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_purchase_ts"))


def product_features(lines: DataFrame) -> DataFrame:
    """Per stock code (exact text): distinct invoices and mean quantity per line."""
    return (lines.filter(F.col("stock_code").isNotNull())
                 .groupBy("stock_code")
                 .agg(F.count_distinct("invoice_no").alias("purchase_frequency"),
                      F.avg("quantity").cast("double").alias("avg_order_quantity")))


def history_aggregates(lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """:func:`customer_aggregates` of the lines before the cutoff (latest time minus
    the horizon), with ``label``: 1 if the customer has a line at or after it.

    Customers without an earlier line have no row.  Lines from the cutoff on reach
    the aggregation with empty figures, so one pass serves features and label.
    """
    cutoff = last_ts_scalar(lines) - F.make_dt_interval(F.lit(horizon_days))
    known = F.col("invoice_ts") < cutoff
    masked = lines.select("customer_id", (~known).cast("int").alias("later"),
                          *[F.when(known, F.col(c)).alias(c) for c in ("invoice_ts", "invoice_no", "total_amount")])
    per_customer = masked.groupBy("customer_id").agg(*_customer_aggs(), F.max("later").alias("label"))
    return per_customer.filter(F.col("last_purchase_ts").isNotNull())


def forward_customer_features(lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Customer features as known at the cutoff, from history lines only.

    Recency counts to the latest history time plus one day, so nothing at or
    after the cutoff can leak into a feature.
    """
    return features_from_aggregates(cut_lineage(history_aggregates(lines, horizon_days)))


def monthly_history(lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Each customer's features at every month start, and whether they bought
    within the horizon after it.

    A month start counts if the horizon after it lies within the data.  Lines shrink
    to one row per customer and month; running totals over those rows give the
    features, and the next row gives the next purchase.  A row then stands for all
    month starts up to that purchase, since nothing changes in between.
    """
    month = F.trunc(F.col("invoice_ts").cast("date"), "month").alias("month")
    in_invoice = lines.groupBy("customer_id", "invoice_no", month).agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"),
        F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("lines"),
        F.count_if(hour_between("invoice_ts", *MORNING)).alias("morning"),
        F.count_if(hour_between("invoice_ts", *NIGHT)).alias("night"))
    begun = F.min("month").over(Window.partitionBy("customer_id", "invoice_no"))
    sums = ["amount", "lines", "morning", "night", "invoices"]
    in_month = cut_lineage(
        in_invoice.withColumn("invoices", (F.col("month") == begun).cast("long"))
        .groupBy("customer_id", "month")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
             *[F.sum(c).alias(c) for c in sums]))

    horizon = F.make_dt_interval(F.lit(horizon_days))
    final = F.trunc((last_ts_scalar(in_month, "last_ts") - horizon).cast("date"), "month")
    by_month = Window.partitionBy("customer_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = in_month.select("customer_id", "month", "last_ts", F.lead("first_ts").over(by_month).alias("next_ts"),
                            *[F.sum(c).over(so_far).alias(c) for c in sums])
    start = F.add_months("month", 1)
    # least() passes over nulls: without a next purchase the row holds to the end
    end = F.least(F.trunc(F.col("next_ts").cast("date"), "month"), final)
    starts = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    at = F.col("snapshot_date").cast("timestamp_ntz")
    return known.withColumn("snapshot_date", F.explode(starts)).select(
        "snapshot_date", "customer_id", whole_days("last_ts", at).alias("recency"),
        F.col("invoices").alias("frequency"), F.col("amount").cast("double").alias("monetary"),
        safe_ratio("morning", "lines").alias("morning_ratio"), safe_ratio("night", "lines").alias("night_ratio"),
        F.coalesce(F.col("next_ts") < at + horizon, F.lit(False)).cast("int").alias("label"))


def delivery_spans(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is known of every customer from one delivery of lines to the next, and the deliveries.

    A delivery is what was loaded on one UTC day.  Lines shrink to a row for each
    customer and delivery that brings them something; running totals over those hold
    ``since`` that delivery and ``until`` the last one before the customer's next.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int")).alias("delivered_on")
    invoices = lines.groupBy("customer_id", "invoice_no", day).agg(
        F.max("invoice_ts").alias("last_ts"), F.sum("total_amount").alias("amount"))
    begun = F.min("delivered_on").over(Window.partitionBy("customer_id", "invoice_no"))
    brought = cut_lineage(
        invoices.withColumn("invoices", (F.col("delivered_on") == begun).cast("long"))
        .groupBy("customer_id", "delivered_on")
        .agg(F.max("last_ts").alias("last_ts"), F.sum("amount").alias("amount"), F.sum("invoices").alias("invoices")))
    in_order = Window.orderBy("delivered_on")  # over a row for each delivery
    deliveries = cut_lineage(brought.groupBy("delivered_on").agg(F.max("last_ts").alias("latest")).select(
        "delivered_on", F.row_number().over(in_order).alias("delivery"),
        (F.max("latest").over(in_order) + F.expr("INTERVAL 1 DAY")).alias("reference_ts")))
    by_delivery = Window.partitionBy("customer_id").orderBy("delivery")
    so_far = by_delivery.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("delivery").over(by_delivery) - 1, deliveries.agg(F.max("delivery")).scalar())
    known = cut_lineage(brought.join(F.broadcast(deliveries.select("delivered_on", "delivery")), "delivered_on").select(
        "customer_id", F.max("last_ts").over(so_far).alias("last_ts"), F.sum("amount").over(so_far).alias("amount"),
        F.sum("invoices").over(so_far).alias("frequency"), F.col("delivery").alias("since"), until.alias("until")))
    # the few rows that hold for many deliveries are dealt by what they grow to
    grown = known.agg(F.sum(F.col("until") - F.col("since") + 1)).first()[0] or 0
    tasks = grown // ROWS_PER_TASK + lines.sparkSession.sparkContext.defaultParallelism
    return cut_lineage(known.repartition(tasks, "customer_id", "since")), deliveries


def at_deliveries(spans: DataFrame, deliveries: DataFrame) -> DataFrame:
    """A row for each customer and delivery from their first on, with recency, frequency and monetary.

    Every delivery moves everybody's recency.  The other columns of both tables stay.
    """
    return (spans.withColumn("delivery", F.explode(F.sequence("since", "until"))).join(F.broadcast(deliveries), "delivery")
            .withColumns({"recency": whole_days("last_ts", "reference_ts"), "monetary": F.col("amount").cast("double")}))


SKETCH_BITS = 14


def _approx_invoices() -> Column:
    """Distinct invoices from a sketch of 2^14 buckets: exact for few, within about 1% for many."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", F.lit(SKETCH_BITS)))


def approx_product_reach(lines: DataFrame) -> DataFrame:
    """Estimated distinct invoices per product."""
    return (lines.filter(F.col("stock_code").isNotNull())
                 .groupBy("stock_code").agg(_approx_invoices().alias("approx_invoices")))


def approx_customer_frequency(lines: DataFrame) -> DataFrame:
    """Estimated distinct invoices and exact spend per customer, in one
    single-level aggregation (no distinct shuffle)."""
    return lines.groupBy("customer_id").agg(
        _approx_invoices().alias("approx_frequency"),
        F.sum("total_amount").cast("double").alias("monetary"))
