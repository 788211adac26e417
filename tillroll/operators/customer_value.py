"""What customers are worth after returns, and how often they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import whole_days
from tillroll.session import cut_lineage

DAY_MICROS = 86_400_000_000
INVOICE_PLACES = 1 << 22


def drop_resent_lines(lines: DataFrame) -> DataFrame:
    """Raw lines without the copies that come from exporting an invoice again.

    Lines that agree in all but their load time are alike.  An export may hold a
    line several times, so of each group as many stay as the one export with most
    of them holds, all with the earliest load time.

    Invoices that came in a single export stay as they are, so only the lines of the
    others are compared.  Those are told by a hash with a bounded number of values; a
    single-export invoice that shares one is compared too, which changes nothing.
    """
    place = F.pmod(F.xxhash64("invoice_no"), F.lit(INVOICE_PLACES))
    times = lines.groupBy("invoice_no").agg(
        F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"), F.count_if(F.col("ingested_at").isNull()).alias("untimed"))
    again = F.broadcast(cut_lineage(times.filter("first < last OR untimed > 0").select(place.alias("__place")).distinct()))
    placed = lines.withColumn("__place", place)

    same = [c for c in lines.columns if c != "ingested_at"]
    in_export = placed.join(again, "__place", "left_semi").groupBy(*same, "ingested_at").agg(F.count(F.lit(1)).alias("__n"))
    kept = in_export.groupBy(*same).agg(F.max("__n").alias("__n"), F.min("ingested_at").alias("ingested_at"))
    kept = kept.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    return placed.join(again, "__place", "left_anti").select(*lines.columns).unionByName(kept.select(*lines.columns))


def net_customer_value(lines: DataFrame, clean: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Each customer's sales, less the cancelled lines that belong to their own invoices.

    A cancellation counts if the accounts desk filed it for an invoice on which the
    same customer has a clean line.  Each of its lines counts once, so it is matched
    by a semi-join, however many lines the invoice has.
    """
    bought = clean.select("customer_id", F.col("invoice_no").alias("original_no")).distinct()
    filed = (cancellations.join(bought, "original_no")
             .select("customer_id", F.col("cancel_no").alias("invoice_no")).distinct())
    amount = lambda quantity: F.sum((quantity * F.col("unit_price")).cast("decimal(38,4)")).cast("decimal(38,4)")
    returned = (lines.filter("quantity < 0 AND unit_price > 0 AND customer_id IS NOT NULL")
                .join(filed, ["customer_id", "invoice_no"], "left_semi")
                .groupBy("customer_id").agg(amount(-F.col("quantity")).alias("cancelled")))
    sales = clean.groupBy("customer_id").agg(amount(F.col("quantity")).alias("sales"))
    cancelled = F.coalesce("cancelled", F.lit(0).cast("decimal(38,4)"))
    return sales.join(returned, "customer_id", "left").select(
        "customer_id", "sales", cancelled.alias("cancelled"),
        (F.col("sales") - cancelled).cast("decimal(38,4)").alias("net_value"))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each month's new customers that buy again in each later month.

    Months count on from the cohort's own to the latest of the data, quiet ones too.
    """
    month = F.year("invoice_ts") * 12 + F.month("invoice_ts") - 1
    active = clean.select("customer_id", month.alias("month")).distinct()
    joined = F.min("month").over(Window.partitionBy("customer_id"))
    counts = cut_lineage(active.withColumn("cohort", joined).groupBy("cohort", "month")
                         .agg(F.count(F.lit(1)).alias("n_active")))
    latest = counts.agg(F.max("month")).scalar()
    cohorts = counts.filter("cohort = month").select(
        "cohort", F.col("n_active").alias("n_customers"), F.explode(F.sequence("cohort", latest)).alias("month"))
    n_active = F.coalesce("n_active", F.lit(0))
    return cohorts.join(counts, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "n_customers", n_active.alias("n_active"),
        (n_active / F.col("n_customers")).alias("retention"))


def _in_stretches(rows: DataFrame, *order: str) -> DataFrame:
    """The rows in order of customer and ``order``, cut into a ``stretch`` for each task.

    An account of any size is spread over as many stretches as its rows need.
    """
    return cut_lineage(rows.repartitionByRange("customer_id", *order).withColumn("stretch", F.spark_partition_id()))


def _earlier_stretches():
    return Window.partitionBy("customer_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)


def purchase_gaps(clean: DataFrame) -> DataFrame:
    """The time of each customer's invoices and the ``gap`` in microseconds since the one before, null for the first.

    Each stretch of invoices begins where the customer's stretch before it ended.
    """
    invoices = _in_stretches(clean.groupBy("customer_id", "invoice_no").agg(F.min("invoice_ts").alias("at")), "at", "invoice_no")
    carried = (invoices.groupBy("customer_id", "stretch").agg(F.max("at").alias("last"))
               .select("customer_id", "stretch", F.max("last").over(_earlier_stretches()).alias("carried"))
               .filter("carried IS NOT NULL"))  # at most one for each stretch
    inside = Window.partitionBy("customer_id", "stretch").orderBy("at", "invoice_no")
    micros = lambda ts: F.unix_micros(ts.cast("timestamp"))
    return (invoices.withColumn("before", F.lag("at").over(inside))
            .join(F.broadcast(carried), ["customer_id", "stretch"], "left")
            .select("customer_id", "at", (micros(F.col("at")) - micros(F.coalesce("before", "carried"))).alias("gap")))


def median_by_customer(values: DataFrame, column: str) -> DataFrame:
    """The median of ``column`` for each customer, by counting up to the middle.

    Equal values are counted before they are put in order, and a stretch only has to
    know how many values lie before it.
    """
    counted = _in_stretches(values.filter(F.col(column).isNotNull()).groupBy("customer_id", column)
                            .agg(F.count(F.lit(1)).alias("n")), column)
    stretches = (counted.groupBy("customer_id", "stretch").agg(F.sum("n").alias("inside"))
                 .select("customer_id", "stretch", F.coalesce(F.sum("inside").over(_earlier_stretches()), F.lit(0)).alias("earlier"),
                         F.sum("inside").over(Window.partitionBy("customer_id")).alias("total")))
    up_to = Window.partitionBy("customer_id", "stretch").orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("earlier") + F.col("up_to")
    holds = lambda place: ((place >= end - F.col("n")) & (place < end)).cast("int")
    middles = holds(F.floor((F.col("total") - 1) / 2)) + holds(F.floor(F.col("total") / 2))
    return (counted.withColumn("up_to", F.sum("n").over(up_to)).join(stretches, ["customer_id", "stretch"])
            .withColumn("middles", middles).filter("middles > 0")
            .groupBy("customer_id").agg((F.sum(F.col(column) * F.col("middles")) / 2).alias("median")))


def repeat_interval_profile(clean: DataFrame) -> DataFrame:
    """Invoices of each customer and the median days between one and the next."""
    gaps = cut_lineage(purchase_gaps(clean))
    return (gaps.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_invoices"))
            .join(median_by_customer(gaps, "gap"), "customer_id", "left")
            .select("customer_id", "n_invoices", (F.col("median") / DAY_MICROS).alias("median_days")))


def second_purchase_curve(clean: DataFrame) -> DataFrame:
    """By days since the first invoice, the share of new customers expected to have ordered again.

    Customers with one invoice count for as long as they have been watched: until
    the latest time of the data (the Kaplan-Meier estimate).  The last windows run
    over a row for each day.
    """
    in_order = Window.partitionBy("customer_id").orderBy("at", "invoice_no")
    invoices = clean.groupBy("customer_id", "invoice_no").agg(F.min("invoice_ts").alias("at"))
    first_two = invoices.withColumn("place", F.row_number().over(in_order)).filter("place <= 2")
    latest = clean.agg(F.max("invoice_ts")).scalar()
    waits = (first_two.groupBy("customer_id").agg(F.min("at").alias("first"), F.max("at").alias("second"),
                                                  (F.count(F.lit(1)) - 1).alias("returned"))
             .select("returned", whole_days("first", F.when(F.col("returned") == 1, F.col("second")).otherwise(latest))
                     .cast("int").alias("day")))
    ended = cut_lineage(waits.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum("returned").alias("n_returned")))
    days = ended.agg(F.max("day").alias("last")).filter("last IS NOT NULL").select(
        F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    n, n_returned = (F.coalesce(c, F.lit(0)) for c in ("n", "n_returned"))
    from_here = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    up_to_here = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.join(ended, "day", "left").select(
        "day", F.sum(n).over(from_here).alias("n_at_risk"), n_returned.alias("n_returned"))
    stayed_away = F.product(1 - F.col("n_returned") / F.col("n_at_risk")).over(up_to_here)
    return at_risk.withColumn("share_returned", 1 - stayed_away)


#: The columns that the levels of monthly sales group by besides the month, in order of their grouping id.
SALES_LEVELS = {"country_category": ["country", "category"], "country": ["country"], "category": ["category"], "total": []}


def _mark_first(rows: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Mark, in a column for each level, one row of every ``key`` in each group of that level.

    Sums of the marks count distinct keys, so no row has to be repeated for each level.
    """
    rows = rows.repartition(*([tasks] if tasks else []), "month", key)
    for level, columns in SALES_LEVELS.items():
        others = [c for c in ("country", "category") if c not in columns]
        inside = Window.partitionBy("month", key, *columns).orderBy(*others, "amount")
        first = F.col(key).isNotNull() & (F.row_number().over(inside) == 1)
        rows = rows.withColumn(f"{key}_{level}", first.cast("long"))
    return rows


def monthly_sales(clean: DataFrame, catalog: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sales, invoices and buyers per month: in total, by country, by category and by both.

    Lines shrink to a row for each invoice, buyer and category, then to one for each
    buyer and category, and then to the finest groups, from which all four levels add
    up.  Lines of products that the catalogue lacks are in the null category.

    ``tasks`` says among how many tasks invoices and buyers are dealt; a number in
    proportion to the lines keeps the memory of each the same.
    """
    categories = catalog.groupBy("stock_code").agg(F.min("category").alias("category"))
    month = F.trunc(F.col("invoice_ts").cast("date"), "month").alias("month")
    group = ["month", "country", "category"]
    invoices, customers = ([f"{key}_{level}" for level in SALES_LEVELS] for key in ("invoice_no", "customer_id"))
    add_up = lambda *columns: [F.sum(c).alias(c) for c in columns]
    amount = F.sum("amount").cast("decimal(38,4)").alias("amount")

    parts = (clean.join(categories, "stock_code", "left")
             .groupBy(month, "country", "category", "invoice_no", "customer_id")
             .agg(F.sum("total_amount").cast("decimal(38,4)").alias("amount")))
    buyers = _mark_first(parts, "invoice_no", tasks).groupBy(*group, "customer_id").agg(amount, *add_up(*invoices))
    finest = _mark_first(buyers, "customer_id", tasks).groupBy(*group).agg(amount, *add_up(*invoices, *customers))
    counted = finest.groupingSets([["month", *columns] for columns in SALES_LEVELS.values()], *group).agg(
        (F.grouping_id().cast("int") + 1).alias("id"), amount, *add_up(*invoices, *customers))
    of_level = lambda columns: F.element_at(F.array(*columns), F.col("id"))
    return counted.select(of_level(map(F.lit, SALES_LEVELS)).alias("level"), *group, F.col("amount").alias("sales"),
                          of_level(invoices).alias("n_invoices"), of_level(customers).alias("n_customers"))
