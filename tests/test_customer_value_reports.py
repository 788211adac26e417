"""Net customer value, intervals between invoices, and lines exported twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same
from tillroll.operators import customer_value as V
from tillroll.plans import customer_value_reports as R


@pytest.mark.parametrize("report, sql", [
    (R.drop_resent_lines, R.DROP_RESENT_LINES_SQL),
    (R.net_customer_value, R.NET_CUSTOMER_VALUE_SQL),
    (R.repeat_interval_profile, R.REPEAT_INTERVAL_PROFILE_SQL),
    (R.cohort_retention, R.COHORT_RETENTION_SQL),
    (R.second_purchase_curve, R.SECOND_PURCHASE_CURVE_SQL),
    (R.monthly_sales, R.MONTHLY_SALES_SQL)])
def test_reports_equal_their_sql(spark, small_dir, odd_dir, report, sql):
    for data_dir in (small_dir, odd_dir):
        assert_same(report(spark, data_dir), data_dir, sql)


def test_cancelled_lines_count_once_and_only_on_own_invoices(spark):
    clean = spark.createDataFrame(
        [(1, "10", 5, Decimal(2)), (1, "10", 1, Decimal(3)), (2, "11", 1, Decimal(7))],
        "customer_id long, invoice_no string, quantity long, unit_price decimal(18,4)")
    returns = spark.createDataFrame(
        [(1, "C1", -2, Decimal(2)), (1, "C1", -2, Decimal(2)), (2, "C1", -1, Decimal(7)), (2, "C9", -1, Decimal(7))],
        clean.schema)
    filed = spark.createDataFrame([("C1", "10"), ("C9", None)], "cancel_no string, original_no string")
    rows = V.net_customer_value(clean.union(returns), clean, filed).collect()
    assert {r.customer_id: (r.sales, r.cancelled, r.net_value) for r in rows} == {1: (13, 8, 5), 2: (7, 0, 7)}


def test_sending_again_changes_nothing(spark):
    night = [dt.datetime(2022, 1, d) for d in (3, 4)]
    once = [("1", "mug", night[0]), ("1", "mug", night[0]), ("1", None, night[0])]
    again = [(a, b, night[1]) for a, b, _ in once]
    table = spark.createDataFrame(once + again, "invoice_no string, description string, ingested_at timestamp")
    assert sorted(map(tuple, V.drop_resent_lines(table).collect()), key=str) == sorted(once, key=str)


def test_a_large_account_is_spread_over_tasks(spark):
    """One customer with nearly all invoices, many of them at the same time."""
    import random
    import statistics

    pick = random.Random(6)
    start = dt.datetime(2022, 1, 1)
    times = {1: [start + dt.timedelta(minutes=pick.choice([5, 5, pick.randrange(400_000)])) for _ in range(3000)],
             2: [start, start, start + dt.timedelta(days=3)], 3: [start]}
    rows = [(customer, f"{customer}-{i}", at) for customer, own in times.items() for i, at in enumerate(own)]
    clean = spark.createDataFrame(rows, "customer_id long, invoice_no string, invoice_ts timestamp_ntz")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        stretches = V._in_stretches(clean, "invoice_ts", "invoice_no").groupBy("customer_id", "stretch").count().collect()
        got = {r.customer_id: (r.n_invoices, r.median_days) for r in V.repeat_interval_profile(clean).collect()}
    finally:
        spark.conf.set(setting, "true")
    assert max(r["count"] for r in stretches) < 1000
    for customer, own in times.items():
        own.sort()
        gaps = [(b - a) / dt.timedelta(days=1) for a, b in zip(own, own[1:])]
        assert got[customer] == (len(own), pytest.approx(statistics.median(gaps)) if gaps else None)


def test_only_invoices_that_came_twice_are_compared(spark):
    """Lines of other invoices stay where they are: only those of the last ten are shuffled whole."""
    first, later = dt.datetime(2022, 1, 3), dt.datetime(2022, 1, 4)
    rows = [(str(i), "mug", first) for i in range(3000)] + [(str(i), "mug", later) for i in range(2990, 3000)]
    kept = V.drop_resent_lines(spark.createDataFrame(rows, "invoice_no string, description string, ingested_at timestamp"))
    assert {tuple(r) for r in kept.collect()} == set(rows[:3000]) and kept.count() == 3000
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan.split("Aggregate")[0]


def test_monthly_sales_count_invoices_and_buyers_once_at_each_level(spark):
    """An invoice over two countries, categories and buyers; no row is repeated to be counted at each level."""
    at, other = dt.datetime(2022, 1, 3), dt.datetime(2022, 2, 1)
    rows = [("1", "a", 7, "UK", at), ("1", "a", 7, "UK", at), ("1", "b", 7, "UK", at), ("1", "b", 8, "France", at),
            ("2", "x", 7, "France", at), ("2", "a", 7, "France", other), (None, "a", 9, "UK", at)]
    clean = spark.createDataFrame([(*row, Decimal(2)) for row in rows], "invoice_no string, stock_code string, "
                                  "customer_id long, country string, invoice_ts timestamp_ntz, total_amount decimal(38,4)")
    catalog = spark.createDataFrame([("a", "mugs"), ("b", "bags")], "stock_code string, category string")
    for tasks in (None, 3):
        sales = V.monthly_sales(clean, catalog, tasks)
        assert "Expand" not in sales._jdf.queryExecution().optimizedPlan().toString().split("Window")[-1]
        got = {(r.level, r.country, r.category): (r.sales, r.n_invoices, r.n_customers)
               for r in sales.filter("month = '2022-01-01'").collect()}
        assert got == {
            ("total", None, None): (12, 2, 3),
            ("country", "UK", None): (8, 1, 2), ("country", "France", None): (4, 2, 2),
            ("category", None, "mugs"): (6, 1, 2), ("category", None, "bags"): (4, 1, 2), ("category", None, None): (2, 1, 1),
            ("country_category", "UK", "mugs"): (6, 1, 2), ("country_category", "UK", "bags"): (2, 1, 1),
            ("country_category", "France", "bags"): (2, 1, 1), ("country_category", "France", None): (2, 1, 1)}
