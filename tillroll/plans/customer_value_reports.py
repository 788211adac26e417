"""Named reports on customers' net value and rhythm, and on lines exported twice."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customer_value as V
from tillroll.plans.line_reports import CLEAN_LINES_CTE, clean_invoice_lines
from tillroll.sources.tables import read_invoice_lines, read_stock_catalog

LINES_PER_TASK = 1_000_000


def drop_resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines without the copies of re-sent invoices."""
    return V.drop_resent_lines(read_invoice_lines(spark, data_dir))


def net_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales less matched cancellations per customer."""
    return V.net_customer_value(read_invoice_lines(spark, data_dir), clean_invoice_lines(spark, data_dir),
                                spark.read.parquet(f"{data_dir}/cancellations.parquet"))


def repeat_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and median days between them per customer."""
    return V.repeat_interval_profile(clean_invoice_lines(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers active in each later month."""
    return V.cohort_retention(clean_invoice_lines(spark, data_dir))


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon new customers order a second time."""
    return V.second_purchase_curve(clean_invoice_lines(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, invoices and buyers per month, country and merchandise category."""
    tasks = math.ceil(read_invoice_lines(spark, data_dir).count() / LINES_PER_TASK)
    return V.monthly_sales(clean_invoice_lines(spark, data_dir), read_stock_catalog(spark, data_dir), tasks)


DROP_RESENT_LINES_SQL = """WITH per_export AS (
  SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL),
kept AS (
  SELECT * EXCLUDE (ingested_at, n), max(n) AS n, min(ingested_at) AS ingested_at FROM per_export GROUP BY ALL)
SELECT k.* EXCLUDE (n) FROM kept k, range(1, 1000) r(i) WHERE r.i <= k.n"""

NET_CUSTOMER_VALUE_SQL = f"""WITH {CLEAN_LINES_CTE},
returned AS (
  SELECT l.customer_id, sum(-l.quantity * l.unit_price) AS cancelled FROM invoice_lines l
  WHERE l.quantity < 0 AND l.unit_price > 0 AND EXISTS (
    SELECT 1 FROM cancellations x JOIN clean c ON c.invoice_no = x.original_no
    WHERE x.cancel_no = l.invoice_no AND c.customer_id = l.customer_id)
  GROUP BY l.customer_id),
sales AS (SELECT customer_id, sum(total_amount) AS sales FROM clean GROUP BY customer_id)
SELECT customer_id, sales, coalesce(cancelled, 0) AS cancelled, sales - coalesce(cancelled, 0) AS net_value
FROM sales LEFT JOIN returned USING (customer_id)"""

REPEAT_INTERVAL_PROFILE_SQL = f"""WITH {CLEAN_LINES_CTE},
invoices AS (SELECT customer_id, invoice_no, min(invoice_ts) AS t FROM clean GROUP BY ALL),
gaps AS (
  SELECT customer_id, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY customer_id ORDER BY t))) / 86400000000.0 AS d
  FROM invoices)
SELECT customer_id, count(*) AS n_invoices, median(d) AS median_days FROM gaps GROUP BY customer_id"""

COHORT_RETENTION_SQL = f"""WITH {CLEAN_LINES_CTE},
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS m FROM clean),
firsts AS (SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort),
grid AS (
  SELECT cohort, n, r.i FROM sizes, range(0, 1200) r(i)
  WHERE r.i <= date_diff('month', cohort, (SELECT max(m) FROM active)))
SELECT g.cohort AS cohort_month, CAST(g.i AS INTEGER) AS months_since, g.n AS n_customers, count(a.m) AS n_active,
       count(a.m) / g.n AS retention
FROM grid g LEFT JOIN (SELECT f.cohort, a.m FROM active a JOIN firsts f USING (customer_id)) a
  ON a.cohort = g.cohort AND date_diff('month', g.cohort, a.m) = g.i
GROUP BY g.cohort, g.i, g.n"""

SECOND_PURCHASE_CURVE_SQL = f"""WITH {CLEAN_LINES_CTE},
invoices AS (SELECT customer_id, invoice_no, min(invoice_ts) AS t FROM clean GROUP BY ALL),
firsts AS (SELECT customer_id, min(t, 2) AS t FROM invoices GROUP BY customer_id),
waits AS (
  SELECT len(t) = 2 AS returned,
         (epoch_us(coalesce(t[2], (SELECT max(invoice_ts) FROM clean))) - epoch_us(t[1])) // 86400000000 AS d
  FROM firsts),
days AS (
  SELECT r.i AS day, count(*) FILTER (WHERE d >= r.i) AS n_at_risk, count(*) FILTER (WHERE d = r.i AND returned) AS n_returned
  FROM waits, range(0, 2000) r(i) GROUP BY r.i HAVING n_at_risk > 0)
SELECT CAST(day AS INTEGER) AS day, n_at_risk, n_returned,
       1 - product(1 - n_returned / n_at_risk) OVER (ORDER BY day) AS share_returned
FROM days"""

MONTHLY_SALES_SQL = f"""WITH {CLEAN_LINES_CTE},
categories AS (SELECT stock_code, min(category) AS category FROM stock_catalog GROUP BY stock_code),
tagged AS (
  SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, country, category, total_amount, invoice_no, customer_id
  FROM clean LEFT JOIN categories USING (stock_code))
SELECT CASE GROUPING(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' WHEN 2 THEN 'category'
       ELSE 'total' END AS level,
       month, country, category, sum(total_amount) AS sales, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers
FROM tagged GROUP BY GROUPING SETS ((month), (month, country), (month, category), (month, country, category))"""
