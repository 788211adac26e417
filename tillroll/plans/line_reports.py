"""Named reports over clean invoice lines: cleaning, time anchors and features.

Each report takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same result in DuckDB SQL over views named after the tables; the test suite
runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, features
from tillroll.sources.tables import read_invoice_lines


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of ``data_dir``'s invoice_lines table."""
    return cleaning.clean_lines(read_invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- SQL pieces
# Parsed invoice time: the till format first, then ISO with seconds.
PARSED_TIME_SQL = ("coalesce(try_strptime(invoice_date, '%m/%d/%Y %H:%M'), "
                   "try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'))")

# Clean lines: a customer, positive quantity and price, a valid time; amount added.
CLEAN_LINES_CTE = f"""
clean AS (
  SELECT invoice_no, stock_code, description, quantity,
         {PARSED_TIME_SQL} AS invoice_ts,
         unit_price, customer_id, country, ingested_at,
         CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_amount
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
    AND {PARSED_TIME_SQL} IS NOT NULL
)"""

# Time anchors over the clean lines.
ANCHORS_CTE = """
anchors AS (
  SELECT max(invoice_ts) AS last_ts,
         max(invoice_ts) + INTERVAL 1 DAY AS reference_ts,
         max(invoice_ts) - INTERVAL 30 DAY AS cutoff_ts
  FROM clean
)"""

# Per-customer features over the clean lines.
CUSTOMER_FEATURES_CTE = """
customer_features AS (
  SELECT c.customer_id,
         (epoch_us(any_value(a.reference_ts)) - epoch_us(max(c.invoice_ts))) // 86400000000 AS recency,
         count(DISTINCT c.invoice_no) AS frequency,
         CAST(sum(c.total_amount) AS DOUBLE) AS monetary,
         count(*) FILTER (WHERE hour(c.invoice_ts) >= 6 AND hour(c.invoice_ts) < 12) / count(*)::DOUBLE AS morning_ratio,
         count(*) FILTER (WHERE hour(c.invoice_ts) >= 18) / count(*)::DOUBLE AS night_ratio
  FROM clean c, anchors a
  GROUP BY c.customer_id
)"""


# ---------------------------------------------------------------- cleaning
def drop_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that name a customer, all columns unchanged."""
    return cleaning.drop_missing(read_invoice_lines(spark, data_dir), ["customer_id"])


DROP_MISSING_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines with strictly positive quantity and unit price."""
    return cleaning.keep_positive(read_invoice_lines(spark, data_dir))


KEEP_POSITIVE_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0"


def parse_invoice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice lines plus the parsed ``invoice_ts`` (null when unparseable)."""
    return cleaning.parse_timestamps(read_invoice_lines(spark, data_dir))


PARSE_INVOICE_TIMES_SQL = f"SELECT *, {PARSED_TIME_SQL} AS invoice_ts FROM invoice_lines"


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice lines plus ``total_amount = quantity * unit_price``."""
    return cleaning.line_amount(read_invoice_lines(spark, data_dir))


LINE_AMOUNTS_SQL = ("SELECT *, CAST(quantity * unit_price AS DECIMAL(38,4)) AS total_amount "
                    "FROM invoice_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean invoice lines."""
    return clean_invoice_lines(spark, data_dir)


CLEAN_LINES_SQL = f"WITH {CLEAN_LINES_CTE} SELECT * FROM clean"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped line with the first cleaning rule it fails."""
    return cleaning.rejected_lines(read_invoice_lines(spark, data_dir))


REJECTED_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer'
                 WHEN NOT (quantity > 0 AND unit_price > 0) THEN 'not_positive'
                 WHEN {PARSED_TIME_SQL} IS NULL THEN 'bad_time' END AS reason
  FROM invoice_lines)
WHERE reason IS NOT NULL"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the input, of each drop reason, and of the clean lines."""
    return cleaning.cleaning_summary(read_invoice_lines(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
WITH r AS (
  SELECT CASE WHEN customer_id IS NULL THEN 'missing_customer'
              WHEN NOT (quantity > 0 AND unit_price > 0) THEN 'not_positive'
              WHEN {PARSED_TIME_SQL} IS NULL THEN 'bad_time'
              ELSE 'clean' END AS reason
  FROM invoice_lines)
SELECT 'input' AS stage, count(*)::BIGINT AS n_rows FROM r
UNION ALL SELECT s.stage, count(r.reason)::BIGINT
FROM (VALUES ('missing_customer'), ('not_positive'), ('bad_time'), ('clean')) s(stage)
LEFT JOIN r ON r.reason = s.stage GROUP BY s.stage"""


# ---------------------------------------------------------------- anchors, preview
def time_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean time, reference time (+1 day) and 30-day cutoff."""
    return features.time_anchors(clean_invoice_lines(spark, data_dir))


TIME_ANCHORS_SQL = f"WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE} SELECT last_ts, reference_ts, cutoff_ts FROM anchors"


def preview_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` clean lines by (invoice, customer, quantity, amount)."""
    cols = ["invoice_no", "customer_id", "quantity", "total_amount"]
    return clean_invoice_lines(spark, data_dir).select(*cols).orderBy(*cols).limit(n)


PREVIEW_LINES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_no, customer_id, quantity, total_amount FROM clean
ORDER BY invoice_no, customer_id, quantity, total_amount LIMIT 3"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the clean lines, customer features and product features."""
    lines = clean_invoice_lines(spark, data_dir)
    counts = lines.agg(
        F.count(F.lit(1)).alias("clean_lines"),
        F.count_distinct("customer_id").alias("customer_features"),
        F.count_distinct("stock_code").alias("product_features"))
    return counts.selectExpr(
        "stack(3, 'clean_lines', clean_lines, 'customer_features', customer_features, "
        "'product_features', product_features) as (stage, n_rows)")


STAGE_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT 'clean_lines' AS stage, count(*)::BIGINT AS n_rows FROM clean
UNION ALL SELECT 'customer_features', count(DISTINCT customer_id)::BIGINT FROM clean
UNION ALL SELECT 'product_features', count(DISTINCT stock_code)::BIGINT FROM clean"""


# ---------------------------------------------------------------- customers
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return features.customer_rfm(clean_invoice_lines(spark, data_dir))


CUSTOMER_RFM_SQL = f"""WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {CUSTOMER_FEATURES_CTE}
SELECT customer_id, recency, frequency, monetary FROM customer_features"""


def daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: morning, night and total clean lines."""
    return features.daypart_counts(clean_invoice_lines(spark, data_dir))


DAYPART_COUNTS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id,
       count(*) FILTER (WHERE hour(invoice_ts) >= 6 AND hour(invoice_ts) < 12)::BIGINT AS morning_lines,
       count(*) FILTER (WHERE hour(invoice_ts) >= 18)::BIGINT AS night_lines,
       count(*)::BIGINT AS total_lines
FROM clean GROUP BY customer_id"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature row per customer."""
    return features.customer_features(clean_invoice_lines(spark, data_dir))


CUSTOMER_FEATURES_SQL = f"""WITH {CLEAN_LINES_CTE}, {ANCHORS_CTE}, {CUSTOMER_FEATURES_CTE}
SELECT * FROM customer_features"""


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean purchase time per customer."""
    return features.last_purchase(clean_invoice_lines(spark, data_dir))


LAST_PURCHASE_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT customer_id, max(invoice_ts) AS last_purchase_ts FROM clean GROUP BY customer_id"""


def forward_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features from lines before the 30-day cutoff only."""
    return features.forward_customer_features(clean_invoice_lines(spark, data_dir))


REPURCHASE_HISTORY_SQL = f"""WITH {CLEAN_LINES_CTE},
starts AS (
  SELECT DISTINCT CAST(date_trunc('month', g.t) AS TIMESTAMP) AS s
  FROM (SELECT unnest(generate_series(date_trunc('month', min(invoice_ts)), max(invoice_ts), INTERVAL 1 DAY)) AS t
        FROM clean) g
  WHERE date_trunc('month', g.t) + INTERVAL 30 DAY <= (SELECT max(invoice_ts) FROM clean))
SELECT CAST(s AS DATE) AS snapshot_date, customer_id,
       (epoch_us(s) - epoch_us(max(invoice_ts) FILTER (WHERE invoice_ts < s))) // 86400000000 AS recency,
       count(DISTINCT invoice_no) FILTER (WHERE invoice_ts < s) AS frequency,
       CAST(sum(total_amount) FILTER (WHERE invoice_ts < s) AS DOUBLE) AS monetary,
       count(*) FILTER (WHERE invoice_ts < s AND hour(invoice_ts) BETWEEN 6 AND 11)
         / count(*) FILTER (WHERE invoice_ts < s) AS morning_ratio,
       count(*) FILTER (WHERE invoice_ts < s AND hour(invoice_ts) >= 18)
         / count(*) FILTER (WHERE invoice_ts < s) AS night_ratio,
       CAST(count(*) FILTER (WHERE invoice_ts >= s AND invoice_ts < s + INTERVAL 30 DAY) > 0 AS INTEGER) AS label
FROM clean, starts GROUP BY s, customer_id HAVING min(invoice_ts) < s"""

FORWARD_CUSTOMER_FEATURES_SQL = f"""WITH {CLEAN_LINES_CTE},
hist AS (SELECT * FROM clean WHERE invoice_ts < (SELECT max(invoice_ts) - INTERVAL 30 DAY FROM clean)),
ha AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS reference_ts FROM hist)
SELECT h.customer_id,
       (epoch_us(any_value(a.reference_ts)) - epoch_us(max(h.invoice_ts))) // 86400000000 AS recency,
       count(DISTINCT h.invoice_no) AS frequency,
       CAST(sum(h.total_amount) AS DOUBLE) AS monetary,
       count(*) FILTER (WHERE hour(h.invoice_ts) >= 6 AND hour(h.invoice_ts) < 12) / count(*)::DOUBLE AS morning_ratio,
       count(*) FILTER (WHERE hour(h.invoice_ts) >= 18) / count(*)::DOUBLE AS night_ratio
FROM hist h, ha a GROUP BY h.customer_id"""


def approx_customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices and exact spend per customer."""
    return features.approx_customer_frequency(clean_invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- products
def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct invoices and mean quantity per line."""
    return features.product_features(clean_invoice_lines(spark, data_dir))


PRODUCT_FEATURES_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT stock_code, count(DISTINCT invoice_no) AS purchase_frequency,
       avg(quantity)::DOUBLE AS avg_order_quantity
FROM clean GROUP BY stock_code"""


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct invoices per product."""
    return features.approx_product_reach(clean_invoice_lines(spark, data_dir))
