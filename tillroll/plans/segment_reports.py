"""Named segmentation reports.

``kmeans_segments`` fits the model.  The other reports assign customers to
fixed centres, :data:`FIXED_CENTRES`, which stand in for a fitted model so
that everything downstream of the fit is reproducible and checkable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import features, segments as S
from tillroll.plans.line_reports import (ANCHORS_CTE, CLEAN_LINES_CTE, CUSTOMER_FEATURES_CTE,
                                         clean_invoice_lines)
from tillroll.session import cut_lineage
from tillroll.sources.tables import read_campaign_rules

# Centres (recency_z, frequency_z, monetary_z) of clusters 0, 1 and 2.
FIXED_CENTRES = ((-0.5, 1.0, 1.0), (-0.4, -0.4, -0.4), (1.7, -0.7, -0.7))


def scaled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features and last purchase plus standardized recency, frequency and monetary.

    The customer table is materialized once: the latest time, the standardization
    statistics, the cluster means behind the names and the joins back to customers
    all read it, so the invoice lines are read a single time.
    """
    per_customer = cut_lineage(features.customer_aggregates(clean_invoice_lines(spark, data_dir)))
    return S.standardize(features.features_from_aggregates(per_customer, keep=["last_purchase_ts"]))


def assigned_customers(spark: SparkSession, data_dir: str, centres=FIXED_CENTRES) -> DataFrame:
    """Scaled customers with the nearest fixed centre as ``cluster``."""
    return S.assign_segments(scaled_customers(spark, data_dir), centres)


def named_customers(spark: SparkSession, data_dir: str, centres=FIXED_CENTRES) -> DataFrame:
    """Assigned customers with their segment names."""
    return with_segments(scaled_customers(spark, data_dir), centres)


def with_segments(scaled: DataFrame, centres=FIXED_CENTRES) -> DataFrame:
    """Standardized customers with their nearest centre and its segment name."""
    assigned = S.assign_segments(scaled, centres)
    return S.attach_segment_names(assigned, S.name_segments(assigned))


def history_customers(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Customers as known at the cutoff: features, segment, and ``label`` for a later purchase."""
    per_customer = cut_lineage(features.history_aggregates(clean_invoice_lines(spark, data_dir), horizon_days))
    return with_segments(S.standardize(features.features_from_aggregates(per_customer, keep=["label"])))


def segment_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment at the cutoff (null if not yet a customer) and at the end."""
    before = history_customers(spark, data_dir).select("customer_id", F.col("segment").alias("segment_before"))
    after = named_customers(spark, data_dir).select("customer_id", F.col("segment").alias("segment_after"))
    return after.join(before, "customer_id", "left").select("customer_id", "segment_before", "segment_after")


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized recency, frequency and monetary per customer."""
    return scaled_customers(spark, data_dir).select("customer_id", *S.Z_COLS)


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three k-means segments on standardized RFM (best of 10 starts)."""
    scaled = scaled_customers(spark, data_dir).select("customer_id", *S.Z_COLS)
    return S.kmeans_segments(scaled, k=3, seed=42, restarts=10, max_iter=300)


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed centre per customer."""
    return assigned_customers(spark, data_dir).select("customer_id", "cluster")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean z-scores per cluster."""
    return S.segment_profile(assigned_customers(spark, data_dir))


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business name per cluster."""
    return S.name_segments(assigned_customers(spark, data_dir))


def attach_segment_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features with cluster and segment name."""
    return named_customers(spark, data_dir).select(*features.FEATURE_COLUMNS, "cluster", "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and rounded mean RFM per segment."""
    return S.segment_summary(named_customers(spark, data_dir))


def segment_members(spark: SparkSession, data_dir: str, cluster: int = 0) -> DataFrame:
    """RFM of the customers in one cluster (cluster 0 by default)."""
    return S.segment_members(assigned_customers(spark, data_dir), cluster)


def customer_campaign_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's cluster, segment and campaign."""
    return S.customer_campaigns(named_customers(spark, data_dir), read_campaign_rules(spark, data_dir))


def one_hot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment indicators, leaving out the mid-value baseline."""
    onehot = S.one_hot_segments(named_customers(spark, data_dir))
    return onehot.select("customer_id", "segment",
                         f"segment_{S.HIGH_VALUE}", f"segment_{S.CHURN_RISK}")


# ---------------------------------------------------------------- SQL statements
def _centre_distance_sql(i: int) -> str:
    c = FIXED_CENTRES[i]
    return " + ".join(f"(s.{z} - ({v}))*(s.{z} - ({v}))" for z, v in zip(S.Z_COLS, c))


# Standardized customers, fixed-centre clusters and segment names.
SEGMENTS_CTE = f"""{CLEAN_LINES_CTE}, {ANCHORS_CTE}, {CUSTOMER_FEATURES_CTE},
stats AS (
  SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf,
         stddev_pop(frequency) AS sf, avg(monetary) AS mm, stddev_pop(monetary) AS sm
  FROM customer_features),
scaled AS (
  SELECT f.*,
         CASE WHEN t.sr = 0 THEN 0.0 ELSE (f.recency - t.mr) / t.sr END AS recency_z,
         CASE WHEN t.sf = 0 THEN 0.0 ELSE (f.frequency - t.mf) / t.sf END AS frequency_z,
         CASE WHEN t.sm = 0 THEN 0.0 ELSE (f.monetary - t.mm) / t.sm END AS monetary_z
  FROM customer_features f, stats t),
dist AS (
  SELECT s.*, {_centre_distance_sql(0)} AS d0, {_centre_distance_sql(1)} AS d1,
         {_centre_distance_sql(2)} AS d2
  FROM scaled s),
assigned AS (
  SELECT * EXCLUDE (d0, d1, d2),
         CAST(CASE WHEN d0 <= d1 AND d0 <= d2 THEN 0 WHEN d1 <= d2 THEN 1 ELSE 2 END AS INTEGER) AS cluster
  FROM dist),
cmeans AS (
  SELECT cluster, avg(monetary) AS mm, avg(recency) AS mr FROM assigned GROUP BY cluster),
r1 AS (SELECT *, row_number() OVER (ORDER BY mm DESC, cluster) AS vr FROM cmeans),
r2 AS (SELECT *, row_number() OVER (PARTITION BY vr = 1 ORDER BY mr DESC, cluster) AS rr FROM r1),
names AS (
  SELECT cluster, CASE WHEN vr = 1 THEN 'high_value_active' WHEN rr = 1 THEN 'high_churn_risk'
                       ELSE 'mid_value_potential' END AS segment
  FROM r2),
named AS (SELECT a.*, n.segment FROM assigned a JOIN names n USING (cluster))"""

STANDARDIZE_RFM_SQL = f"WITH {SEGMENTS_CTE} SELECT customer_id, recency_z, frequency_z, monetary_z FROM scaled"

ASSIGN_SEGMENTS_SQL = f"WITH {SEGMENTS_CTE} SELECT customer_id, cluster FROM assigned"

SEGMENT_PROFILE_SQL = f"""WITH {SEGMENTS_CTE}
SELECT cluster, avg(recency_z) AS recency_z, avg(frequency_z) AS frequency_z,
       avg(monetary_z) AS monetary_z
FROM assigned GROUP BY cluster"""

NAME_SEGMENTS_SQL = f"WITH {SEGMENTS_CTE} SELECT cluster, segment FROM names"

ATTACH_SEGMENT_NAMES_SQL = f"""WITH {SEGMENTS_CTE}
SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio, cluster, segment
FROM named"""

SEGMENT_SUMMARY_SQL = f"""WITH {SEGMENTS_CTE}
SELECT cluster, segment, count(*)::BIGINT AS n_customers,
       round_even(avg(recency) * 10, 0) / 10 AS avg_recency,
       round_even(avg(frequency) * 10, 0) / 10 AS avg_frequency,
       round_even(avg(monetary) * 100, 0) / 100 AS avg_monetary
FROM named GROUP BY cluster, segment"""

SEGMENT_MEMBERS_SQL = f"""WITH {SEGMENTS_CTE}
SELECT customer_id, recency, frequency, monetary FROM assigned WHERE cluster = 0"""

# Campaign per segment name: first matching pattern, else the first default rule.
CAMPAIGN_CTE = """
campaigns AS (
  SELECT n.cluster, n.segment,
         (SELECT r.campaign FROM campaign_rules r
          WHERE r.name_pattern IS NULL OR contains(n.segment, r.name_pattern)
          ORDER BY r.name_pattern IS NULL, r.rule_no LIMIT 1) AS campaign
  FROM names n)"""

CUSTOMER_CAMPAIGN_ASSIGNMENT_SQL = f"""WITH {SEGMENTS_CTE}, {CAMPAIGN_CTE}
SELECT a.customer_id, a.cluster, c.segment, c.campaign
FROM assigned a JOIN campaigns c USING (cluster)"""

ONE_HOT_SEGMENTS_SQL = f"""WITH {SEGMENTS_CTE}
SELECT customer_id, segment,
       CAST(segment = 'high_value_active' AS INTEGER) AS segment_high_value_active,
       CAST(segment = 'high_churn_risk' AS INTEGER) AS segment_high_churn_risk
FROM named"""
