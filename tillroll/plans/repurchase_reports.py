"""Named repurchase-prediction reports.

The metric reports (``binary_f1``, ``confusion_matrix``, ``select_best_model``
and ``top_features``) run on stand-in predictions or scores, so they can be
checked exactly; the ``*_scores``, ``compare_models_cv``, ``feature_importance``
and ``forward_repurchase_model`` reports train real MLlib models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import repurchase as P, segments as S
from tillroll.plans.line_reports import CLEAN_LINES_CTE, clean_invoice_lines
from tillroll.plans.segment_reports import (CAMPAIGN_CTE, SEGMENTS_CTE, history_customers,
                                            named_customers)
from tillroll.session import cut_lineage
from tillroll.sources.tables import read_campaign_rules


def label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.repurchase_label(clean_invoice_lines(spark, data_dir))


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table: features, cluster, segment indicators and label."""
    return P.model_table(P.label_last_purchase(named_customers(spark, data_dir)))


def repurchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the last purchase is within the final 30 days."""
    return label_table(spark, data_dir)


def forward_repurchase_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when a customer seen before the cutoff buys again after it."""
    return P.forward_repurchase_label(clean_invoice_lines(spark, data_dir))


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model input row per customer."""
    return model_rows(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """20% of customers held out, class proportions kept."""
    return P.stratified_split(label_table(spark, data_dir)).select("customer_id", "label", "split")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds over the training customers."""
    split = P.stratified_split(label_table(spark, data_dir))
    return split.filter(F.col("split") == "train").select("customer_id", "label", "fold")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test sizes and the overall repurchase rate."""
    return P.split_summary(P.stratified_split(label_table(spark, data_dir)))


def binary_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of class 1 for the stand-in rule ``frequency >= 10``."""
    return P.binary_f1(P.fixed_rule_predictions(model_rows(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label x prediction counts for the stand-in rule ``frequency >= 10``."""
    return P.confusion_matrix(P.fixed_rule_predictions(model_rows(spark, data_dir)))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of three stand-in rule candidates by F1."""
    return P.select_best_model(P.rule_candidate_scores(model_rows(spark, data_dir)))


def segment_repurchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, repurchase rate, mean frequency and spend per segment."""
    return P.segment_repurchase_stats(P.label_last_purchase(named_customers(spark, data_dir)))


def segment_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign per segment from the campaign rules, with its repurchase rate."""
    stats = segment_repurchase_stats(spark, data_dir)
    return S.segment_strategies(stats, read_campaign_rules(spark, data_dir))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most label-correlated model inputs (|Pearson r|), highest first."""
    return P.top_features(P.correlation_importance(model_rows(spark, data_dir)), 10)


# ---------------------------------------------------------------- trained models
def _single_model_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    split = P.stratified_split(model_rows(spark, data_dir))
    prepared = cut_lineage(P.with_feature_vector(split))
    model = P.fit_model(name, prepared.filter(F.col("split") == "train"))
    return P.score(model, prepared.filter(F.col("split") == "test"))


def decision_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers scored by a depth-10 Gini tree."""
    return _single_model_scores(spark, data_dir, "decision_tree")


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers scored by a 100-tree random forest."""
    return _single_model_scores(spark, data_dir, "random_forest")


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers scored by L2 logistic regression (C = 1)."""
    return _single_model_scores(spark, data_dir, "logistic_regression")


def compare_models_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold cross-validated F1 of each candidate."""
    split = P.stratified_split(model_rows(spark, data_dir))
    prepared = cut_lineage(P.with_feature_vector(split))
    cv = P.cross_validate(prepared.filter(F.col("split") == "train"))
    return P.scores_frame(spark, cv).select("model", "mean_f1")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini importances of the winning tree model (empty if logistic regression wins)."""
    fit = P.fit_and_score(model_rows(spark, data_dir))
    return fit.importance


def forward_model_rows(spark: SparkSession, data_dir: str, horizon_days: int = 30) -> DataFrame:
    """Leak-free model table: history features, fixed-centre segments of the
    history z-scores, and forward labels, on the same customers."""
    return P.model_table(history_customers(spark, data_dir, horizon_days))


def forward_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the best candidate trained without leakage."""
    return P.fit_and_score(forward_model_rows(spark, data_dir)).predictions


# ---------------------------------------------------------------- SQL statements
LABELS_CTE = """
labels AS (
  SELECT customer_id,
         CAST(max(invoice_ts) >= (SELECT max(invoice_ts) - INTERVAL 30 DAY FROM clean) AS INTEGER) AS label
  FROM clean GROUP BY customer_id)"""

MODEL_CTE = f"""{SEGMENTS_CTE}, {LABELS_CTE},
model AS (
  SELECT n.customer_id, n.recency, n.frequency, n.monetary, n.morning_ratio, n.night_ratio, n.cluster,
         CAST(n.segment = 'high_value_active' AS INTEGER) AS segment_high_value_active,
         CAST(n.segment = 'high_churn_risk' AS INTEGER) AS segment_high_churn_risk,
         l.label, n.segment
  FROM named n JOIN labels l USING (customer_id))"""

REPURCHASE_LABEL_SQL = f"WITH {CLEAN_LINES_CTE}, {LABELS_CTE} SELECT customer_id, label FROM labels"

FORWARD_REPURCHASE_LABEL_SQL = f"""WITH {CLEAN_LINES_CTE},
cut AS (SELECT max(invoice_ts) - INTERVAL 30 DAY AS cutoff FROM clean)
SELECT customer_id, CAST(max(invoice_ts) >= any_value(cutoff) AS INTEGER) AS label
FROM clean, cut GROUP BY customer_id HAVING min(invoice_ts) < any_value(cutoff)"""

MODEL_TABLE_SQL = f"""WITH {MODEL_CTE}
SELECT customer_id, recency, frequency, monetary, morning_ratio, night_ratio, cluster,
       segment_high_value_active, segment_high_churn_risk, label FROM model"""

SPLIT_SUMMARY_SQL = f"""WITH {CLEAN_LINES_CTE}, {LABELS_CTE}
SELECT (count(*) - ceil(count(*) * 0.2))::BIGINT AS n_train, ceil(count(*) * 0.2)::BIGINT AS n_test,
       avg(label)::DOUBLE AS repurchase_rate FROM labels"""

# F1 of class 1 for predictions made by a boolean rule over the model table.
def _f1_sql(rule: str) -> str:
    return f"""(SELECT CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END
   FROM (SELECT count(*) FILTER (WHERE label = 1 AND ({rule})) AS tp,
                count(*) FILTER (WHERE label = 0 AND ({rule})) AS fp,
                count(*) FILTER (WHERE label = 1 AND NOT ({rule})) AS fn FROM model))"""


BINARY_F1_SQL = f"WITH {MODEL_CTE} SELECT {_f1_sql('frequency >= 10')} AS f1"

CONFUSION_MATRIX_SQL = f"""WITH {MODEL_CTE},
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(label, prediction))
SELECT c.label, c.prediction, count(m.customer_id)::BIGINT AS n
FROM cells c LEFT JOIN model m
  ON m.label = c.label AND CAST(m.frequency >= 10 AS INTEGER) = c.prediction
GROUP BY c.label, c.prediction"""

SELECT_BEST_MODEL_SQL = f"""WITH {MODEL_CTE},
scores AS (
  SELECT 'frequency_at_least_10' AS model, {_f1_sql('frequency >= 10')} AS mean_f1, 0 AS position
  UNION ALL SELECT 'recency_at_most_60', {_f1_sql('recency <= 60')}, 1
  UNION ALL SELECT 'recency_at_most_90', {_f1_sql('recency <= 90')}, 2)
SELECT model, mean_f1 FROM scores ORDER BY mean_f1 DESC, position LIMIT 1"""

SEGMENT_REPURCHASE_STATS_SQL = f"""WITH {MODEL_CTE}
SELECT cluster, segment, count(*)::BIGINT AS n_customers,
       round_even(avg(label) * 100, 0) / 100 AS repurchase_rate,
       round_even(avg(frequency) * 100, 0) / 100 AS avg_frequency,
       round_even(avg(monetary) * 100, 0) / 100 AS avg_monetary
FROM model GROUP BY cluster, segment"""

SEGMENT_STRATEGIES_SQL = f"""WITH {MODEL_CTE}, {CAMPAIGN_CTE},
rates AS (SELECT cluster, round_even(avg(label) * 100, 0) / 100 AS repurchase_rate
          FROM model GROUP BY cluster)
SELECT c.cluster, c.segment, s.repurchase_rate, c.campaign AS strategy
FROM campaigns c JOIN rates s USING (cluster)"""

TOP_FEATURES_SQL = f"""WITH {MODEL_CTE},
r AS (
  SELECT 'recency' AS feature, corr(recency, label) AS r FROM model
  UNION ALL SELECT 'frequency', corr(frequency, label) FROM model
  UNION ALL SELECT 'monetary', corr(monetary, label) FROM model
  UNION ALL SELECT 'morning_ratio', corr(morning_ratio, label) FROM model
  UNION ALL SELECT 'night_ratio', corr(night_ratio, label) FROM model
  UNION ALL SELECT 'segment_high_value_active', corr(segment_high_value_active, label) FROM model
  UNION ALL SELECT 'segment_high_churn_risk', corr(segment_high_churn_risk, label) FROM model)
SELECT feature, CASE WHEN r IS NULL OR isnan(r) THEN 0.0 ELSE abs(r) END AS importance
FROM r ORDER BY importance DESC, feature LIMIT 10"""
