"""The three stage jobs, the end-to-end run, and stage-table I/O reports.

Stage 1 (features)  raw lines -> clean lines, customer and product features.
Stage 2 (rules and segments)  clean lines -> itemsets, rules and k-means
    segments of the customer features.
Stage 3 (repurchase and campaigns)  clean lines, features and segments ->
    repurchase model, held-out predictions and per-segment campaigns.

Stages hand over through saved tables in a stage folder (see
:mod:`tillroll.sources.stage`): each stage reads the newest complete version
of what the previous one wrote, so a stage can be rerun alone and an
interrupted write is never picked up.  Reading a saved table back also cuts
the lineage, so later stages never recompute earlier ones.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import posixpath
import sys
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators import baskets as B, cleaning, features, repurchase as P, segments as S
from tillroll.plans.segment_reports import history_customers, named_customers
from tillroll.session import checkpoint_root, cut_lineage
from tillroll.sources import csv_io, stage
from tillroll.sources.tables import read_campaign_rules, read_invoice_lines

CLEAN_LINES_SCHEMA = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_ts", T.TimestampNTZType()),
    T.StructField("unit_price", T.DecimalType(18, 4)),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("total_amount", T.DecimalType(38, 4)),
])

FIGURES_SCHEMA = "report string, item string, value double"

CLEAN_LINES = "clean_lines"
CUSTOMER_FEATURES = "customer_features"
PRODUCT_FEATURES = "product_features"
FREQUENT_ITEMSETS = "frequent_itemsets"
RULE_REPORT = "rule_report"
TOP_ITEMSETS = "top_itemsets"
SEGMENT_SUMMARY = "segment_summary"
CUSTOMER_SEGMENTS = "customer_segments"
SEGMENT_STRATEGIES = "segment_strategies"
PREDICTIONS = "model_predictions"
PREVIEW = "clean_lines_preview"
ROW_COUNTS = "row_counts"
MODEL_FIGURES = "model_figures"
STAGE_REPORTS = "stage_reports"
SCORED_CUSTOMERS = "scored_customers"
REPURCHASE_HISTORY = "repurchase_history"


def _table(stage_dir: str, name: str) -> str:
    return posixpath.join(stage_dir, name)


def save_table(df: DataFrame, stage_dir: str, name: str, source: str | None = None) -> DataFrame:
    spark = df.sparkSession
    return spark.read.parquet(stage.save_version(df, _table(stage_dir, name), source=source))


def _clean_version(spark: SparkSession, stage_dir: str) -> str | None:
    """The saved clean lines in use; tables made from older ones are out of date."""
    return stage.latest_complete_version(spark, _table(stage_dir, CLEAN_LINES))


def show_report(title: str, df: DataFrame) -> None:
    """Print a report of a few rows for whoever runs the job."""
    lines = [" | ".join(map(str, r)) for r in df.collect()]
    print(f"{title} ({', '.join(df.columns)})", *lines, sep="\n  ", file=sys.stderr)


def _figures(report: str, df: DataFrame, item: str, value: str) -> DataFrame:
    """A report as rows of (report, item, value)."""
    return df.selectExpr(f"'{report}' AS report", f"CAST({item} AS string) AS item",
                         f"CAST({value} AS double) AS value")


# ------------------------------------------------------------------ stage 1
def build_clean_lines(raw: DataFrame) -> DataFrame:
    return cleaning.clean_lines(raw)


def customer_feature_job(spark: SparkSession, raw: DataFrame, stage_dir: str) -> DataFrame:
    """Clean the raw lines, save them, and save customer and product features.

    Saves and shows the row counts of the three outputs and a three-line preview
    of the clean lines; returns the saved customer features.
    """
    clean = save_table(build_clean_lines(raw), stage_dir, CLEAN_LINES)
    source = _clean_version(spark, stage_dir)
    customers = save_table(features.customer_features(clean), stage_dir, CUSTOMER_FEATURES, source)
    products = save_table(features.product_features(clean), stage_dir, PRODUCT_FEATURES, source)
    counts = [("row_count", name, float(table.count())) for name, table in
              ((CLEAN_LINES, clean), (CUSTOMER_FEATURES, customers), (PRODUCT_FEATURES, products))]
    show_report("row counts", save_table(spark.createDataFrame(counts, FIGURES_SCHEMA), stage_dir, ROW_COUNTS, source))
    preview_cols = ["invoice_no", "customer_id", "quantity", "total_amount"]
    preview = clean.select(*preview_cols).orderBy(*preview_cols).limit(3)
    show_report("first clean lines", save_table(preview, stage_dir, PREVIEW, source))
    return customers


# ------------------------------------------------------------------ stage 2
def _clean_lines_stage(spark: SparkSession, stage_dir: str, raw: DataFrame | None,
                       refresh: bool = False) -> DataFrame:
    def build():
        if raw is None:
            raise FileNotFoundError(f"no complete clean_lines table under {stage_dir} "
                                    "and no raw lines to rebuild it from")
        return build_clean_lines(raw)
    return stage.load_or_build(spark, _table(stage_dir, CLEAN_LINES), build, refresh)


def rules_and_segments_job(spark: SparkSession, stage_dir: str, raw: DataFrame | None = None,
                           min_support: float = 0.01, min_confidence: float = 0.1,
                           k: int = 3, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Mine itemsets and rules from description baskets and segment customers
    by k-means on standardized RFM; returns the saved customer segments.

    Writes all frequent itemsets (item arrays as JSON text), the top-5 rule
    report, the top-10 itemsets, the segment summary and the customer
    segments table.
    """
    clean = _clean_lines_stage(spark, stage_dir, raw)
    source = _clean_version(spark, stage_dir)
    saved = stage.latest_complete_version(spark, _table(stage_dir, CUSTOMER_FEATURES), source)
    customers = spark.read.parquet(saved) if saved else save_table(
        features.customer_features(clean), stage_dir, CUSTOMER_FEATURES, source)

    baskets = B.build_baskets(clean).persist(StorageLevel.MEMORY_AND_DISK)
    n = baskets.count()
    itemsets = B.frequent_itemsets(baskets, min_support, n_baskets=n)
    baskets.unpersist()
    stage.save_version(itemsets, _table(stage_dir, FREQUENT_ITEMSETS), writer=csv_io.write_stage_csv)
    rules = B.association_rules(itemsets, n, min_confidence)
    report = save_table(B.rule_report(rules, 5), stage_dir, RULE_REPORT)
    show_report("top rules", report.orderBy("rule_no"))
    top = save_table(B.top_itemsets(itemsets, 10), stage_dir, TOP_ITEMSETS)
    show_report("top itemsets", top.orderBy(F.desc("support")))

    scaled = cut_lineage(S.standardize(customers))
    centres, _ = S.kmeans_fit(scaled, k=k, seed=seed, restarts=restarts)
    assigned = S.assign_segments(scaled, centres)
    named = S.attach_segment_names(assigned, S.name_segments(assigned))
    summary = save_table(S.segment_summary(named), stage_dir, SEGMENT_SUMMARY)
    show_report("segments", summary.orderBy("cluster"))
    segments = named.select(*features.FEATURE_COLUMNS, "cluster", "segment")
    return save_table(segments, stage_dir, CUSTOMER_SEGMENTS, source)


# ------------------------------------------------------------------ stage 3
def repurchase_campaign_job(spark: SparkSession, stage_dir: str, campaign_rules: DataFrame,
                            horizon_days: int = 30, seed: int = 42) -> DataFrame:
    """Label repurchase, pick the best classifier by cross-validated F1,
    score held-out customers and choose a campaign per segment.

    Stops with an error naming any input table that is missing or was made from
    older clean lines than those in use.  Writes the campaign strategies (UTF-8
    CSV with a byte-order mark), the predictions, and the figures of the split and
    the models; returns the saved predictions.
    """
    source = _clean_version(spark, stage_dir)
    paths = stage.require_tables(spark, stage_dir, [CUSTOMER_FEATURES, CUSTOMER_SEGMENTS], source)
    clean = spark.read.parquet(source or stage.require_tables(spark, stage_dir, [CLEAN_LINES])[CLEAN_LINES])
    segments = spark.read.parquet(paths[CUSTOMER_SEGMENTS])
    customers = cut_lineage(segments.join(P.repurchase_label(clean, horizon_days), "customer_id"))

    fit = P.fit_and_score(P.model_table(customers), seed=seed)
    predictions = save_table(fit.predictions, stage_dir, PREDICTIONS, source)
    sizes = P.split_summary(fit.split)
    sizes = sizes.unpivot([], [F.col(c).cast("double").alias(c) for c in sizes.columns], "item", "value")
    figures = (_figures("split", sizes, "item", "value")
               .union(_figures("mean_f1", P.scores_frame(spark, fit.cv), "model", "mean_f1"))
               .union(_figures("confusion", P.confusion_matrix(predictions), "concat(label, '/', prediction)", "n"))
               .union(_figures("importance", fit.importance, "feature", "importance")))
    show_report(f"repurchase models, best: {fit.best}", save_table(figures.coalesce(1), stage_dir, MODEL_FIGURES, source))

    stats = P.segment_repurchase_stats(customers)
    strategies = S.segment_strategies(stats, campaign_rules)
    stage.save_version(strategies, _table(stage_dir, SEGMENT_STRATEGIES),
                       writer=csv_io.write_csv_with_bom)
    show_report("segment strategies", strategies.orderBy("cluster"))
    return predictions


def end_to_end_run(spark: SparkSession, raw: DataFrame, campaign_rules: DataFrame,
                   stage_dir: str) -> DataFrame:
    """Run the three stages in order, each reading the previous stage's saved
    tables; returns the held-out predictions."""
    customer_feature_job(spark, raw, stage_dir)
    rules_and_segments_job(spark, stage_dir)
    return repurchase_campaign_job(spark, stage_dir, campaign_rules)


def stage_reports_job(spark: SparkSession, raw: DataFrame, campaign_rules: DataFrame,
                      stage_dir: str) -> DataFrame:
    """Run the three stages on the given lines and save every figure they report:
    row counts, split, mean F1 per model, confusion matrix and importances."""
    end_to_end_run(spark, raw, campaign_rules, stage_dir)
    paths = stage.require_tables(spark, stage_dir, [ROW_COUNTS, MODEL_FIGURES], _clean_version(spark, stage_dir))
    return save_table(spark.read.parquet(*paths.values()), stage_dir, STAGE_REPORTS)


# ------------------------------------------------------------------ looking ahead
def next_purchase_campaign_job(spark: SparkSession, history: DataFrame, current: DataFrame,
                               campaign_rules: DataFrame, stage_dir: str, seed: int = 42) -> DataFrame:
    """Score all customers for buying within the next horizon, with their campaigns.

    ``history`` holds customers as known one horizon before the end of the data, with
    their segment and a ``label`` for buying since; the best classifier by
    cross-validated F1 learns from all of them.  ``current`` holds the customers of
    today, with the same features taken up to the end.
    """
    learning = P.stratified_split(P.model_table(history), test_size=0, seed=seed)
    learning = cut_lineage(P.with_feature_vector(learning).select("customer_id", "label", "fold", "features"))
    cv = P.cross_validate(learning, seed=seed)
    show_report("mean F1 of next-purchase models", P.scores_frame(spark, cv).select("model", "mean_f1"))
    model = P.fit_model(P.best_candidate(cv), learning, seed)
    rows = P.with_feature_vector(S.one_hot_segments(current)).withColumn("label", F.lit(0))
    scored = P.score(model, rows).select("customer_id", "probability")
    campaigns = S.customer_campaigns(current, campaign_rules)
    return save_table(scored.join(campaigns, "customer_id")
                         .select("customer_id", "probability", "segment", "campaign"), stage_dir, SCORED_CUSTOMERS)


def repurchase_history_job(spark: SparkSession, raw: DataFrame, stage_dir: str,
                           horizon_days: int = 30) -> DataFrame:
    """Save each customer's features at every month start with their later purchase."""
    history = features.monthly_history(build_clean_lines(raw), horizon_days)
    return save_table(history, stage_dir, REPURCHASE_HISTORY)


# ------------------------------------------------------------------ folders
def stage_root(spark: SparkSession, data_dir: str) -> str:
    """Stage folder for one input folder, below the shared checkpoint folder."""
    folder = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = hashlib.sha1(folder.encode("utf-8")).hexdigest()[:12]
    return posixpath.join(checkpoint_root(spark), "tillroll-stages", key)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's outputs, below the shared checkpoint folder."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return posixpath.join(checkpoint_root(spark), "tillroll-runs", name,
                          f"{stamp}-{uuid.uuid4().hex[:8]}")


# ------------------------------------------------------------------ named reports
def customer_feature_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 over ``data_dir``'s invoice lines; returns customer features."""
    return customer_feature_job(spark, read_invoice_lines(spark, data_dir), stage_root(spark, data_dir))


def _ensure_stage_one(spark: SparkSession, data_dir: str, stage_dir: str) -> None:
    source = _clean_version(spark, stage_dir)
    if source is None or stage.latest_complete_version(spark, _table(stage_dir, CUSTOMER_FEATURES), source) is None:
        customer_feature_job(spark, read_invoice_lines(spark, data_dir), stage_dir)


def rules_and_segments_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2, running stage 1 first when its tables are not saved yet."""
    stage_dir = stage_root(spark, data_dir)
    _ensure_stage_one(spark, data_dir, stage_dir)
    return rules_and_segments_job(spark, stage_dir, read_invoice_lines(spark, data_dir))


def repurchase_campaign_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3, running the earlier stages first when their tables are missing."""
    stage_dir = stage_root(spark, data_dir)
    _ensure_stage_one(spark, data_dir, stage_dir)
    source = _clean_version(spark, stage_dir)
    if stage.latest_complete_version(spark, _table(stage_dir, CUSTOMER_SEGMENTS), source) is None:
        rules_and_segments_job(spark, stage_dir, read_invoice_lines(spark, data_dir))
    return repurchase_campaign_job(spark, stage_dir, read_campaign_rules(spark, data_dir))


def end_to_end_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three stages into a fresh run folder; returns the predictions."""
    return end_to_end_run(spark, read_invoice_lines(spark, data_dir),
                          read_campaign_rules(spark, data_dir), run_folder(spark, "end_to_end"))


def stage_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure that the three stages report over ``data_dir``'s lines."""
    return stage_reports_job(spark, read_invoice_lines(spark, data_dir),
                             read_campaign_rules(spark, data_dir), run_folder(spark, "stage_reports"))


def next_purchase_campaign_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a purchase in the next 30 days, segment and campaign per customer."""
    return next_purchase_campaign_job(spark, history_customers(spark, data_dir), named_customers(spark, data_dir),
                                      read_campaign_rules(spark, data_dir), run_folder(spark, "next_purchase"))


def repurchase_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly training rows for repurchase models over ``data_dir``'s lines."""
    return repurchase_history_job(spark, read_invoice_lines(spark, data_dir), run_folder(spark, "repurchase_history"))


def load_or_build_clean_lines(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """The clean lines, reused from the stage folder when completely saved."""
    raw = read_invoice_lines(spark, data_dir)
    return _clean_lines_stage(spark, stage_root(spark, data_dir), raw, refresh)


def export_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean lines as a gzipped UTF-8 CSV stage table and read it back."""
    path = run_folder(spark, "clean_lines_csv")
    csv_io.write_stage_csv(build_clean_lines(read_invoice_lines(spark, data_dir)), path, compression="gzip")
    return csv_io.read_stage_csv(spark, path, CLEAN_LINES_SCHEMA)


def segment_strategies_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign per segment, also written as a UTF-8 CSV with a byte-order mark."""
    from tillroll.plans.repurchase_reports import segment_strategies

    strategies = cut_lineage(segment_strategies(spark, data_dir))
    csv_io.write_csv_with_bom(strategies, run_folder(spark, SEGMENT_STRATEGIES))
    return strategies
