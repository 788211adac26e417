"""Stage jobs, stage tables and CSV round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.plans import jobs
from tillroll.plans.line_reports import CLEAN_LINES_SQL, CUSTOMER_FEATURES_SQL
from tillroll.sources import stage
from tillroll.sources.tables import read_campaign_rules, read_invoice_lines


def test_export_stage_csv_round_trip(spark, odd_dir):
    assert_same(jobs.export_stage_csv(spark, odd_dir), odd_dir, CLEAN_LINES_SQL)


def test_load_or_build_reuses_only_complete_versions(spark, scratch_dir, small_dir):
    base = os.path.join(scratch_dir, "stage_a", "clean_lines")
    calls = []

    def build():
        calls.append(1)
        return jobs.build_clean_lines(read_invoice_lines(spark, small_dir))

    first = stage.load_or_build(spark, base, build)
    n = first.count()
    again = stage.load_or_build(spark, base, build)
    assert again.count() == n and len(calls) == 1
    # an interrupted build: a newer version folder without its commit marker
    partial = stage.new_version_path(base)
    jobs.build_clean_lines(read_invoice_lines(spark, small_dir)).limit(5).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    assert stage.load_or_build(spark, base, build).count() == n and len(calls) == 1
    assert stage.load_or_build(spark, base, build, refresh=True).count() == n and len(calls) == 2
    assert_same(stage.read_latest(spark, base), small_dir, CLEAN_LINES_SQL)


def test_later_stages_follow_new_clean_lines(spark, scratch_dir, small_dir):
    stage_dir = os.path.join(scratch_dir, "stage_refreshed")
    raw = read_invoice_lines(spark, small_dir)
    some = jobs.customer_feature_job(spark, raw.filter("customer_id % 2 = 0"), stage_dir).count()
    jobs.rules_and_segments_job(spark, stage_dir, min_support=0.05, restarts=1)
    stage.save_version(jobs.build_clean_lines(raw), os.path.join(stage_dir, jobs.CLEAN_LINES))
    with pytest.raises(FileNotFoundError, match="customer_features, customer_segments"):
        jobs.repurchase_campaign_job(spark, stage_dir, read_campaign_rules(spark, small_dir))
    everyone = jobs.build_clean_lines(raw).select("customer_id").distinct().count()
    assert jobs.rules_and_segments_job(spark, stage_dir, min_support=0.05, restarts=1).count() == everyone > some


def test_stage_three_names_missing_tables(spark, scratch_dir, small_dir):
    empty = os.path.join(scratch_dir, "stage_empty")
    with pytest.raises(FileNotFoundError, match="customer_segments"):
        jobs.repurchase_campaign_job(spark, empty, read_campaign_rules(spark, small_dir))


def test_three_stages(spark, scratch_dir, odd_dir):
    stage_dir = os.path.join(scratch_dir, "stage_run")
    raw = read_invoice_lines(spark, odd_dir)
    customers = jobs.customer_feature_job(spark, raw, stage_dir)
    assert_same(customers, odd_dir, CUSTOMER_FEATURES_SQL)
    segments = jobs.rules_and_segments_job(spark, stage_dir, restarts=3)
    rows = segments.collect()
    assert len(rows) == len({r["customer_id"] for r in rows}) == customers.count()
    assert {r["cluster"] for r in rows} == {0, 1, 2}
    preds = jobs.repurchase_campaign_job(spark, stage_dir, read_campaign_rules(spark, odd_dir)).collect()
    tp = sum(1 for r in preds if r["label"] == 1 and r["prediction"] == 1)
    wrong = sum(1 for r in preds if r["label"] != r["prediction"])
    assert 2 * tp / (2 * tp + wrong) >= 0.8
    strategies = glob.glob(os.path.join(stage_dir, jobs.SEGMENT_STRATEGIES, "v-*", "part-*.csv"))
    assert strategies
    for name in (jobs.FREQUENT_ITEMSETS, jobs.RULE_REPORT, jobs.TOP_ITEMSETS,
                 jobs.SEGMENT_SUMMARY, jobs.PREDICTIONS):
        assert stage.latest_complete_version(spark, os.path.join(stage_dir, name))
