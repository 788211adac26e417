"""Customers at earlier times: a worked example, monthly snapshots, segment moves, next purchases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.functions.timeparse import parse_invoice_time
from tillroll.operators import cleaning, features, repurchase as P
from tillroll.plans import basket_reports, jobs, line_reports, segment_reports
from tillroll.sources.tables import read_campaign_rules, read_invoice_lines


def test_worked_example_of_features_products_and_label(spark):
    rows = [("1001", "A", "MUG", 2, "1/1/2021 6:00", "2.50", 1), ("1001", "A", "MUG", 2, "1/1/2021 6:00", "2.50", 1),
            ("1001", "B", "TEA", 1, "1/1/2021 6:00", "4.00", 1), ("1002", "A", "MUG", 5, "3/2/2021 12:00", "2.00", 1),
            ("1003", "B", None, 3, "3/2/2021 11:59", "4.00", 2), ("1004", "C", "JAR", 1, "3/31/2021 18:00", "10.00", 3),
            ("1005", "B", "TEA", 2, "4/1/2021 12:00", "4.00", 4), ("1006", "A", "MUG", 1, "4/2/2021 9:00", "2.50", None),
            ("C1007", "A", "MUG", -1, "4/2/2021 9:00", "2.50", 1), ("1008", "A", "MUG", 1, "4/2/2021 9:00", "0", 2),
            ("1009", "A", "MUG", 1, "not a date", "2.50", 3)]
    raw = spark.createDataFrame(rows, "invoice_no string, stock_code string, description string, quantity long, "
                                      "invoice_date string, price string, customer_id long")
    clean = cleaning.clean_lines(raw.withColumn("unit_price", F.col("price").cast("decimal(18,4)")).drop("price")
                                 .withColumns({"country": F.lit("X"), "ingested_at": F.lit(0).cast("timestamp")}))
    assert clean.count() == 7
    got = features.customer_features(clean).join(P.repurchase_label(clean), "customer_id").orderBy("customer_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, 31, 2, 24.0, 0.75, 0.0, 1), (2, 31, 1, 12.0, 1.0, 0.0, 0), (3, 1, 1, 10.0, 0.0, 1.0, 1),
        (4, 1, 1, 8.0, 0.0, 0.0, 1)]
    products = features.product_features(clean).orderBy("stock_code")
    assert [tuple(r) for r in products.collect()] == [("A", 2, 3.0), ("B", 3, 2.0), ("C", 1, 1.0)]


@pytest.mark.parametrize("report, sql", [
    (jobs.repurchase_history_query, line_reports.REPURCHASE_HISTORY_SQL),
    (basket_reports.rule_lift_by_category, basket_reports.RULE_LIFT_BY_CATEGORY_SQL),
    (basket_reports.similar_products, basket_reports.SIMILAR_PRODUCTS_SQL),
    (basket_reports.follow_up_purchases, basket_reports.FOLLOW_UP_PURCHASES_SQL)])
def test_reports_equal_their_sql(spark, small_dir, odd_dir, report, sql):
    for data_dir in (small_dir, odd_dir):
        assert_same(report(spark, data_dir), data_dir, sql)


def test_segments_before_the_cutoff_are_those_of_the_earlier_lines(spark, small_dir, scratch_dir):
    past = os.path.join(scratch_dir, "past")
    lines = read_invoice_lines(spark, small_dir)
    cutoff = line_reports.time_anchors(spark, small_dir).select("cutoff_ts").scalar()
    lines.filter(parse_invoice_time("invoice_date") < cutoff).write.parquet(os.path.join(past, "invoice_lines.parquet"))
    moves = segment_reports.segment_transition(spark, small_dir).collect()
    want = {r.customer_id: r.segment for r in segment_reports.attach_segment_names(spark, past).collect()}
    assert {r.customer_id: r.segment_before for r in moves if r.segment_before} == want
    now = {r.customer_id: r.segment for r in segment_reports.attach_segment_names(spark, small_dir).collect()}
    assert {r.customer_id: r.segment_after for r in moves} == now and len(moves) == len(now)


def test_every_customer_gets_a_chance_and_a_campaign(spark, small_dir):
    scored = jobs.next_purchase_campaign_query(spark, small_dir).collect()
    assigned = segment_reports.customer_campaign_assignment(spark, small_dir).collect()
    assert sorted((r.customer_id, r.segment, r.campaign) for r in scored) == sorted(
        (r.customer_id, r.segment, r.campaign) for r in assigned)
    assert all(0 <= r.probability <= 1 for r in scored)


def test_every_figure_of_the_stages_is_saved(spark, small_dir, scratch_dir, capfd):
    report = jobs.stage_reports_job(spark, read_invoice_lines(spark, small_dir), read_campaign_rules(spark, small_dir),
                                    os.path.join(scratch_dir, "reported"))
    found = {(r.report, r.item): r.value for r in report.collect()}
    assert found["row_count", "clean_lines"] == line_reports.clean_lines(spark, small_dir).count()
    assert sum(v for (name, _), v in found.items() if name == "confusion") == found["split", "n_test"]
    assert {item for name, item in found if name == "mean_f1"} == set(P.CANDIDATES)
    gini = [v for (name, _), v in found.items() if name == "importance"]
    assert not gini or sum(gini) == pytest.approx(1)
    assert "first clean lines" in capfd.readouterr().err


def test_classifiers_learn_from_a_bounded_share_and_score_all(spark):
    # Made-up customers: those with a low recency buy again.
    rows = [(i, i % 97, i % 7, float(i), 0.5, 0.1, 0, 0, int(i % 97 < 40)) for i in range(2000)]
    table = spark.createDataFrame(rows, ["customer_id", *P.MODEL_INPUTS, "label"])
    share = P.fitting_rows(table, 2000, max_rows=300)
    assert 200 < share.count() < 400 and share.select("label").distinct().count() == 2
    assert P.fitting_rows(table, 2000).count() == 2000
    fit = P.fit_and_score(table, candidates=("decision_tree",), folds=2, max_fit_rows=300)
    assert fit.predictions.count() == 400 and fit.cv[0][1] > 0.9
