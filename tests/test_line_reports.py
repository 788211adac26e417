"""Cleaning and feature reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, spark_rows
from tillroll.plans import line_reports as R

CASES = [
    ("drop_missing_customer", R.drop_missing_customer, R.DROP_MISSING_CUSTOMER_SQL),
    ("keep_positive", R.keep_positive, R.KEEP_POSITIVE_SQL),
    ("parse_invoice_times", R.parse_invoice_times, R.PARSE_INVOICE_TIMES_SQL),
    ("line_amounts", R.line_amounts, R.LINE_AMOUNTS_SQL),
    ("clean_lines", R.clean_lines, R.CLEAN_LINES_SQL),
    ("rejected_lines", R.rejected_lines, R.REJECTED_LINES_SQL),
    ("cleaning_summary", R.cleaning_summary, R.CLEANING_SUMMARY_SQL),
    ("time_anchors", R.time_anchors, R.TIME_ANCHORS_SQL),
    ("preview_lines", R.preview_lines, R.PREVIEW_LINES_SQL),
    ("stage_counts", R.stage_counts, R.STAGE_COUNTS_SQL),
    ("customer_rfm", R.customer_rfm, R.CUSTOMER_RFM_SQL),
    ("daypart_counts", R.daypart_counts, R.DAYPART_COUNTS_SQL),
    ("customer_features", R.customer_features, R.CUSTOMER_FEATURES_SQL),
    ("last_purchase", R.last_purchase, R.LAST_PURCHASE_SQL),
    ("forward_customer_features", R.forward_customer_features, R.FORWARD_CUSTOMER_FEATURES_SQL),
    ("product_features", R.product_features, R.PRODUCT_FEATURES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_summary_adds_up(spark, odd_dir):
    rows = dict(spark_rows(R.cleaning_summary(spark, odd_dir)))
    assert rows["input"] == (rows["missing_customer"] + rows["not_positive"]
                             + rows["bad_time"] + rows["clean"])


def test_rejected_plus_clean_is_input(spark, odd_dir):
    from tillroll.sources.tables import read_invoice_lines

    n_in = read_invoice_lines(spark, odd_dir).count()
    n_rej = R.rejected_lines(spark, odd_dir).count()
    n_clean = R.clean_lines(spark, odd_dir).count()
    assert n_in == n_rej + n_clean


@pytest.mark.parametrize("size", ["odd", "sf0.1"])
def test_approx_within_five_percent(spark, odd_dir, data_root, size):
    odd_dir = odd_dir if size == "odd" else f"{data_root}/{size}"
    exact = {r[0]: r[1] for r in R.product_features(spark, odd_dir).collect()}
    approx = {r[0]: r[1] for r in R.approx_product_reach(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    for code, n in exact.items():
        assert approx[code] >= 1
        assert abs(approx[code] - n) <= 0.05 * n + 1e-9, (code, n, approx[code])
    rfm = {r[0]: (r[2], r[3]) for r in R.customer_rfm(spark, odd_dir).collect()}
    est = {r[0]: (r[1], r[2]) for r in R.approx_customer_frequency(spark, odd_dir).collect()}
    assert set(rfm) == set(est)
    for cid, (freq, money) in rfm.items():
        assert abs(est[cid][0] - freq) <= 0.05 * freq + 1e-9
        assert est[cid][1] == pytest.approx(money, rel=1e-12)


def test_recency_at_least_one(spark, odd_dir):
    rows = R.customer_rfm(spark, odd_dir).collect()
    assert min(r["recency"] for r in rows) == 1


TIME_CASES = [
    ("3/14/2022 9:05\n", None),
    ("2022-03-14 09:05:00\n", None),
    ("3/14/2022 9:05", "2022-03-14 09:05:00"),
    ("07/04/2022 07:05", "2022-07-04 07:05:00"),
    ("12/31/2022 23:59", "2022-12-31 23:59:00"),
    ("2/29/2024 10:00", "2024-02-29 10:00:00"),
    ("2022-03-14 09:05:30", "2022-03-14 09:05:30"),
    ("3/13/2022 2:30", "2022-03-13 02:30:00"),
    ("2/29/2021 10:00", None),
    ("31/02/2022 9:15", None),
    ("1/1/2022 24:00", None),
    ("1/1/2022 9:60", None),
    ("1/1/2022 9:5", None),
    ("2022-13-45 10:00", None),
    ("2022-02-30 10:00:00", None),
    (" 3/14/2022 9:05", None),
    ("3/14/2022 9:05 ", None),
    ("not a date", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_parse_invoice_time_cases(spark, zone):
    from tillroll.functions.timeparse import parse_invoice_time

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = (spark.createDataFrame([(t,) for t, _ in TIME_CASES], "invoice_date string")
                .select("invoice_date",
                        parse_invoice_time("invoice_date").cast("string").alias("ts"))
                .collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.invoice_date, r.ts) for r in rows] == TIME_CASES
