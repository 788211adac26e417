"""Delivery-by-delivery maintenance of customer features."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.plans.line_reports import CUSTOMER_FEATURES_SQL
from tillroll.sources import stage
from tillroll.sources.tables import INVOICE_LINES_SCHEMA, read_invoice_lines
from tillroll.streaming import incremental as I


def test_deliveries_merge_to_batch_result(spark, scratch_dir, odd_dir):
    store = os.path.join(scratch_dir, "store_odd")
    lines = read_invoice_lines(spark, odd_dir)
    day = I.delivery_day()
    days = sorted(r[0] for r in lines.select(day).distinct().collect())
    first = I.apply_deliveries(spark, lines.filter(day <= days[len(days) // 3]), store)
    assert first == days[: len(days) // 3 + 1]
    # a later run that stopped before committing leaves an unmarked version
    stage.new_version_path(store)
    broken = stage.new_version_path(store)
    spark.range(1).write.parquet(os.path.join(broken, I.INVOICES))
    # only the new deliveries are handed over: what is known of the others is in the store
    rest = I.apply_deliveries(spark, lines.filter(day > first[-1]), store)
    assert sorted(first + rest) == days
    assert I.apply_deliveries(spark, lines, store) == []
    assert I.apply_deliveries(spark, lines.filter(day == days[0]), store) == []
    assert_same(I.store_features(spark, store), odd_dir, CUSTOMER_FEATURES_SQL)


def test_a_day_that_grows_is_taken_in(spark, scratch_dir, small_dir):
    store = os.path.join(scratch_dir, "store_growing")
    lines = read_invoice_lines(spark, small_dir)
    early = F.pmod(F.xxhash64("invoice_no"), F.lit(2)) == 0
    I.apply_deliveries(spark, lines.filter(early), store)
    assert I.apply_deliveries(spark, lines, store)
    assert_same(I.store_features(spark, store), small_dir, CUSTOMER_FEATURES_SQL)
    assert I.apply_deliveries(spark, lines, store) == []


def test_only_buckets_of_changed_customers_are_written(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store_buckets")
    line = lambda customer, invoice, day, price=2: (
        invoice, "1", "mug", 1, f"2022-01-0{day} 09:00:00", Decimal(price), customer, "x", datetime(2022, 1, day, 22))
    frame = lambda *lines: spark.createDataFrame(list(lines), INVOICE_LINES_SCHEMA)
    I.apply_deliveries(spark, frame(*(line(c, str(c), 1) for c in range(200))), store)
    before = I._places(spark, store)
    I.apply_deliveries(spark, frame(line(7, "7", 2), line(7, "new", 2)), store)
    after = I._places(spark, store)
    assert len(before) > 40 and sum(after[b] != before[b] for b in before) == 1
    rows = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in I.store_features(spark, store).collect()}
    assert len(rows) == 200 and rows[7] == (1, 2, 6.0) and rows[8] == (2, 1, 2.0)
    assert I.apply_deliveries(spark, frame(line(7, "7", 2, 9)), store) == []  # fewer lines than are known
    rejected = os.path.join(scratch_dir, "store_rejected")
    assert I.apply_deliveries(spark, frame(line(None, "7", 2)), rejected) == ["2022-01-02"]
    assert I.store_features(spark, rejected).count() == 0


def test_query_is_idempotent(spark, small_dir):
    first = I.upsert_customer_features_query(spark, small_dir)
    assert_same(first, small_dir, CUSTOMER_FEATURES_SQL)
    assert_same(I.upsert_customer_features_query(spark, small_dir), small_dir, CUSTOMER_FEATURES_SQL)
