"""The log of partial figures behind the keyed streams."""

from __future__ import annotations

import os

from tests.oracle import spark_rows
from tillroll.streaming import partials as PT, streams as S


def test_replayed_batches_count_once_and_merging_changes_nothing(spark, scratch_dir):
    log = os.path.join(scratch_dir, "partials_log")
    args = (PT.BASKET_KEYS, PT.basket_pair_merge(), S.BASKET_PAIRS_SCHEMA)
    assert S.read_log(spark, log, *args).count() == 0

    def write(batch_id, *pairs):
        rows = spark.createDataFrame(pairs, "invoice_no string, item string")
        S.write_batch(rows.groupBy(*PT.BASKET_KEYS).agg(*PT.basket_pair_aggs()), batch_id, log)

    write(0, ("1", "mug"), ("1", "mug"))
    write(1, ("1", "mug"), ("2", "tea"))
    write(1, ("1", "mug"), ("2", "tea"))  # the stream stopped before it noted the batch as done
    expected = [("1", "mug", 3), ("2", "tea", 1)]
    assert spark_rows(S.read_log(spark, log, *args)) == expected
    # a merge that stopped half-way has no commit marker
    os.makedirs(os.path.join(log, f"{S.FOLDER_PREFIX}{0:012d}-{7:012d}-broken"))
    write(2, ("2", "tea"))
    assert spark_rows(S.read_log(spark, log, *args)) == [("1", "mug", 3), ("2", "tea", 2)]


def test_log_is_merged_in_tiers(spark, scratch_dir, monkeypatch):
    """After every batch the log holds all figures once, in few folders, and little that was replaced."""
    monkeypatch.setattr(S, "FAN_IN", 3)
    log = os.path.join(scratch_dir, "tiered_log")
    args = (PT.BASKET_KEYS, PT.basket_pair_merge(), S.BASKET_PAIRS_SCHEMA)
    own, rewritten = S._OwnFolders(0.0), 0
    for batch_id in range(30):
        rows = spark.createDataFrame([("1", "mug", 1), (str(batch_id), "tea", 1)], S.BASKET_PAIRS_SCHEMA).coalesce(1)
        own.replace([S.write_batch(rows, batch_id, log)], [])
        made, replaced = S.merge_log(spark, log, batch_id, *args)
        assert S.merge_log(spark, log, batch_id, *args) == ([], [])  # the batch is replayed after a stop
        own.replace(made, replaced)
        own.remove_old(spark)
        rewritten += sum(f.last - f.first + 1 for f in made)
        live = S.log_folders(spark, log)
        assert [f.first for f in live] == [0, *(f.last + 1 for f in live[:-1])] and live[-1].last == batch_id
        assert len(live) <= 2 * 4 and len(os.listdir(log)) == len(live)
    assert rewritten == 30 + 27 + 27
    totals = {(r.invoice_no, r.item): r.lines for r in S.read_log(spark, log, *args).collect()}
    assert totals == {("1", "mug"): 30} | {(str(k), "tea"): 1 for k in range(30)}
