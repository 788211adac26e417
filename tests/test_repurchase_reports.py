"""Repurchase reports: SQL checks, exact split laws and model invariants."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.operators import repurchase as P
from tillroll.plans import repurchase_reports as R

CASES = [
    ("repurchase_label", R.repurchase_label, R.REPURCHASE_LABEL_SQL),
    ("forward_repurchase_label", R.forward_repurchase_label, R.FORWARD_REPURCHASE_LABEL_SQL),
    ("model_table", R.model_table, R.MODEL_TABLE_SQL),
    ("split_summary", R.split_summary, R.SPLIT_SUMMARY_SQL),
    ("binary_f1", R.binary_f1, R.BINARY_F1_SQL),
    ("confusion_matrix", R.confusion_matrix, R.CONFUSION_MATRIX_SQL),
    ("select_best_model", R.select_best_model, R.SELECT_BEST_MODEL_SQL),
    ("segment_repurchase_stats", R.segment_repurchase_stats, R.SEGMENT_REPURCHASE_STATS_SQL),
    ("segment_strategies", R.segment_strategies, R.SEGMENT_STRATEGIES_SQL),
    ("top_features", R.top_features, R.TOP_FEATURES_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


def test_f1_and_confusion_on_hand_rows(spark):
    rows = [(1, 1), (1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    assert P.binary_f1(df).first()["f1"] == pytest.approx(0.5)
    cells = {(r[0], r[1]): r[2] for r in P.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 3, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    empty = spark.createDataFrame([(0, 0)], "label int, prediction int")
    assert P.binary_f1(empty).first()["f1"] == 0.0


def _split_laws(rows, test_size=0.2, folds=5):
    n = len(rows)
    n_test = sum(1 for r in rows if r["split"] == "test")
    assert n_test == math.ceil(test_size * n)
    for c in {r["label"] for r in rows}:
        n_c = sum(1 for r in rows if r["label"] == c)
        t_c = sum(1 for r in rows if r["label"] == c and r["split"] == "test")
        assert math.floor(n_test * n_c / n) <= t_c <= math.ceil(n_test * n_c / n)
        sizes = [sum(1 for r in rows if r["label"] == c and r["fold"] == f) for f in range(folds)]
        assert max(sizes) - min(sizes) <= 1
    for r in rows:
        assert (r["fold"] is None) == (r["split"] == "test")


def test_split_is_exact_and_partition_independent(spark):
    # Made-up labels: 1,003 keys with about 38% positives.
    rows = [(i, int(i % 8 < 3)) for i in range(1003)]
    a = spark.createDataFrame(rows, "customer_id long, label int").repartition(1)
    b = spark.createDataFrame(rows, "customer_id long, label int").repartition(7, "customer_id")
    ra = P.stratified_split(a).collect()
    rb = P.stratified_split(b).collect()
    _split_laws(ra)
    assert sorted(map(tuple, ra)) == sorted(map(tuple, rb))
    other_seed = P.stratified_split(a, seed=7).collect()
    assert sorted(map(tuple, ra)) != sorted(map(tuple, other_seed))


def test_split_reports_follow_laws(spark, odd_dir):
    split = P.stratified_split(R.label_table(spark, odd_dir)).collect()
    _split_laws(split)
    folds = R.stratified_folds(spark, odd_dir).collect()
    assert len(folds) == sum(1 for r in split if r["split"] == "train")


def test_largest_remainder_quotas():
    assert P.largest_remainder_quotas(868, {0: 2700, 1: 1640}) in ({0: 540, 1: 328},)
    q = P.largest_remainder_quotas(3, {0: 5, 1: 5})
    assert sum(q.values()) == 3


def _score_laws(rows, n_expected, min_f1=None):
    assert len(rows) == n_expected
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0
        if r["prediction"] == 1:
            assert r["probability"] >= 0.5
        else:
            assert r["probability"] <= 0.5
    if min_f1 is not None:
        tp = sum(1 for r in rows if r["label"] == 1 and r["prediction"] == 1)
        fp = sum(1 for r in rows if r["label"] == 0 and r["prediction"] == 1)
        fn = sum(1 for r in rows if r["label"] == 1 and r["prediction"] == 0)
        assert 2 * tp / max(1, 2 * tp + fp + fn) >= min_f1


@pytest.mark.parametrize("fn,min_f1", [(R.decision_tree_scores, 0.8), (R.random_forest_scores, 0.8),
                                       (R.logistic_regression_scores, None)])
def test_classifier_scores(spark, small_dir, fn, min_f1):
    n = R.label_table(spark, small_dir).count()
    _score_laws(fn(spark, small_dir).collect(), math.ceil(0.2 * n), min_f1)


def test_cross_validation_and_importance(spark, small_dir):
    cv = {r["model"]: r["mean_f1"] for r in R.compare_models_cv(spark, small_dir).collect()}
    assert set(cv) == set(P.CANDIDATES)
    assert all(0.0 <= v <= 1.0 for v in cv.values())
    assert cv["decision_tree"] >= 0.8
    imp = R.feature_importance(spark, small_dir).collect()
    if imp:
        assert len(imp) == 7
        assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
        assert all(r["importance"] >= 0 for r in imp)


def test_forward_model_laws(spark, small_dir):
    n = R.forward_repurchase_label(spark, small_dir).count()
    _score_laws(R.forward_repurchase_model(spark, small_dir).collect(), math.ceil(0.2 * n))
