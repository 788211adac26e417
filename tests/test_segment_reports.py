"""Segmentation reports against DuckDB, and the laws of the k-means fit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.operators import segments as S
from tillroll.plans import segment_reports as R

CASES = [
    ("standardize_rfm", R.standardize_rfm, R.STANDARDIZE_RFM_SQL),
    ("assign_segments", R.assign_segments, R.ASSIGN_SEGMENTS_SQL),
    ("segment_profile", R.segment_profile, R.SEGMENT_PROFILE_SQL),
    ("name_segments", R.name_segments, R.NAME_SEGMENTS_SQL),
    ("attach_segment_names", R.attach_segment_names, R.ATTACH_SEGMENT_NAMES_SQL),
    ("segment_summary", R.segment_summary, R.SEGMENT_SUMMARY_SQL),
    ("segment_members", R.segment_members, R.SEGMENT_MEMBERS_SQL),
    ("customer_campaign_assignment", R.customer_campaign_assignment,
     R.CUSTOMER_CAMPAIGN_ASSIGNMENT_SQL),
    ("one_hot_segments", R.one_hot_segments, R.ONE_HOT_SEGMENTS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "id int, x double, c double")
    rows = S.standardize(df, ["x", "c"]).orderBy("id").collect()
    assert [r["x_z"] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c_z"] for r in rows] == [0.0, 0.0, 0.0]


def _check_kmeans_laws(result):
    pts = [(r["recency_z"], r["frequency_z"], r["monetary_z"], r["cluster"]) for r in result.collect()]
    clusters = sorted({p[3] for p in pts})
    assert clusters == [0, 1, 2]
    means = {}
    for c in clusters:
        members = [p for p in pts if p[3] == c]
        means[c] = [sum(m[i] for m in members) / len(members) for i in range(3)]
    for p in pts:
        own = sum((p[i] - means[p[3]][i]) ** 2 for i in range(3))
        for c in clusters:
            other = sum((p[i] - means[c][i]) ** 2 for i in range(3))
            assert own <= other * (1 + 1e-9) + 1e-12


def test_kmeans_laws_on_real_customers(spark, odd_dir):
    _check_kmeans_laws(R.kmeans_segments(spark, odd_dir))


def test_kmeans_recovers_planted_groups(spark):
    import random

    rng = random.Random(3)
    rows = []
    # Made-up points around three well separated centres.
    for cid, centre in enumerate([(0, 0, 0), (10, 10, 10), (-10, 10, -10)]):
        for j in range(30):
            rows.append((cid * 100 + j, *[v + rng.uniform(-1, 1) for v in centre]))
    df = spark.createDataFrame(rows, "customer_id long, recency_z double, frequency_z double, monetary_z double")
    out = S.kmeans_segments(df, k=3, restarts=3)
    _check_kmeans_laws(out)
    groups = out.groupBy((F.col("customer_id") / 100).cast("int").alias("g")).agg(
        F.countDistinct("cluster").alias("n")).collect()
    assert all(r["n"] == 1 for r in groups)


def test_names_by_cluster_id(spark):
    assigned = spark.createDataFrame([(1, 0), (2, 2), (3, 2), (4, 3)], "customer_id int, cluster int")
    got = {r["cluster"]: r["segment"] for r in S.name_segments_by_id(assigned).collect()}
    assert got == {0: S.HIGH_VALUE, 2: S.CHURN_RISK, 3: None}


def test_default_campaign_and_no_match(spark):
    segs = spark.createDataFrame([(0, "high_value_active"), (1, "other")], "cluster int, segment string")
    rules = spark.createDataFrame([(1, "high_value", "A"), (2, None, "D"), (3, None, "E")],
                                  "rule_no int, name_pattern string, campaign string")
    got = {r["cluster"]: r["campaign"] for r in S.choose_campaign(segs, rules).collect()}
    assert got == {0: "A", 1: "D"}
    only = rules.filter("name_pattern is not null")
    got = {r["cluster"]: r["campaign"] for r in S.choose_campaign(segs, only).collect()}
    assert got == {0: "A", 1: None}
