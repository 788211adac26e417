"""Basket reports against DuckDB, plus brute-force checks of the mining operators."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll.operators import baskets as B, itemsets
from tillroll.plans import basket_reports as R

CASES = [
    ("build_baskets", R.build_baskets, R.BUILD_BASKETS_SQL),
    ("basket_incidence", R.basket_incidence, R.BASKET_INCIDENCE_SQL),
    ("frequent_itemsets", R.frequent_itemsets, R.FREQUENT_ITEMSETS_SQL),
    ("association_rules", R.association_rules, R.ASSOCIATION_RULES_SQL),
    ("top_rules", R.top_rules, R.TOP_RULES_SQL),
    ("rule_report", R.rule_report, R.RULE_REPORT_SQL),
    ("top_itemsets", R.top_itemsets, R.TOP_ITEMSETS_SQL),
    ("stock_code_itemsets", R.stock_code_itemsets, R.STOCK_CODE_ITEMSETS_SQL),
    ("category_itemsets", R.category_itemsets, R.CATEGORY_ITEMSETS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, fn, sql):
    assert_same(fn(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,fn,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_sql_small(spark, small_dir, name, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


def test_sql_itemset_levels_are_complete(spark, odd_dir, small_dir):
    for d in (odd_dir, small_dir):
        biggest = R.frequent_itemsets(spark, d).agg(F.max(F.size("items"))).first()[0]
        assert biggest < R.SQL_MAX_ITEMSET_SIZE


def _brute_force(baskets, min_support, min_conf):
    n = len(baskets)
    items = sorted(set().union(*baskets))
    freq = {}
    for k in range(1, len(items) + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets if set(combo) <= b)
            if c * 1.0 >= min_support * n - 1e-12 and c > 0:
                freq[combo] = c
    rules = {}
    for s, c in freq.items():
        for r in range(1, len(s)):
            for a in itertools.combinations(s, r):
                cons = tuple(x for x in s if x not in a)
                conf = c / freq[a]
                if conf >= min_conf:
                    rules[(a, cons)] = (c / n, conf, conf * n / freq[cons])
    return freq, rules


def _mine(spark, baskets, min_support, min_conf):
    df = spark.createDataFrame([(str(i), sorted(b)) for i, b in enumerate(baskets)],
                               "invoice_no string, items array<string>")
    its = B.frequent_itemsets(df, min_support, n_baskets=len(baskets))
    rules = B.association_rules(its, len(baskets), min_conf)
    got_items = {tuple(r["items"]): r["freq"] for r in its.collect()}
    got_rules = {(tuple(r["antecedent"]), tuple(r["consequent"])):
                 (r["support"], r["confidence"], r["lift"]) for r in rules.collect()}
    return got_items, got_rules


def test_multi_item_consequents(spark):
    baskets = [{"a", "b", "c"}, {"a", "b", "c"}, {"a", "b"}, {"a", "c"}, {"d"}]
    items, rules = _mine(spark, baskets, 0.4, 0.1)
    assert len(items) == 7
    assert len(rules) == 12
    s, c, l = rules[(("a",), ("b", "c"))]
    assert (s, c) == pytest.approx((0.4, 0.5)) and l == pytest.approx(1.25)


def test_support_threshold_is_inclusive(spark):
    baskets = [{"a", "b"}] * 7 + [{"b"}] * 93
    items, _ = _mine(spark, baskets, 0.07, 0.1)
    assert set(items) == {("a",), ("b",), ("a", "b")}


def test_random_baskets_match_brute_force(spark):
    rng = random.Random(7)
    # Made-up baskets over a six-letter alphabet, including an empty-ish mix.
    baskets = [set(rng.sample("abcdef", rng.randint(1, 5))) for _ in range(40)]
    want_items, want_rules = _brute_force(baskets, 0.15, 0.3)
    got_items, got_rules = _mine(spark, baskets, 0.15, 0.3)
    assert got_items == want_items
    assert set(got_rules) == set(want_rules)
    for key, vals in want_rules.items():
        assert got_rules[key] == pytest.approx(vals)


@pytest.mark.parametrize("per_pass", [0, 50_000])
def test_itemsets_over_several_blocks_and_passes(spark, monkeypatch, per_pass):
    """More baskets than a bitmap holds, sets of up to five items, and items that are null or repeat."""
    monkeypatch.setattr(itemsets, "CANDIDATES_PER_PASS", per_pass)
    rng = random.Random(8)
    baskets = [set("abcde") if rng.random() < 0.1 else set(rng.sample("abcdefghij", rng.randint(0, 4))) for _ in range(5000)]
    want = {combo: n for k in range(1, 11) for combo in itertools.combinations("abcdefghij", k)
            if (n := sum(basket.issuperset(combo) for basket in baskets)) >= 400}
    rows = spark.createDataFrame([([*b, None, *b],) for b in baskets], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in itemsets.mine_itemsets(rows, 400, 5000).collect()}
    assert got == want and max(map(len, want)) == 5
    assert itemsets.mine_itemsets(rows.limit(0), 1, 0).count() == 0


def test_labels_and_rounding(spark):
    from tillroll.functions.scalars import round_even

    df = spark.createDataFrame([(0.125,), (2.675,), (1.015,), (2.665,), (0.545,)], "x double")
    got = [r[0] for r in df.select(round_even("x", 2)).collect()]
    assert got == [0.12, 2.68, 1.01, 2.66, 0.55]


def test_approx_itemsets_within_bound(spark, odd_dir):
    exact = {tuple(r["items"]): r["support"] for r in R.frequent_itemsets(spark, odd_dir).collect()}
    approx = {tuple(r["items"]): r["support"] for r in R.approx_frequent_itemsets(spark, odd_dir).collect()}
    for items, s in exact.items():
        if s >= 0.012:
            assert items in approx
    for items, s in approx.items():
        # below 0.01 true support nothing is mined exactly, so every
        # reported set must be a truly frequent one within the error bound
        assert items in exact
        assert abs(exact[items] - s) <= 0.002


def test_itemsets_from_a_part_of_the_baskets(spark):
    """With wide bounds a few hundred of 20,000 baskets are drawn, by invoice number alone."""
    baskets = spark.range(20_000).selectExpr(
        "CAST(id AS string) AS invoice_no",
        "CASE WHEN id % 10 < 4 THEN array('cup', 'jar') WHEN id % 10 < 7 THEN array('cup') ELSE array('tin') END AS items")
    eps = 0.08
    assert 1.2 * B.sample_size_for(eps, 0.2) < 5_000
    found = {tuple(r["items"]): r["support"] for r in B.approx_frequent_itemsets(baskets, 0.2, eps).collect()}
    exact = {("cup",): 0.7, ("jar",): 0.4, ("cup", "jar"): 0.4, ("tin",): 0.3}
    assert set(found) == set(exact) and all(abs(found[k] - exact[k]) <= eps for k in exact)
    again = B.approx_frequent_itemsets(baskets.repartition(7), 0.2, eps).collect()
    assert found == {tuple(r["items"]): r["support"] for r in again}


def test_customers_who_share_an_invoice_bought_the_whole_basket(spark, scratch_dir, monkeypatch):
    lines = [(1, "a", "cup"), (2, "a", "jar"), (3, "b", "cup"), (4, "c", "cup"), (4, "c", "tin")]
    clean = spark.createDataFrame(lines, "customer_id long, invoice_no string, description string")
    rules = spark.createDataFrame([(["cup"], ["jar"], 0.5, 0.5, 2.0), (["cup"], ["tin"], 0.5, 0.4, 1.0)],
                                  "antecedent array<string>, consequent array<string>, support double, confidence double, lift double")
    monkeypatch.setattr(R, "clean_invoice_lines", lambda *_: clean)
    monkeypatch.setattr(R, "mined_rules", lambda *_: rules)
    got = {(r["customer_id"], r["item"]) for r in R.rule_based_recommendations(spark, scratch_dir).collect()}
    assert got == {(1, "tin"), (2, "tin"), (3, "jar"), (3, "tin"), (4, "jar")}


@pytest.mark.parametrize("name", ["segment_basket_rules", "rule_based_recommendations"])
def test_segment_rules_and_recommendations(spark, odd_dir, name):
    # At the smallest size a segment holds about 30 baskets, so a 1% support
    # means one basket and every subset of every basket would be frequent.
    fn = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(fn(spark, odd_dir), odd_dir, sql)


def test_recommendations_on_hand_rows(spark):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.5, 0.5, 2.0), (["a", "c"], ["d"], 0.2, 0.5, 3.0),
         (["c"], ["b"], 0.2, 0.9, 1.0), (["a"], ["b", "d"], 0.1, 0.99, 9.0)],
        "antecedent array<string>, consequent array<string>, support double, confidence double, lift double")
    bought = spark.createDataFrame([(1, "a"), (1, "c"), (2, "a"), (2, "b"), (3, "z")],
                                   "customer_id long, item string")
    got = sorted(tuple(r) for r in B.recommend_from_rules(rules, bought, 3).collect())
    assert got == [(1, 1, "b", 0.9, 1.0), (1, 2, "d", 0.5, 3.0)]
