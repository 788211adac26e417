"""Campaign history, backtests and the number of segments, against plain restatements."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tillroll.operators import baskets as B, repurchase as P, segments as S


def test_best_sellers_pass_over_what_a_customer_has(spark):
    pick = random.Random(4)
    incidence = {(str(i), f"item {int(pick.paretovariate(0.6)) % 30}") for i in range(150) for _ in range(6)}
    bought = {(c, f"item {pick.randrange(25)}") for c in range(12) for _ in range(3 * c + 1)}
    sold = {}
    for _, item in incidence:
        sold[item] = sold.get(item, 0) + 1
    bought = {(c, item) for c, item in bought if item in sold}
    order = sorted(sold, key=lambda item: (-sold[item], item))
    want = set()
    for customer in {c for c, _ in bought}:
        free = [item for item in order if (customer, item) not in bought]
        want |= {(customer, i, item) for i, item in enumerate(free[:3], 1)}
    got = B.best_sellers_not_bought(spark.createDataFrame(list(incidence), "invoice_no string, item string"),
                                    spark.createDataFrame(list(bought), "customer_id int, item string"))
    assert {tuple(r) for r in got.collect()} == want


def test_silhouettes_equal_all_pairs(spark):
    pick = random.Random(2)
    points = [(i, pick.choice([0, 0, 0, 1, 1, 2]), *(pick.gauss(0, 1) for _ in S.Z_COLS)) for i in range(60)]
    points += [(60, 3, 5.0, 5.0, 5.0)]
    table = spark.createDataFrame(points, f"customer_id int, cluster int, {', '.join(f'{c} double' for c in S.Z_COLS)}")
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a[2:], b[2:]))
    for row in S.silhouettes(table).collect():
        own = next(p for p in points if p[0] == row["customer_id"])
        means = {}
        for cluster in range(4):
            others = [apart(own, p) for p in points if p[1] == cluster and p[0] != own[0]]
            means[cluster] = sum(others) / len(others) if others else None
        a, b = means.pop(own[1]), min(m for m in means.values() if m is not None)
        assert row["silhouette"] == pytest.approx(0 if a is None else (b - a) / max(a, b))


def test_silhouette_without_another_cluster_or_spread(spark):
    schema = f"customer_id int, cluster int, {', '.join(f'{c} double' for c in S.Z_COLS)}"
    one = spark.createDataFrame([(1, 0, 0.0, 0.0, 0.0), (2, 0, 1.0, 0.0, 0.0)], schema)
    same = spark.createDataFrame([(i, i % 2, 1.0, 1.0, 1.0) for i in range(4)], schema)
    for table in (one, same):
        assert {r["silhouette"] for r in S.silhouettes(table).collect()} == {0.0}


def test_empty_clusters_are_filled(spark):
    points = spark.createDataFrame([(i, float(i % 4), 0.0, 0.0) for i in range(20)],
                                   f"customer_id int, {', '.join(f'{c} double' for c in S.Z_COLS)}")
    centres = S.fill_clusters(points, [[0.0, 0.0, 0.0]] * 4)
    assert sorted(c[0] for c in centres) == [0, 1, 2, 3]
    assert len(S.fill_clusters(points.filter("recency_z < 2"), [[0.0, 0.0, 0.0]] * 4)) == 4


def _snapshots(spark, later_label: int):
    """Made-up customers on four dates; those with more invoices buy again."""
    rows = []
    for month in (1, 2, 3, 4):
        for customer in range(40):
            label = int(customer % 2 == 0) if month in (2, 3) else 1 if month == 1 else later_label
            rows.append((dt.date(2022, month, 1), customer, 10 + customer % 2, 1 + 5 * (1 - customer % 2), 9.0, 0.5, 0.1, 0, 1, label))
    return spark.createDataFrame(rows, "snapshot_date date, customer_id long, recency long, frequency long, monetary double, "
                                 "morning_ratio double, night_ratio double, segment_high_value_active int, "
                                 "segment_high_churn_risk int, label int")


def test_backtest_learns_only_from_what_was_known(spark):
    scored = [P.backtest(_snapshots(spark, later), candidates=["decision_tree"]).collect() for later in (0, 1)]
    guesses = [{(r["snapshot_date"].month, r["customer_id"]): (r["prediction"], r["probability"]) for r in rows} for rows in scored]
    assert guesses[0] == guesses[1]
    assert {month for month, _ in guesses[0]} == {2, 3, 4}
    # in February and March only January, when all bought again, is known
    assert {guess for (month, _), guess in guesses[0].items() if month < 4} == {(1, 1.0)}
    assert {guess[0] for (month, customer), guess in guesses[0].items() if month == 4 and customer % 2 == 0} == {1}


def test_backtest_without_an_earlier_date(spark):
    first = _snapshots(spark, 1).filter("month(snapshot_date) = 1")
    assert P.backtest(first) is None
