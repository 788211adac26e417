"""Repurchase labels, the model table, exact stratified splits and classifiers.

Labels
    ``repurchase_label`` marks a customer whose last purchase is at or after
    the cutoff (latest time minus the horizon).  Recency is a model input and
    comes from the same last purchase, so this label is nearly a function of
    recency.  ``forward_repurchase_label`` is the leak-free variant: customers
    seen before the cutoff, labelled by whether they buy again after it.

Splits
    The hold-out set has exactly ``ceil(test_size * n)`` rows with per-class
    counts from largest-remainder quotas.  Customers are ranked within their
    class by a seeded 64-bit hash of the key.  The rank is computed without a
    two-task window over the label: rows are grouped by (label, hash prefix),
    ranked inside each group, and offset by the counts of earlier prefixes,
    which come from a small (classes x prefixes) table.  The result depends
    only on the seed and the keys, never on partitioning.

Models
    MLlib decision tree and L2 logistic regression and a random forest whose trees grow
    side by side, compared by five-fold cross-validated F1 of class 1.  The fits run as concurrent Spark
    jobs over one model table whose lineage has been cut.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import round_even
from tillroll.operators.features import last_ts_scalar
from tillroll.operators.forest import RandomForest
from tillroll.operators.segments import CHURN_RISK, HIGH_VALUE, one_hot_segments
from tillroll.session import cut_lineage

MODEL_INPUTS = ("recency", "frequency", "monetary", "morning_ratio", "night_ratio",
                f"segment_{HIGH_VALUE}", f"segment_{CHURN_RISK}")
CANDIDATES = ("decision_tree", "random_forest", "logistic_regression")

# A forest of 100 unpruned trees has up to 2 nodes a row and tree, all held by the
# driver and by every task that scores: about 150 MB for this many rows at worst.
FIT_ROWS = 50_000
HASH_PLACES = 1_000_000_000


# ------------------------------------------------------------------ labels
def _cutoff(lines: DataFrame, horizon_days: int) -> Column:
    return last_ts_scalar(lines) - F.make_dt_interval(F.lit(horizon_days))


def repurchase_label(lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """1 when the customer's last clean purchase is at or after the cutoff."""
    last = lines.groupBy("customer_id").agg(F.max("invoice_ts").alias("last_ts"))
    return last.select("customer_id",
                       (F.col("last_ts") >= _cutoff(lines, horizon_days)).cast("int").alias("label"))


def label_last_purchase(customers: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Add the label of :func:`repurchase_label` to customers that carry ``last_purchase_ts``."""
    cutoff = last_ts_scalar(customers, "last_purchase_ts") - F.make_dt_interval(F.lit(horizon_days))
    return customers.withColumn("label", (F.col("last_purchase_ts") >= cutoff).cast("int"))


def forward_repurchase_label(lines: DataFrame, horizon_days: int = 30) -> DataFrame:
    """For customers with a line before the cutoff: 1 if they have any line
    at or after it.  Customers first seen after the cutoff have no row."""
    cutoff = _cutoff(lines, horizon_days)
    per = lines.groupBy("customer_id").agg(
        F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))
    return (per.filter(F.col("first_ts") < cutoff)
               .select("customer_id", (F.col("last_ts") >= cutoff).cast("int").alias("label")))


def model_table(named: DataFrame) -> DataFrame:
    """Model input rows of labelled customers: features, cluster, segment indicators, label."""
    return one_hot_segments(named).select(
        "customer_id", "recency", "frequency", "monetary", "morning_ratio", "night_ratio",
        "cluster", f"segment_{HIGH_VALUE}", f"segment_{CHURN_RISK}", "label")


# ------------------------------------------------------------------ splits
def largest_remainder_quotas(total: int, class_counts: dict[int, int]) -> dict[int, int]:
    """Split ``total`` over classes in proportion to their counts: each gets
    the floor of its share, and the remaining units go to the largest
    fractional remainders (ties to the smaller class label)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    base = {c: (total * m) // n for c, m in class_counts.items()}
    left = total - sum(base.values())
    order = sorted(class_counts, key=lambda c: (-((total * class_counts[c]) % n), c))
    for c in order[:left]:
        base[c] += 1
    return base


def _hash_rank(df: DataFrame, label: str, key: str, seed: int, prefix_bits: int) -> DataFrame:
    """Add ``class_rank``: 1-based rank within the label class by seeded hash."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.withColumn("_h", h).withColumn("_prefix", F.shiftright("_h", 64 - prefix_bits))
    counts = ranked.groupBy(label, "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_prefix",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(label, "_prefix").orderBy("_h", key)
    # the offsets table has at most (classes x 2^prefix_bits) rows
    return (ranked.join(F.broadcast(offsets), [label, "_prefix"])
                  .withColumn("class_rank", F.col("_offset") + F.row_number().over(inner))
                  .drop("_h", "_prefix", "_offset"))


def stratified_split(df: DataFrame, label: str = "label", test_size: float = 0.2,
                     seed: int = 42, key: str = "customer_id", folds: int = 5,
                     prefix_bits: int = 10) -> DataFrame:
    """Add ``split`` ('test'/'train') and ``fold`` (0..folds-1 for training
    rows, null for test rows).

    Exactly ``ceil(test_size * n)`` rows are test, each class holding the
    floor or ceiling of its proportional quota.  Within each class, training
    rows are dealt to folds round-robin in rank order, so class fold sizes
    differ by at most one.

    The input is read three times (class counts, prefix offsets, ranking), so
    it is materialized once first instead of being re-derived each time.
    """
    df = cut_lineage(df)
    class_counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    n = sum(class_counts.values())
    total = math.ceil(Decimal(str(test_size)) * n)
    quotas = largest_remainder_quotas(total, class_counts)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    ranked = _hash_rank(df, label, key, seed, prefix_bits).withColumn("_quota", quota)
    is_test = F.col("class_rank") <= F.col("_quota")
    fold = F.when(~is_test, ((F.col("class_rank") - F.col("_quota") - 1) % folds).cast("int"))
    return (ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))
                  .withColumn("fold", fold)
                  .drop("_quota", "class_rank"))


def split_summary(split: DataFrame, label: str = "label") -> DataFrame:
    """Training and test sizes and the positive rate over all rows."""
    return split.agg(F.count_if(F.col("split") == "train").alias("n_train"),
                     F.count_if(F.col("split") == "test").alias("n_test"),
                     F.avg(F.col(label).cast("double")).alias("repurchase_rate"))


# ------------------------------------------------------------------ metrics
def _f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    denom = 2 * tp + fp + fn
    return F.when(denom == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / denom)


def binary_f1(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """F1 of class 1: ``2TP / (2TP + FP + FN)``, 0 when undefined; one row for each value of ``by``."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.groupBy(*by).agg(F.count_if((y == 1) & (p == 1)).alias("tp"),
                                      F.count_if((y == 0) & (p == 1)).alias("fp"),
                                      F.count_if((y == 1) & (p == 0)).alias("fn"))
    return counts.select(*by, _f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))


def confusion_matrix(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Counts of (label, prediction) over {0,1} x {0,1}; empty cells are 0."""
    y, p = F.col(label), F.col(prediction)
    counts = scored.agg(*[F.count_if((y == a) & (p == b)).alias(f"n{a}{b}")
                          for a in (0, 1) for b in (0, 1)])
    return counts.selectExpr(
        "stack(4, 0, 0, n00, 0, 1, n01, 1, 0, n10, 1, 1, n11) as (label, prediction, n)"
    ).select(F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("n").cast("bigint"))


def select_best_model(scores: DataFrame) -> DataFrame:
    """The candidate with the highest ``mean_f1``; an exact tie goes to the
    smaller ``position`` (the earlier candidate)."""
    return scores.orderBy(F.desc("mean_f1"), F.asc("position")).limit(1).select("model", "mean_f1")


def segment_repurchase_stats(table: DataFrame) -> DataFrame:
    """Per (cluster, segment): customers, repurchase rate, mean frequency and
    spend, the last three rounded to 2 places (half to even)."""
    return (table.groupBy("cluster", "segment")
                 .agg(F.count(F.lit(1)).alias("n_customers"),
                      round_even(F.avg("label"), 2).alias("repurchase_rate"),
                      round_even(F.avg("frequency"), 2).alias("avg_frequency"),
                      round_even(F.avg("monetary"), 2).alias("avg_monetary")))


def correlation_importance(table: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                           label: str = "label") -> DataFrame:
    """|Pearson correlation| of each input with the label (0 when either is constant)."""
    stats = table.agg(*[F.corr(F.col(c).cast("double"), F.col(label).cast("double")).alias(c)
                        for c in inputs])
    pairs = ", ".join(f"'{c}', `{c}`" for c in inputs)
    long = stats.selectExpr(f"stack({len(inputs)}, {pairs}) as (feature, r)")
    r = F.abs(F.col("r"))
    return long.select("feature", F.coalesce(F.nanvl(r, F.lit(0.0)), F.lit(0.0)).alias("importance"))


def top_features(importance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most important inputs, highest first, ties to the smaller name."""
    return importance.orderBy(F.desc("importance"), F.asc("feature")).limit(n)


# ------------------------------------------------------------------ classifiers
def estimator(name: str, n_train: int, seed: int = 42):
    """The estimator for a candidate, on a ``features`` vector column.

    Logistic regression: sklearn-style C = 1 means minimizing
    ``0.5 |w|^2 + sum(logloss)``; MLlib minimizes the mean loss plus
    ``regParam / 2 |w|^2``, so ``regParam = 1 / n_train``.
    """
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=10, maxBins=1024, seed=seed, impurity="gini")
    if name == "random_forest":
        return RandomForest(n_trees=100, max_depth=30, seed=seed)
    if name == "logistic_regression":
        return LogisticRegression(maxIter=1000, regParam=1.0 / max(1, n_train),
                                  elasticNetParam=0.0, standardization=False, fitIntercept=True)
    raise ValueError(f"unknown candidate {name!r}")


def fitting_rows(train: DataFrame, n_train: int, max_rows: int = FIT_ROWS, seed: int = 42,
                 key: str = "customer_id") -> DataFrame:
    """The rows a classifier learns from: those of ``train`` whose seeded hash lies in
    a share of ``max_rows / n_train``, which is all of them up to ``max_rows``.

    The hash knows nothing of the label, so each class keeps its part.
    """
    share = min(1.0, max_rows / max(1, n_train))
    place = F.pmod(F.xxhash64(F.lit(seed), F.lit("fit"), F.col(key)), F.lit(HASH_PLACES))
    return train.filter(place < math.ceil(share * HASH_PLACES))


def with_feature_vector(table: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    return VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        table.withColumns({c: F.col(c).cast("double") for c in inputs}))


def score(model: Model, rows: DataFrame, label: str = "label") -> DataFrame:
    """customer_id, label, prediction and P(label 1) rounded to 4 places."""
    out = model.transform(rows)
    return out.select("customer_id", F.col(label).cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("prediction"),
                      round_even(vector_to_array("probability").getItem(1), 4).alias("probability"))


def _fold_f1(model: Model, held: DataFrame, label: str) -> float:
    return binary_f1(model.transform(held).withColumn(label, F.col(label).cast("int")),
                     label).first()["f1"]


def cross_validate(train: DataFrame, candidates: Sequence[str] = CANDIDATES, folds: int = 5,
                   seed: int = 42, label: str = "label", parallel_fits: int = 8,
                   max_fit_rows: int = FIT_ROWS) -> list[tuple[str, float, list[float]]]:
    """Mean F1 of class 1 over the folds for each candidate: fit on the other
    folds (at most about ``max_fit_rows`` rows of them), score every row of the
    held-out fold.  Returns (name, mean_f1, per-fold F1)."""
    data = train.withColumn("label", F.col(label).cast("double"))
    # one small job gives every fit its row count (a row per fold)
    fold_sizes = {r[0]: r[1] for r in data.groupBy("fold").count().collect()}
    total = sum(fold_sizes.values())

    def run(task):
        name, f = task
        n_fit = total - fold_sizes.get(f, 0)
        fit_rows = fitting_rows(data.filter(F.col("fold") != f), n_fit, max_fit_rows, seed)
        model = estimator(name, min(n_fit, max_fit_rows), seed).fit(fit_rows)
        return name, f, _fold_f1(model, data.filter(F.col("fold") == f), "label")

    tasks = [(c, f) for c in candidates for f in range(folds)]
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        results = list(pool.map(run, tasks))
    out = []
    for c in candidates:
        per_fold = [s for name, _, s in sorted(results, key=lambda r: r[1]) if name == c]
        out.append((c, sum(per_fold) / len(per_fold), per_fold))
    return out


def scores_frame(spark: SparkSession, cv: list[tuple[str, float, list[float]]]) -> DataFrame:
    """The cross-validation scores as (model, mean_f1, position)."""
    return spark.createDataFrame([(name, float(mean), i) for i, (name, mean, _) in enumerate(cv)],
                                 "model string, mean_f1 double, position int")


@dataclass
class RepurchaseFit:
    """Everything the model-selection step produces."""

    cv: list[tuple[str, float, list[float]]]
    best: str
    model: Model
    predictions: DataFrame
    importance: DataFrame
    split: DataFrame


def fit_model(name: str, train: DataFrame, seed: int = 42, max_fit_rows: int = FIT_ROWS) -> Model:
    """The named classifier, fitted on at most about ``max_fit_rows`` of the training rows."""
    train = train.withColumn("label", F.col("label").cast("double"))
    n = train.count()
    return estimator(name, min(n, max_fit_rows), seed).fit(fitting_rows(train, n, max_fit_rows, seed))


def best_candidate(cv: list[tuple[str, float, list[float]]]) -> str:
    """The candidate with the highest mean F1; ties go to the earlier one."""
    return max(cv, key=lambda scores: scores[1])[0]


def fit_and_score(table: DataFrame, seed: int = 42, test_size: float = 0.2, folds: int = 5,
                  candidates: Sequence[str] = CANDIDATES, inputs: Sequence[str] = MODEL_INPUTS,
                  parallel_fits: int = 8, max_fit_rows: int = FIT_ROWS) -> RepurchaseFit:
    """Split, cross-validate the candidates, refit the winner on the training
    rows and score every held-out row.

    The table is materialized first, since every fit reads it.
    """
    spark = table.sparkSession
    split = stratified_split(table, "label", test_size, seed, folds=folds)
    prepared = with_feature_vector(split, inputs).select(
        "customer_id", "label", "split", "fold", "features")
    prepared = cut_lineage(prepared)
    train = prepared.filter(F.col("split") == "train")
    test = prepared.filter(F.col("split") == "test")
    cv = cross_validate(train, candidates, folds, seed, "label", parallel_fits, max_fit_rows)
    best = best_candidate(cv)
    model = fit_model(best, train, seed, max_fit_rows)
    predictions = score(model, test.withColumn("label", F.col("label").cast("double")))
    return RepurchaseFit(cv, best, model, predictions, feature_importance(spark, model, best, inputs), prepared)


def backtest(history: DataFrame, candidates: Sequence[str] = CANDIDATES, inputs: Sequence[str] = MODEL_INPUTS,
             horizon_days: int = 30, seed: int = 42, parallel_fits: int = 8,
             max_fit_rows: int = FIT_ROWS) -> DataFrame | None:
    """Score the customers of each ``snapshot_date`` with models of what was known by then.

    A model learns from the snapshots whose horizon had passed by that date; dates
    without any are not scored, and without scored dates there is no table.  If all
    labels learned from are equal, that label is the prediction.
    Each model's scores are written before the next model takes its place.
    """
    rows = cut_lineage(with_feature_vector(history, inputs).select("snapshot_date", "customer_id", "label", "features"))
    ones = {r[0]: (r[1], r[2]) for r in rows.groupBy("snapshot_date").agg(F.count(F.lit(1)), F.sum("label")).collect()}
    known = {date: [d for d in ones if d + dt.timedelta(days=horizon_days) <= date] for date in sorted(ones)}

    def run(task):
        date, name = task
        customers = rows.filter(F.col("snapshot_date") == F.lit(date))
        n, positive = (sum(ones[d][i] for d in known[date]) for i in (0, 1))
        if positive in (0, n):
            only = int(positive > 0)
            scored = customers.select("customer_id", F.col("label").cast("int"), F.lit(only).alias("prediction"),
                                      F.lit(float(only)).alias("probability"))
        else:
            learned = rows.filter(F.col("snapshot_date").isin(known[date]))
            scored = score(fit_model(name, learned, seed, max_fit_rows), customers)
        return cut_lineage(scored.select(F.lit(date).alias("snapshot_date"), "customer_id", F.lit(name).alias("model"),
                                         "label", "prediction", "probability"))

    tasks = [(date, name) for date in known if known[date] for name in candidates]
    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, tasks)) if tasks else None


def feature_importance(spark: SparkSession, model: Model, name: str,
                       inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Gini importance per input for a tree or forest (normalized to sum 1),
    highest first; an empty table for logistic regression."""
    schema = "feature string, importance double"
    if name not in ("decision_tree", "random_forest"):
        return spark.createDataFrame([], schema)
    values = model.featureImportances.toArray().tolist()
    rows = sorted(zip(inputs, map(float, values)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(rows, schema)


def fixed_rule_predictions(table: DataFrame) -> DataFrame:
    """Stand-in predictions: 1 when frequency >= 10."""
    return table.withColumn("prediction", (F.col("frequency") >= 10).cast("int"))


# Stand-in candidates: rules predicting 1 when they hold, in order.
RULE_CANDIDATES = (
    ("frequency_at_least_10", "frequency >= 10"),
    ("recency_at_most_60", "recency <= 60"),
    ("recency_at_most_90", "recency <= 90"),
)


def rule_candidate_scores(table: DataFrame) -> DataFrame:
    """(model, mean_f1, position) of the stand-in rule candidates, in one pass."""
    y = F.col("label")
    aggs = []
    for name, rule in RULE_CANDIDATES:
        p = F.expr(rule).cast("int")
        aggs += [F.count_if((y == 1) & (p == 1)).alias(f"{name}_tp"),
                 F.count_if((y == 0) & (p == 1)).alias(f"{name}_fp"),
                 F.count_if((y == 1) & (p == 0)).alias(f"{name}_fn")]
    counts = table.agg(*aggs)
    structs = [F.struct(F.lit(name).alias("model"),
                        _f1_from_counts(F.col(f"{name}_tp"), F.col(f"{name}_fp"),
                                        F.col(f"{name}_fn")).alias("mean_f1"),
                        F.lit(i).alias("position"))
               for i, (name, _) in enumerate(RULE_CANDIDATES)]
    return counts.select(F.inline(F.array(*structs)))
