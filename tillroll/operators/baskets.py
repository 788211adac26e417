"""Market-basket mining: baskets, frequent itemsets and association rules.

Baskets are built with one shuffle by invoice; an invoice holds at most a few
hundred lines, so no group is large.  Association rules are the splits of a
frequent itemset into two non-empty sides, including multi-item consequents.
Consequents grow item by item, and both sides are looked up in the itemset table
with equi-joins on the sorted item arrays.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import joined_items, round_even, shortened
from tillroll.operators.itemsets import mine_itemsets
from tillroll.session import cut_lineage


def build_baskets(lines: DataFrame, item: str = "description") -> DataFrame:
    """One row per invoice with at least one non-null item: the distinct items,
    sorted by code point.  Texts compare exactly (case, spaces, accents)."""
    return (lines.filter(F.col(item).isNotNull() & F.col("invoice_no").isNotNull())
                 .groupBy("invoice_no")
                 .agg(F.array_sort(F.collect_set(item)).alias("items")))


def basket_incidence(lines: DataFrame, item: str = "description") -> DataFrame:
    """Long incidence table: one row per distinct (invoice_no, item) pair."""
    return (lines.filter(F.col(item).isNotNull() & F.col("invoice_no").isNotNull())
                 .select("invoice_no", F.col(item).alias("item"))
                 .distinct())


def similar_items(incidence: DataFrame, top: int = 10) -> DataFrame:
    """For every item, the ``top`` others that most often share its baskets.

    Similarity is the share of baskets with either item that hold both.  Pairs are
    counted where they share a basket, each once and before the shuffle, so the
    counts stay below the square of the assortment however many baskets there are.
    Columns: item, rank, similar, similarity; ties go to the smaller item.
    """
    incidence = cut_lineage(incidence)
    other = incidence.withColumnRenamed("item", "similar")
    both = (incidence.join(other, "invoice_no").filter(F.col("item") < F.col("similar"))
            .groupBy("item", "similar").agg(F.count(F.lit(1)).alias("n_both")))
    sizes = incidence.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    pairs = (both.join(sizes, "item")
             .join(sizes.select(F.col("item").alias("similar"), F.col("n_item").alias("n_similar")), "similar")
             .withColumn("similarity", F.col("n_both") / (F.col("n_item") + F.col("n_similar") - F.col("n_both"))))
    sides = F.array(F.struct("item", "similar"), F.struct(F.col("similar").alias("item"), F.col("item").alias("similar")))
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar")
    return (pairs.select(F.inline(sides), "similarity").withColumn("rank", F.row_number().over(best))
            .filter(F.col("rank") <= top).select("item", "rank", "similar", "similarity"))


def follow_ups(lines: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Items that customers first buy some time after another one.

    Only items of enough customers can be part of a pair.  There are at most
    1 / ``min_support`` times as many as a mean customer has items, whatever the
    number of customers, so their table is broadcast and pairs are counted before
    the shuffle.
    """
    firsts = cut_lineage(lines.filter(F.col("description").isNotNull())
                         .groupBy("customer_id", F.col("description").alias("item")).agg(F.min("invoice_ts").alias("at")))
    customers = firsts.select("customer_id").distinct().count()
    least = min_count(min_support, customers)
    items = cut_lineage(firsts.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")).filter(F.col("buyers") >= least)
                        .withColumn("id", F.monotonically_increasing_id()))
    times = cut_lineage(firsts.join(F.broadcast(items), "item").select("customer_id", "id", "at"))
    later = times.select("customer_id", F.col("id").alias("next_id"), F.col("at").alias("next_at"))
    pairs = (times.join(later, "customer_id").filter("at < next_at")
             .groupBy("id", "next_id").agg(F.count(F.lit(1)).alias("n_customers")).filter(F.col("n_customers") >= least))
    following = items.select(F.col("id").alias("next_id"), F.col("item").alias("next_item"), F.col("buyers").alias("next_buyers"))
    confidence = F.col("n_customers") / F.col("buyers")
    return (pairs.join(F.broadcast(items), "id").join(F.broadcast(following), "next_id")
            .filter(confidence >= min_confidence)
            .select("item", "next_item", "n_customers", (F.col("n_customers") / F.lit(customers)).alias("support"),
                    confidence.alias("confidence"), (confidence * customers / F.col("next_buyers")).alias("lift")))


def min_count(min_support: float, n_baskets: int) -> int:
    """Least basket count c with c / N >= min_support, computed exactly.

    ``0.07 * 100`` is just above 7 in binary floating point, which would lose an
    itemset found in exactly 7 of 100 baskets; decimal arithmetic does not.
    """
    return max(1, math.ceil(Decimal(str(min_support)) * n_baskets))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.01,
                      n_baskets: int | None = None) -> DataFrame:
    """Every itemset, of any size, contained in at least ``min_support`` of the
    baskets (inclusive): ``items`` (sorted), ``freq`` and ``support = freq / N``.

    The baskets are read here and not again when the result is used, so a caller
    who persists them may release them at once.
    """
    n = baskets.count() if n_baskets is None else n_baskets
    found = mine_itemsets(baskets, min_count(min_support, n), n)
    return found.withColumn("support", F.col("freq") / F.lit(float(n)))


def association_rules(itemsets: DataFrame, n_baskets: int,
                      min_confidence: float = 0.1) -> DataFrame:
    """All rules A -> C with A, C non-empty, disjoint, A u C frequent and
    confidence >= ``min_confidence``.

    support = freq(A u C) / N, confidence = freq(A u C) / freq(A),
    lift = confidence * N / freq(C).
    """
    sides = itemsets.select("items", "freq")
    n = F.lit(float(n_baskets))
    longest = itemsets.agg(F.max(F.size("items"))).first()[0] or 0
    # moving an item from the antecedent to the consequent never raises the confidence,
    # so a consequent grows, by places behind its last one, only while it is confident
    grown = sides.select("items", F.col("freq").alias("freq_ac"), F.array().cast("array<int>").alias("places"))
    found = None
    for size in range(1, max(longest, 2)):
        last = F.coalesce(F.element_at("places", -1), F.lit(-1)) if size > 1 else F.lit(-1)
        grown = (grown.filter(F.size("items") > size)
                 .select("items", "freq_ac", "places", F.posexplode("items").alias("place", "item"))
                 .filter(F.col("place") > last)
                 .select("items", "freq_ac", F.concat("places", F.array("place")).alias("places")))
        moved = lambda inside: F.filter("items", lambda _, i: F.array_contains("places", i) == F.lit(inside))
        grown = cut_lineage(
            grown.withColumn("antecedent", moved(False))
            .join(sides.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_a")), "antecedent")
            .filter(F.col("freq_ac") / F.col("freq_a") >= F.lit(min_confidence))
            .withColumn("consequent", moved(True)))
        found = grown if found is None else found.unionByName(grown)
    return (found.join(sides.select(F.col("items").alias("consequent"), F.col("freq").alias("freq_c")), "consequent")
            .select("antecedent", "consequent",
                    (F.col("freq_ac") / n).alias("support"),
                    (F.col("freq_ac") / F.col("freq_a")).alias("confidence"),
                    (F.col("freq_ac") / F.col("freq_a") * n / F.col("freq_c")).alias("lift")))


def top_rules(rules: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rules with the highest confidence; ties go to the smaller
    antecedent text, then consequent text."""
    return (rules.orderBy(F.desc("confidence"), joined_items("antecedent"),
                          joined_items("consequent"))
                 .limit(n))


def number_rules(top: DataFrame) -> DataFrame:
    """Add ``rule_no`` 1..n in rank order to an already limited rule table."""
    order = Window.orderBy(F.desc("confidence"), joined_items("antecedent"),
                           joined_items("consequent"))
    return top.withColumn("rule_no", F.row_number().over(order))


def rule_report(rules: DataFrame, n: int = 5, width: int = 30) -> DataFrame:
    """Numbered top rules with readable sides and rounded metrics.

    Ranking uses the unrounded values; sides are joined with ', ' and cut to
    ``width`` characters plus '...' when longer.
    """
    numbered = number_rules(top_rules(rules, n))
    return numbered.select(
        F.col("rule_no").cast("int").alias("rule_no"),
        shortened(joined_items("antecedent"), width).alias("antecedent"),
        shortened(joined_items("consequent"), width).alias("consequent"),
        round_even("support", 6).alias("support"),
        round_even("confidence", 4).alias("confidence"),
        round_even("lift", 2).alias("lift"))


def top_itemsets(itemsets: DataFrame, n: int = 10, width: int = 20) -> DataFrame:
    """The ``n`` itemsets with the highest support (ties to the smaller text),
    with a display label: the first ``width`` characters plus '...'."""
    text = joined_items("items")
    return (itemsets.orderBy(F.desc("support"), text).limit(n)
                    .select("items", shortened(text, width, always_ellipsis=True).alias("label"),
                            "support"))


def itemsets_as_text(itemsets: DataFrame) -> DataFrame:
    """Itemsets with the item array rendered as JSON text, for CSV export."""
    return itemsets.select(F.to_json("items").alias("items"), "freq", "support")


# ------------------------------------------------------------------ sampling
def sample_size_for(eps: float, support: float, confidence: float = 0.999,
                    candidates: int = 1_000_000) -> int:
    """Baskets needed so every estimated support is within ``eps`` of the
    truth, with probability ``confidence``, over ``candidates`` itemsets.

    Bernstein's inequality for a Bernoulli mean with variance at most
    ``p(1-p)`` at ``p = support + eps``; the size does not grow with the data.
    """
    p = min(0.5, support + eps)
    log_term = math.log(2 * candidates / (1 - confidence))
    return math.ceil((2 * p * (1 - p) + 2 * eps / 3) * log_term / (eps * eps))


def approx_frequent_itemsets(baskets: DataFrame, min_support: float = 0.01,
                             eps: float = 0.002, seed: int = 42) -> DataFrame:
    """Frequent itemsets estimated from a sample of baskets.

    A basket is drawn if a seeded hash of its invoice number lies below a rate.
    The rate makes the expected sample ``sample_size_for(eps, min_support)``
    baskets, whatever the size of the data, and is at most 1.
    """
    n = baskets.count()
    rate = min(1.0, 1.2 * sample_size_for(eps, min_support) / max(n, 1))
    drawn = F.pmod(F.xxhash64("invoice_no", F.lit(seed)), F.lit(1 << 40)) < rate * (1 << 40)
    sample = baskets.filter(drawn).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return frequent_itemsets(sample, min_support).select("items", "support")
    finally:
        sample.unpersist()


# ------------------------------------------------------------------ per group
def grouped_association_rules(baskets: DataFrame, group_col: str, groups: list,
                              min_support: float = 0.01,
                              min_confidence: float = 0.1) -> DataFrame:
    """Rules mined separately inside each group of baskets (e.g. one per
    customer segment), each with its own basket count and thresholds.

    ``groups`` is the small, known list of group values; the baskets of one group
    are mined as one distributed job.
    """
    out = None
    for g in groups:
        part = baskets.filter(F.col(group_col) == F.lit(g)).select("items")
        part = part.persist(StorageLevel.MEMORY_AND_DISK)
        n = part.count()
        its = frequent_itemsets(part, min_support, n_baskets=n)
        part.unpersist()
        rules = association_rules(its, n, min_confidence).select(F.lit(g).alias(group_col), "*")
        out = rules if out is None else out.unionByName(rules)
    return out


# ------------------------------------------------------------------ recommendations
def recommend_from_rules(rules: DataFrame, bought: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` items per customer from single-consequent rules whose
    antecedent the customer has fully bought and whose consequent they have not.

    ``bought`` holds distinct (customer_id, item) pairs.  A customer meets a rule
    only through the item of its antecedent that the fewest customers bought, so there
    is one row of two numbers for each customer and rule that may apply; the other
    items are then looked up among all that the customer bought.
    Per (customer, item) the score is the best confidence, with the best lift
    among rules of that confidence.
    """
    bought = cut_lineage(bought)
    single = cut_lineage(rules.filter(F.size("consequent") == 1)).select(
        F.monotonically_increasing_id().alias("rule_id"), "antecedent",
        F.col("consequent").getItem(0).alias("rec_item"), "confidence", "lift")
    buyers = bought.groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    rarest = (single.select("rule_id", F.explode("antecedent").alias("item")).join(buyers, "item")
              .groupBy("rule_id").agg(F.min_by("item", F.struct("buyers", "item")).alias("item")))
    may_apply = bought.join(rarest, "item").select("customer_id", "rule_id")
    owned = bought.groupBy("customer_id").agg(F.collect_set("item").alias("owned"))
    fresh = (may_apply.join(single, "rule_id").join(owned, "customer_id")
             .filter(~F.array_contains("owned", F.col("rec_item")))
             .filter((F.size("antecedent") == 1) | (F.size(F.array_except("antecedent", "owned")) == 0)))
    best = (fresh.groupBy("customer_id", "rec_item")
                 .agg(F.max(F.struct("confidence", "lift")).alias("best"))
                 .select("customer_id", F.col("rec_item").alias("item"),
                         F.col("best.confidence").alias("score"), F.col("best.lift").alias("lift")))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.desc("lift"), F.asc("item"))
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("customer_id", "rank", "item", "score", "lift")


def best_sellers_not_bought(incidence: DataFrame, bought: DataFrame, n: int = 3) -> DataFrame:
    """For each customer in ``bought``, the ``n`` items in the most baskets among those they lack.

    Items are numbered from the best seller on.  If a customer's items have the
    numbers b1 < b2 < ..., then b_i - i items before b_i are missing; so the j-th
    missing item has the number j plus the items with b_i - i < j, and no customer
    has to meet the whole assortment.
    """
    sold = incidence.groupBy("item").agg(F.count(F.lit(1)).alias("baskets"))
    numbered = cut_lineage(sold.select("item", F.row_number().over(Window.orderBy(F.desc("baskets"), "item")).alias("number")))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("number"))
    before = bought.join(numbered, "item").select("customer_id", (F.col("number") - place).alias("missing"))
    free = before.groupBy("customer_id").agg(*[(F.count_if(F.col("missing") < j) + j).alias(str(j)) for j in range(1, n + 1)])
    return (free.unpivot("customer_id", [str(j) for j in range(1, n + 1)], "rank", "number").join(numbered, "number")
            .select("customer_id", F.col("rank").cast("int").alias("rank"), "item"))
