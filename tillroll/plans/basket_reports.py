"""Named market-basket reports: baskets, itemsets, rules and rankings.

Each report takes ``(spark, data_dir)``.  Mining thresholds are the project's
defaults: support 1% of baskets and confidence 10%, both inclusive.  The
``*_SQL`` constants restate the results in DuckDB SQL for the test suite; the
itemset statement is a level-wise (Apriori) count, generated up to
``SQL_MAX_ITEMSET_SIZE`` items, and the tests check that no larger itemset
exists before trusting it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets as B
from tillroll.operators.segments import SEGMENT_NAMES
from tillroll.plans.line_reports import CLEAN_LINES_CTE, clean_invoice_lines
from tillroll.plans.segment_reports import SEGMENTS_CTE, named_customers
from tillroll.sources.tables import read_stock_catalog

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1
CATEGORY_MIN_SUPPORT = 0.25


def description_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of distinct descriptions per invoice over the clean lines."""
    return B.build_baskets(clean_invoice_lines(spark, data_dir))


def mined_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT):
    """(itemsets, N) for description baskets."""
    return _mine(description_baskets(spark, data_dir), min_support)


def _mine(baskets: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """(itemsets, N); the baskets are kept only while they are counted and mined."""
    baskets = baskets.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = baskets.count()
        return B.frequent_itemsets(baskets, min_support, n_baskets=n), n
    finally:
        baskets.unpersist()


def mined_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    return rules_of_lines(clean_invoice_lines(spark, data_dir), min_support, min_confidence)


def rules_of_lines(lines: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """The rules between descriptions in the baskets of some clean lines."""
    return B.association_rules(*_mine(B.build_baskets(lines), min_support), min_confidence)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct descriptions per invoice, sorted by code point."""
    return description_baskets(spark, data_dir)


def basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (invoice, description) pair."""
    return B.basket_incidence(clean_invoice_lines(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All itemsets bought together in at least 1% of baskets."""
    return mined_itemsets(spark, data_dir)[0]


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules with confidence >= 10% from the frequent itemsets."""
    return mined_rules(spark, data_dir)


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rules with the highest confidence."""
    return B.top_rules(mined_rules(spark, data_dir), 5)


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, shortened and rounded top-five rules."""
    return B.rule_report(mined_rules(spark, data_dir), 5)


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten itemsets with the highest support, with display labels."""
    return B.top_itemsets(mined_itemsets(spark, data_dir)[0], 10)


def stock_code_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of stock codes, over invoices' lines with a description."""
    lines = clean_invoice_lines(spark, data_dir).filter(F.col("description").isNotNull())
    return _mine(B.build_baskets(lines, item="stock_code"), MIN_SUPPORT)[0]


def category_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines with a description, tagged with their catalogue category.

    Lines whose stock code matches no catalogue code exactly are left out.
    The catalogue grows with the product range, so the join strategy is left
    to adaptive execution, which broadcasts it only when it is measured small.
    """
    return (lines.filter(F.col("description").isNotNull())
                 .join(catalog.select("stock_code", "category"), "stock_code"))


def mined_categories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """(itemsets, N) for baskets of merchandise categories."""
    tagged = category_lines(clean_invoice_lines(spark, data_dir), read_stock_catalog(spark, data_dir))
    return _mine(B.build_baskets(tagged, item="category"), CATEGORY_MIN_SUPPORT)


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent combinations of merchandise categories (support >= 25%)."""
    return mined_categories(spark, data_dir)[0]


def rule_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between merchandise categories with their lift (confidence >= 10%)."""
    return B.association_rules(*mined_categories(spark, data_dir), MIN_CONFIDENCE)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products that most often share each product's invoices."""
    incidence = B.basket_incidence(clean_invoice_lines(spark, data_dir), "stock_code")
    return B.similar_items(incidence, 10).select(
        F.col("item").alias("stock_code"), "rank", F.col("similar").alias("similar_code"), "similarity")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets with estimated support, mined from a bounded sample of baskets."""
    return B.approx_frequent_itemsets(description_baskets(spark, data_dir), MIN_SUPPORT, eps=0.002)


def segment_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules mined separately inside each customer segment.

    Segments are those of the fixed-centre assignment.  Lines are reduced to
    distinct (invoice, customer, item) pairs before they meet the segment
    table, and baskets are keyed by (segment, invoice).
    """
    lines = clean_invoice_lines(spark, data_dir).filter(F.col("description").isNotNull())
    pairs = lines.select("invoice_no", "customer_id", F.col("description").alias("item")).distinct()
    seg = named_customers(spark, data_dir).select("customer_id", "segment")
    baskets = (pairs.join(seg, "customer_id")
                    .groupBy("segment", "invoice_no")
                    .agg(F.array_sort(F.collect_set("item")).alias("items"))
                    .persist(StorageLevel.MEMORY_AND_DISK))
    return B.grouped_association_rules(baskets, "segment", list(SEGMENT_NAMES),
                                       MIN_SUPPORT, MIN_CONFIDENCE)


def bought_items(lines: DataFrame) -> DataFrame:
    """What each customer has bought: the whole baskets of their invoices.

    That includes the lines of others on an invoice that they share.  Customers meet
    baskets through distinct (customer, invoice) pairs, not line by line.
    """
    visits = lines.select("customer_id", "invoice_no").distinct()
    return (visits.join(B.build_baskets(lines), "invoice_no")
                  .select("customer_id", F.explode("items").alias("item")).distinct())


def rule_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three products per customer from rules whose antecedent they bought."""
    return B.recommend_from_rules(mined_rules(spark, data_dir), bought_items(clean_invoice_lines(spark, data_dir)), 3)


def follow_up_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that customers go on to buy after another one."""
    return B.follow_ups(clean_invoice_lines(spark, data_dir), MIN_SUPPORT, MIN_CONFIDENCE)


# ---------------------------------------------------------------- SQL statements
SQL_MAX_ITEMSET_SIZE = 8


def apriori_sql(incidence_sql: str, min_support: float, max_size: int = SQL_MAX_ITEMSET_SIZE) -> str:
    """DuckDB CTEs ending in ``itemsets(items, freq, support)`` for the
    incidence rows ``inc(invoice_no, item)`` produced by ``incidence_sql``."""
    parts = [
        f"inc AS ({incidence_sql})",
        "nb AS (SELECT count(DISTINCT invoice_no) AS n FROM inc)",
        f"mc AS (SELECT ceil(n * {min_support}) AS c FROM nb)",
        "m1 AS (SELECT invoice_no, [item] AS items FROM inc)",
        "f1 AS (SELECT items, count(*) AS freq FROM m1 GROUP BY items "
        "HAVING count(*) >= (SELECT c FROM mc))",
        "i1 AS (SELECT inc.invoice_no, inc.item FROM inc JOIN f1 ON f1.items[1] = inc.item)",
    ]
    for k in range(2, max_size + 1):
        parts.append(
            f"m{k} AS (SELECT m.invoice_no, list_append(m.items, b.item) AS items "
            f"FROM m{k-1} m JOIN f{k-1} USING (items) "
            f"JOIN i1 b ON b.invoice_no = m.invoice_no AND b.item > m.items[{k-1}])")
        parts.append(
            f"f{k} AS MATERIALIZED (SELECT items, count(*) AS freq FROM m{k} GROUP BY items "
            f"HAVING count(*) >= (SELECT c FROM mc))")
    union = " UNION ALL ".join(f"SELECT items, freq FROM f{k}" for k in range(1, max_size + 1))
    parts.append(f"itemsets AS MATERIALIZED (SELECT items, freq::BIGINT AS freq, "
                 f"freq / (SELECT n FROM nb)::DOUBLE AS support FROM ({union}))")
    return ",\n".join(parts)


def rules_sql(min_confidence: float) -> str:
    """DuckDB CTE ``rules`` over ``itemsets``: every split into two non-empty sides."""
    return f"""
splits AS (
  SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent,
         freq AS freq_ac
  FROM itemsets, range(1, (1 << len(items)) - 1) t(mask)
  WHERE len(items) >= 2),
rules AS MATERIALIZED (
  SELECT s.antecedent, s.consequent,
         s.freq_ac / (SELECT n FROM nb)::DOUBLE AS support,
         s.freq_ac / a.freq::DOUBLE AS confidence,
         s.freq_ac / a.freq::DOUBLE * (SELECT n FROM nb) / c.freq AS lift
  FROM splits s JOIN itemsets a ON a.items = s.antecedent
  JOIN itemsets c ON c.items = s.consequent
  WHERE s.freq_ac / a.freq::DOUBLE >= {min_confidence})"""


DESCRIPTION_INCIDENCE_SQL = ("SELECT DISTINCT invoice_no, description AS item FROM clean "
                             "WHERE description IS NOT NULL")

BUILD_BASKETS_SQL = f"""WITH {CLEAN_LINES_CTE}
SELECT invoice_no, list_sort(list(DISTINCT description)) AS items
FROM clean WHERE description IS NOT NULL GROUP BY invoice_no"""

BASKET_INCIDENCE_SQL = f"WITH {CLEAN_LINES_CTE} {DESCRIPTION_INCIDENCE_SQL}"

FREQUENT_ITEMSETS_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql(DESCRIPTION_INCIDENCE_SQL, MIN_SUPPORT)}
SELECT items, freq, support FROM itemsets"""

ASSOCIATION_RULES_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql(DESCRIPTION_INCIDENCE_SQL, MIN_SUPPORT)}, {rules_sql(MIN_CONFIDENCE)}
SELECT antecedent, consequent, support, confidence, lift FROM rules"""

TOP_RULES_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql(DESCRIPTION_INCIDENCE_SQL, MIN_SUPPORT)}, {rules_sql(MIN_CONFIDENCE)}
SELECT antecedent, consequent, support, confidence, lift FROM rules
ORDER BY confidence DESC, array_to_string(antecedent, ', '), array_to_string(consequent, ', ')
LIMIT 5"""

RULE_REPORT_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql(DESCRIPTION_INCIDENCE_SQL, MIN_SUPPORT)}, {rules_sql(MIN_CONFIDENCE)},
top AS (
  SELECT *, array_to_string(antecedent, ', ') AS a_text, array_to_string(consequent, ', ') AS c_text
  FROM rules ORDER BY confidence DESC, a_text, c_text LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, a_text, c_text) AS INTEGER) AS rule_no,
       CASE WHEN length(a_text) > 30 THEN left(a_text, 30) || '...' ELSE a_text END AS antecedent,
       CASE WHEN length(c_text) > 30 THEN left(c_text, 30) || '...' ELSE c_text END AS consequent,
       round_even(support * 1e6, 0) / 1e6 AS support,
       round_even(confidence * 1e4, 0) / 1e4 AS confidence,
       round_even(lift * 1e2, 0) / 1e2 AS lift
FROM top"""

TOP_ITEMSETS_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql(DESCRIPTION_INCIDENCE_SQL, MIN_SUPPORT)}
SELECT items, left(array_to_string(items, ', '), 20) || '...' AS label, support
FROM itemsets ORDER BY support DESC, array_to_string(items, ', ') LIMIT 10"""

STOCK_CODE_ITEMSETS_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql("SELECT DISTINCT invoice_no, stock_code AS item FROM clean WHERE description IS NOT NULL", MIN_SUPPORT)}
SELECT items, freq, support FROM itemsets"""

CATEGORY_CTE = apriori_sql("SELECT DISTINCT c.invoice_no, s.category AS item FROM clean c "
                           "JOIN stock_catalog s ON s.stock_code = c.stock_code WHERE c.description IS NOT NULL",
                           CATEGORY_MIN_SUPPORT, max_size=8)

CATEGORY_ITEMSETS_SQL = f"""WITH {CLEAN_LINES_CTE},
{CATEGORY_CTE}
SELECT items, freq, support FROM itemsets"""

RULE_LIFT_BY_CATEGORY_SQL = f"""WITH {CLEAN_LINES_CTE},
{CATEGORY_CTE}, {rules_sql(MIN_CONFIDENCE)}
SELECT antecedent, consequent, support, confidence, lift FROM rules"""

SIMILAR_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_CTE},
held AS (SELECT DISTINCT invoice_no, stock_code AS code FROM clean),
n AS (SELECT code, count(*) AS n FROM held GROUP BY code),
pairs AS (
  SELECT a.code, b.code AS other, count(*) AS n_both
  FROM held a JOIN held b ON a.invoice_no = b.invoice_no AND a.code <> b.code GROUP BY ALL),
scored AS (
  SELECT p.code, p.other, p.n_both / (a.n + b.n - p.n_both) AS similarity
  FROM pairs p JOIN n a ON a.code = p.code JOIN n b ON b.code = p.other)
SELECT code AS stock_code, row_number() OVER (PARTITION BY code ORDER BY similarity DESC, other) AS rank,
       other AS similar_code, similarity
FROM scored QUALIFY rank <= 10"""


def grouped_apriori_sql(incidence_sql: str, min_support: float,
                        max_size: int = SQL_MAX_ITEMSET_SIZE) -> str:
    """Like :func:`apriori_sql` for incidence rows ``inc(grp, invoice_no, item)``:
    itemsets counted and thresholded separately inside each ``grp``."""
    parts = [
        f"inc AS ({incidence_sql})",
        "nb AS (SELECT grp, count(DISTINCT invoice_no) AS n FROM inc GROUP BY grp)",
        f"mc AS (SELECT grp, n, ceil(n * {min_support}) AS c FROM nb)",
        "m1 AS (SELECT grp, invoice_no, [item] AS items FROM inc)",
        "f1 AS (SELECT grp, items, count(*) AS freq FROM m1 JOIN mc USING (grp) "
        "GROUP BY grp, items HAVING count(*) >= any_value(mc.c))",
        "i1 AS (SELECT inc.grp, inc.invoice_no, inc.item FROM inc "
        "JOIN f1 ON f1.grp = inc.grp AND f1.items[1] = inc.item)",
    ]
    for k in range(2, max_size + 1):
        parts.append(
            f"m{k} AS (SELECT m.grp, m.invoice_no, list_append(m.items, b.item) AS items "
            f"FROM m{k-1} m JOIN f{k-1} USING (grp, items) "
            f"JOIN i1 b ON b.grp = m.grp AND b.invoice_no = m.invoice_no AND b.item > m.items[{k-1}])")
        parts.append(
            f"f{k} AS MATERIALIZED (SELECT grp, items, count(*) AS freq FROM m{k} JOIN mc USING (grp) "
            f"GROUP BY grp, items HAVING count(*) >= any_value(mc.c))")
    union = " UNION ALL ".join(f"SELECT grp, items, freq FROM f{k}" for k in range(1, max_size + 1))
    parts.append(f"itemsets AS MATERIALIZED (SELECT grp, items, freq::BIGINT AS freq FROM ({union}))")
    parts.append("""splits AS (
  SELECT grp, list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS antecedent,
         list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 0) AS consequent,
         freq AS freq_ac
  FROM itemsets, range(1, (1 << len(items)) - 1) t(mask)
  WHERE len(items) >= 2)""")
    return ",\n".join(parts)


SEGMENT_BASKET_RULES_SQL = f"""WITH {SEGMENTS_CTE},
{grouped_apriori_sql("SELECT DISTINCT n.segment AS grp, c.invoice_no, c.description AS item "
                     "FROM clean c JOIN named n USING (customer_id) WHERE c.description IS NOT NULL",
                     MIN_SUPPORT)}
SELECT s.grp AS segment, s.antecedent, s.consequent,
       s.freq_ac / mc.n::DOUBLE AS support,
       s.freq_ac / a.freq::DOUBLE AS confidence,
       s.freq_ac / a.freq::DOUBLE * mc.n / c.freq AS lift
FROM splits s JOIN mc USING (grp)
JOIN itemsets a ON a.grp = s.grp AND a.items = s.antecedent
JOIN itemsets c ON c.grp = s.grp AND c.items = s.consequent
WHERE s.freq_ac / a.freq::DOUBLE >= {MIN_CONFIDENCE}"""

RULE_BASED_RECOMMENDATIONS_SQL = f"""WITH {CLEAN_LINES_CTE},
{apriori_sql(DESCRIPTION_INCIDENCE_SQL, MIN_SUPPORT)}, {rules_sql(MIN_CONFIDENCE)},
bought AS (
  SELECT v.customer_id, list(DISTINCT c.description) AS items
  FROM (SELECT DISTINCT customer_id, invoice_no FROM clean) v JOIN clean c USING (invoice_no)
  WHERE c.description IS NOT NULL GROUP BY v.customer_id),
single AS (SELECT antecedent, consequent[1] AS item, confidence, lift FROM rules WHERE len(consequent) = 1),
applied AS (
  SELECT b.customer_id, r.item, r.confidence, r.lift FROM single r JOIN bought b
    ON list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.item)),
best AS (
  SELECT customer_id, item, max({{'c': confidence, 'l': lift}}) AS s FROM applied GROUP BY customer_id, item),
ranked AS (
  SELECT customer_id, item, s.c AS score, s.l AS lift,
         row_number() OVER (PARTITION BY customer_id ORDER BY s.c DESC, s.l DESC, item) AS rnk
  FROM best)
SELECT customer_id, CAST(rnk AS INTEGER) AS rank, item, score, lift FROM ranked WHERE rnk <= 3"""

FOLLOW_UP_PURCHASES_SQL = f"""WITH {CLEAN_LINES_CTE},
firsts AS (
  SELECT customer_id, description AS item, min(invoice_ts) AS t FROM clean WHERE description IS NOT NULL GROUP BY ALL),
total AS (SELECT count(DISTINCT customer_id) AS n FROM firsts),
buyers AS (SELECT item, count(*) AS n FROM firsts GROUP BY item),
pairs AS (
  SELECT a.item, b.item AS next_item, count(*) AS n FROM firsts a JOIN firsts b ON a.customer_id = b.customer_id AND a.t < b.t
  GROUP BY ALL)
SELECT p.item, next_item, p.n AS n_customers, p.n / total.n AS support, p.n / x.n AS confidence,
       p.n / x.n * total.n / y.n AS lift
FROM pairs p, total, buyers x, buyers y
WHERE x.item = p.item AND y.item = next_item AND 100 * p.n >= total.n AND 10 * p.n >= x.n"""
