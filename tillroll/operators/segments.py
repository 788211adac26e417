"""Customer segmentation: standardized RFM, k-means, naming and campaigns.

Only k-row tables (one row per cluster) and the fitted centres ever reach the
driver.  Per-customer work is narrow: standardization uses global mean and
deviation as scalar subqueries, and assignment to the nearest centre is a
projection with no shuffle.  Cluster-level tables have at most k rows, which
is the proven bound that lets them be broadcast into per-customer joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.scalars import round_even, whole_days
from tillroll.operators.features import at_deliveries
from tillroll.operators.kmeans import fit_starts
from tillroll.session import cut_lineage

RFM = ("recency", "frequency", "monetary")
Z_COLS = tuple(f"{c}_z" for c in RFM)

# Business names of the segments.
HIGH_VALUE = "high_value_active"
MID_VALUE = "mid_value_potential"
CHURN_RISK = "high_churn_risk"
SEGMENT_NAMES = (HIGH_VALUE, MID_VALUE, CHURN_RISK)


def standardize(df: DataFrame, cols: Sequence[str] = RFM, suffix: str = "_z") -> DataFrame:
    """Add ``<col>_z = (x - mean) / population deviation`` for each column,
    0 when the deviation is 0.  Mean and deviation are over all rows."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    out = df
    for c in cols:
        mean = stats.select(f"m_{c}").scalar()
        sd = stats.select(f"s_{c}").scalar()
        z = F.when(sd == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - mean) / sd)
        out = out.withColumn(f"{c}{suffix}", z)
    return out


def nearest_centre(centres: Sequence[Sequence[float]], cols: Sequence[str] = Z_COLS) -> Column:
    """Index of the nearest centre by Euclidean distance; ties go to the lower index."""
    candidates = []
    for i, centre in enumerate(centres):
        d2 = None
        for c, v in zip(cols, centre):
            term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
            d2 = term if d2 is None else d2 + term
        candidates.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*candidates)).getField("cluster").cast("int")


def assign_segments(scaled: DataFrame, centres: Sequence[Sequence[float]],
                    cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Add ``cluster``: the nearest of the given centres (a projection, no shuffle)."""
    return scaled.withColumn("cluster", nearest_centre(centres, cols))


def cluster_means(assigned: DataFrame, cols: Sequence[str] = Z_COLS) -> dict[int, list[float]]:
    """Mean point of each non-empty cluster; a k-row result brought to the driver."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return {r["cluster"]: [float(r[c]) for c in cols] for r in rows}


def stable_centres(scaled: DataFrame, centres: Sequence[Sequence[float]],
                   cols: Sequence[str] = Z_COLS) -> list[list[float]]:
    """Lloyd steps until no customer changes cluster.

    Each customer is then nearest to its own cluster's mean, which is the
    property a segmentation promises.  An empty cluster keeps its centre.  Every
    step that moves a customer lowers the total distance, so the steps end;
    sums that differ in their last bits between runs cannot keep them going.
    """
    current = [list(map(float, c)) for c in centres]
    while True:
        means = cluster_means(assign_segments(scaled, current, cols), cols)
        updated = [means.get(i, current[i]) for i in range(len(current))]
        moved = nearest_centre(current, cols) != nearest_centre(updated, cols)
        current = updated
        if scaled.filter(moved).isEmpty():
            return current


def kmeans_fit(scaled: DataFrame, k: int = 3, seed: int = 42, restarts: int = 10,
               max_iter: int = 300, cols: Sequence[str] = Z_COLS) -> tuple[list[list[float]], float]:
    """Euclidean k-means from ``restarts`` starts, keeping the one with the least total squared distance.

    Returns the kept centres, refined to a stable assignment, and their cost.
    """
    centres, cost = fit_starts(scaled, cols, k, restarts, seed, max_iter)
    return stable_centres(scaled, centres, cols), cost


def fill_clusters(scaled: DataFrame, centres: Sequence[Sequence[float]],
                  cols: Sequence[str] = Z_COLS) -> list[list[float]]:
    """Stable centres of which none is without customers, if there are as many distinct points.

    An empty cluster starts again at the customer farthest from its centre, which
    lowers the total distance.
    """
    centres = [list(c) for c in centres]
    while True:
        held = {r["cluster"] for r in assign_segments(scaled, centres, cols).select("cluster").distinct().collect()}
        empty = [i for i in range(len(centres)) if i not in held]
        if not empty:
            return centres
        far = scaled.select(squared_distance(centres, nearest_centre(centres, cols), cols).alias("d2"), *cols)
        farthest = far.agg(F.max(F.struct("d2", *cols)).alias("far")).first()["far"]
        if farthest is None or farthest["d2"] == 0:
            return centres
        centres[empty[0]] = [farthest[c] for c in cols]
        centres = stable_centres(scaled, centres, cols)


def squared_distance(centres: Sequence[Sequence[float]], cluster: Column, cols: Sequence[str] = Z_COLS) -> Column:
    """Squared distance to the centre whose index is ``cluster``."""
    places = [F.get(F.array(*[F.lit(float(centre[i])) for centre in centres]), cluster) for i in range(len(cols))]
    return sum(((F.col(c) - place) * (F.col(c) - place) for c, place in zip(cols, places)), F.lit(0.0))


def silhouettes(assigned: DataFrame, cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Add ``silhouette``: how much nearer a customer is to its own cluster than to the next one.

    Both are mean squared distances to the customers of a cluster.  These follow from
    the cluster's mean and spread, so no two customers have to meet.  It is 0 for a
    customer alone in its cluster or without another cluster.
    """
    rows = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols],
        sum((F.var_pop(c) for c in cols), F.lit(0.0)).alias("spread")).collect()
    own, others = F.lit(None).cast("double"), []
    for row in rows:
        from_mean = sum(((F.col(c) - F.lit(row[c])) * (F.col(c) - F.lit(row[c])) for c in cols), F.lit(0.0))
        mean_distance = from_mean + F.lit(row["spread"])
        inside = F.col("cluster") == row["cluster"]
        own = F.when(inside, mean_distance * row["n"] / (row["n"] - 1) if row["n"] > 1 else F.lit(None)).otherwise(own)
        others.append(F.when(~inside, mean_distance))
    nearest = F.array_min(F.array(*others))
    larger = F.greatest(own, nearest)
    value = F.when(own.isNotNull() & nearest.isNotNull() & (larger > 0), (nearest - own) / larger).otherwise(0.0)
    return assigned.withColumn("silhouette", value)


def kmeans_segments(scaled: DataFrame, k: int = 3, seed: int = 42, restarts: int = 10,
                    max_iter: int = 300) -> DataFrame:
    """Fit k-means on the z-scores and add each customer's ``cluster``.

    The input is materialized first: every restart and refinement step reads it.
    """
    scaled = cut_lineage(scaled)
    centres, _ = kmeans_fit(scaled, k, seed, restarts, max_iter)
    return assign_segments(scaled, centres)


def segment_profile(assigned: DataFrame, cols: Sequence[str] = Z_COLS) -> DataFrame:
    """Mean of each z-score per non-empty cluster."""
    return assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols])


def name_segments(assigned: DataFrame, *by: str) -> DataFrame:
    """Business name per non-empty cluster, from mean raw recency and monetary.

    With columns named in ``by``, the clusters of each of their values are named apart.

    The highest mean monetary is high value; of the rest, the highest mean
    recency is churn risk; the others are mid value.  Ties go to the lower id.
    The ranking runs over the k-row cluster table.
    """
    means = assigned.groupBy(*by, "cluster").agg(F.avg("monetary").alias("mean_monetary"),
                                           F.avg("recency").alias("mean_recency"))
    by_value = Window.partitionBy(*by).orderBy(F.desc("mean_monetary"), F.asc("cluster"))
    ranked = means.withColumn("value_rank", F.row_number().over(by_value))
    rest = Window.partitionBy(*by, F.col("value_rank") == 1).orderBy(F.desc("mean_recency"), F.asc("cluster"))
    ranked = ranked.withColumn("recency_rank", F.row_number().over(rest))
    segment = (F.when(F.col("value_rank") == 1, F.lit(HIGH_VALUE))
                .when(F.col("recency_rank") == 1, F.lit(CHURN_RISK))
                .otherwise(F.lit(MID_VALUE)))
    return ranked.select(*by, F.col("cluster").cast("int").alias("cluster"), segment.alias("segment"))


def name_segments_by_id(assigned: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Name each non-empty cluster by its place in ``names``, null beyond their end.

    For centres whose meaning is fixed, as when a saved model is applied again.
    After a new fit the ids are arbitrary; :func:`name_segments` goes by the means.
    """
    listed = F.array(*map(F.lit, names))
    return assigned.select("cluster").distinct().select(
        F.col("cluster").cast("int").alias("cluster"), F.get(listed, F.col("cluster")).alias("segment"))


def attach_segment_names(assigned: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``segment`` to each customer by cluster id (names has k rows)."""
    return assigned.join(F.broadcast(names), "cluster")


def scaled_by(stats: str = "stats", suffix: str = "_z", **figures: Column) -> dict[str, Column]:
    """Standardized columns by the means and deviations in the struct ``stats``.

    ``figures`` may give another value for a column of recency, frequency and monetary.
    """
    value = lambda c: figures.get(c, F.col(c)).cast("double")
    return {f"{c}{suffix}": F.when(F.col(f"{stats}.{c}.sd") == 0, F.lit(0.0))
            .otherwise((value(c) - F.col(f"{stats}.{c}.mean")) / F.col(f"{stats}.{c}.sd")) for c in RFM}


def stats_at_dates(rows: DataFrame, date: str) -> DataFrame:
    """Mean and deviation of recency, frequency and monetary over the customers of each date, as the struct ``stats``."""
    return rows.groupBy(date).agg(F.struct(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c)
                                             for c in RFM]).alias("stats"))


def segments_at_dates(rows: DataFrame, date: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``segment`` to customers as known on several dates, each date taken by itself.

    Figures are standardized and clusters named over the customers of one date.
    ``rows`` is read three times: pass a materialized table.  There is one broadcast
    row for each date, and one for each date and cluster.
    """
    scaled = rows.join(F.broadcast(stats_at_dates(rows, date)), date).withColumns(scaled_by())
    assigned = assign_segments(scaled, centres)
    named = assigned.join(F.broadcast(name_segments(assigned, date)), [date, "cluster"])
    return named.select(*rows.columns, "segment")


def segment_changes(spans: DataFrame, deliveries: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """The deliveries after which a customer's segment differs from the one before, and the customer's first.

    Segments are those of :func:`segments_at_dates`.  The rows of all customers and
    deliveries are made anew for each of three passes and never stored: within a span a
    customer's figures stay the same, so a row can tell by itself what the segment was
    after the delivery before.  Only changes and the first rows of spans are put in order.
    """
    stats = cut_lineage(stats_at_dates(at_deliveries(spans, deliveries), "delivery"))  # a row for each delivery
    known = deliveries.join(stats, "delivery")
    assigned = assign_segments(at_deliveries(spans, known).withColumns(scaled_by()), centres)
    names = cut_lineage(name_segments(assigned, "delivery")).groupBy("delivery").agg(
        F.map_from_entries(F.collect_list(F.struct("cluster", "segment"))).alias("names"))
    before = lambda c: F.lag(c).over(Window.orderBy("delivery")).alias(f"{c}_before")
    rules = cut_lineage(known.join(names, "delivery").select("*", *map(before, ("reference_ts", "stats", "names"))))

    rows = at_deliveries(spans, rules)
    recency_before = whole_days("last_ts", "reference_ts_before")
    rows = rows.withColumns(scaled_by() | scaled_by("stats_before", "_z_before", recency=recency_before))
    now = F.get(F.array(*[F.col("names")[i] for i in range(len(centres))]), nearest_centre(centres))
    earlier = F.get(F.array(*[F.col("names_before")[i] for i in range(len(centres))]),
                    nearest_centre(centres, [f"{c}_before" for c in Z_COLS]))
    found = (rows.withColumns({"segment": now, "earlier": earlier})
             .filter((F.col("delivery") == F.col("since")) | (F.col("segment") != F.col("earlier"))))
    in_order = Window.partitionBy("customer_id").orderBy("delivery")
    return (found.select("customer_id", "delivery", "delivered_on", "segment")
            .withColumn("earlier", F.lag("segment").over(in_order))
            .filter(~F.col("segment").eqNullSafe(F.col("earlier"))).drop("earlier"))


def segment_summary(named: DataFrame) -> DataFrame:
    """Size and mean raw recency, frequency and spend per segment, rounded to
    1, 1 and 2 places (half to even)."""
    return (named.groupBy("cluster", "segment")
                 .agg(F.count(F.lit(1)).alias("n_customers"),
                      round_even(F.avg("recency"), 1).alias("avg_recency"),
                      round_even(F.avg("frequency"), 1).alias("avg_frequency"),
                      round_even(F.avg("monetary"), 2).alias("avg_monetary")))


def segment_members(assigned: DataFrame, cluster: int = 0) -> DataFrame:
    """RFM of the customers in one cluster, the points of a 3-D scatter."""
    return (assigned.filter(F.col("cluster") == cluster)
                    .select("customer_id", "recency", "frequency", "monetary"))


def choose_campaign(segments: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``campaign`` per segment row: the lowest ``rule_no`` whose
    ``name_pattern`` occurs in the segment name (case-sensitive); else the
    lowest rule with a null pattern; else null.

    ``segments`` has one row per cluster (at most k), so it is the broadcast
    side of the pattern join against the rule table.
    """
    seg = segments.select("cluster", "segment")
    cond = (F.col("r.name_pattern").isNull()
            | (F.instr(F.col("s.segment"), F.col("r.name_pattern")) > 0))
    matches = (F.broadcast(seg.alias("s")).join(rules.alias("r"), cond, "inner")
               .select("s.cluster",
                       F.struct(F.col("r.name_pattern").isNull().alias("fallback"),
                                F.col("r.rule_no").alias("rule_no"),
                                F.col("r.campaign").alias("campaign")).alias("pick")))
    best = matches.groupBy("cluster").agg(F.min("pick").getField("campaign").alias("campaign"))
    return segments.join(F.broadcast(best), "cluster", "left")


def segment_strategies(stats: DataFrame, rules: DataFrame) -> DataFrame:
    """Campaign per segment, carrying the segment's repurchase rate."""
    chosen = choose_campaign(stats.select("cluster", "segment", "repurchase_rate"), rules)
    return chosen.select("cluster", "segment", "repurchase_rate",
                         F.col("campaign").alias("strategy"))


def customer_campaigns(named: DataFrame, rules: DataFrame) -> DataFrame:
    """Each customer's cluster, segment and campaign.

    The campaign is chosen once per segment (k rows) and joined back to the
    customers by cluster.
    """
    per_segment = choose_campaign(named.select("cluster", "segment").distinct(), rules)
    return (named.select("customer_id", "cluster")
                 .join(F.broadcast(per_segment), "cluster")
                 .select("customer_id", "cluster", "segment", "campaign"))


def one_hot_segments(named: DataFrame, names: Sequence[str] = SEGMENT_NAMES,
                     baseline: str = MID_VALUE, col: str = "segment") -> DataFrame:
    """Add one 0/1 column per segment name except ``baseline``.

    The columns come from the known vocabulary, not from the data, so each
    exists even when no customer has that segment.
    """
    out = named
    for name in names:
        if name != baseline:
            out = out.withColumn(f"{col}_{name}", (F.col(col) == F.lit(name)).cast("int"))
    return out
