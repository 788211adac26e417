"""Cleaning of raw invoice lines.

A line is clean when it names a customer, has a strictly positive quantity and
unit price, and carries a parseable invoice time.  Repeated lines, re-sent
invoices and extra columns all survive: cleaning filters and derives, it never
de-duplicates, trims or re-cases text.  Every operator here is a narrow
filter/project, so the whole cleaning step runs inside the scan's stage with
no shuffle, and Catalyst pushes the null and sign tests into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.timeparse import parse_invoice_time

REJECT_REASONS = ("missing_customer", "not_positive", "bad_time")


def drop_missing(df: DataFrame, cols: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Keep rows where every column in ``cols`` is not null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def positive_condition(cols: Sequence[str] = ("quantity", "unit_price")) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) > 0)
    return cond


def keep_positive(df: DataFrame, cols: Sequence[str] = ("quantity", "unit_price")) -> DataFrame:
    """Keep rows where every column in ``cols`` is strictly above zero.

    Returns and write-offs are dropped by sign, not netted against the sale.
    """
    return df.filter(positive_condition(cols))


def _replace_column(df: DataFrame, old: str, new: str, value: Column) -> DataFrame:
    """Put ``value`` named ``new`` where column ``old`` stood, dropping ``old``."""
    cols = [value.alias(new) if c == old else F.col(c) for c in df.columns]
    return df.select(*cols)


def parse_timestamps(df: DataFrame, src: str = "invoice_date", dst: str = "invoice_ts",
                     keep_source: bool = True) -> DataFrame:
    """Add ``dst``, the parsed wall-clock time of ``src`` (null when unparseable)."""
    if keep_source:
        return df.withColumn(dst, parse_invoice_time(src))
    return _replace_column(df, src, dst, parse_invoice_time(src))


def line_amount(df: DataFrame, out: str = "total_amount") -> DataFrame:
    """Add the exact decimal line amount, quantity times unit price."""
    return df.withColumn(out, F.col("quantity") * F.col("unit_price"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean invoice lines: ``invoice_ts`` replaces ``invoice_date`` and
    ``total_amount`` is added; other columns pass through unchanged."""
    lines = parse_timestamps(raw, keep_source=False)
    lines = lines.filter(F.col("customer_id").isNotNull()
                         & positive_condition()
                         & F.col("invoice_ts").isNotNull())
    return line_amount(lines)


def reject_reason(raw_time: Column | None = None) -> Column:
    """The first cleaning test a raw line fails, or null for a clean line."""
    ts = parse_invoice_time("invoice_date") if raw_time is None else raw_time
    return (F.when(F.col("customer_id").isNull(), F.lit("missing_customer"))
             .when(~F.coalesce(positive_condition(), F.lit(False)), F.lit("not_positive"))
             .when(ts.isNull(), F.lit("bad_time")))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line the cleaning drops, with the first rule it fails."""
    return (raw.withColumn("reason", reject_reason())
               .filter(F.col("reason").isNotNull()))


def cleaning_summary(raw: DataFrame) -> DataFrame:
    """Row counts per cleaning stage: input, each drop reason, and clean.

    One pass with conditional counts, then a fixed five-row unpivot, so every
    stage appears even with zero rows.
    """
    reason = reject_reason()
    counts = raw.select(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("input"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
        F.count_if(F.col("reason").isNull()).alias("clean"),
    )
    stages = ["input", *REJECT_REASONS, "clean"]
    stack = "stack({n}, {pairs}) as (stage, n_rows)".format(
        n=len(stages), pairs=", ".join(f"'{s}', `{s}`" for s in stages))
    return counts.selectExpr(stack).select(F.col("stage"), F.col("n_rows").cast("bigint"))
