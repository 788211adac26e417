"""Small column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down.

    Unlike ``datediff``, which counts calendar-date changes, 23 hours across
    midnight is 0 days here.
    """
    return F.timestamp_diff("DAY", _col(start), _col(end))


def round_even(x: Column | str, digits: int) -> Column:
    """Round half to even on the binary value: ``rint(x * 10^d) / 10^d``.

    ``round`` and ``bround`` work on the decimal expansion and round 1.015 up;
    the scaled binary value of 1.015 lies just below 101.5 and rounds down.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def hour_between(ts: Column | str, start_hour: int, end_hour: int) -> Column:
    """True when the wall-clock hour of ``ts`` is in ``[start_hour, end_hour)``."""
    h = F.hour(_col(ts))
    return (h >= start_hour) & (h < end_hour)


def joined_items(items: Column | str, sep: str = ", ") -> Column:
    """Items in code-point order joined into one display text."""
    return F.array_join(F.array_sort(_col(items)), sep)


def shortened(text: Column | str, width: int, always_ellipsis: bool = False) -> Column:
    """Cut ``text`` to ``width`` characters followed by ``...``.

    By default the cut and the ellipsis apply only to longer texts; with
    ``always_ellipsis`` the ellipsis is added to every text.
    """
    text = _col(text)
    cut = F.concat(F.substring(text, 1, width), F.lit("..."))
    if always_ellipsis:
        return cut
    return F.when(F.length(text) > width, cut).otherwise(text)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double, dividing by 1 when the denominator is 0."""
    d = _col(denominator)
    return _col(numerator).cast("double") / F.when(d == 0, F.lit(1)).otherwise(d).cast("double")
