"""Exact decimal rounding of integer quotients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_quotient_half_up(num: Column, den: Column, digits: int = 2) -> Column:
    """num / den rounded half up to ``digits`` decimals, computed exactly in
    integer arithmetic and returned as a double. NULL when den is 0 or NULL.

    Floating division followed by ``round`` can land on the wrong side of a
    half; ``floor((2 * 10^d * num + den) / (2 * den))`` cannot. Inputs must be
    non-negative integers (counts).
    """
    scale = 10 ** digits
    n = num.cast("bigint")
    d = den.cast("bigint")
    # Integer division on exact longs: (a - a mod b) / b is an exact integer.
    a = n * F.lit(2 * scale) + d
    b = d * F.lit(2)
    q = (a - F.pmod(a, b)) / b
    return F.when(d > 0, q.cast("bigint") / F.lit(float(scale)))
