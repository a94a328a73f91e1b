"""Rounding and exact-ratio helpers.

Two rounding rules appear in the shop's reports: half away from zero (SQL's
ROUND) and half to even (the rule of the analysis scripts). On doubles,
half-to-even rounding scales, takes the nearest integer with ties to even,
and scales back, so 1.015 rounds the way the binary value says. Ratios of
counts and decimal sums are rounded exactly in integer arithmetic, so a tie
in the true ratio is treated as a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIDE_INT = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, places: int) -> Column:
    """Round a double to `places` decimals, ties to even, on its binary value."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_exact(c: Column | str, places: int, mode: str = "even") -> Column:
    """Round an exact decimal to `places` and return it as a double."""
    x = _col(c)
    r = F.bround(x, places) if mode == "even" else F.round(x, places)
    return r.cast("double")


def ratio_round(num: Column | str, den: Column | str, places: int, mode: str = "even") -> Column:
    """Exact value of num / den rounded to `places` decimals, as a double.

    num and den are whole numbers (integers or integral decimals) and den > 0.
    mode is "even" (ties to even) or "up" (ties away from zero). NULL when den
    is zero or NULL.
    """
    n = _col(num).cast(WIDE_INT)
    d = _col(den).cast(WIDE_INT)
    sign = F.when(n < 0, F.lit(-1)).otherwise(F.lit(1))
    scaled = F.abs(n) * F.lit(10**places).cast(WIDE_INT)
    rem = F.pmod(scaled, d)
    q = ((scaled - rem) / d).cast(WIDE_INT)
    twice = rem * F.lit(2).cast(WIDE_INT)
    if mode == "even":
        bump = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2).cast(WIDE_INT)) == 1))
    else:
        bump = twice >= d
    rounded = q + F.when(bump, F.lit(1)).otherwise(F.lit(0)).cast(WIDE_INT)
    value = (rounded.cast("double") / F.lit(float(10**places))) * sign
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(value)


def decimal_units(c: Column | str, scale: int) -> Column:
    """A decimal of the given scale as its whole number of smallest units."""
    return (_col(c) * F.lit(10**scale)).cast(WIDE_INT)


def exact_mean(sum_col: Column | str, count_col: Column | str, scale: int, places: int, mode: str = "even") -> Column:
    """Mean of decimals from their exact sum (of the given scale) and count, rounded exactly."""
    units = decimal_units(sum_col, scale)
    den = _col(count_col).cast(WIDE_INT) * F.lit(10**scale).cast(WIDE_INT)
    return ratio_round(units, den, places, mode)
