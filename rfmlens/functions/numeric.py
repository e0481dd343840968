"""Exact decimal arithmetic on Columns.

Reports round money, averages and shares half away from zero. Spark's decimal
division keeps only six places before a second rounding, and floating point
turns 64.005 into 64.00499..., so both would round some values the wrong way.
These helpers scale the operands to whole numbers and round with one integer
division, which is exact for every input and runs as plain JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), as bigint."""
    return F.call_function("div", num, den)


def unscaled(c: Column | str, scale: int) -> Column:
    """The whole number ``c * 10^scale`` as decimal(38,0); exact for values of that scale."""
    col = _as_col(c).cast(f"decimal(38,{scale})")
    if scale:
        col = col * F.lit(10**scale).cast(_INT)
    return col.cast(_INT)


def rounded_ratio(
    num: Column | str,
    den: Column | str,
    scale: int,
    num_scale: int = 0,
    den_scale: int = 0,
    factor: int = 1,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num_scale`` and ``den_scale`` are the number of decimal places the
    operands carry (0 for counts, 4 for money). The result is decimal(38, scale),
    and NULL when either operand is NULL or the denominator is 0.
    """
    n = unscaled(num, num_scale)
    d = unscaled(den, den_scale)
    # factor*num/den in units of 10^-scale = n * factor * 10^(scale + den_scale - num_scale) / d
    shift = scale + den_scale - num_scale
    top = n * F.lit(factor * 10 ** max(shift, 0)).cast(_INT)
    bottom = d * F.lit(10 ** max(-shift, 0)).cast(_INT)
    sign = F.signum(top) * F.signum(bottom)
    units = idiv(F.abs(top) * 2 + F.abs(bottom), F.abs(bottom) * 2)
    value = (units * sign.cast("bigint")).cast(_INT)
    if scale:
        value = value * F.lit(10**-scale).cast(f"decimal({scale + 1},{scale})")
    return F.when(bottom != 0, value.cast(f"decimal(38,{scale})"))


def percent(part: Column | str, whole: Column | str, scale: int = 1, part_scale: int = 0, whole_scale: int = 0) -> Column:
    """``100 * part / whole`` rounded half away from zero, NULL when ``whole`` is 0."""
    return rounded_ratio(part, whole, scale, part_scale, whole_scale, factor=100)


def half_up_mean(a: Column, b: Column) -> Column:
    """Mean of two non-negative integers with halves rounded up: (1, 2) gives 2."""
    return idiv(a + b + 1, F.lit(2))
