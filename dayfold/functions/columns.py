"""Column expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-5


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is exactly 0 (no error in ANSI mode)."""
    return F.try_divide(num, den)


def ratio_to_mean(num: Column, mean: Column) -> Column:
    """``num / (mean + 1e-5)``: a level or spread relative to a recent mean."""
    return F.try_divide(num, mean + F.lit(EPS))


def cyclical(value: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*value/period``."""
    angle = F.lit(2.0 * math.pi) * value.cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (also 0 for null)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def clip_at_zero(x: Column) -> Column:
    """``x`` floored at 0; null stays null (unlike ``greatest``)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def month_start(date_col: Column) -> Column:
    return F.trunc(date_col, "month")


def _unit_interval(*parts: Column) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of ``parts``."""
    h = F.xxhash64(*parts)
    top53 = F.shiftrightunsigned(h, 11).cast("double")
    return (top53 + F.lit(0.5)) / F.lit(float(2 ** 53))


def hashed_normal(seed: int, *parts: Column) -> Column:
    """A standard normal draw that depends only on ``seed`` and ``parts``.

    Two hash-derived uniforms go through the Box-Muller transform, so the
    draw for a given key and day is the same however the data is
    partitioned or ordered, and on every rerun.
    """
    u1 = _unit_interval(F.lit(seed), F.lit(1), *parts)
    u2 = _unit_interval(F.lit(seed), F.lit(2), *parts)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
