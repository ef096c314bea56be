"""Numeric helpers: text to numbers, rounding and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_decimal(col: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Decimal text to a decimal; empty or non-numeric text gives NULL."""
    return F.trim(_col(col)).try_cast(f"decimal({precision},{scale})")


def to_double(col: Column | str) -> Column:
    """Numeric text to a double; anything else gives NULL."""
    return F.trim(_col(col)).try_cast("double")


def amount_or_zero(col: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """Decimal amount where NULL, empty or non-numeric text counts as 0."""
    return F.coalesce(to_decimal(col, precision, scale), F.lit(0).cast(f"decimal({precision},{scale})"))


def round_to(col: Column | str, digits: int, mode: str = "half_even") -> Column:
    """Round a double by scaling to a whole number, rounding, and scaling back.

    ``mode`` is 'half_even' (nearest, ties to even) or 'half_up' (ties away
    from zero).  Scaling first keeps both modes consistent with how other SQL
    engines round the same doubles.
    """
    c = _col(col).cast("double")
    scale = float(10 ** digits)
    if mode == "half_even":
        r = F.bround(c * scale, 0)
    elif mode == "half_up":
        r = F.round(c * scale, 0)
    else:
        raise ValueError(f"unknown rounding mode: {mode!r}")
    return r / scale


def safe_ratio(num: Column | str, den: Column | str, scale: float = 1.0, digits: int = 2,
               mode: str = "half_even") -> Column:
    """scale * num / den rounded to ``digits``; 0.0 when den is 0 or NULL.

    The scale and the rounding factor are applied before the one division, so
    a ratio of integers that is exactly a tie stays an exact tie.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    factor = float(10 ** digits)
    raw = n * F.lit(scale * factor) / d
    r = F.bround(raw, 0) if mode == "half_even" else F.round(raw, 0)
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(r / factor)


def pct(num: Column | str, den: Column | str, digits: int = 1, mode: str = "half_even") -> Column:
    """Percentage 100 * num / den, rounded; 0.0 on a zero denominator."""
    return safe_ratio(num, den, 100.0, digits, mode)
