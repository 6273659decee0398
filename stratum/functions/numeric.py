"""Exact money arithmetic.

Money and distances arrive as doubles or text but mean two-place decimals. To
round means exactly (half away from zero on the exact quotient) the jobs sum
integer units (cents) and divide with integer arithmetic, then turn the result
into a double only at the end. This avoids both binary rounding of doubles and
the intermediate rounding of Spark's decimal average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_cents(col: Column | str, places: int = 2) -> Column:
    """A double holding a ``places``-place decimal as a whole number of units."""
    return F.round(_c(col) * F.lit(10**places)).cast("long")


def to_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Text or number to DECIMAL(precision, scale); unreadable values give NULL."""
    return _c(col).try_cast(f"decimal({precision},{scale})")


def half_up_ratio(num: Column, den: Column) -> Column:
    """round(num / den) to a whole number, half away from zero, in integer arithmetic.

    NULL when ``den`` is NULL or zero.
    """
    q = (F.abs(num) * 2 + F.abs(den)).cast("long")
    sign = (F.signum(num) * F.signum(den)).cast("long")
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("long")).otherwise(sign * int_div(q, F.abs(den) * 2))


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative whole numbers (``a div b``)."""
    whole = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (whole / b.cast("decimal(38,0)")).cast("long")


def mean_half_up(unit_sum: Column, count: Column, unit_places: int, places: int) -> Column:
    """Mean of values held as integer units at ``unit_places``, rounded half away
    from zero to ``places`` places, as a DOUBLE. NULL when ``count`` is 0."""
    up = 10 ** max(places - unit_places, 0)
    down = 10 ** max(unit_places - places, 0)
    num = unit_sum.cast("long") * F.lit(up)
    den = count.cast("long") * F.lit(down)
    return units_to_double(half_up_ratio(num, den), places)


def units_to_double(units: Column, places: int) -> Column:
    """Integer units back to a double: units / 10**places."""
    return units.cast("double") / F.lit(float(10**places))
