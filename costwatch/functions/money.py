"""Exact money arithmetic on decimal columns.

Spark decimals stop at 38 digits and give up scale to fit, and a float
literal silently turns an expression into a double. These helpers keep
every step exact and round exactly once, half away from zero.

* ``cr(x)`` is rupees shown in crore: ``x / 10^7`` rounded to 2 places.
* ``pct(n, d, k)`` is ``100 * n / d`` rounded to ``k`` places, NULL when ``d``
  is 0 or NULL.
* Ratio tests compare ``n / d`` with a threshold by cross-multiplying,
  flipping the comparison for a negative ``d``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Working type for sums of money: 28 integer digits, room for an exact
# product with 10^-7 or a scaled divisor without Spark trimming the scale.
WORK = T.DecimalType(30, 2)
CRORE_FACTOR = Decimal("0.0000001")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: Column | str) -> Column:
    """``coalesce(c, 0)`` in the money working type."""
    return F.coalesce(_col(c).cast(WORK), F.lit(Decimal("0.00")).cast(WORK))


def cr(c: Column | str, places: int = 2) -> Column:
    """Rupees to crore, rounded half away from zero to ``places``.

    The product with 10^-7 is exact in ``decimal(38, 9)``, so rounding
    happens once; dividing a ``decimal(38, 2)`` by 10^7 would round twice.
    """
    return F.round(_col(c).cast(WORK) * F.lit(CRORE_FACTOR), places)


def cr4(c: Column | str) -> Column:
    return cr(c, 4)


def pct(n: Column | str, d: Column | str, places: int = 2) -> Column:
    """``100 * n / d`` rounded half away from zero to ``places``; NULL if ``d`` is 0.

    Spark rounds a decimal quotient once, half up, at the result scale, and
    with a 38-digit numerator that scale is exactly 6. Scaling the divisor
    by ``10^(6 - places)`` moves that single rounding to the wanted place,
    so no second rounding can carry a ...4999 up.
    """
    if not 0 <= places <= 6:
        raise ValueError("places must be between 0 and 6")
    num = (_col(n).cast(WORK) * F.lit(100)).cast(T.DecimalType(38, 2))
    den = _col(d).cast(WORK)
    shift = Decimal(10) ** (6 - places)
    scaled = num / F.nullif(den * F.lit(shift), F.lit(0))
    return (scaled * F.lit(shift)).cast(T.DecimalType(38, places))


def ratio_cmp(n: Column | str, d: Column | str, op: str, threshold: Decimal) -> Column:
    """Exact test of ``n / d <op> threshold`` without dividing.

    NULL when ``d`` is 0 or either side is NULL. ``op`` is one of
    ``>``, ``>=``, ``<``, ``<=``.
    """
    n, d = _col(n), _col(d)
    t = d * F.lit(threshold)
    ops = {
        ">": (lambda a, b: a > b, lambda a, b: a < b),
        ">=": (lambda a, b: a >= b, lambda a, b: a <= b),
        "<": (lambda a, b: a < b, lambda a, b: a > b),
        "<=": (lambda a, b: a <= b, lambda a, b: a >= b),
    }
    pos, neg = ops[op]
    return F.when(d > 0, pos(n, t)).when(d < 0, neg(n, t))


def pct_at_most(n: Column | str, d: Column | str, limit: Decimal) -> Column:
    """Exact test of ``100 * n / d <= limit``; NULL when ``d`` is 0 or NULL."""
    return ratio_cmp(n, d, "<=", Decimal(limit) / Decimal(100))


def to_money_sum(c: Column) -> Column:
    """Cast an aggregate to the ``decimal(38, 2)`` reported for sums."""
    return c.cast(T.DecimalType(38, 2))
