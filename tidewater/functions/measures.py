"""Repair of sales amounts and unit prices.

Both rules read the *input* values of the line, never each other's output, so
they must be evaluated in one projection. Arithmetic is done in 64 bits and
narrowed back with ``try_cast`` so that an extreme value gives NULL instead of
failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repair_amount(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Line amount: recomputed as ``abs(price) * quantity`` when the given one is
    NULL, not positive or inconsistent with quantity and price; else kept."""
    s = _col(sales).cast("long")
    q = _col(quantity).cast("long")
    p = F.abs(_col(price).cast("long"))
    expected = q * p
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s).try_cast("int")


def repair_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price: when NULL or not positive, the input amount divided by the
    quantity, truncated toward zero (NULL for a zero or NULL quantity)."""
    s = _col(sales).cast("long")
    q = _col(quantity).cast("long")
    p = _col(price)
    derived = F.when(q != 0, truncated_div(s, q))
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p.cast("long")).try_cast("int")


def truncated_div(a: Column, b: Column) -> Column:
    """Integer division of two 32-bit-range values, truncating toward zero.

    ``a - a % b`` is an exact multiple of ``b`` (``%`` keeps the sign of the
    dividend), so the quotient is exact for every value that fits in an int.
    """
    return ((a - a % b) / b).cast("long")
