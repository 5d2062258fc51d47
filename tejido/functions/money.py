"""Money expressions for the sales star.

Money is ``cantidad * precio`` when both are non-null and null otherwise; SQL
``sum`` then ignores the nulls and is null when every term is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tejido.functions.columns import as_col
from pyspark.sql.types import DecimalType

# Decimal used to carry a double price exactly as its shortest decimal text.
PRICE_DECIMAL = DecimalType(37, 19)
MONEY_DECIMAL = DecimalType(38, 2)


def money(quantity: Column | str = "cantidad", price: Column | str = "precio") -> Column:
    """Amount of one sale line as a double; null if either factor is null."""
    return as_col(quantity) * as_col(price)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Fractional division that is null, never an error, when the divisor is 0 or null."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(as_col(c), places)


def shortest_decimal(price: Column | str) -> Column:
    """The decimal value of a double's shortest round-trip text.

    A double whose shortest text has at most 15 significant digits is exactly
    its 15-digit rendering (the 15-digit grid is far coarser than a double's
    spacing), so that rendering is used whenever it converts back to the same
    double; the same goes for 16 digits, and other values have 17, which the JVM's
    decimal text of the double gives.
    """
    p = as_col(price)
    by_digits = [F.format_string(f"%.{n}g", p).try_cast(PRICE_DECIMAL) for n in (15, 16)]
    return F.coalesce(*(F.when(d.cast("double") == p, d) for d in by_digits), p.try_cast(PRICE_DECIMAL))


def exact_money(quantity: Column | str, exact_price: Column | str) -> Column:
    """Amount rounded to cents, computed exactly in decimal.

    ``exact_price`` is a decimal as ``shortest_decimal`` gives it, so
    ``3 * 100.005`` is ``300.015`` and rounds to ``300.02``; halves go away from
    zero. Whole cents and the rest of the price are multiplied apart: each
    product then fits a decimal without losing digits, and only the rest's
    product is rounded.
    """
    q, p = as_col(quantity).cast(DecimalType(19, 0)), as_col(exact_price)
    cents = F.when(p < 0, F.ceil(p * 100)).otherwise(F.floor(p * 100)).cast(DecimalType(18, 0))
    rest = (p * 100 - cents).cast(DecimalType(18, 17))
    return ((q * cents + F.round(q * rest, 0)).cast(DecimalType(38, 0)) * F.lit("0.01").cast(DecimalType(3, 2))).cast(MONEY_DECIMAL)
