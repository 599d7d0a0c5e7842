"""Exact money arithmetic helpers.

Ratios are rounded once, from the exact remainder of the division; a zero base
gives null instead of an error under ANSI mode.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopwright.functions.text import _col


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``; null when ``den`` is zero or null."""
    return F.try_divide(_col(num), _col(den))


def rounded_ratio(num: Column | str, den: Column | str, places: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded once, half away from zero; null when ``den`` is zero or null.

    A decimal quotient keeps six digits only, and rounding it again would move
    values near a tie. So the quotient is taken as whole units of the last
    place, and the exact remainder decides. ``num`` and ``den`` have at most 19
    digits before the point and 11 after it.
    """
    exact = DecimalType(30, 11)
    top = _col(num).cast(exact) * F.lit(factor * 10**places)
    base = F.when(_col(den) != 0, _col(den).cast(exact))
    rest = top % base
    units = ((top - rest) / base).cast(DecimalType(30, 0))
    away = F.when(F.abs(rest) * 2 >= F.abs(base), F.signum(top) * F.signum(base)).otherwise(0)
    return ((units + away.cast(DecimalType(1, 0))) * F.lit(Decimal(1).scaleb(-places))).cast(DecimalType(38, places))


def pct(num: Column | str, den: Column | str, places: int) -> Column:
    """``100 * num / den`` rounded half away from zero; null for a zero base."""
    return rounded_ratio(num, den, places, 100)


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero and type as ``decimal(38, places)``."""
    return F.round(_col(c), places).cast(DecimalType(38, places))
