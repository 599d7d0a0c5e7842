"""Text to exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopwright.functions.text import _col, strip_ws

# Numbers as most feeds write them, with nothing to trim.
_PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"

# Optional sign, digits, optional dot with fraction digits, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Trimmed text read as ``decimal(precision, scale)``, rounded half up; null when not a number.

    Comma decimals, percent signs, words, ``NaN`` and infinities are not numbers.
    A value too large for the type is null as well. Trimming takes longer than all
    the rest, so text that is a plain number is read as it stands.
    """
    text, number = _col(c), DecimalType(precision, scale)
    s = strip_ws(text)
    plain = F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(number))
    return F.coalesce(plain, F.when(s.rlike(NUMBER_PATTERN), s.try_cast(number)))
