"""Mixed-format text dates to calendar dates, and calendar helpers.

Accepted shapes, after trimming white space and ignoring anything from the
first space or ``T`` after the date (a time part never moves the day):

* ``yyyy-m-d`` or ``yyyy/m/d`` with a four-digit year;
* ``a/b/yyyy`` with one- or two-digit parts, read day/month when ``day_first``
  and month/day otherwise; when that reading is not a real date the other
  order is tried, so ``25/12/2024`` is Christmas either way.

Impossible dates, other shapes and words give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopwright.functions.text import _col, strip_ws

# Year first (groups 1, 3, 4) or last (groups 5 to 7); any other text matches without groups. There is no year zero.
_SHAPES = (
    r"(?s)^(?:(?!0000)([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?:[ T].*)?"
    r"|([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?:[ T].*)?|.*)$"
)
# The shape that most feeds write, with nothing to trim.
_PLAIN_DATE = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_MONTH_FIRST, _DAY_FIRST = "$1$7-$3$5-$4$6", "$1$7-$3$6-$4$5"


def parse_date(c: Column | str, day_first: bool = False) -> Column:
    """Parse a text date as described in the module docstring; null when invalid.

    One regular-expression replacement per reading order rewrites the text to
    ``y-m-d``, or to bare dashes when it has none of the accepted shapes; the
    cast then rejects those, 31 February and month 13. The text is named only
    once per order: Spark repeats the whole expression in every filter and column
    that uses the date, and code that grows too large is no longer compiled.
    A plain ``yyyy-mm-dd`` is read as it stands, which takes a fraction of the time.
    """
    text = _col(c)
    s = strip_ws(text)
    plain = F.when(text.rlike(_PLAIN_DATE), text.try_cast("date"))
    orders = (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    return F.coalesce(plain, *[F.regexp_replace(s, _SHAPES, order).try_cast("date") for order in orders])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_seconds(_col(ts).cast("timestamp")) / 86400)
    return F.date_from_unix_date(days.cast("int"))


def year_month(d: Column | str) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(_col(d), "yyyy-MM")
