"""Column expressions used by the cleaners and reports; all are native Spark expressions."""

from shopwright.functions.dates import parse_date, utc_date, year_month
from shopwright.functions.money import pct, round_money, ratio
from shopwright.functions.numbers import parse_decimal
from shopwright.functions.text import blank_to_null, lower_clean, null_tokens, strip_ws, title_case

__all__ = [
    "blank_to_null",
    "lower_clean",
    "null_tokens",
    "parse_date",
    "parse_decimal",
    "pct",
    "ratio",
    "round_money",
    "strip_ws",
    "title_case",
    "utc_date",
    "year_month",
]
