"""Text normalisation as column expressions.

Spark's ``trim`` only removes spaces and ``initcap`` capitalises after white
space only, so stripping uses ``btrim`` with the Unicode white-space set and
title case splits text into runs of letters; all of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the feeds use for a missing value, besides the empty string.
NULL_TOKENS = ("NA", "N/A", "NULL", "NaN", "None")

# Unicode white space (the White_Space property): tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Zero-width split point in front of every run of letters.
_RUN_OF_LETTERS_START = r"(?<=\P{L})(?=\p{L})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str) -> Column:
    """Null for the empty string and the missing-value tokens; other text unchanged."""
    c = _col(c)
    return F.when(c.isin(*NULL_TOKENS) | (c == ""), F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (a character-set trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: Column | str) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def lower_clean(c: Column | str) -> Column:
    """Stripped, lower-cased text; blank becomes null."""
    return F.lower(blank_to_null(c))


def title_case(c: Column | str) -> Column:
    """Stripped text where each run of letters starts upper case and continues lower case.

    ``jean-pierre o'NEIL`` gives ``Jean-Pierre O'Neil``. Digits, punctuation and
    inner spaces are kept. A letter without a capital of its own (a sharp s, a
    ligature) stays small. Blank input gives null.
    """
    # The lower case of a dotted capital I is two characters; it is read as a plain I.
    pieces = F.split(F.translate(blank_to_null(c), "\u0130", "I"), _RUN_OF_LETTERS_START)

    def capitalise(piece: Column) -> Column:
        lower = F.lower(piece)
        first = lower.substr(F.lit(1), F.lit(1))
        capital = F.when(F.length(F.upper(first)) == 1, F.upper(first)).otherwise(first)
        return F.concat(capital, lower.substr(F.lit(2), F.length(lower)))

    return F.array_join(F.transform(pieces, capitalise), "")
