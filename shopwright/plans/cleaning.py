"""The six feed cleaners.

Each takes text feeds and returns :class:`Cleaned` (kept rows, rejects). Rules
run in a fixed order and a row is rejected once, by the first rule it fails.
Duplicate detection looks at every raw row, so an invalid first row still
makes its valid repeat a duplicate. Order lines are checked against the
*cleaned* catalogue and returns against the *cleaned* order lines, so
rejection cascades from products to lines to returns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.dates import parse_date
from shopwright.functions.numbers import parse_decimal
from shopwright.functions.text import blank_to_null, lower_clean, null_tokens, title_case
from shopwright.operators.validation import (
    FIRST,
    Cleaned,
    flag_missing,
    is_blank,
    is_missing,
    is_not_positive,
    mark_first_of_key,
    split_tagged,
    tag_rejects,
)

# Category given to products without one.
DEFAULT_CATEGORY = "Non categorise"

# Declared decimal types of the typed feed columns.
QUANTITY = (12, 3)
MONEY = (14, 4)
RATE = (7, 4)

LINE_COLUMNS = ("order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct", "line_no", "received_at")


def _nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null the empty string and missing-value tokens in the given text columns."""
    return df.withColumns({c: null_tokens(c) for c in columns})


def clean_customers(raw: DataFrame, rejected_at: Column) -> Cleaned:
    """Deduplicate and normalise the customer register.

    The first line of each ``customer_id`` wins; later ones are
    ``duplicate_key``. Names, countries and segments are trimmed and
    title-cased; a blank email is nulled and flagged in ``email_missing``;
    the day-first ``signup_date`` must parse, else ``invalid_date``.
    """
    df = _nulls(raw, ["customer_id", "full_name", "email", "country", "segment", "signup_date"])
    df = flag_missing(mark_first_of_key(df, "customer_id"), "email", "email_missing")
    df = df.withColumns(
        {
            "full_name": title_case("full_name"),
            "country": title_case("country"),
            "segment": title_case("segment"),
            "signup_date": parse_date("signup_date", day_first=True),
        }
    )
    tagged = tag_rejects(df, [("duplicate_key", ~F.col(FIRST)), ("invalid_date", is_missing("signup_date"))])
    cols = ["customer_id", "full_name", "email", "country", "segment", "signup_date", "email_missing", "line_no"]
    return split_tagged(tagged, cols, "customers", "customer_id", rejected_at)


def clean_customer_changes(raw: DataFrame, rejected_at: Column) -> Cleaned:
    """Parse change dates (month first for slash dates) and title-case the new segment.

    Nothing is deduplicated and unknown customers are kept.
    """
    df = _nulls(raw, ["customer_id", "change_date", "new_segment"])
    df = df.withColumns({"change_date": parse_date("change_date"), "new_segment": title_case("new_segment")})
    tagged = tag_rejects(df, [("invalid_date", is_missing("change_date"))])
    return split_tagged(tagged, ["customer_id", "change_date", "new_segment", "line_no"], "customer_changes",
                        "customer_id", rejected_at)


def clean_products(raw: DataFrame, rejected_at: Column) -> Cleaned:
    """Type costs and prices, reject a missing list price, default a blank category.

    Products are not deduplicated and keys are not trimmed.
    """
    df = raw.withColumns(
        {
            "unit_cost": parse_decimal("unit_cost", *MONEY),
            "list_price": parse_decimal("list_price", *MONEY),
            "category": F.coalesce(blank_to_null("category"), F.lit(DEFAULT_CATEGORY)),
        }
    )
    tagged = tag_rejects(df, [("missing_price", is_missing("list_price"))])
    cols = ["product_id", "product_name", "category", "unit_cost", "list_price", "line_no"]
    return split_tagged(tagged, cols, "products", "product_id", rejected_at)


def clean_orders(raw: DataFrame, rejected_at: Column) -> Cleaned:
    """Reject orders without an id or a valid date; trim and lower-case status and channel.

    Ids are kept untrimmed and orders are not deduplicated.
    """
    df = _nulls(raw, ["order_id", "customer_id", "order_date", "status", "channel"])
    df = df.withColumns(
        {
            "order_date": parse_date("order_date"),
            "status": lower_clean("status"),
            "channel": lower_clean("channel"),
        }
    )
    tagged = tag_rejects(
        df,
        [
            ("missing_key", is_blank("order_id")),
            ("invalid_date", is_missing("order_date")),
        ],
    )
    cols = ["order_id", "customer_id", "order_date", "status", "channel", "line_no", "received_at"]
    return split_tagged(tagged, cols, "orders", "order_id", rejected_at)


def product_lookup(products: DataFrame) -> DataFrame:
    """One row per cleaned product id: the list price of its latest catalogue line."""
    return products.groupBy("product_id").agg(
        F.max_by("list_price", "line_no").alias("_catalogue_price"),
        F.lit(True).alias("_known_product"),
    )


def typed_lines(raw: DataFrame) -> DataFrame:
    """Order lines with quantity, price and discount as numbers, null where the text is none: they take less room."""
    types = {"quantity": QUANTITY, "unit_price": MONEY, "discount_pct": RATE}
    return raw.withColumns({c: parse_decimal(c, *t) for c, t in types.items()})


def clean_order_items(
    raw: DataFrame, products: DataFrame, rejected_at: Column, mark: Callable[[DataFrame, str], DataFrame] = mark_first_of_key
) -> Cleaned:
    """Deduplicate order lines, type their numbers, check products, fill missing prices.

    ``products`` is the cleaned catalogue. Rules: ``duplicate_key`` (an earlier
    line has the id), ``invalid_quantity`` (null or not above zero; fractions
    kept), ``orphan_key`` (product absent from the catalogue). A null unit
    price takes the catalogue price; a null discount is zero. ``mark`` decides
    which row of an id is the first.
    """
    return judge_lines(mark(typed_lines(raw), "order_item_id"), products, rejected_at)


def judge_lines(lines: DataFrame, products: DataFrame, rejected_at: Column) -> Cleaned:
    """The rules of :func:`clean_order_items` for typed lines that are marked as the first of their id or not."""
    df = lines.join(product_lookup(products), "product_id", "left")
    df = df.withColumns(
        {
            "unit_price": F.coalesce("unit_price", "_catalogue_price"),
            "discount_pct": F.coalesce("discount_pct", F.lit(0).cast("decimal(7,4)")),
        }
    )
    tagged = tag_rejects(
        df,
        [
            ("duplicate_key", ~F.col(FIRST)),
            ("invalid_quantity", is_not_positive("quantity")),
            ("orphan_key", is_missing("_known_product")),
        ],
    )
    return split_tagged(tagged, LINE_COLUMNS, "order_items", "order_item_id", rejected_at)


def clean_returns(
    raw: DataFrame, items: DataFrame | None, rejected_at: Column, mark: Callable[[DataFrame, str], DataFrame] = mark_first_of_key
) -> Cleaned:
    """Deduplicate returns and check quantity, parent line and date.

    ``items`` is the cleaned order lines (unique ids). Rules: ``duplicate_key``,
    ``invalid_quantity`` (not a number), ``orphan_key`` (line absent from the
    cleaned lines), ``invalid_date``. Over-returns, zero and negative
    quantities are kept. With ``items`` None the orphan rule is skipped: the
    kept rows are then a superset that equals the full result once joined to
    cleaned lines, which is all the sales fact needs. ``mark`` decides which row
    of an id is the first.
    """
    df = mark(raw, "return_id")
    if items is not None:
        known = items.select("order_item_id", F.lit(True).alias("_known_item"))
        df = df.join(known, "order_item_id", "left")
    df = df.withColumns(
        {
            "qty_returned": parse_decimal("qty_returned", *QUANTITY),
            "return_date": parse_date("return_date"),
        }
    )
    rules = [("duplicate_key", ~F.col(FIRST)), ("invalid_quantity", is_missing("qty_returned"))]
    if items is not None:
        rules.append(("orphan_key", is_missing("_known_item")))
    rules.append(("invalid_date", is_missing("return_date")))
    tagged = tag_rejects(df, rules)
    cols = ["return_id", "order_item_id", "qty_returned", "return_date", "line_no", "received_at"]
    return split_tagged(tagged, cols, "returns", "return_id", rejected_at)
