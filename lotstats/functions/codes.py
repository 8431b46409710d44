"""Classification of pickup codes and vehicle types.

The order of the tests matters: an exact hold code wins, then the numeric base code
(all digits of the code, wherever they stand) is looked up, and anything else - null,
empty, digit-free or unknown - is ``nocode``. Codes are never trimmed or upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotstats.rules import CATEGORIES, CATEGORY_CODES, FALLBACK_CATEGORY, HOLD_CATEGORY, HOLD_CODES, SMALL_TYPES


def is_hold(code: Column) -> Column:
    """True when the code is exactly one of the hold codes; false for null."""
    return F.coalesce(code.isin(*HOLD_CODES), F.lit(False))


def base_code(code: Column) -> Column:
    """The integer written by the digits 0-9 of the code, in order.

    Null for a null or digit-free code and when the digits overflow an int.
    """
    return F.regexp_replace(code, "[^0-9]", "").try_cast("int")


def _category_map() -> Column:
    return F.create_map(*[x for k, v in CATEGORY_CODES for x in (F.lit(k), F.lit(v))])


def _category_names() -> Column:
    return F.array(*[F.lit(c) for c in CATEGORIES])


def category(code: Column) -> Column:
    """Category name of a raw pickup code."""
    by_base = F.coalesce(F.try_element_at(_category_map(), base_code(code)), F.lit(FALLBACK_CATEGORY))
    return F.when(is_hold(code), F.lit(HOLD_CATEGORY)).otherwise(by_base)


def category_ordinal(name: Column) -> Column:
    """1-based report position of a category name (0 when it is not one)."""
    return F.array_position(_category_names(), name).cast("int")


def category_name(ordinal: Column) -> Column:
    """Inverse of :func:`category_ordinal`."""
    return F.element_at(_category_names(), ordinal)


def is_small(vehicle_type: Column) -> Column:
    """True exactly for the small vehicle types; case and white space matter, null is false."""
    return F.coalesce(vehicle_type.isin(*SMALL_TYPES), F.lit(False))
