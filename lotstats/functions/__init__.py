"""Column expressions shared by the operators."""

from lotstats.functions.codes import base_code, category, category_ordinal, is_hold, is_small
from lotstats.functions.dates import (as_date, date_lit, end_of_day, is_zero, ntz, start_of_day,
                                      zero_to_null)

__all__ = ["as_date", "base_code", "category", "category_ordinal", "date_lit", "end_of_day",
           "is_hold", "is_small", "is_zero", "ntz", "start_of_day", "zero_to_null"]
