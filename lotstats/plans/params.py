"""Default parameters of the standard reports.

The quarterly reports cover the last quarter of 2025 and close open stays on 2026-01-31;
the backfill jobs refill the second half of 2025. Every job takes these as keyword
arguments, so any other window is one argument away.
"""

from datetime import date

AS_OF = date(2026, 1, 31)
QUARTER_START = date(2025, 10, 1)
QUARTER_END = date(2025, 12, 31)
YEAR_START = date(2025, 1, 1)
YEAR_END = date(2025, 12, 31)
REPORT_DAY = date(2025, 12, 31)
BACKFILL_START = date(2025, 6, 15)
BACKFILL_END = date(2025, 12, 31)
MONTH_START = date(2025, 12, 1)
MONTH_END = date(2025, 12, 31)
